"""Batched shuffle for records that are too small and numerous to shuffle as individual rows.

Text operators emit a record every few bytes, such as a shingle, a chunk or a run of suffixes. Each task
therefore packs its records for a bucket into one row, a *bundle* of compressed Arrow columns, and Spark
groups those rows. Bundles stay large only if a task's fan-out is limited to a few hundred buckets. More
buckets take multiple shuffle rounds, each partitioning by the next digit of the key. Three rounds cover
over a hundred million buckets.

The result of a task's pre-aggregation determines where its records are routed. Every task therefore
reads its input in a deterministic order, so that a retry after executor loss produces identical bundles.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shoplake.llm.arrays import find_run_starts
from shoplake.llm.documents import ROW_KEY_COLUMNS
from shoplake.session import get_shuffle_partitions

BUNDLE_SCHEMA = "bucket bigint, records binary"

Step = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class BundleConfig:
    """Limits on the bytes of records a task buffers and the number of buckets it partitions them into.

    These settings affect memory use and performance, but never the results.
    """

    bucket_bytes: int = 16 * 2**20
    max_fan_out: int = 512


class KeyedShuffle:
    """Groups records by ``key``, a uniformly distributed uint64.

    ``combine`` pre-aggregates a task's records before every shuffle, so a bucket receives a hot key at
    most once from each upstream task. ``record_bytes`` is the estimated total size of the records.
    Later stages see only the key digits not yet used for partitioning, and the final stage sees only
    ``key_bits`` bits of those. Using fewer than 64 saves space where key collisions are acceptable.
    """

    def __init__(
        self,
        spark: SparkSession,
        bundling: BundleConfig,
        combine: Step,
        record_bytes: float,
        key_bits: int = 64,
    ):
        buckets_for_size = record_bytes / bundling.bucket_bytes
        # Use smaller buckets so that each task gets several, but not so small that overhead dominates a bundle.
        buckets_for_parallelism = min(
            4 * get_shuffle_partitions(spark),
            bundling.max_fan_out,
            16 * buckets_for_size,
        )
        num_buckets = math.ceil(max(buckets_for_size, buckets_for_parallelism, 1))
        self._shuffles = next(
            rounds
            for rounds in range(1, 64)
            if bundling.max_fan_out**rounds >= num_buckets
        )
        self._fan_out = math.ceil(num_buckets ** (1 / self._shuffles))
        self._key_range = self._fan_out**self._shuffles << key_bits
        self._bucket_bytes = bundling.bucket_bytes
        self._combine = combine

    def bundle(self, records: pa.Table) -> pa.Table:
        """Pre-aggregate records and pack them into ``BUNDLE_SCHEMA`` rows. Runs inside a task."""
        records = self._combine(records)
        if self._key_range < 2**64:
            records = _replace_keys(
                records, records["key"].to_numpy() % self._key_range
            )
        return _pack_bundles(records, 0, self._fan_out)

    def send(
        self,
        rows: DataFrame,
        extract_records: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    ) -> DataFrame:
        """Apply ``extract_records`` to each partition of the corpus ``rows`` and bundle the resulting records."""

        def bundle_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in _coalesce_tables(
                extract_records(batches), self._bucket_bytes
            ):
                yield from self.bundle(records).to_batches()

        return rows.sortWithinPartitions(*ROW_KEY_COLUMNS).mapInArrow(
            bundle_partition, BUNDLE_SCHEMA
        )

    def receive(self, bundles: DataFrame, finalize: Step, schema: str) -> DataFrame:
        """Shuffle bundles until each key's records are in one bucket, then apply ``finalize`` to every bucket."""

        def rebucket(group: pa.Table) -> pa.Table:
            return _pack_bundles(
                self._combine(_unpack_bundles(group)),
                group["bucket"][0].as_py(),
                self._fan_out,
            )

        for remaining_rounds in range(self._shuffles - 1, 0, -1):
            salt = pmod(xxhash64("records"), lit(self._fan_out**remaining_rounds))
            bundles = (
                bundles.withColumn("salt", salt)
                .groupBy("bucket", "salt")
                .applyInArrow(rebucket, BUNDLE_SCHEMA)
            )
        return bundles.groupBy("bucket").applyInArrow(
            lambda bucket: finalize(_unpack_bundles(bucket)), schema
        )


def _coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for table in filter(len, tables):
        if buffered and buffered_bytes + table.nbytes > target_bytes:
            yield pa.concat_tables(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(table)
        buffered_bytes += table.nbytes
    if buffered:
        yield pa.concat_tables(buffered)


def _replace_keys(records: pa.Table, keys: np.ndarray) -> pa.Table:
    return records.set_column(records.column_names.index("key"), "key", pa.array(keys))


def _pack_bundles(records: pa.Table, parent_bucket: int, fan_out: int) -> pa.Table:
    residual_keys, digits = np.divmod(records["key"].to_numpy(), fan_out)
    order = np.argsort(digits.astype(np.min_scalar_type(fan_out)), kind="stable")
    records, digits = _replace_keys(records, residual_keys).take(order), digits[
        order
    ].astype(np.int64)
    starts = find_run_starts(digits)
    payloads = [
        _serialize_records(records[start:stop])
        for start, stop in pairwise([*starts, len(records)])
    ]
    return pa.table(
        {
            "bucket": parent_bucket * fan_out + digits[starts],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _serialize_records(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def _unpack_bundles(bundles: pa.Table) -> pa.Table:
    open_stream = partial(
        pa.ipc.open_stream, options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    sorted_payloads = (
        bundles["records"][index].as_buffer()
        for index in pc.sort_indices(bundles["records"]).to_numpy()
    )
    return pa.concat_tables(
        open_stream(payload).read_all() for payload in sorted_payloads
    ).combine_chunks()
