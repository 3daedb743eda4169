"""Detect duplicate text spans early within a task, and remove them from documents.

A *span* is a document's ``ROW_KEY_COLUMNS`` plus a ``start`` and a ``length`` in UTF-8 bytes. A *piece*
is a span's shuffle record in a :class:`~shoplake.llm.bundles.KeyedShuffle`. It adds a ``key`` and a
``repeats`` flag, which is set once the piece is known to duplicate earlier text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from shoplake.functions.columns import with_pushdown_barrier
from shoplake.llm.arrays import find_run_starts, hash_int64
from shoplake.llm.documents import ROW_KEY_COLUMNS, join_annotations
from shoplake.llm.expressions import let
from shoplake.sources.scratch import materialize

SPAN_COLUMNS = [*ROW_KEY_COLUMNS, "start", "length"]
SPAN_SCHEMA = "id bigint, variant bigint, start int, length int"


def build_pieces(
    docs: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
) -> pa.Table:
    """Build pieces from positions in the concatenated bytes of ``docs``, whose texts begin at ``offsets``."""
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.table(
        {
            **{name: docs[name].take(doc_indices) for name in ROW_KEY_COLUMNS},
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "key": keys,
            "repeats": np.zeros(len(starts), bool),
        }
    )


def get_duplicate_spans(pieces: pa.Table) -> pa.Table:
    """Return the spans of the pieces flagged as duplicates of earlier text."""
    return pieces.select(SPAN_COLUMNS).filter(pieces["repeats"])


def get_unmatched_pieces(pieces: pa.Table) -> pa.Table:
    """Return the pieces not yet matched to an earlier occurrence."""
    return pieces.filter(pc.invert(pieces["repeats"]))


def settle_copies(pieces: pa.Table, content: str, order: Sequence[str]) -> pa.Table:
    """Group pieces by the ``content`` column and flag all but the first by ``order`` as duplicates.

    Duplicates need no further matching. Their content is dropped, overlapping or adjacent spans are
    merged, and they are rekeyed uniformly so that a heavily duplicated passage does not cause bucket skew.
    """
    unmatched = get_unmatched_pieces(pieces)
    codes = unmatched[content].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = np.ones(len(codes), bool)
    for name in order:
        values = unmatched[name].to_numpy()
        min_values = np.full(len(codes), np.iinfo(values.dtype).max, values.dtype)
        np.minimum.at(min_values, codes[is_first], values[is_first])
        is_first &= values == min_values[codes]

    spans = merge_spans(
        pa.concat_tables(
            [
                get_duplicate_spans(pieces),
                unmatched.select(SPAN_COLUMNS).filter(~is_first),
            ]
        )
    )
    keys = hash_int64(
        hash_int64(spans["id"].to_numpy()) + spans["start"].to_numpy().astype(np.uint64)
    )
    duplicates = spans.append_column("key", pa.array(keys)).append_column(
        "repeats", pa.repeat(True, len(spans))
    )
    return pa.concat_tables(
        [unmatched.filter(is_first), duplicates], promote_options="default"
    )


def merge_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each document."""
    if not len(spans):
        return spans
    spans = spans.sort_by([(name, "ascending") for name in (*ROW_KEY_COLUMNS, "start")])
    # Offset each document 2^32 bytes from the previous one so that spans never merge across documents.
    shifts = np.zeros(len(spans), np.int64)
    shifts[find_run_starts(*(spans[name].to_numpy() for name in ROW_KEY_COLUMNS))] = (
        2**32
    )
    starts = np.cumsum(shifts) + spans["start"].to_numpy()
    running_max_stop = np.maximum.accumulate(starts + spans["length"].to_numpy())
    first_indices = np.flatnonzero(np.append(True, starts[1:] > running_max_stop[:-1]))
    lengths = (
        np.maximum.reduceat(running_max_stop, first_indices) - starts[first_indices]
    )
    return (
        spans.take(first_indices)
        .drop_columns("length")
        .append_column("length", pa.array(lengths, pa.int32()))
    )


def remove_spans(docs: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Remove from each corpus row every contiguous range of at least ``min_bytes`` covered by ``spans``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` (the removed ranges as zero-based
    ``(start, stop)`` offsets), ``kept_bytes``, and ``text`` (those bytes decoded, with U+FFFD replacing
    any partially removed character).
    """
    starts, stops = col("starts"), col("stops")
    # With starts and stops sorted independently, there is a gap wherever a stop precedes the next start.
    merged_spans = zip_with(
        F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        ),
        F.filter(stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    spans_to_remove = (
        spans.groupBy(*ROW_KEY_COLUMNS)
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list(col("start") + col("length"))).alias("stops"),
        )
        .select(
            *ROW_KEY_COLUMNS,
            F.filter(
                merged_spans, lambda span: span["stop"] - span["start"] >= min_bytes
            ).alias("spans")
        )
        .where(size("spans") > 0)
    )
    n_bytes = octet_length("text").cast("bigint")
    remaining_text = col("kept")
    return (
        join_annotations(docs, materialize(spans_to_remove, "repeated-spans"))
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            "spans",
            n_bytes.alias("n_bytes"),
            with_pushdown_barrier(kept=_text_outside_spans(col("text"), col("spans"))),
        )
        .select(
            "doc_id",
            "n_bytes",
            (col("n_bytes") - octet_length(remaining_text)).alias("n_removed"),
            size("spans").cast("bigint").alias("n_spans"),
            "spans",
            remaining_text.cast("binary").alias("kept_bytes"),
            make_valid_utf8(remaining_text).alias("text"),
        )
    )


def _text_outside_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(text_bytes: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["stop"], 0),
            array_append(spans["start"], length(text_bytes)),
            lambda start, stop: substring(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "")

    return let(text.cast("binary"), concat_gaps)
