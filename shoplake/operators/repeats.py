"""Deduplication by key that avoids shuffling rows whose key is already unique.

Duplicates are detected by shuffling only the key hashes. Each duplicate hash sets a bit in a fixed-size broadcast bitmap.
A row whose bit is unset is unique. As the bitmap fills, false positives send more unique rows through deduplication.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

from shoplake.functions.columns import ColumnOrName
from shoplake.session import preferring

# Bitmap size in 64-bit words; must be a power of two.
BITMAP_WORDS = 2**20

_IS_UNIQUE = "_is_lone"

# Concurrent writers let a task write unique rows and duplicate candidates without sorting them first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class SplitOutput:
    """A new Parquet directory that receives unique rows and duplicate candidates in a single pass.

    Use it when the result will be stored anyway. Unique rows are written directly to their final location,
    and candidates are appended after merging. ``wanted`` filters the result, but not the input to the merge.
    """

    RESULT = f"{_IS_UNIQUE}=true"

    def __init__(
        self,
        path: str,
        partition_by: Sequence[str],
        wanted: Column | None = None,
        compression: str | None = None,
    ):
        self._path = path
        self._partition_by = list(partition_by)
        self._wanted = lit(True) if wanted is None else wanted
        self._compression = compression

    def store(self, flagged: DataFrame) -> DataFrame:
        """Write the unique rows and duplicate candidates, and read them back."""
        return self._append(
            flagged.where(~col(_IS_UNIQUE) | self._wanted),
            self._path,
            [_IS_UNIQUE, *self._partition_by],
        )

    def complete(self, merged: DataFrame) -> DataFrame:
        """Append the ``merged`` rows to the unique rows, and read back the result."""
        return self._append(
            merged.where(self._wanted),
            f"{self._path}/{self.RESULT}",
            self._partition_by,
        )

    def _append(self, df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
        with preferring(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            df.write.parquet(path, "append", partition_by, self._compression)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], *extra_columns: Column
) -> DataFrame:
    """Return the key hashes that occur more than once, plus any ``extra_columns``, which must depend only on the key."""
    hashes = df.select(xxhash64(*keys).alias("_digest"), *extra_columns)
    return hashes.groupBy(*hashes.columns).count().where(col("count") > 1).drop("count")


def split_duplicates(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    among: DataFrame | None = None,
    into: SplitOutput | None = None,
    repeats: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and duplicate candidates, without shuffling either.

    If given, ``among`` is a superset of ``df`` in which to count keys. Inputs are read more than once and must be
    deterministic. Each output scans all of ``df`` unless the split is materialized through ``into``. Pass the
    result of :func:`find_duplicate_keys` as ``repeats`` to avoid counting the keys again.
    """
    key_hash = col("_digest")
    hash_expr = xxhash64(*keys).alias("_digest")
    word_index = shiftright(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    if repeats is None:
        repeats = find_duplicate_keys(df if among is None else among, keys)
    bitmap = repeats.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.select("*", hash_expr).join(
        broadcast(bitmap), word_index == col("_word"), "left"
    )
    is_unique = zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    flagged = joined.select(*df.columns, is_unique.alias(_IS_UNIQUE))
    if into:
        flagged = into.store(flagged)
    return flagged.where(col(_IS_UNIQUE)).drop(_IS_UNIQUE), flagged.where(
        ~col(_IS_UNIQUE)
    ).drop(_IS_UNIQUE)


def merge_duplicates(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    merge_fn: Callable[[DataFrame], DataFrame],
    into: SplitOutput | None = None,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``df`` by applying ``merge_fn`` to the duplicate candidates only.

    Equivalent to ``merge_fn(df)``, provided it returns one row per key and leaves unique rows unchanged.
    """
    unique_rows, candidates = split_duplicates(df, keys, into=into, repeats=repeats)
    return (
        into.complete(merge_fn(candidates))
        if into
        else unique_rows.unionByName(merge_fn(candidates))
    )
