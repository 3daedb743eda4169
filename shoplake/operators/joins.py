"""Lookup joins and many-to-many joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from shoplake.operators.skew import build_hot_key_filter

_NUM_SALTS = 256


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key ``lookup`` so that Spark can split skewed partitions. Null keys match each other.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. An aggregate on the same keys, before or
    after a plain join, silently prevents this. A null-safe join is partitioned differently from any
    aggregate and so gets its own shuffles. A small lookup is still broadcast once its runtime size is known.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def hot_key_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Join raw events to a ``lookup`` with one row per key, without shuffling the events of hot keys.

    Spark detects skew by compressed size, so it misses large volumes of duplicates. Unless ``is_hot_key`` is
    given, hot keys are detected in ``df`` with :func:`build_hot_key_filter`. Their number is bounded, and
    only their lookup rows are broadcast. The remaining keys use a plain join, which shares its shuffle with
    aggregates on the same keys. Null keys never match.
    """
    is_hot_key = build_hot_key_filter(df, *keys) if is_hot_key is None else is_hot_key
    hot_joined = df.where(is_hot_key).join(
        broadcast(lookup.where(is_hot_key)), list(keys), how
    )
    return df.where(~is_hot_key).join(lookup, list(keys), how).unionByName(hot_joined)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute their rows across tasks.

    For each hot key, left rows are salted by a hash of their columns and right rows are replicated to every salt.
    """
    num_salts = when(build_hot_key_filter(left, *keys), _NUM_SALTS).otherwise(1)
    left = left.withColumn("_salt", pmod(F.hash(*left.columns), num_salts))
    right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*keys, "_salt"]).drop("_salt")
