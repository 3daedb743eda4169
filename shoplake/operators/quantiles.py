"""Exact quantiles for a few large groups, without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, rint, signum, when

from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize

# Adjacent bins differ by about 0.1% in value; the full range of doubles needs fewer than 1.5 million bins.
_BINS_PER_LOG_UNIT = 1000


def _reaches_quantile(position: Column, quantile: Fraction) -> Column:
    """Check whether a position is at least ``quantile`` times the group size, using exact arithmetic."""
    return position * quantile.denominator >= col("_size") * quantile.numerator


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute each named quantile q per group as the value at position ``ceil(q * n)`` of its n sorted non-null values.

    A histogram with logarithmic bins identifies the bin containing each position and the number of values
    below that bin. A second pass over ``df`` then sorts only the distinct values in those bins.
    """
    value = col(column)
    count_below = col("_below")
    count = col("count")
    value_bin = signum(value) * rint(log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = df.where(value.isNotNull()).select(*keys, column, value_bin.alias("_bin"))

    group_window = Window.partitionBy(*keys)
    contains_quantile = reduce(
        or_,
        (
            _reaches_quantile(count_below + count, q)
            & ~_reaches_quantile(count_below, q)
            for q in quantiles.values()
        ),
    )
    quantile_bins = (
        binned.groupBy(*keys, "_bin")
        .count()
        .withColumns(
            {
                "_below": F.sum(count).over(group_window.orderBy("_bin")) - count,
                "_size": F.sum(count).over(group_window),
            }
        )
        .where(contains_quantile)
        .drop("count")
    )
    position = count_below + F.sum(count).over(
        Window.partitionBy(*keys, "_bin").orderBy(value)
    )
    return (
        lookup_join(
            binned, materialize(quantile_bins, "quantile-bins"), [*keys, "_bin"]
        )
        .groupBy(*keys, "_bin", "_below", "_size", column)
        .count()
        .withColumn("_position", position)
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(_reaches_quantile(col("_position"), q), value)).alias(name)
                for name, q in quantiles.items()
            )
        )
    )
