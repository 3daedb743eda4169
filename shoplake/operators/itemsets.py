"""Frequent itemsets up to a given size, mined level by level from projected baskets.

Spark's FP-growth has no size limit, so a few large baskets with many items in common make it enumerate
exponentially many itemsets. Here an itemset is only extended by items that were frequent with its parent.

Each projected row holds a frequent itemset (``prefix``), the candidate items that may extend it
(``rest``) and the number of baskets that the row represents (``baskets``).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize


def frequent_sets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets (``items``) of size 2 to ``max_size`` with support (``baskets``) >= ``min_baskets``.

    ``basket_items`` must hold distinct ``(basket, item)`` rows with string items, and is read twice. Infrequent
    items are dropped before baskets are collected, so basket size is bounded by the number of frequent items.
    """
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_baskets)
    )
    projected = (
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(
            array().cast("array<string>").alias("prefix"),
            "rest",
            lit(1).alias("baskets"),
        )
    )
    levels = []
    for _ in range(2, max_size + 1):
        projected = materialize(_extend_prefixes(projected), "projected-baskets")
        extensions = materialize(
            _find_frequent_extensions(projected, min_baskets), "frequent-sets"
        )
        levels.append(
            extensions.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        )
        projected = _prune_infrequent_items(projected, extensions)
    return reduce(DataFrame.unionByName, levels)


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each item of ``rest`` except the last, keeping the later items as the new ``rest``.

    The aggregation merges identical rows and distributes a large basket's rows across partitions.
    """
    suffix = col("rest")
    return (
        projected.where(size(suffix) > 1)
        .select(
            "*", posexplode(F.slice(suffix, 1, size(suffix) - 1)).alias("index", "item")
        )
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice(suffix, col("index") + 2, size(suffix)).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _find_frequent_extensions(projected: DataFrame, min_baskets: int) -> DataFrame:
    return (
        projected.select("prefix", explode("rest").alias("item"), "baskets")
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .where(col("baskets") >= min_baskets)
    )


def _prune_infrequent_items(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Filter ``rest`` to the items that are frequent extensions of the row's ``prefix``."""
    allowed = (
        extensions.groupBy("prefix")
        .agg(collect_list("item").alias("allowed"))
        .where(size("allowed") > 1)
    )
    suffix = array_intersect("rest", "allowed").alias("rest")
    return lookup_join(projected, allowed, ["prefix"]).select(
        "prefix", suffix, "baskets"
    )
