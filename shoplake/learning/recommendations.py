"""Recommend catalog products that a user has not interacted with yet.

A product's score is the probability that the user's next product is from its category, times its share
of that category's users. The first factor is estimated from the user's category history and smoothed
towards the global category distribution, so cold-start users get mostly popular products.

The ranking within a category is therefore the same for all users, and a user's top products are among the
first unseen entries of a few rankings (the ``shelf`` column): one per category in their history, and one
global ranking. This gives the exact top-k without scoring every user-product pair.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    when,
    zeroifnull,
)

from shoplake.functions.columns import explode_rows
from shoplake.functions.times import timestamp_literal
from shoplake.operators.joins import lookup_join
from shoplake.operators.ranking import top_per_group
from shoplake.schema import PRODUCT_EVENT_TYPES
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

# Weight of the global category prior, as an equivalent number of products in the user's history.
PRIOR_PRODUCTS = 3
# Pseudocount added to each product's user count, so products with no interactions still have a nonzero share.
PRIOR_USERS = 0.01

_GLOBAL_RANKING_ID = 0


def recommend(
    raw: RawTables, catalog: DataFrame, cutoff: datetime, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` unseen products for each user who interacted with a catalog product before ``cutoff``."""
    interactions = materialize(
        raw.events(*PRODUCT_EVENT_TYPES)
        .where(
            col("user_id").isNotNull() & (col("timestamp") < timestamp_literal(cutoff))
        )
        .select("user_id", "product_id")
        .join(catalog, "product_id", "left_semi")
        .distinct(),
        "interactions",
    )
    rankings = materialize(_build_product_rankings(interactions, catalog), "shelves")
    user_affinity = when(col("shelf") == _GLOBAL_RANKING_ID, 0).otherwise(
        col("met_here") * col("category_share")
    )
    score = (user_affinity + col("catalog_share") * PRIOR_PRODUCTS) / (
        col("met_in_all") + PRIOR_PRODUCTS
    )
    scored = (
        lookup_join(
            _get_top_unseen_positions(interactions, rankings, top_k),
            rankings,
            ["shelf", "position"],
        )
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
    )
    top_products = top_per_group(
        scored, ["user_id"], [desc("score"), "product_id"], top_k, "pick_rank"
    )
    return top_products.select("user_id", "pick_rank", "product_id", "score")


def _build_product_rankings(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each product's ``position`` in its category ranking and the global ranking, identified by ``shelf``.

    The windows run over the catalog, which does not grow with traffic.
    """
    weight = col("weight")
    category_window = Window.partitionBy("category")
    catalog_window = Window.partitionBy()
    popularity_order = (weight.desc(), "product_id")
    category_entry = {"shelf": "category_number", "position": "category_position"}
    catalog_entry = {"shelf": lit(_GLOBAL_RANKING_ID), "position": "catalog_position"}
    return (
        catalog.join(interactions.groupBy("product_id").count(), "product_id", "left")
        .withColumn("weight", zeroifnull("count") + PRIOR_USERS)
        .withColumns(
            {
                "category_share": weight / F.sum(weight).over(category_window),
                "category_position": row_number().over(
                    category_window.orderBy(*popularity_order)
                ),
                "category_number": dense_rank().over(
                    catalog_window.orderBy("category")
                ),
                "catalog_share": weight / F.sum(weight).over(catalog_window),
                "catalog_position": row_number().over(
                    catalog_window.orderBy(*popularity_order)
                ),
            }
        )
        .select(
            "product_id",
            "category_share",
            "catalog_share",
            explode_rows(category_entry, catalog_entry),
        )
    )


def _get_top_unseen_positions(
    interactions: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the first ``top_k`` unseen positions per ranking in a user's history. Catalog size bounds the collected lists."""
    seen_count = size("seen")
    unseen = F.slice(
        array_except(sequence(lit(1), seen_count + top_k), "seen"), 1, top_k
    )
    return (
        lookup_join(
            interactions,
            rankings.select("product_id", "shelf", "position"),
            ["product_id"],
        )
        .repartition("user_id")
        .groupBy("user_id", "shelf")
        .agg(collect_list("position").alias("seen"))
        .withColumn("met_here", seen_count)
        .withColumn("met_in_all", F.max("met_here").over(Window.partitionBy("user_id")))
        .select(
            "user_id",
            "shelf",
            "met_here",
            "met_in_all",
            explode(unseen).alias("position"),
        )
    )
