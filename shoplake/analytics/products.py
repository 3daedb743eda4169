"""Product analytics: co-view affinity, frequent itemsets and navigation PageRank."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, size, try_divide

from shoplake.functions.columns import explode_rows
from shoplake.functions.measures import sum_or_zero
from shoplake.operators.cooccurrence import with_group_sizes, top_cooccurring_items
from shoplake.operators.itemsets import frequent_sets
from shoplake.operators.skew import build_hot_key_filter
from shoplake.operators.timeline import compute_transitions
from shoplake.operators.walks import page_rank
from shoplake.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize


def _get_user_product_events(raw: RawTables, *event_types: str) -> DataFrame:
    return raw.events(*event_types).where(
        col("user_id").isNotNull() & col("product_id").isNotNull()
    )


def find_co_viewed_products(
    raw: RawTables, top_n: int = 10, min_shared_users: int = 2
) -> DataFrame:
    """Return each product's ``top_n`` co-viewed products, ranked by shared viewers, with the lift of each pair."""
    views = _get_user_product_events(raw, PAGE_VIEW)
    user_products = with_group_sizes(
        views.select(col("user_id").alias("group"), col("product_id").alias("item"))
    )
    viewer_counts = user_products.groupBy("item").agg(
        count("*").cast("double").alias("viewers")
    )
    expected_overlap = (
        col("viewers")
        * col("partner_viewers")
        / user_products.agg(count_distinct("group")).scalar()
    )
    return (
        top_cooccurring_items(user_products, top_n, min_shared_users)
        .join(viewer_counts, "item")
        .join(viewer_counts.toDF("partner", "partner_viewers"), "partner")
        .select(
            col("item").alias("product_id"),
            col("rank").alias("affinity_rank"),
            col("partner").alias("other_product_id"),
            col("shared").alias("shared_users"),
            (col("shared") / expected_overlap).alias("lift"),
        )
    )


def find_frequent_itemsets(
    raw: RawTables,
    max_size: int = 4,
    min_baskets: int = 4,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets, where a basket is every product a user has ever added to their cart or purchased."""
    basket_events = _get_user_product_events(raw, ADD_TO_CART, PURCHASE)
    basket_items = materialize(
        basket_events.select(
            col("user_id").alias("basket"), col("product_id").alias("item")
        ).distinct(),
        "baskets",
    )
    num_baskets = basket_items.select("basket").distinct().count()
    return frequent_sets(
        basket_items, max(min_baskets, math.ceil(num_baskets * min_support)), max_size
    ).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(num_baskets)).alias("support"),
    )


def compute_product_pagerank(raw: RawTables) -> DataFrame:
    """Compute each viewed product's PageRank over the graph of user transitions between product pages."""
    views = _get_user_product_events(raw, PAGE_VIEW)
    edges = materialize(
        compute_transitions(
            views,
            ["user_id"],
            "timestamp",
            build_hot_key_filter(views, "user_id"),
            "product_id",
        )
        .dropna(subset=["origin", "target"])
        .groupBy("origin", "target")
        .agg(count("*").alias("steps")),
        "moves",
    )
    incoming = {"node": "target", "moves_in": "steps", "moves_out": lit(0)}
    outgoing = {"node": "origin", "moves_in": lit(0), "moves_out": "steps"}
    products = materialize(
        raw.page_views.select(col("product_id").alias("node"))
        .where(col("node").isNotNull())
        .unionByName(
            edges.select(explode_rows(incoming, outgoing)), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            sum_or_zero("moves_in").alias("moves_in"),
            sum_or_zero("moves_out").alias("moves_out"),
        ),
        "products",
    )
    return products.join(page_rank(products, edges), "node").withColumnRenamed(
        "node", "product_id"
    )
