"""Approximate aggregations using bounded-size, mergeable sketches, where exact results would shuffle every id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from shoplake.functions.columns import explode_rows
from shoplake.models.staging import CAMPAIGN, stage_events
from shoplake.schema import AD_CLICK
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize
from shoplake.sources.warehouse import TableSpec

REACH_SUMMARIES = TableSpec(
    name="campaign_reach_summaries",
    schema="ad_source string, campaign_id string, click_date date, click_rows bigint, users binary",
)

# Standard errors: 0.8% for HyperLogLog with 2^14 registers, 0.4% for a theta sketch of 2^16 entries.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_QUANTILE_ACCURACY = 2000
_MERGE_GROUPS = 256


def _hash_user_id() -> Column:
    """Hash non-null user ids so that an empty id counts as a user, since sketches ignore empty strings."""
    return when(col("user_id").isNotNull(), xxhash64("user_id"))


def _merge_group_id() -> Column:
    """Return the grouping key for a two-stage merge, so that no single task merges every partition's sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def build_daily_reach_summaries(raw: RawTables) -> DataFrame:
    """Compute the click count and a HyperLogLog sketch of users (at most 16 kB) per campaign and day."""
    return (
        stage_events(raw, AD_CLICK)
        .groupBy(*CAMPAIGN, col("date_key").alias("click_date"))
        .agg(
            count("*").alias("click_rows"),
            hll_sketch_agg(_hash_user_id(), _HLL_LG_CONFIG_K).alias("users"),
        )
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate each campaign's daily, weekly and overall distinct users using only the daily summaries."""
    daily_sketches = summaries.select(
        *CAMPAIGN,
        lit("day").alias("grain"),
        col("click_date").alias("period_start"),
        "click_rows",
        "users",
    )
    weekly_grain = {"grain": lit("week"), "period_start": trunc("click_date", "week")}
    overall_grain = {"grain": lit("all"), "period_start": lit(None).cast("date")}
    rollups = (
        summaries.select("*", explode_rows(weekly_grain, overall_grain))
        .groupBy(*CAMPAIGN, "grain", "period_start")
        .agg(
            F.sum("click_rows").alias("click_rows"),
            hll_union_agg("users").alias("users"),
        )
    )
    return (
        daily_sketches.unionByName(rollups)
        .withColumn("users_reached", hll_sketch_estimate("users"))
        .drop("users")
    )


def estimate_audience_overlap(raw: RawTables, sources_per_block: int = 64) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of ad sources.

    Clicks are aggregated into one theta sketch per source, and only the sketches are self-joined, giving
    one row per pair. Sources are hashed into blocks, and each pair of blocks has its own join key.
    """
    audiences = materialize(
        stage_events(raw, AD_CLICK)
        .where(col("user_id").isNotNull())
        .groupBy("ad_source", _merge_group_id())
        .agg(theta_sketch_agg(_hash_user_id(), _THETA_LG_NOM_ENTRIES).alias("users"))
        .groupBy("ad_source")
        .agg(theta_union_agg("users", _THETA_LG_NOM_ENTRIES).alias("users")),
        "audiences",
    )
    num_blocks = audiences.count() // sources_per_block + 1
    block_id = pmod(F.hash("ad_source"), lit(num_blocks))
    all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    left = audiences.select("*", block_id, all_block_ids).toDF(
        "source_a", "users_a", "block_a", "block_b"
    )
    right = audiences.select("*", all_block_ids, block_id).toDF(
        "source_b", "users_b", "block_a", "block_b"
    )
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return (
        left.join(right, ["block_a", "block_b"])
        .where(col("source_a") < col("source_b"))
        .withColumn(
            "either_users",
            theta_sketch_estimate(
                theta_union("users_a", "users_b", _THETA_LG_NOM_ENTRIES)
            ),
        )
        .select(
            "source_a",
            "source_b",
            "either_users",
            least(intersection_size, "either_users").alias("both_users"),
        )
    )


def estimate_time_spent_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 seconds spent per day for buyers and non-buyers, with at most 0.05% rank error."""
    quantiles = percentile_approx(
        "session_duration_seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return sessions.groupBy("session_date", "is_buyer").agg(
        count("*").alias("user_days"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitters(
    raw: RawTables,
    columns: tuple[str, ...] = ("user_id", "session_id", "product_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that account for at least ``min_share`` of all page views, in one pass without shuffling ids.

    Each column uses a frequent-items sketch sized to keep the error below ``0.1 * min_share``. Filtering at
    ``0.9 * min_share`` therefore gives no false negatives, and no false positives below ``0.8 * min_share``.
    """
    top_k = lit(int(2 / min_share))
    max_items_tracked = lit(int(40 / min_share))

    def estimate_top_k(column: str) -> dict[str, Column]:
        return {
            "column_name": lit(column),
            "top": call_function("approx_top_k_estimate", column, top_k),
        }

    return (
        raw.page_views.groupBy(_merge_group_id())
        .agg(
            count("*").alias("views"),
            *(
                call_function(
                    "approx_top_k_accumulate", column, max_items_tracked
                ).alias(column)
                for column in columns
            ),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("views").alias("total_views"),
            *(
                call_function("approx_top_k_combine", column, max_items_tracked).alias(
                    column
                )
                for column in columns
            ),
        )
        .select(explode_rows(*map(estimate_top_k, columns)), "total_views")
        .select(
            "column_name",
            inline("top").alias("hot_value", "estimated_views"),
            "total_views",
        )
        .where(
            col("hot_value").isNotNull()
            & (col("estimated_views") >= col("total_views") * min_share * 0.9)
        )
    )
