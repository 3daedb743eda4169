"""Traffic anomaly detection: per-user page view bursts and hourly spikes and drops."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from shoplake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    duration_micros,
    period_index,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from shoplake.operators.timeline import TIME_BUCKET
from shoplake.sources.raw import RawTables


def detect_bursts(
    raw: RawTables, min_views: int = 15, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Find user-days with at least ``min_views`` distinct page view timestamps in a sliding ``window_duration``.

    Timelines are split into time buckets, and views near the end of a bucket are replicated into the next
    so that each bucket can be processed independently. The window count is the difference of two running
    counts, because a sliding frame would rescan the whole window for every view.
    """
    bucket_width = max(TIME_BUCKET, window_duration)
    event_bucket = period_index("timestamp", bucket_width)
    last_bucket = period_index(
        shift_timestamp("timestamp", window_duration), bucket_width
    )

    def count_views_up_to(offset: int) -> Column:
        bucket_window = Window.partitionBy("user_id", "slot").orderBy("micros")
        return count("*").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    peak = F.max(struct("burst", (-col("micros")).alias("earliness")))
    return (
        raw.page_views.where(col("user_id").isNotNull())
        .select("user_id", "timestamp")
        .distinct()
        .withColumn("slot", explode(sequence(event_bucket, last_bucket)))
        .withColumn("micros", unix_micros("timestamp"))
        .withColumn(
            "burst",
            count_views_up_to(0) - count_views_up_to(-duration_micros(window_duration)),
        )
        .where(col("slot") == event_bucket)
        .groupBy("user_id", utc_date("timestamp").alias("view_date"))
        .agg(
            count("*").alias("view_count"),
            peak["burst"].alias("peak_burst"),
            timestamp_micros(-peak["earliness"]).alias("peak_at"),
        )
        .where(col("peak_burst") >= min_views)
    )


def detect_hourly_anomalies(
    raw: RawTables, factor: float = 2, margin: int = 5
) -> DataFrame:
    """Flag spikes and drops in hourly page views relative to the median for the same weekday and hour.

    On days with traffic, missing hours are zero-filled so that outages can be detected.
    """
    day = col("day")
    hour = col("hour")
    views = col("view_count")
    baseline = col("usual_views")
    status = when(views > baseline * factor + margin, "spike").when(
        baseline > views * factor + margin, "drop"
    )
    return (
        raw.page_views.groupBy(
            period_index("timestamp", DAY).alias("day"),
            utc_hour("timestamp").alias("hour"),
        )
        .count()
        .groupBy(day)
        .agg(map_from_entries(collect_list(struct(hour, "count"))).alias("by_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("view_count", zeroifnull(try_element_at("by_hour", hour)))
        .withColumn(
            "usual_views",
            median(views).over(Window.partitionBy(pmod(day, lit(7)), hour)),
        )
        .select(
            timestamp_micros((day * 24 + hour) * duration_micros(HOUR)).alias(
                "hour_start"
            ),
            views,
            baseline,
            status.otherwise("normal").alias("status"),
        )
    )
