"""Forecast one week of hourly page views per location from all prior history.

Past weeks are trend-adjusted and exponentially weighted by age, and outliers such as flash sales and outages are
clipped. Each hour of the week then gets two estimates: its own mean, and a smoother product of day-of-week and
hour-of-day effects. They are blended per location by the share of their difference not explained by noise.

``hour`` is the offset from the forecast start, so past hours are negative; ``slot`` is the hour of the week.
"""

import math
from bisect import bisect_left
from collections.abc import Collection
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    tanh,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from shoplake.functions.columns import floor_div
from shoplake.functions.measures import sum_if
from shoplake.functions.times import (
    HOUR,
    WEEK,
    epoch_micros,
    timestamp_literal,
    duration_micros,
    period_index,
)
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

HOURS_PER_WEEK = WEEK // HOUR
HALF_LIFE_WEEKS = 8.0

_CLIP_SIGMAS = 3
_MAX_WEEKLY_GROWTH = 0.2
# The trend is damped, so even decades-old data is scaled by at most this many weeks of growth.
_TREND_WEEKS = 26


def forecast_week(
    raw: RawTables, start: datetime, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return predicted, actual and prior-week views for the 168 hours from ``start``, per previously seen location.

    All history is used, with weights halving every ``half_life_weeks``. Days before the last week with no views
    in any location are treated as missing, so a bad timestamp does not add decades of zeros.
    """
    counts = materialize(_count_hourly_views(raw, start), "hourly-views")
    views_by_day = dict(
        counts.where(col("hour") < 0)
        .groupBy(floor_div(col("hour"), 24))
        .sum("views")
        .collect()
    )
    hourly_views = _fill_missing_hours(counts, days={*views_by_day, *range(-7, 7)})
    slot_stats = _compute_hour_of_week_means(
        hourly_views,
        _estimate_weekly_growth(views_by_day, half_life_weeks),
        half_life_weeks,
    )
    return _smooth_hourly_means(slot_stats).select(
        "location",
        timestamp_micros(
            col("slot") * duration_micros(HOUR) + epoch_micros(start)
        ).alias("hour_start"),
        "actual_views",
        "week_before_views",
        "predicted_views",
    )


def _count_hourly_views(raw: RawTables, start: datetime) -> DataFrame:
    return (
        raw.page_views.where(col("timestamp") < timestamp_literal(start + WEEK))
        .groupBy(
            "location", period_index("timestamp", HOUR, origin=start).alias("hour")
        )
        .agg(count("*").alias("views"))
    )


def _fill_missing_hours(counts: DataFrame, days: Collection[int]) -> DataFrame:
    """Return zero-filled counts for every hour of the given days, for each location with history."""
    day = col("day")
    zero_counts = (
        counts.where(col("hour") < 0)
        .select("location")
        .distinct()
        .withColumn("day", explode(lit(sorted(days))))
        .select(
            "location",
            explode(sequence(24 * day, 24 * day + 23)).alias("hour"),
            lit(0).alias("views"),
        )
    )
    grouped = zero_counts.unionByName(counts).groupBy("location", "hour")
    return grouped.agg(
        F.sum("views").alias("views"), F.min("views").alias("least")
    ).where(col("least") == 0)


def _estimate_weekly_growth(
    views_by_day: dict[int, int], half_life_weeks: float
) -> float:
    """Estimate weekly log growth as the weighted median slope over same-weekday pairs, which is robust to outliers."""
    week_lags = [2**power for power in range(len(views_by_day).bit_length())]
    weighted_slopes = sorted(
        (
            math.log(views_by_day[day + 7 * lag] / views) / lag,
            2 ** (day / 7 / half_life_weeks),
        )
        for day, views in views_by_day.items()
        for lag in week_lags
        if day + 7 * lag in views_by_day
    )
    slopes, weights = zip(*weighted_slopes or [(0.0, 1.0)])
    cum_weights = list(accumulate(weights))
    return max(
        -_MAX_WEEKLY_GROWTH,
        min(slopes[bisect_left(cum_weights, cum_weights[-1] / 2)], _MAX_WEEKLY_GROWTH),
    )


def _compute_hour_of_week_means(
    hourly_views: DataFrame, weekly_growth: float, half_life_weeks: float
) -> DataFrame:
    """Compute the weighted ``mean`` of trend-adjusted, clipped views per hour of the week, and its variance (``noise``)."""
    hour, slot, level, median, weight = map(
        col, ("hour", "slot", "level", "usual", "weight")
    )
    location_window = Window.partitionBy("location")
    slot_window = Window.partitionBy("location", slot)
    age_weeks = (slot - hour) / HOURS_PER_WEEK
    growth = exp(weekly_growth * _TREND_WEEKS * tanh(age_weeks / _TREND_WEEKS))
    in_upper_half = 2 * F.sum(weight).over(slot_window.orderBy(level)) >= F.sum(
        weight
    ).over(slot_window)
    # Variance is proportional to the count, with the dispersion factor estimated per location.
    dispersion = F.sum(weight * (level - median) ** 2 / (median + 1)).over(
        location_window
    ) / F.sum(weight).over(location_window)
    clip_margin = sqrt((median + 1) * col("dispersion")) * _CLIP_SIGMAS
    clipped = least(greatest(level, median - clip_margin), median + clip_margin)

    def weighted_mean(values: Column) -> Column:
        return F.sum(weight * values) / F.sum(weight)

    effective_sample_size = F.sum(weight) ** 2 / F.sum(weight**2)
    variance = greatest(weighted_mean(clipped**2) - weighted_mean(clipped) ** 2, lit(0))
    return (
        hourly_views.withColumn("slot", pmod(hour, lit(HOURS_PER_WEEK)))
        .withColumns(
            {
                "level": col("views") * growth,
                "weight": when(hour < 0, 0.5 ** (age_weeks / half_life_weeks)),
            }
        )
        .withColumn("upper", when(in_upper_half, level))
        .withColumn("usual", F.min("upper").over(slot_window))
        .withColumn("dispersion", dispersion)
        .groupBy("location", slot)
        .agg(
            sum_if(hour >= 0, "views").alias("actual_views"),
            sum_if(hour.between(-HOURS_PER_WEEK, -1), "views").alias(
                "week_before_views"
            ),
            weighted_mean(clipped).alias("mean"),
            try_divide(variance, effective_sample_size - 1).alias("noise"),
        )
    )


def _smooth_hourly_means(slot_stats: DataFrame) -> DataFrame:
    mean = col("mean")
    smoothed = col("smooth")
    blend_weight = col("trust")
    location_window = Window.partitionBy("location")
    weekday_level = avg(mean).over(
        Window.partitionBy("location", floor_div(col("slot"), 24))
    )
    hour_level = avg(mean).over(Window.partitionBy("location", col("slot") % 24))
    noise_ratio = try_divide(
        F.sum("noise").over(location_window),
        F.sum((mean - smoothed) ** 2).over(location_window),
    )
    return (
        slot_stats.withColumn(
            "smooth",
            zeroifnull(
                try_divide(weekday_level * hour_level, avg(mean).over(location_window))
            ),
        )
        .withColumn("trust", greatest(1 - noise_ratio, lit(0)))
        .withColumn(
            "predicted_views", blend_weight * mean + (1 - blend_weight) * smoothed
        )
    )
