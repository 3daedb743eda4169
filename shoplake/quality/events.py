"""Data quality checks that validate raw events against the expected behavior of the shop front end."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from shoplake.functions.columns import explode_rows
from shoplake.functions.measures import (
    count_events_of_type,
    first_event_time,
    purchase_revenue,
    sum_if,
)
from shoplake.functions.times import utc_date
from shoplake.schema import (
    ADD_TO_CART,
    DEVICES,
    EVENT_FIELDS,
    EVENT_TYPES,
    LOCATIONS,
    PAGE_VIEW,
    PRODUCT_EVENT_TYPES,
    PURCHASE,
)
from shoplake.sources.raw import RawTables, table_name

ALLOWED_VALUES = {"event_type": EVENT_TYPES, "device": DEVICES, "location": LOCATIONS}
REQUIRED_COLUMNS = (
    "event_id",
    "event_type",
    "session_id",
    "user_id",
    "timestamp",
    "device",
    "location",
)
REQUIRED_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price")


def find_invalid_values(raw: RawTables) -> DataFrame:
    """Return each value outside its column's allowed set, with its row count and first-seen time. Nulls are ignored."""
    bad_values = {
        name: when(~col(name).isin(*allowed), col(name))
        for name, allowed in ALLOWED_VALUES.items()
    }
    tables = [
        raw[event_type].withColumn("table_name", lit(table_name(event_type)))
        for event_type in EVENT_TYPES
    ]
    return (
        reduce(DataFrame.unionByName, tables)
        .withColumns(bad_values)
        .where(coalesce(*bad_values).isNotNull())
        .unpivot(
            ["table_name", "stored_at"], list(bad_values), "column_name", "bad_value"
        )
        .where(col("bad_value").isNotNull())
        .groupBy("table_name", "column_name", "bad_value")
        .agg(
            count("*").alias("failed_rows"), F.min("stored_at").alias("first_stored_at")
        )
    )


def _missing_counts(column: str) -> Column:
    is_empty = col(column) == "" if EVENT_FIELDS[column] == "string" else lit(False)
    return struct(
        lit(column).alias("column_name"),
        count("*").alias("total_rows"),
        count_if(isnull(column)).alias("null_rows"),
        count_if(is_empty).alias("empty_rows"),
    )


def measure_completeness(raw: RawTables) -> DataFrame:
    """Count null and empty values in each required column, in one pass per table."""
    common_counts = [_missing_counts(column) for column in REQUIRED_COLUMNS]
    product_counts = [_missing_counts(column) for column in REQUIRED_PRODUCT_COLUMNS]

    def count_missing_values(event_type: str) -> DataFrame:
        counts = (
            common_counts + product_counts
            if event_type in PRODUCT_EVENT_TYPES
            else common_counts
        )
        return raw[event_type].agg(
            lit(table_name(event_type)).alias("table_name"),
            array(*counts).alias("counts"),
        )

    return (
        reduce(DataFrame.unionByName, map(count_missing_values, EVENT_TYPES))
        .select("table_name", inline("counts"))
        .withColumn(
            "missing_rate",
            try_divide(col("null_rows") + col("empty_rows"), "total_rows"),
        )
    )


def find_broken_funnels(raw: RawTables) -> DataFrame:
    """Find visits with a purchase but no page view or no add-to-cart, which suggests lost events."""
    return (
        raw.events(*PRODUCT_EVENT_TYPES)
        .where(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            count_events_of_type(PAGE_VIEW).alias("page_views"),
            count_events_of_type(ADD_TO_CART).alias("cart_adds"),
            count_events_of_type(PURCHASE).alias("purchases"),
            first_event_time(PURCHASE).alias("first_purchase_at"),
        )
        .where((col("purchases") > 0) & (least("page_views", "cart_adds") == 0))
    )


def find_inconsistent_visits(raw: RawTables) -> DataFrame:
    """Find visits with more than one user or more than one product.

    Each event is exploded into a user row and a product row before counting. Combining two
    distinct counts with a plain count would shuffle three rows per event.
    """
    is_user, value = col("is_user"), col("value")
    exploded_ids = explode_rows(
        {"is_user": lit(True), "value": "user_id"},
        {"is_user": lit(False), "value": "product_id"},
    )
    return (
        raw.events()
        .where(col("session_id").isNotNull())
        .select("session_id", exploded_ids)
        .groupBy("session_id", is_user, value)
        .count()
        .groupBy("session_id")
        .agg(
            count_if(is_user & value.isNotNull()).alias("user_count"),
            count_if(~is_user & value.isNotNull()).alias("product_count"),
            sum_if(is_user, "count").alias("event_count"),
        )
        .where(greatest("user_count", "product_count") > 1)
    )


def count_missing_ad_metadata(raw: RawTables) -> DataFrame:
    """Count ad clicks per day with a missing source or campaign, which staging would mask with defaults."""
    missing_source, missing_campaign = (
        coalesce(column, lit("")) == "" for column in ("ad_source", "campaign_id")
    )
    return (
        raw.ad_clicks.groupBy(utc_date("timestamp").alias("click_date"))
        .agg(
            count("*").alias("click_rows"),
            count_if(missing_source).alias("missing_source"),
            count_if(missing_campaign).alias("missing_campaign"),
            count_if(missing_source | missing_campaign).alias("failed_rows"),
        )
        .withColumn("failed_rate", col("failed_rows") / col("click_rows"))
    )


def find_price_anomalies(
    raw: RawTables, catalog: DataFrame, factor: float = 10
) -> DataFrame:
    """Count events with anomalous prices and sum their booked revenue per day, product and ``problem``.

    The marts do not validate prices. A price is flagged as ``not_positive``, or as ``too_high`` or ``too_low``
    if it deviates from the catalog list price by more than ``factor`` times, too much to be a discount.
    """
    price = col("price")
    list_price = col("list_price")
    anomaly_type = (
        when(price <= 0, "not_positive")
        .when(price > list_price * factor, "too_high")
        .when(price * factor < list_price, "too_low")
    )
    return (
        raw.events(*PRODUCT_EVENT_TYPES)
        .join(
            catalog.select("product_id", price.alias("list_price")),
            "product_id",
            "left",
        )
        .withColumn("problem", anomaly_type)
        .where(col("problem").isNotNull())
        .groupBy(utc_date("timestamp").alias("event_date"), "product_id", "problem")
        .agg(
            count("*").alias("failed_rows"), purchase_revenue().alias("booked_revenue")
        )
    )
