"""Dimensions and keyed tables: the product catalog and its history, user profiles and current sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, when

from shoplake.functions.measures import is_event_type, latest_non_null, sum_or_zero
from shoplake.models.staging import stage_events
from shoplake.operators.ranking import greatest_per_key
from shoplake.schema import AD_CLICK, PAGE_VIEW, PRODUCT_EVENT_TYPES, PURCHASE
from shoplake.sources.keyed import KeyedSpec
from shoplake.sources.raw import RawTables
from shoplake.sources.warehouse import TableSpec


def enrich_with_catalog(raw: RawTables, catalog: DataFrame) -> DataFrame:
    """Left join events to the catalog to add each product's current name, category and list price.

    There is no broadcast hint: Spark broadcasts the catalog when its runtime size allows, and otherwise
    shuffles and splits skewed partitions. Ad clicks have no product and bypass the join.
    """
    columns = (
        "event_type",
        "event_id",
        col("timestamp").alias("occurred_at"),
        "product_id",
        "price",
    )
    catalog_lookup = catalog.select(
        "product_id",
        lit(True).alias("in_catalog"),
        col("product_name").alias("catalog_name"),
        col("category").alias("catalog_category"),
        col("price").alias("list_price"),
    )
    enriched = (
        raw.events(*PRODUCT_EVENT_TYPES)
        .select(*columns)
        .join(catalog_lookup, "product_id", "left")
    )
    clicks = raw.events(AD_CLICK).select(*columns)
    return clicks.unionByName(enriched, allowMissingColumns=True).fillna(
        {"in_catalog": False}
    )


def build_product_history(raw: RawTables) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of products from page views.

    Each day uses the most frequent combination of name, category and price, which filters out discounts
    and stale pages. Change detection runs afterwards, so the windows process one row per product and day.
    """
    tracked_columns = ("product_name", "category", "price")
    view_counts = (
        stage_events(raw, PAGE_VIEW)
        .where(col("product_id").isNotNull() & col("price").isNotNull())
        .groupBy("product_id", "date_key", *tracked_columns)
        .count()
    )
    product_window = Window.partitionBy("product_id").orderBy("date_key")
    return (
        greatest_per_key(
            view_counts,
            ["product_id", "date_key"],
            ["count", "price", "product_name", "category"],
        )
        .withColumn("state_before", lag(struct(*tracked_columns)).over(product_window))
        .where(~struct(*tracked_columns).eqNullSafe(col("state_before")))
        .select(
            "product_id",
            row_number().over(product_window).alias("version"),
            *tracked_columns,
            col("date_key").alias("valid_from"),
            lead("date_key").over(product_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


PRODUCT_HISTORY = TableSpec(
    name="dim_product_history",
    schema="""product_id string, version int, product_name string, category string, price double,
        valid_from date, valid_to date, is_current boolean""",
)


def to_profile_updates(raw: RawTables, *extra_columns: Column) -> DataFrame:
    """Convert each event with a non-null ``user_id`` to a partial profile, appending any ``extra_columns``."""
    event_time = col("timestamp")
    is_order = is_event_type(PURCHASE)
    return (
        raw.events()
        .where(col("user_id").isNotNull())
        .select(
            "user_id",
            event_time.alias("first_seen_at"),
            event_time.alias("last_seen_at"),
            lit(1).alias("event_count"),
            is_order.cast("int").alias("order_count"),
            when(is_order, col("price")).alias("revenue"),
            col("device").alias("last_device"),
            col("location").alias("last_location"),
            event_time.alias("last_device_at"),
            event_time.alias("last_location_at"),
            *extra_columns,
        )
    )


def combine_profiles(parts: DataFrame, *more_keys: str) -> DataFrame:
    """Merge partial profiles by ``user_id`` and ``more_keys``.

    The last device and location carry their own timestamps, so a late-arriving event cannot overwrite newer values.
    """
    device = latest_non_null("last_device", "last_device_at")
    location = latest_non_null("last_location", "last_location_at")
    return parts.groupBy("user_id", *more_keys).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("event_count", "order_count", "revenue")
        ),
        device["value"].alias("last_device"),
        location["value"].alias("last_location"),
        device["seen_at"].alias("last_device_at"),
        location["seen_at"].alias("last_location_at"),
    )


USER_PROFILES = KeyedSpec(
    name="dim_user",
    schema="""user_id string, first_seen_at timestamp, last_seen_at timestamp, event_count bigint,
        order_count bigint, revenue double, last_device string, last_location string,
        last_device_at timestamp, last_location_at timestamp""",
    fold=combine_profiles,
)


def to_sale_versions(raw: RawTables) -> DataFrame:
    """Convert each raw purchase record to a version of its transaction."""
    return raw.purchases.select(
        col("event_id").alias("transaction_id"),
        "user_id",
        col("timestamp").alias("transaction_time"),
        "product_name",
        col("price").alias("revenue"),
        "location",
        col("stored_at").alias("first_stored_at"),
        col("stored_at").alias("updated_at"),
    )


def _merge_sale_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each transaction, breaking ties by column values so the result is deterministic."""
    ordering_columns = (
        "updated_at",
        "transaction_time",
        "revenue",
        "user_id",
        "product_name",
        "location",
    )
    latest_record = F.max(struct(*ordering_columns))
    return versions.groupBy("transaction_id").agg(
        F.min("first_stored_at").alias("first_stored_at"),
        *(latest_record[name].alias(name) for name in ordering_columns),
    )


CURRENT_SALES = KeyedSpec(
    name="current_sales",
    schema="""transaction_id string, user_id string, transaction_time timestamp, product_name string,
        revenue double, location string, first_stored_at timestamp, updated_at timestamp""",
    fold=_merge_sale_versions,
)
SALES_WITHOUT_ID = TableSpec(
    name="sales_without_id",
    schema=f"{CURRENT_SALES.schema}, load string",
    partition_by=("load",),
)
