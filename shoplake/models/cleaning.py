"""Clean events table for analysts: deduplicated and normalized, with invalid values set to null."""

from collections.abc import Sequence
from math import inf
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    struct,
    translate,
    trim,
    when,
)

from shoplake.functions.columns import alias_columns
from shoplake.functions.times import utc_date
from shoplake.operators.repeats import merge_duplicates
from shoplake.schema import DEVICES, LOCATIONS, RAW_COLUMNS, RAW_SCHEMA
from shoplake.sources.keyed import KeyedSpec
from shoplake.sources.raw import RawTables
from shoplake.sources.warehouse import TableSpec

_KEY = ("event_type", "event_id")


def has_id() -> Column:
    """Return a predicate that is true when ``event_id`` is neither null nor empty."""
    return coalesce("event_id", lit("")) != ""


def clean_raw_events(raw: RawTables, catalog: DataFrame) -> DataFrame:
    """Deduplicate events that have an ID across all partitions, keeping the latest stored record.

    ``copies`` counts the raw records per event. Session, user and product IDs, devices and locations are
    trimmed and case-normalized. Unknown devices and countries, and prices that are not positive and finite,
    become null. Products found in the catalog take their name and category from it.
    """
    raw_events = (
        raw.events(type_column="table_type")
        .where(has_id())
        .select("table_type", *RAW_COLUMNS)
    )
    deduplicated = merge_duplicates(
        raw_events.withColumn("copies", lit(1)),
        ["table_type", "event_id"],
        _deduplicate_raw_rows,
    )
    price = col("price")
    events = deduplicated.withColumns(
        {
            **{
                name: _normalize_case(name, ascii_lowercase)
                for name in ("session_id", "user_id", "product_id")
            },
            "event_type": col("table_type"),
            "occurred_at": col("timestamp"),
            "date_key": utc_date("timestamp"),
            "device": _null_unless_allowed(
                _normalize_case("device", ascii_lowercase), DEVICES
            ),
            "location": _null_unless_allowed(
                _normalize_case("location", ascii_uppercase), LOCATIONS
            ),
            "price": when((price > 0) & (price < inf), price),
        }
    )
    catalog_columns = ("product_name", "category")
    entry = col("entry")
    joined = events.join(
        catalog.select("product_id", struct(*catalog_columns).alias("entry")),
        "product_id",
        "left",
    )
    enriched = joined.withColumns(
        {
            name: when(entry.isNull(), col(name)).otherwise(entry[name])
            for name in catalog_columns
        }
    )
    return enriched.drop("entry", "table_type", "timestamp", "year", "month", "day")


def _deduplicate_raw_rows(rows: DataFrame) -> DataFrame:
    latest_record = F.max(struct(*dict.fromkeys(("stored_at", *RAW_COLUMNS))))
    return (
        rows.groupBy("table_type", "event_id")
        .agg(latest_record.alias("winner"), count("*").alias("copies"))
        .select("table_type", "winner.*", "copies")
    )


def _normalize_case(column: str, target_alphabet: str) -> Column:
    return nullif(
        translate(trim(column), target_alphabet.swapcase(), target_alphabet), lit("")
    )


def _null_unless_allowed(value: Column, allowed: Sequence[str]) -> Column:
    return when(value.isin(*allowed), value)


def _merge_event_versions(events: DataFrame) -> DataFrame:
    value_columns = [
        name for name in events.columns if name not in (*_KEY, "stored_at", "copies")
    ]
    latest_record = F.max(struct("stored_at", *value_columns))
    latest_values = {
        name: latest_record[name] for name in ("stored_at", *value_columns)
    }
    return events.groupBy(*_KEY).agg(
        *alias_columns(latest_values), F.sum("copies").alias("copies")
    )


CLEAN_EVENTS = KeyedSpec(
    name="clean_events",
    schema="""event_type string, event_id string, session_id string, user_id string, occurred_at timestamp,
        date_key date, device string, location string, product_id string, product_name string, category string,
        price double, ad_source string, campaign_id string, copies bigint, stored_at timestamp""",
    partition_by=("date_key",),
    fold=_merge_event_versions,
    key=_KEY,
)
EVENTS_WITHOUT_ID = TableSpec(
    name="events_without_id",
    schema=f"{RAW_SCHEMA}, load string",
    partition_by=("load",),
)
