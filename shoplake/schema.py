"""Fixed schemas and allowed field values for events, messages and records."""

from collections.abc import Mapping


def ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a ``{name: type}`` mapping."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


AD_CLICK = "ad_click"
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

# The event types that have a raw table, in funnel order, and the allowed devices and countries.
EVENT_TYPES = (AD_CLICK, PAGE_VIEW, ADD_TO_CART, PURCHASE)
PRODUCT_EVENT_TYPES = (PAGE_VIEW, ADD_TO_CART, PURCHASE)
DEVICES = ("mobile", "desktop", "tablet")
LOCATIONS = ("US", "UK", "DE", "FR", "JP", "CA")

# Default values for a missing event id, ad source or campaign.
UNKNOWN_EVENT_ID = "unknown"
UNKNOWN_SOURCE = "unknown"
ORGANIC_CAMPAIGN = "organic"

# The fields of an event and their types. All are nullable.
EVENT_FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "session_id": "string",
    "user_id": "string",
    "timestamp": "timestamp",
    "device": "string",
    "location": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "price": "double",
    "ad_source": "string",
    "campaign_id": "string",
}
EVENT_COLUMNS = tuple(EVENT_FIELDS)

# Raw tables add the lake partition columns (the date as sent by the client) and the ingestion timestamp.
DATE_PARTITION_COLUMNS = ("year", "month", "day")
RAW_FIELDS = {
    **EVENT_FIELDS,
    **dict.fromkeys(DATE_PARTITION_COLUMNS, "int"),
    "stored_at": "timestamp",
}
RAW_COLUMNS = tuple(RAW_FIELDS)
RAW_SCHEMA = ddl(RAW_FIELDS)

MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, data string"
QUARANTINE_RECORD_SCHEMA = (
    "record_id bigint, failed_at timestamp, error string, payload string"
)
CATALOG_SCHEMA = "product_id string, product_name string, category string, price double"
AD_SPEND_SCHEMA = "spend_id bigint, spend_date date, ad_source string, campaign_id string, cost double"
REFUND_SCHEMA = "refund_id bigint, purchase_event_id string, timestamp timestamp, amount double, stored_at timestamp"
