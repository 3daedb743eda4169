"""Parse JSON event bodies with the fixed event schema.

Top-level fields are matched by exact name, and the last value wins for duplicate keys. Missing fields
are null and unknown fields are ignored. A type mismatch never drops the row or affects its other fields:
a non-string value in a string column becomes its JSON text, and a non-numeric price becomes null.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, from_json, lit, when

from shoplake.functions.jsontext import STRICT_JSON_OPTIONS, extract_field_json
from shoplake.functions.times import timestamp_literal, parse_iso
from shoplake.schema import DATE_PARTITION_COLUMNS, EVENT_FIELDS, ddl

# Metadata fields that the lake adds to each body: the ingestion time and the source message id, if any.
STORED_AT = "_stored_at"
MESSAGE_ID = "_message_id"
# For records without a message id: whether a string-encoded price was imported as a double.
IMPORTED = "_imported"

_CORRUPT_RECORD = "_whole_if_mistyped"
_FIELDS = {
    **EVENT_FIELDS,
    "timestamp": "string",
    STORED_AT: "bigint",
    MESSAGE_ID: "bigint",
    IMPORTED: "boolean",
    _CORRUPT_RECORD: "string",
}
_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD}

# JSON numbers cannot represent non-finite doubles, so imported history encodes them as strings.
_NOT_FINITE = ('"NaN"', '"Infinity"', '"-Infinity"')


def _cast_fields(df: DataFrame) -> DataFrame:
    # On a type mismatch the parser keeps an earlier value of the same key, so re-extract corrupt records' prices.
    price_json = extract_field_json(col(_CORRUPT_RECORD), "price")
    is_imported_double = (
        col(MESSAGE_ID).isNull() & col(IMPORTED) & price_json.isin(*_NOT_FINITE)
    )
    reparsed_price = (
        when(is_imported_double, btrim(price_json, lit('"')))
        .otherwise(price_json)
        .try_cast("double")
    )
    return df.withColumns(
        {
            "timestamp": parse_iso(col("timestamp")),
            "price": when(col(_CORRUPT_RECORD).isNull(), col("price")).otherwise(
                reparsed_price
            ),
        }
    ).drop(_CORRUPT_RECORD, IMPORTED)


def parse_bodies(
    df: DataFrame, body_col: str, *passthrough_cols: Column | str
) -> DataFrame:
    """Parse the JSON in ``body_col``, returning ``passthrough_cols``, the event columns and the lake metadata."""
    parsed_df = df.select(
        *passthrough_cols, from_json(body_col, ddl(_FIELDS), _OPTIONS).alias("_body")
    )
    return _cast_fields(parsed_df.select("*", "_body.*").drop("_body"))


def parse_id(body_col: str) -> Column:
    """Parse ``event_id`` as :func:`parse_bodies` does, without decoding the other fields."""
    return from_json(body_col, "event_id string", STRICT_JSON_OPTIONS)["event_id"]


def read_bodies(
    spark: SparkSession, path: str, written_since: datetime | None = None
) -> DataFrame:
    """Like :func:`parse_bodies`, but read date-partitioned JSON Lines files. Only referenced fields are decoded."""
    schema = ddl({**_FIELDS, **dict.fromkeys(DATE_PARTITION_COLUMNS, "string")})
    # An explicit encoding makes the reader parse characters like from_json, so an id like 1.10 yields the same string.
    df = spark.read.schema(schema).options(**_OPTIONS).json(path, encoding="UTF-8")
    if written_since is not None:
        df = df.where(
            col("_metadata.file_modification_time") >= timestamp_literal(written_since)
        )
    return _cast_fields(df)
