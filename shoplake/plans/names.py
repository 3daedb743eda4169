"""Catalog registration for raw tables, staging views, marts and reports, so other sessions can query them by name."""

from pyspark.sql.types import StructType

from shoplake.functions.jsontext import STRICT_JSON_OPTIONS
from shoplake.models.marts import MARTS
from shoplake.models.reports import REPORTS
from shoplake.models.staging import VIEW_NAMES, staged_columns
from shoplake.schema import DATE_PARTITION_COLUMNS, EVENT_FIELDS, ddl
from shoplake.sources.files import Location
from shoplake.sources.lake import Lake
from shoplake.sources.raw import table_name
from shoplake.sources.warehouse import Warehouse

_RAW_SCHEMA = ddl({**EVENT_FIELDS, **dict.fromkeys(DATE_PARTITION_COLUMNS, "int")})
_JSON_OPTIONS = {
    **STRICT_JSON_OPTIONS,
    "encoding": "UTF-8",
    "timeZone": "UTC",
    # Spark's default parser accepts any number of fractional digits, but no offset after a time without seconds.
    "timestampFormat": "yyyy-MM-dd['T'][ ]HH:mm[:ss[.SSSSSS]][XXX]",
    "enableDateTimeParsingFallback": "true",
}


def register_tables(database: str, lake: Lake, warehouse: Warehouse) -> None:
    """Register any missing tables and views in ``database``, and sync partition metadata. Call after every load.

    Tables are external and views store no data, so nothing is copied and dropping them leaves the files intact.
    The raw tables include duplicate events until the lake is compacted. A session that has already
    read a table must run ``REFRESH TABLE`` to see later loads.
    """
    spark = warehouse.spark
    quoted_db = "`{}`".format(database.replace("`", "``"))

    def register_table(
        name: str,
        location: Location,
        schema: StructType,
        partition_by: tuple[str, ...],
        file_format: str,
    ) -> None:
        table = f"{quoted_db}.{name}"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        location.make_folder()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING {file_format} {partition_clause} {_location_clause(location)}"
        )
        spark.sql(
            f"REPAIR TABLE {table} SYNC PARTITIONS"
            if partition_by
            else f"REFRESH TABLE {table}"
        )

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} {_location_clause(warehouse.location / '_database')}"
    )
    options = _JSON_OPTIONS | {"allowNonNumericNumbers": lake.has_spelled_prices()}
    serde_properties = ", ".join(
        f'{option} = "{value}"' for option, value in options.items()
    )
    for event_type, view in VIEW_NAMES.items():
        register_table(
            table_name(event_type),
            lake.folder_of(event_type),
            StructType.fromDDL(_RAW_SCHEMA),
            DATE_PARTITION_COLUMNS,
            "json",
        )
        spark.sql(
            f"ALTER TABLE {quoted_db}.{table_name(event_type)} SET SERDEPROPERTIES ({serde_properties})"
        )
        columns = ", ".join(staged_columns(event_type))
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {quoted_db}.{view} AS SELECT {columns} FROM {quoted_db}.{table_name(event_type)}"
        )
    for model in (*MARTS, *REPORTS):
        model_table = warehouse[model]
        register_table(
            model.name,
            model_table.location,
            model_table.schema,
            model_table.partition_by,
            "parquet",
        )


def _location_clause(location: Location) -> str:
    return "LOCATION '{}'".format(
        location.uri().replace("\\", "\\\\").replace("'", "\\'")
    )
