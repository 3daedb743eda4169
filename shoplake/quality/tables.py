"""Key uniqueness metrics and control totals for the stored warehouse tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from shoplake.functions.measures import sum_or_zero, sum_if
from shoplake.functions.times import utc_date
from shoplake.models.marts import MARTS, Mart
from shoplake.models.reports import REPORTS, Report
from shoplake.models.staging import VIEW_NAMES
from shoplake.schema import EVENT_TYPES
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.raw import RawTables, table_name
from shoplake.sources.snapshot import QUARANTINE_TABLE
from shoplake.sources.warehouse import Warehouse


def duplicate_key_stats(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a single row of duplicate statistics for ``key_columns``. Nulls are treated as equal."""
    is_duplicate = col("count") > 1
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            sum_or_zero("count").alias("row_count"),
            count("*").alias("distinct_keys"),
            count_if(is_duplicate).alias("repeated_keys"),
            sum_if(is_duplicate, "count").alias("failed_rows"),
        )
    )


def grain_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct keys and duplicated keys in each stored mart."""

    def summarize_mart(mart: Mart) -> DataFrame:
        key_stats = duplicate_key_stats(warehouse[mart].read(), mart.key)
        return key_stats.select(
            lit(mart.name).alias("table_name"),
            "row_count",
            "distinct_keys",
            "repeated_keys",
        )

    return reduce(DataFrame.unionByName, map(summarize_mart, MARTS)).withColumn(
        "passed", col("repeated_keys") == 0
    )


def control_totals(
    warehouse: Warehouse,
    raw: RawTables | None = None,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Compute the row count and control column sum of each mart and report, for comparing runs.

    The raw tables and the quarantine are included if provided.
    """
    totals = [
        _aggregate_control_totals(
            model.name, warehouse[model].read(), model.control_column
        )
        for model in (*MARTS, *REPORTS)
    ]
    if raw:
        totals += [
            _aggregate_control_totals(table_name(event_type), raw[event_type])
            for event_type in EVENT_TYPES
        ]
    if quarantine:
        totals.append(_aggregate_control_totals(QUARANTINE_TABLE, quarantine.records()))
    return reduce(DataFrame.unionByName, totals)


def control_totals_by_day(warehouse: Warehouse) -> DataFrame:
    """Like :func:`control_totals`, with marts grouped by ``date_key``. Reports have a null ``date_key``."""

    def compute_daily_totals(model: Mart | Report, date_col: Column) -> DataFrame:
        return _aggregate_control_totals(
            model.name,
            warehouse[model].read(),
            model.control_column,
            date_col.alias("date_key"),
        )

    mart_totals = [
        compute_daily_totals(
            mart, col(mart.time_column) if mart.is_daily else utc_date(mart.time_column)
        )
        for mart in MARTS
    ]
    report_totals = [
        _aggregate_control_totals(
            report.name, warehouse[report].read(), report.control_column
        )
        for report in REPORTS
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        mart_totals + report_totals,
    )


def control_totals_by_name(spark: SparkSession, database: str) -> DataFrame:
    """Like :func:`control_totals`, for the tables and staging views registered in ``database``."""
    control_columns = dict.fromkeys(
        (*map(table_name, EVENT_TYPES), *VIEW_NAMES.values()), "price"
    )
    control_columns |= {
        model.name: model.control_column for model in (*MARTS, *REPORTS)
    }
    totals = (
        _aggregate_control_totals(name, spark.table(f"{database}.{name}"), column)
        for name, column in control_columns.items()
    )
    return reduce(DataFrame.unionByName, totals)


def _aggregate_control_totals(
    name: str, df: DataFrame, column: str = "price", *keys: Column
) -> DataFrame:
    control_sum = (
        sum_or_zero(column if column in df.columns else lit(0))
        .cast("double")
        .alias("control_sum")
    )
    return df.groupBy(*keys).agg(
        lit(name).alias("table_name"), count("*").alias("row_count"), control_sum
    )
