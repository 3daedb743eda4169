"""The quality gate: checks on the stored marts that must pass before reports are rebuilt."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from shoplake.models.marts import (
    AD_CAMPAIGNS,
    PRODUCT_PERFORMANCE,
    SALES_TRANSACTIONS,
    USER_SESSIONS,
    Mart,
)
from shoplake.quality.tables import duplicate_key_stats
from shoplake.sources.table import NULL_PARTITION
from shoplake.sources.warehouse import TableSpec, Warehouse

# Results of the latest quality gate run.
GATE_RESULTS = TableSpec(
    name="gate_results", schema="check_name string, failed_rows bigint, passed boolean"
)
# Date partitions that passed each check, with a hash of their file names at the time.
PASSED_DAYS = TableSpec(
    name="gate_passed_days", schema="check_name string, day string, files string"
)


class QualityGateError(Exception):
    """Raised when checks fail. ``failures`` maps each failed check to its failed row count."""

    def __init__(self, failures: dict[str, int]):
        super().__init__(
            ", ".join(
                f"{name}: {count} failed rows"
                for name, count in sorted(failures.items())
            )
        )
        self.failures = failures


@dataclass(frozen=True)
class Check:
    """A data quality check on one mart. ``measure`` aggregates it to a single row with a ``failed_rows`` column.

    A ``day_by_day`` check is valid per date partition, so it skips unchanged partitions that already passed.
    """

    name: str
    mart: Mart
    measure: Callable[[DataFrame], DataFrame]
    day_by_day: bool = False


def unique_key(name: str, mart: Mart, ignore_nulls: bool = False) -> Check:
    """Build a check that fails every row whose mart key is duplicated."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        return duplicate_key_stats(
            df.dropna(subset=list(mart.key)) if ignore_nulls else df, mart.key
        )

    return Check(name, mart, count_duplicates, day_by_day=mart.time_column in mart.key)


def not_null(name: str, mart: Mart, column: str) -> Check:
    """Build a check that fails every row where ``column`` is null."""
    return Check(
        name,
        mart,
        lambda df: df.agg(count_if(isnull(column)).alias("failed_rows")),
        day_by_day=True,
    )


GRAIN_CHECKS = (
    unique_key("sessions_grain", USER_SESSIONS),
    unique_key("product_grain", PRODUCT_PERFORMANCE),
    unique_key("campaign_grain", AD_CAMPAIGNS),
)
STRICT_CHECKS = (
    not_null("sales_id_present", SALES_TRANSACTIONS, "transaction_id"),
    unique_key("sales_id_unique", SALES_TRANSACTIONS, ignore_nulls=True),
    not_null("sales_revenue_present", SALES_TRANSACTIONS, "revenue"),
    *GRAIN_CHECKS,
)


def enforce_checks(warehouse: Warehouse, checks: Sequence[Check]) -> None:
    """Run all checks as one Spark query, store their results, and raise :class:`QualityGateError` if any failed.

    Per-partition checks read only the partitions written since the gate last passed, so an invalid
    partition keeps failing until it is fixed.
    """
    if not checks:
        return
    files_by_mart = {
        mart: warehouse[mart].files_by_folder()
        for mart in {check.mart for check in checks}
    }
    fingerprints = {
        (check.name, day, sha256("/".join(file_names).encode()).hexdigest())
        for check in checks
        for day, file_names in files_by_mart[check.mart].items()
        if check.day_by_day
    }
    passed_days = warehouse[PASSED_DAYS]
    unchanged = fingerprints & set(map(tuple, passed_days.read().collect()))

    def build_check_query(check: Check) -> DataFrame:
        partition_value = coalesce(
            col(*check.mart.partition_by).cast("string"), lit(NULL_PARTITION)
        )
        df = warehouse[check.mart].read(
            ~partition_value.isin(
                [day for name, day, _ in unchanged if name == check.name]
            )
        )
        return check.measure(df).select(
            lit(check.name).alias("check_name"), "failed_rows"
        )

    results = reduce(DataFrame.unionByName, map(build_check_query, checks)).withColumn(
        "passed", col("failed_rows") == 0
    )
    if (
        failures := warehouse.store(GATE_RESULTS, results)
        .where(~col("passed"))
        .collect()
    ):
        raise QualityGateError({row.check_name: row.failed_rows for row in failures})
    if newly_passed := fingerprints - unchanged:
        passed_days.append(
            warehouse.spark.createDataFrame(
                pa.table(list(zip(*newly_passed)), passed_days.columns)
            ).coalesce(1)
        )
