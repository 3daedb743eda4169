"""The ``year=YYYY/month=MM/day=DD`` partition layout shared by the lake and the quarantine."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, day, lpad, month, when, year

from shoplake.functions.columns import ColumnOrName

_DIGITS = {"year": 4, "month": 2, "day": 2}


def date_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Extract the ``year``, ``month`` and ``day`` of a date as integer columns."""
    return {"year": year(date_col), "month": month(date_col), "day": day(date_col)}


def date_partition_values() -> list[Column]:
    """Format the integer ``year``, ``month`` and ``day`` columns as zero-padded strings."""
    partition_values = []
    for column, width in _DIGITS.items():
        value = col(column).cast("string")
        fits_width = col(column).between(0, 10**width - 1)
        partition_values.append(
            when(fits_width, lpad(value, width, "0")).otherwise(value).alias(column)
        )
    return partition_values


def partition_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns, which may be integers or strings."""
    return concat_ws(
        "-", lpad(col("year").cast("string"), 4, "0"), "month", "day"
    ).try_cast("date")
