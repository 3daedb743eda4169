"""Shared aggregate expressions that keep event counts and revenue consistent across tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from shoplake.functions.columns import ColumnOrName, as_column
from shoplake.schema import PURCHASE

_COMPARISON_SCALE = 6


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Apply :func:`sum_or_zero` to the rows that match ``condition``."""
    return sum_or_zero(when(condition, as_column(amount)))


def share_of(condition: ColumnOrName) -> Column:
    """Return the fraction of rows that match ``condition``, from 0 to 1."""
    return count_if(condition) / count("*")


def round_for_comparison(amount: ColumnOrName) -> Column:
    """Round a sum of doubles to remove order-dependent floating-point error before ranking or threshold checks."""
    return F.round(amount, _COMPARISON_SCALE)


def latest_non_null(value: ColumnOrName, seen_at: ColumnOrName) -> Column:
    """Return the latest non-null value as a struct of ``seen_at`` and ``value``. Ties go to the greatest value."""
    value = as_column(value)
    return F.max(
        when(
            value.isNotNull(),
            struct(as_column(seen_at).alias("seen_at"), value.alias("value")),
        )
    )


def is_event_type(event_type: str) -> Column:
    """Check whether a row has the given event type."""
    return col("event_type") == event_type


def count_events_of_type(event_type: str) -> Column:
    """Count the events of the given type in each group."""
    return count_if(is_event_type(event_type))


def first_event_time(event_type: str) -> Column:
    """Return the earliest timestamp of the given event type in each group."""
    return F.min(when(is_event_type(event_type), col("timestamp")))


def purchase_revenue() -> Column:
    """Sum the prices of the purchase events in each group."""
    return sum_if(is_event_type(PURCHASE), "price")
