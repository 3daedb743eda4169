"""General helpers for building columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, inline, lit, pmod, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, map(as_column, columns))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division. Unlike ``floor(a / b)``, this is exact for every bigint."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def explode_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Explode each input row into one row per mapping, with the keys as column names. Use in ``select``."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns so that downstream filters do not recompute them. Use in ``select``.

    Catalyst inlines a projected expression into every predicate that it pushes down. It cannot push down
    a predicate on a generator's output, so emitting the values as a single row evaluates them only once.
    """
    return explode_rows(columns)
