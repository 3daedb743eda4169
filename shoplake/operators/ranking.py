"""Top-N selection per group.

Spark optimizes a filter on ``row_number`` into a limit that each task applies before the shuffle,
so a hot key shuffles at most ``n`` rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from shoplake.functions.columns import ColumnOrName


def top_per_group(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order``, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def greatest_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorting by the ``by`` columns in descending order with nulls last."""
    return top_per_group(
        rows, keys, [desc_nulls_last(column) for column in by], 1, "_position"
    ).drop("_position")
