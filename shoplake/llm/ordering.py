"""Global ordering helpers that avoid a single-partition sort by splitting rows into blocks and adding offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, spark_partition_id

from shoplake.functions.columns import ColumnOrName
from shoplake.llm.expressions import count_below
from shoplake.session import get_shuffle_partitions

# Blocks are hash-partitioned, so each partition needs several of them to avoid skew.
_BLOCKS_PER_PARTITION = 4


def choose_block_count(rows: DataFrame) -> int:
    """Return the number of blocks to use so that each can be sorted in a single task."""
    return _BLOCKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


class KeyRanges:
    """Partitions a column's values into ranges with roughly equal row counts. Nulls map to the first range.

    Only the upper bound of each range is collected to the driver, in ``tops``.
    """

    def __init__(self, rows: DataFrame, key: str):
        keys = rows.select(key).where(col(key).isNotNull())
        ranges = keys.repartitionByRange(choose_block_count(rows), key).withColumn(
            "_range", spark_partition_id()
        )
        self.tops = sorted(
            upper_bound
            for _, upper_bound in ranges.groupBy("_range").agg(F.max(key)).collect()
        )
        self._tops = lit(self.tops).cast(
            f"array<{keys.schema[0].dataType.simpleString()}>"
        )

    def number(self, key: Column) -> Column:
        """Return the 0-based index of the range containing ``key``, with ranges in ascending order."""
        return count_below(self._tops, len(self.tops), key)

    def top(self, range_index: Column) -> Column:
        """Return the inclusive upper bound of a range."""
        return get(self._tops, range_index)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    block_id: Column,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, ordered by ``block_id``, then ``order``.

    Each sort covers only one block of one group, or a group's block totals. Group keys and block ids must not be null.
    """
    block_keys = [*group_cols, "_block"]
    rows = rows.withColumn("_block", block_id)
    block_total = col("_total")
    block_offset = (
        F.sum(block_total).over(Window.partitionBy(*group_cols).orderBy("_block"))
        - block_total
    )
    offsets = (
        rows.groupBy(*block_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*block_keys, block_offset.alias("_offset"))
    )
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = col("_offset") + coalesce(F.sum(value).over(preceding_window), lit(0))
    return (
        rows.join(offsets, block_keys)
        .withColumn(output_col, prefix_sum)
        .drop("_block", "_offset")
    )
