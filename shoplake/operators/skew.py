"""Hot key detection, so that only skewed keys incur the overhead of being split across tasks.

Which keys are classified as hot affects only a job's performance, never its result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

MIN_HOT_KEY_ROWS = 10_000
# Any key beyond this limit has less than 1/20,000 of all rows, which a single task can sort.
MAX_HOT_KEYS = 20_000


def build_hot_key_filter(df: DataFrame, *keys: str) -> Column:
    """Build a predicate matching the hot keys in ``df``, detected in one pass over the ``keys`` columns."""
    key_hash = xxhash64(*keys)
    counts = df.groupBy(key_hash).count().where(col("count") >= MIN_HOT_KEY_ROWS)
    return key_hash.isin(
        [hot_hash for hot_hash, _ in counts.orderBy(desc("count")).take(MAX_HOT_KEYS)]
    )
