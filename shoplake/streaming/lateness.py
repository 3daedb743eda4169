"""Late-event policy, and the event log that streaming jobs use to match out-of-order events.

No job uses a watermark. It would silently drop on-time events whose files arrive out of order, and a
single far-future timestamp from a misconfigured clock would advance it past every valid event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from shoplake.functions.times import DAY, HOUR, period_start, shift_timestamp, utc_date
from shoplake.operators.joins import lookup_join
from shoplake.sources.table import filter_by_partitions
from shoplake.sources.warehouse import TableSpec, Warehouse

MAX_LATENESS = DAY


def is_too_late() -> Column:
    """Return whether a raw event was ingested more than ``MAX_LATENESS`` after its event time."""
    return col("stored_at") > shift_timestamp("timestamp", MAX_LATENESS)


def event_hour() -> Column:
    """Return the event time truncated to the hour, aliased as ``hour``."""
    return period_start("timestamp", HOUR).alias("hour")


def explode_adjacent_hours(events: DataFrame) -> DataFrame:
    """Explode each event into three rows, for the previous, current and next ``hour``."""
    return events.withColumn(
        "hour",
        explode(
            array(shift_timestamp("hour", -HOUR), "hour", shift_timestamp("hour", HOUR))
        ),
    )


class EventLog:
    """A log of a stream's processed events: selected columns plus ``hour``, partitioned by date and batch.

    Each micro-batch only appends, and looks up only its own keys in its own date partitions. Older
    partitions are therefore read only when a late event arrives, and can be moved to cold storage.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        schema = f"{schema}, hour timestamp, date date, batch bigint"
        self._table = warehouse[
            TableSpec(name=name, schema=schema, partition_by=("date", "batch"))
        ]

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Log the events of a micro-batch. This is idempotent: a replayed batch overwrites its own partitions."""
        self._table.replace_partitions(
            events.withColumns({"date": utc_date("hour"), "batch": lit(batch_id)})
        )

    def before(
        self, batch_id: int, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the events logged before ``batch_id`` that match ``lookup_df`` on ``hour`` and ``keys``."""
        lookup_df = (
            lookup_df.select("hour", *keys)
            .distinct()
            .withColumn("date", utc_date("hour"))
        )
        logged_df = filter_by_partitions(
            self._table.read(col("batch") < batch_id), lookup_df, ["date"]
        )
        return lookup_join(logged_df, lookup_df, lookup_df.columns, "left_semi").drop(
            "date", "batch"
        )
