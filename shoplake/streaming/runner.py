"""Start streaming queries that checkpoint to the metadata directory of their target table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources.files import Location


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    metadata_dir: Location,
    interval: str | None,
    name: str = "stream",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to ``write_batch``.

    The query triggers every ``interval``, such as "5 minutes"; without one, it processes the available data
    and stops. On restart, an interrupted batch is replayed with the same ID and rows. Queries that write to
    the same table need different names so that they do not share a checkpoint.
    """
    writer = stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", (metadata_dir / "_checkpoints" / name).path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
