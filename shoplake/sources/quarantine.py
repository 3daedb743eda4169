"""The quarantine: one JSON record per rejected delivery, under ``failed/year=YYYY/month=MM/day=DD``."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, from_json, lit, sha2, split

from shoplake.functions.columns import with_pushdown_barrier
from shoplake.functions.jsontext import to_json_object
from shoplake.functions.times import timestamp_literal, utc_date, utc_midnight
from shoplake.operators.joins import lookup_join
from shoplake.schema import DATE_PARTITION_COLUMNS, ddl
from shoplake.sources.files import Location
from shoplake.sources.folders import date_parts, partition_date, date_partition_values
from shoplake.sources.lines import JsonLinesTable
from shoplake.sources.scratch import materialize, release, new_scratch_path
from shoplake.sources.table import filter_by_partitions

RETENTION = timedelta(days=14)

# Record schema. `load` identifies the ingestion run that wrote the record. Only error and payload are required.
_FIELDS = {
    "error": "string",
    "payload": "string",
    "failed_at": "string",
    "reason": "string",
    "message_id": "bigint",
    "record_id": "bigint",
    "load": "string",
}


class Quarantine:
    """A quarantine rooted at a path. Records are partitioned by the UTC date of ``failed_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self._lines = JsonLinesTable(
            Location(spark, path) / "failed", DATE_PARTITION_COLUMNS
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Quarantine":
        """Create an empty quarantine in a new scratch directory."""
        return cls(spark, new_scratch_path(spark, "quarantine"))

    def records(self) -> DataFrame:
        """Return all records with their parsed fields, partition columns and the raw line as ``value``.

        A missing ``failed_at`` defaults to midnight UTC on the partition date.
        """
        return (
            self._lines.read()
            .select("*", with_pushdown_barrier(record=from_json("value", ddl(_FIELDS))))
            .select("value", *DATE_PARTITION_COLUMNS, "record.*")
            .withColumn(
                "failed_at",
                coalesce(
                    col("failed_at").try_cast("timestamp"),
                    utc_midnight(partition_date()),
                ),
            )
        )

    def records_for_update(self) -> DataFrame:
        """Recover any interrupted rewrite, then return :meth:`records`. Use this before calling :meth:`drop`."""
        self._lines.recover()
        return self.records()

    def add(self, records_df: DataFrame, load: str) -> None:
        """Append records as part of the named load.

        Identical records represent separate deliveries and are not deduplicated. If the load has already run,
        fully or partially, only the missing occurrences are written.
        """
        records_df = records_df.withColumns(
            {"load": lit(load), **date_parts(utc_date("failed_at"))}
        )
        fields = [name for name in _FIELDS if name in records_df.columns]
        lines_df = records_df.select(
            to_json_object(*fields).alias("value"), *date_partition_values()
        )
        if not self._lines.begin_load(load):
            existing_df = filter_by_partitions(
                self.records_for_update(), lines_df, DATE_PARTITION_COLUMNS
            ).where(col("load") == load)
            lines_df = lines_df.exceptAll(existing_df.select(*lines_df.columns))
        self._lines.append(lines_df)

    def expire(self, as_of: datetime, retention: timedelta = RETENTION) -> None:
        """Delete records that are at least ``retention`` old. Only the partition for the cutoff date is read."""
        cutoff = timestamp_literal(as_of - retention)
        cutoff_day_df = self.records_for_update().where(
            partition_date() == utc_date(cutoff)
        )
        expired_partitions_df = self._lines.folders().where(
            partition_date() < utc_date(cutoff)
        )
        self._lines.drop(
            cutoff_day_df, col("failed_at") <= cutoff, expired_partitions_df
        )

    def payloads_naming(self, users_df: DataFrame) -> DataFrame:
        """Return the ``digest`` of each payload, JSON or not, that contains a quoted ``user_id`` from ``users_df``."""
        tokens_df = self.records().select(
            _payload_digest(), explode(split("payload", "[\"']")).alias("user_id")
        )
        return (
            tokens_df.join(users_df, "user_id", "left_semi").select("digest").distinct()
        )

    def erase(self, users_df: DataFrame) -> None:
        """Delete records whose payload references a user in ``users_df``."""
        records_df = self.records_for_update().select("*", _payload_digest())
        matched_digests_df = materialize(
            self.payloads_naming(users_df).withColumn("is_erased", lit(True)),
            "erased-payloads",
        )
        self.drop(
            lookup_join(records_df, matched_digests_df, ["digest"], "left"),
            col("is_erased"),
        )
        release(matched_digests_df)

    def drop(self, records_df: DataFrame, condition: Column) -> None:
        """Delete records matching ``condition``. Pass complete partitions from :meth:`records_for_update`."""
        self._lines.drop(records_df, condition)


def _payload_digest() -> Column:
    return sha2("payload", 256).alias("digest")
