"""The event lake: JSON Lines files partitioned by ``event_type=T/year=YYYY/month=MM/day=DD``.

Each line is the event's JSON object with ingestion metadata appended as its last fields:
``_stored_at`` and, for messages, ``_message_id``. Any JSON reader with the event schema can read the partitions.

An event's *dedup key* is its partition and its id. Writing the same key again supersedes the event:
ingestion appends the new version, readers select the latest one, and compaction removes the rest.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial, reduce
from itertools import compress
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from shoplake.functions.jsontext import append_json_fields, to_json_object
from shoplake.functions.times import DAY, timestamp_literal, period_index, period_start
from shoplake.operators.joins import lookup_join
from shoplake.operators.ranking import greatest_per_key
from shoplake.operators.repeats import (
    SplitOutput,
    find_duplicate_keys,
    merge_duplicates,
)
from shoplake.schema import (
    DATE_PARTITION_COLUMNS,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    EVENT_TYPES,
    PAGE_VIEW,
    RAW_COLUMNS,
    UNKNOWN_EVENT_ID,
)
from shoplake.sources.bodies import (
    IMPORTED,
    MESSAGE_ID,
    STORED_AT,
    parse_bodies,
    parse_id,
    read_bodies,
)
from shoplake.sources.files import Location
from shoplake.sources.folders import date_parts, partition_date, date_partition_values
from shoplake.sources.lines import JsonLinesTable
from shoplake.sources.raw import MixedRawTables, RawTables
from shoplake.sources.scratch import (
    intermediate_path,
    materialize,
    release,
    new_scratch_path,
)
from shoplake.sources.table import (
    NULL_PARTITION,
    SMALL_FILE_BYTES,
    TINY_FILE_BYTES,
    StoredTable,
    filter_by_partitions,
)

# A new lake is seeded with this event for each type, so that every raw table has a directory to read.
PLACEHOLDER_DATE = date(2000, 1, 1)
PLACEHOLDER = {
    "event_id": "00000000-0000-0000-0000-000000000000",
    "user_id": "system_init",
    "device": "system",
    "location": "US",
    "price": 0.0,
}

# Event types are arbitrary strings. Those that are not safe as directory names are partitioned by their hash.
_HASHED_PREFIX = "~"
_PATH_SAFE_TYPE_PATTERN = (
    rf"^(?!{_HASHED_PREFIX}|{NULL_PARTITION}|.*\._COPYING_\z)[ -~]{{1,80}}\z"
)

_PARTITION_COLUMNS = ("event_type", *DATE_PARTITION_COLUMNS)


def dedup_id() -> Column:
    """Return the id part of the dedup key. Events with a null id share one key per partition."""
    return coalesce("event_id", lit(UNKNOWN_EVENT_ID))


class Lake:
    """An event lake rooted at a path.

    Methods that take ``events_df`` expect validated messages with the columns ``text``, ``event_type``,
    ``folder_date``, ``stored_at`` and ``message_id``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._lines = JsonLinesTable(self.location, _PARTITION_COLUMNS)
        # Set if history was imported into partitions far from its event dates. Time filters then cannot prune partitions.
        self._misfiled = self.location / "_misfiled"
        self._not_finite = self.location / "_not_finite"

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty, gzip-compressed lake in a new scratch directory."""
        lake = cls(spark, new_scratch_path(spark, "lake"))
        lake.use_gzip()
        return lake

    def use_gzip(self) -> None:
        """Enable gzip for all future writes to this lake by any job. JSON readers detect it from the file extension."""
        self._lines.use_gzip()

    def initialize(self) -> None:
        """Write a placeholder event for each event type that does not have one yet."""
        missing_types_df = self.spark.range(1, numPartitions=1).select(
            explode(lit(list(EVENT_TYPES))).alias("folder_type")
        )
        if self._lines.has_files():
            existing_df = _parse_lines(self._lines_on([PLACEHOLDER_DATE])).where(
                col("event_id") == PLACEHOLDER["event_id"]
            )
            missing_types_df = missing_types_df.join(
                existing_df, "folder_type", "left_anti"
            )
        placeholder_columns = {
            **{
                name: lit(PLACEHOLDER.get(name)).cast(data_type)
                for name, data_type in EVENT_FIELDS.items()
            },
            **date_parts(lit(PLACEHOLDER_DATE)),
            "event_type": col("folder_type"),
            "timestamp": timestamp_literal(PLACEHOLDER_DATE),
            "stored_at": timestamp_literal(PLACEHOLDER_DATE),
        }
        self._add_rows(missing_types_df.withColumns(placeholder_columns))

    def import_history(
        self, raw_tables: RawTables, keep_greatest: Sequence[str] = ()
    ) -> None:
        """Append raw rows to the partitions given by their partition columns.

        All versions are written, unless ``keep_greatest`` lists the ordering columns used to keep one per dedup key.
        """
        rows = raw_tables.events(type_column="folder_type")
        is_near_partition_date = (
            F.abs(unix_date(partition_date()) - period_index("timestamp", DAY)) <= 1
        )
        marker_conditions = {
            self._misfiled: ~is_near_partition_date.eqNullSafe(True),
            self._not_finite: F.abs("price") >= inf,
        }
        for marker in compress(
            marker_conditions,
            rows.agg(*map(bool_or, marker_conditions.values())).first(),
        ):
            marker.mark()
        if keep_greatest:
            deduplicate = partial(
                greatest_per_key, keys=_dedup_key(), by=[*keep_greatest, *EVENT_COLUMNS]
            )
            rows = merge_duplicates(rows, _dedup_key(), deduplicate)
        self._add_rows(rows)

    def add(self, events_df: DataFrame, load: str) -> None:
        """Append events as part of the named load, without modifying existing files.

        If the load has already run, fully or partially, the events are upserted instead to avoid duplicates.
        """
        if self._lines.begin_load(load):
            self._lines.append(_messages_to_lines(events_df))
        else:
            self.upsert(events_df)

    def upsert(self, events_df: DataFrame) -> None:
        """Upsert events, leaving one per dedup key in the affected partitions. Other partitions are unchanged."""
        self._lines.merge(
            _messages_to_lines(events_df), _keep_latest_lines, key=_line_dedup_key()
        )

    def compact(
        self, days: Collection[date] | None = None, ties: Sequence[str] = ()
    ) -> None:
        """Deduplicate partitions and merge their small files, either for the given ``days`` or wherever needed.

        Without ``days``, only partitions written since the last such compaction are read, regardless of their
        date. A partition with neither duplicates nor several small files is not rewritten. Ties between imported
        versions stored at the same instant are broken by the ``ties`` columns, then by all event columns.
        """
        self._lines.recover()
        schema = "event_type string, year string, month string, day string, fingerprint bigint"
        compaction_state = StoredTable(
            self.location / "_compacted" / "folders",
            schema,
            notes=self.location / "_compacted",
        )
        partitions_df = self._lines.folders()
        if days is None:
            partitions_df = partitions_df.join(
                compaction_state.read(), compaction_state.columns, "left_anti"
            )
        else:
            partitions_df = partitions_df.where(partition_date().isin(list(days)))
        max_files = when(col("bytes") < TINY_FILE_BYTES, 1).otherwise(2)
        is_fragmented = (col("files") > max_files) & (
            col("bytes") < col("files") * SMALL_FILE_BYTES
        )
        lines = self._lines.in_partitions_of(partitions_df)
        partition_hash = xxhash64(*_PARTITION_COLUMNS).alias("folder_hash")
        duplicate_keys_df = materialize(
            find_duplicate_keys(lines, _line_dedup_key(), partition_hash),
            "repeated-addresses",
        )
        duplicate_flags_df = duplicate_keys_df.select(
            "folder_hash", lit(True).alias("has_repeats")
        ).distinct()
        partitions_df = partitions_df.select("*", partition_hash).join(
            duplicate_flags_df, "folder_hash", "left"
        )
        to_compact_df = self._lines.in_partitions_of(
            partitions_df.where(is_fragmented | col("has_repeats"))
        )
        self._lines.fold(
            to_compact_df,
            _line_dedup_key(),
            partial(_keep_latest_lines, ties=ties),
            duplicate_keys_df,
        )
        release(duplicate_keys_df)
        if days is None and self._lines.has_files():
            compaction_state.overwrite(self._lines.folders())

    def erase(
        self, users_df: DataFrame, partitions_df: DataFrame | None = None
    ) -> None:
        """Delete all records of the users in ``users_df`` (distinct ``user_id`` values) by rewriting their partitions.

        Pass the result of :meth:`find` for these users as ``partitions_df`` to avoid reading other partitions.
        """
        self._lines.recover()
        flagged_df = lookup_join(
            self._filed_copies(),
            users_df.withColumn("is_erased", lit(True)),
            ["user_id"],
            "left",
        )
        self._lines.drop(flagged_df, col("is_erased"), found=partitions_df)

    def find(self, users_df: DataFrame) -> DataFrame:
        """Return the partitions of any event type containing these users, with each UTC day's start as ``timestamp``.

        Rows are reduced to each user's distinct partitions and days before the join, so heavy users cause no skew.
        """
        user_days_df = self._filed_copies().select(
            "user_id",
            *_PARTITION_COLUMNS,
            period_start("timestamp", DAY).alias("timestamp"),
        )
        return (
            lookup_join(user_days_df.distinct(), users_df, ["user_id"], "left_semi")
            .drop("user_id")
            .distinct()
        )

    def copies_in(self, partitions_df: DataFrame) -> DataFrame:
        """Return all stored versions in the given partitions of the four raw tables. No other partitions are read."""
        copies = self.raw_tables(every_copy=True).events()
        return filter_by_partitions(
            copies,
            partitions_df.withColumns(_cast_date_partitions()),
            _PARTITION_COLUMNS,
        )

    def copies(self) -> DataFrame:
        """Return all stored versions of any type: ``folder_type``, the raw columns, ``message_id`` and the JSON ``body``."""
        return _to_raw_rows_with_metadata(_parse_lines(self._lines.read()))

    def copies_at(self, raw_tables: RawTables) -> RawTables:
        """Return all stored versions matching the dedup keys in ``raw_tables``. Only their partitions are read."""
        keys_df = (
            raw_tables.events()
            .select(dedup_id().alias("address_id"), *_PARTITION_COLUMNS)
            .distinct()
        )
        lines = self._lines.in_partitions_of(
            keys_df.select("event_type", *date_partition_values())
        )
        copies = _parse_lines(lines).withColumn("event_type", col("folder_type"))
        stored_df = _to_raw_rows(copies).withColumn("address_id", dedup_id())
        return MixedRawTables(
            lookup_join(stored_df, keys_df, keys_df.columns, "left_semi").drop(
                "address_id"
            )
        )

    def events(self) -> DataFrame:
        """Return the latest version for each dedup key, with the same columns as :meth:`copies`."""
        return _to_raw_rows_with_metadata(
            _keep_latest_records(_parse_lines(self._lines.read()))
        )

    def raw_tables(self, every_copy: bool = False) -> RawTables:
        """Return the four raw tables, each read from its own directory, with the latest version for each dedup key.

        ``every_copy`` skips deduplication and its shuffle; on a compacted lake the result is the same.
        """
        can_prune_partitions = not self._misfiled.exists()
        if every_copy:
            return RawTables(
                lambda event_type: _to_raw_rows(self._copies_of(event_type)),
                can_prune_partitions,
            )
        return LakeTables(
            self,
            lambda event_type: _to_raw_rows(
                _keep_latest_records(self._copies_of(event_type))
            ),
            can_prune_partitions,
        )

    def latest_in(
        self,
        event_types: Sequence[str],
        partition_filter: Callable[[DataFrame], DataFrame],
        output: SplitOutput | None = None,
    ) -> dict[str, DataFrame]:
        """Return deduplicated rows per event type from the partitions selected by ``partition_filter``.

        Only events with duplicates are shuffled. When materializing to ``output``, each line is fully parsed
        only once, after a pass that parses just its id.
        """
        copies = reduce(
            DataFrame.unionByName,
            (self._copies_of(event_type).drop("value") for event_type in event_types),
        )
        copies = partition_filter(_with_raw_types(copies).drop(STORED_AT))
        latest_df = merge_duplicates(
            copies,
            _dedup_key(),
            partial(_keep_latest_records, stored_at="stored_at"),
            output,
        )
        return {
            event_type: latest_df.where(col("folder_type") == event_type).select(
                *RAW_COLUMNS
            )
            for event_type in event_types
        }

    def has_spelled_prices(self) -> bool:
        """Return whether history was imported with NaN or infinite prices, which JSON can only encode as strings."""
        return self._not_finite.exists()

    def folder_of(self, event_type: str) -> Location:
        """Return the directory of one of the four raw tables."""
        return self._lines.partition(event_type)

    def written_since(self, start_time: datetime) -> RawTables:
        """Return at least the records in files written at or after ``start_time``. Older files are normally skipped."""
        return RawTables(
            lambda event_type: _to_raw_rows(self._copies_of(event_type, start_time)),
            in_lake=True,
        )

    def fingerprints(self, event_type: str) -> DataFrame | None:
        """Return a ``fingerprint`` for each date partition of an event type, without opening any files.

        A fingerprint changes whenever any file in its partition does. Returns None before the first event
        is written or while a rewrite is incomplete.
        """
        if self._settled_folder(event_type) is None:
            return None
        partitions_df = self._lines.folders().where(col("event_type") == event_type)
        return partitions_df.withColumns(_cast_date_partitions()).select(
            *DATE_PARTITION_COLUMNS, "fingerprint"
        )

    def _add_rows(self, rows: DataFrame) -> None:
        event = struct(*EVENT_COLUMNS).alias("event")
        event_type = col("folder_type").alias("event_type")
        self._lines.append(
            rows.select(event, "stored_at", event_type, *date_partition_values()),
            encode=_history_to_lines,
        )

    def _settled_folder(self, event_type: str) -> Location | None:
        table_dir = self.folder_of(event_type)
        return table_dir if table_dir.exists() and self._lines.is_settled() else None

    def _copies_of(
        self, event_type: str, written_since: datetime | None = None
    ) -> DataFrame:
        if (table_dir := self._settled_folder(event_type)) is None:
            return _parse_lines(
                self._lines.read().where(col("event_type") == event_type)
            )
        return read_bodies(self.spark, table_dir.path, written_since).withColumn(
            "folder_type", lit(event_type)
        )

    def _filed_copies(self) -> DataFrame:
        return _parse_lines(self._lines.read()).withColumn(
            "event_type", col("folder_type")
        )

    def _lines_on(self, days: Collection[date]) -> DataFrame:
        return self._lines.read().where(partition_date().isin(list(days)))


class LakeTables(RawTables):
    """Raw tables covering all current events in a ``lake``, so the lake's partition metadata applies to them."""

    def __init__(self, lake: Lake, load: Callable[[str], DataFrame], in_lake: bool):
        super().__init__(load, in_lake)
        self.lake = lake

    def in_folders(
        self, partition_filter: Callable[[DataFrame], DataFrame]
    ) -> RawTables:
        return _FilteredLake(self.lake, partition_filter, lit(True), self.in_lake)

    def materialized(self) -> RawTables:
        # Take fingerprints first, so a partition that receives a file in between is later detected as changed.
        page_view_fingerprints_df = self.lake.fingerprints(PAGE_VIEW)
        tables = self.in_folders(lambda rows: rows).materialized()
        return (
            tables
            if page_view_fingerprints_df is None
            else ParsedLake(tables, page_view_fingerprints_df)
        )


class ParsedLake(RawTables):
    """A Parquet snapshot of all current events in a lake.

    ``view_folders`` holds the fingerprints of the page view partitions at the time of the snapshot.
    """

    def __init__(self, tables: RawTables, page_view_fingerprints_df: DataFrame):
        super().__init__(lambda event_type: tables[event_type])
        self.view_folders = page_view_fingerprints_df


class _FilteredLake(RawTables):
    """Current events that match ``condition`` within the partitions selected by ``partition_filter``."""

    def __init__(
        self,
        lake: Lake,
        partition_filter: Callable[[DataFrame], DataFrame],
        condition: Column,
        in_lake: bool,
    ):
        super().__init__(
            lambda event_type: lake.latest_in([event_type], partition_filter)[
                event_type
            ].where(condition),
            in_lake,
        )
        self._lake = lake
        self._pick = partition_filter
        self._condition = condition

    def where(self, condition: Column) -> RawTables:
        return _FilteredLake(
            self._lake, self._pick, self._condition & condition, self.in_lake
        )

    def in_folders(
        self, partition_filter: Callable[[DataFrame], DataFrame]
    ) -> RawTables:
        return _FilteredLake(
            self._lake,
            lambda rows: partition_filter(self._pick(rows)),
            self._condition,
            self.in_lake,
        )

    def materialized(self) -> RawTables:
        with intermediate_path(self._lake.spark, "raw-tables") as path:
            output = SplitOutput(path, ["folder_type"], self._condition)
            return RawTables(self._lake.latest_in(EVENT_TYPES, self._pick, output).get)


def _arrival_metadata() -> Column:
    """Build a message's ingestion metadata as a JSON object. Its fields go last so that clients cannot override them."""
    stored_at = unix_micros("stored_at").cast("string")
    message_id = col("message_id").cast("string")
    return concat(
        lit(f'{{"{STORED_AT}":'),
        stored_at,
        lit(f',"{MESSAGE_ID}":'),
        coalesce(message_id, lit(f'null,"{IMPORTED}":false')),
        lit("}"),
    )


def _strip_arrival_metadata(line: Column) -> Column:
    """Remove the ingestion metadata from a line. Lines from other writers have none."""
    separator = f',"{STORED_AT}":'
    payload_length = (
        length(line) - length(substring_index(line, separator, -1)) - len(separator)
    )
    return when(col(STORED_AT).isNull(), line).otherwise(
        concat(left(line, payload_length), lit("}"))
    )


def _messages_to_lines(events_df: DataFrame) -> DataFrame:
    event_type = col("event_type")
    hashed_type = concat(lit(_HASHED_PREFIX), sha2(event_type, 256))
    return events_df.withColumns(date_parts("folder_date")).select(
        append_json_fields(col("text"), _arrival_metadata()).alias("value"),
        when(event_type.rlike(_PATH_SAFE_TYPE_PATTERN), event_type)
        .otherwise(hashed_type)
        .alias("event_type"),
        *date_partition_values(),
    )


def _history_to_lines(rows: DataFrame) -> DataFrame:
    imported_flag = when(F.abs("event.price") >= inf, True).alias(IMPORTED)
    return rows.withColumn(
        "value",
        to_json_object(
            "event.*", unix_micros("stored_at").alias(STORED_AT), imported_flag
        ),
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    return parse_bodies(
        lines,
        "value",
        "value",
        col("event_type").alias("folder_type"),
        *DATE_PARTITION_COLUMNS,
    )


def _dedup_key() -> list[Column | str]:
    return [dedup_id(), "folder_type", *DATE_PARTITION_COLUMNS]


def _line_dedup_key() -> list[Column | str]:
    return [coalesce(parse_id("value"), lit(UNKNOWN_EVENT_ID)), *_PARTITION_COLUMNS]


def _keep_latest_records(
    copies: DataFrame, ties: Sequence[str] = (), stored_at: str = STORED_AT
) -> DataFrame:
    """Return one record per dedup key, preferring messages over imported history, then the latest version.

    Remaining ties are broken by the ``ties`` columns, then by all event columns.
    """
    is_message = col(MESSAGE_ID).isNotNull()
    tiebreak_columns = dict.fromkeys((*ties, *EVENT_COLUMNS))
    return greatest_per_key(
        copies, _dedup_key(), [is_message, stored_at, MESSAGE_ID, *tiebreak_columns]
    )


def _keep_latest_lines(lines: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    return _keep_latest_records(_parse_lines(lines), ties).select(
        "value", col("folder_type").alias("event_type"), *DATE_PARTITION_COLUMNS
    )


def _cast_date_partitions() -> dict[str, Column]:
    return {name: col(name).cast("int") for name in DATE_PARTITION_COLUMNS}


def _with_raw_types(copies: DataFrame) -> DataFrame:
    return copies.withColumns(
        {**_cast_date_partitions(), "stored_at": timestamp_micros(STORED_AT)}
    )


def _to_raw_rows(copies: DataFrame) -> DataFrame:
    return _with_raw_types(copies).select(*RAW_COLUMNS)


def _to_raw_rows_with_metadata(copies: DataFrame) -> DataFrame:
    partition_event_type = col("folder_type")
    return _with_raw_types(copies).select(
        when(partition_event_type.startswith(_HASHED_PREFIX), col("event_type"))
        .otherwise(partition_event_type)
        .alias("folder_type"),
        *RAW_COLUMNS,
        col(MESSAGE_ID).alias("message_id"),
        _strip_arrival_metadata(col("value")).alias("body"),
    )
