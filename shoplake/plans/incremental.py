"""Incremental loads that keep the marts up to date without rebuilding their history."""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from enum import Enum

from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date, unix_micros

from shoplake.functions.times import DAY, duration_micros, period_index
from shoplake.models.marts import Mart
from shoplake.sources.raw import RawTables
from shoplake.sources.warehouse import Warehouse


class LoadMode(Enum):
    """How a load handles a mart's existing data.

    ``REPLACE`` recomputes from the latest stored day onward and overwrites those days. ``INSERT_ONLY``
    recomputes the same days but only appends, which duplicates the latest day. ``FULL``
    rebuilds the mart from all events.
    """

    REPLACE = "replace"
    INSERT_ONLY = "insert-only"
    FULL = "full"


class LoadLog:
    """Write-ahead log that tracks the event time a mart load starts from, and whether the load completed.

    An interrupted load may have written its latest rows but not the older ones. Resuming from the table's
    high-water mark would skip those permanently, so the next load reuses the interrupted load's start time.
    """

    _SINCE = ".since."
    _THE_BEGINNING = "the-beginning"

    def __init__(self, warehouse: Warehouse, mart: Mart):
        self._folder = warehouse.location / "_loads" / mart.name
        self._entries = self._folder.names()

    def was_stopped(self) -> bool:
        """Return whether the last load started but did not finish."""
        return bool(self._entries) and self._SINCE in self._entries[-1]

    def stopped_start(self) -> int | None:
        """Return the event time the interrupted load started from, or None if it was a full load."""
        start = self._entries[-1].partition(self._SINCE)[2]
        return None if start == self._THE_BEGINNING else int(start)

    @contextmanager
    def loading(self, start: int | None) -> Iterator[None]:
        """Log a load from ``start``, and mark it complete if the block succeeds."""
        sequence_number = len(self._entries)
        (
            self._folder
            / f"{sequence_number:09d}{self._SINCE}{self._THE_BEGINNING if start is None else start}"
        ).mark()
        yield
        (self._folder / f"{sequence_number + 1:09d}.done").mark()


def get_load_start(
    mart: Mart,
    warehouse: Warehouse,
    mode: LoadMode = LoadMode.REPLACE,
    late_days: int = 0,
) -> int | None:
    """Return the event time (in microseconds) to load a mart from, or None for a full load, e.g. if it is empty.

    A daily mart reloads its latest day, which may have been incomplete. The sales mart resumes
    just after its latest transaction. In both cases, the start moves back by the ``late_days`` lookback.
    """
    if late_days < 0 or (late_days and mode is not LoadMode.REPLACE):
        raise ValueError(
            "late_days must not be negative, and only works when days are replaced"
        )
    table = warehouse[mart]
    load_log = LoadLog(warehouse, mart)
    if mode is LoadMode.FULL or not table.has_files():
        return None
    if load_log.was_stopped():
        return load_log.stopped_start()
    latest_day = table.newest_day()
    if latest_day is None:
        return None
    if mart.is_daily:
        return (latest_day - late_days) * duration_micros(DAY)
    latest_partition = table.read(unix_date(*mart.partition_by) == latest_day)
    (high_water_mark,) = latest_partition.select(
        unix_micros(F.max(mart.time_column))
    ).first()
    return high_water_mark + 1 - late_days * duration_micros(DAY)


def load_mart(
    mart: Mart,
    raw: RawTables,
    warehouse: Warehouse,
    mode: LoadMode = LoadMode.REPLACE,
    late_days: int = 0,
) -> None:
    """Update one mart, reading only the events from :func:`get_load_start` onward.

    Late-arriving events with an earlier event time are skipped. ``late_days`` picks up those that are at most
    that many days late; :func:`repair_days` handles any delay.
    """
    table = warehouse[mart]
    load_log = LoadLog(warehouse, mart)
    start = get_load_start(mart, warehouse, mode, late_days)
    with load_log.loading(start):
        df = mart.build(raw if start is None else raw.since(start))
        if start is None:
            table.overwrite(df)
        elif mart.is_daily and (mode is LoadMode.REPLACE or load_log.was_stopped()):
            table.replace_days(df, lambda day: day * duration_micros(DAY) >= start)
        elif late_days or load_log.was_stopped():
            table.append(
                df.exceptAll(
                    table.read(
                        unix_date(*mart.partition_by) >= start // duration_micros(DAY)
                    )
                )
            )
        else:
            table.append(df)


def collect_event_days(events: RawTables) -> dict[str, set[int]]:
    """Collect the distinct UTC event dates per event type, as days since the epoch."""
    days_by_type = defaultdict(set)
    event_days = events.events().select("event_type", period_index("timestamp", DAY))
    for event_type, day in event_days.distinct().collect():
        # Filter nulls on the driver: a Spark filter would parse the lake's JSON lines a second time.
        if day is not None:
            days_by_type[event_type].add(day)
    return days_by_type


def repair_days(
    mart: Mart,
    raw: RawTables,
    warehouse: Warehouse,
    changed: Mapping[str, Collection[int]],
) -> list[int]:
    """Rebuild only the days listed in ``changed`` for the mart's event types, using all ``raw`` rows for those days.

    Return the rebuilt dates as days since the epoch.
    """
    days = {
        day for event_type in mart.event_types for day in changed.get(event_type, ())
    }
    if days:
        warehouse[mart].replace_days(
            mart.build(raw.on_days(days)), lambda day: day in days
        )
    return sorted(days)
