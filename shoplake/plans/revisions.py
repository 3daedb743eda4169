"""Jobs that modify historical lake data and then rebuild only the affected days in the warehouse.

Once the lake has changed, the dates of its old rows can no longer be determined. Both jobs therefore record
the affected days in marker files first, so a job interrupted at any point recovers them when it is rerun.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shoplake.ingestion.jobs import ingest
from shoplake.ingestion.validation import to_raw_tables, decode_and_validate
from shoplake.models.marts import SALES_TRANSACTIONS, USER_SESSIONS
from shoplake.models.reports import CUSTOMER_LTV
from shoplake.plans.daily import repair_marts, run_daily
from shoplake.plans.incremental import collect_event_days
from shoplake.schema import DATE_PARTITION_COLUMNS
from shoplake.sources.lake import Lake
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.raw import MixedRawTables
from shoplake.sources.scratch import cached, materialize, release
from shoplake.sources.warehouse import Warehouse

_DONE = "done"


def catch_up(
    messages: DataFrame, lake: Lake, quarantine: Quarantine | None, warehouse: Warehouse
) -> None:
    """Ingest messages, then update the marts and reports to match a full refresh, however late the events are.

    An overwritten event is no longer counted, even if its new version falls on another day. If the quality gate
    fails on the rebuilt days, :class:`QualityGateError` is raised and the reports are left unchanged.
    """
    events = to_raw_tables(messages).events()
    # Ingestion caches the validation results until it finishes. Caching them here lets the affected-day lookup reuse them.
    with cached(decode_and_validate(messages)), _rebuild_affected_days(
        events, lake, warehouse, every_copy=False
    ):
        ingest(messages, lake, quarantine)


def erase(
    users: DataFrame,
    lake: Lake,
    quarantine: Quarantine,
    warehouse: Warehouse,
    every_copy: bool = False,
) -> None:
    """Hard-delete the data for any number of ``user_id`` values from the lake, quarantine, marts and reports.

    Partitions without these users are not rewritten. Set ``every_copy`` if the marts count every stored version of
    an event, not just the latest. Keyed and live tables are not covered; rebuild them from the lake.
    """
    users = materialize(users.select("user_id").dropna().distinct(), "erased-users")

    def filter_to_erased_users(df: DataFrame) -> DataFrame:
        return df.join(users, "user_id", "left_semi")

    matches = materialize(lake.find(users), "erased-days")
    # If only the latest version counts, deleting it may expose an older version, which is looked up by event key.
    with _rebuild_affected_days(
        matches if every_copy else filter_to_erased_users(lake.copies_in(matches)),
        lake,
        warehouse,
        every_copy,
    ):
        lake.erase(users, matches)
        quarantine.erase(users)

    warehouse_tables = {
        model.name: warehouse[model].read()
        for model in (USER_SESSIONS, SALES_TRANSACTIONS, CUSTOMER_LTV)
    }
    remaining_rows = {
        name: filter_to_erased_users(df)
        for name, df in {"the lake": lake.copies(), **warehouse_tables}.items()
    }
    remaining_rows["the quarantine"] = quarantine.payloads_naming(users)
    if failed_datasets := [name for name, df in remaining_rows.items() if df.count()]:
        raise RuntimeError(
            f"erased users remain in {', '.join(failed_datasets)}; a full refresh rebuilds marts and reports"
        )
    release(users, matches)


@contextmanager
def _rebuild_affected_days(
    events: DataFrame, lake: Lake, warehouse: Warehouse, every_copy: bool
) -> Iterator[None]:
    """Wrap a block that modifies the lake records sharing a key with ``events``, and rebuild the affected days afterward.

    If ``every_copy`` is set, only the days of ``events`` themselves are affected, so event IDs are not required.
    """
    revisions_dir = warehouse.location / "_revisions"
    revision_number = sum(name.endswith(_DONE) for name in revisions_dir.names())
    marker_dir = revisions_dir / f"{revision_number:09d}"
    id_columns = () if every_copy else ("event_id",)
    events = materialize(
        events.select(*id_columns, "event_type", "timestamp", *DATE_PARTITION_COLUMNS),
        "revised-events",
    )
    revised_events = MixedRawTables(events)
    for raw in (
        (revised_events,)
        if every_copy
        else (revised_events, lake.copies_at(revised_events))
    ):
        for event_type, days in collect_event_days(raw).items():
            for day in days:
                (marker_dir / f"{event_type}.{day}").mark()
    release(events)

    yield

    changed_days = defaultdict(set)
    for event_type, day in (name.split(".") for name in marker_dir.names()):
        changed_days[event_type].add(int(day))
    repair_marts(lake.raw_tables(every_copy), warehouse, changed_days)
    (revisions_dir / f"{revision_number:09d}.{_DONE}").mark()
    run_daily(lake.raw_tables(every_copy), warehouse, layers=["reports"])
