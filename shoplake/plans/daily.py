"""The daily job: load the marts, run the quality gate, then rebuild the reports.

Stages exchange data only through stored tables and do not retry. A failure raises an exception and
stops the downstream stages; a rerun resumes from the stored state.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shoplake.ingestion.jobs import ingest
from shoplake.models import staging
from shoplake.models.marts import MARTS
from shoplake.models.reports import REPORTS, Report
from shoplake.plans.hourly import hourly_page_views, record_hourly_page_views
from shoplake.plans.incremental import (
    LoadLog,
    LoadMode,
    load_mart,
    get_load_start,
    repair_days,
)
from shoplake.quality.gate import GRAIN_CHECKS, Check, enforce_checks
from shoplake.schema import PAGE_VIEW
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake, LakeTables, ParsedLake
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.raw import RawTables
from shoplake.sources.warehouse import Warehouse

LAYERS = ("marts", "reports")

_log = logging.getLogger(__name__)


def load_marts(
    raw: RawTables,
    warehouse: Warehouse,
    mode: LoadMode = LoadMode.REPLACE,
    late_days: int = 0,
) -> None:
    """Load all marts concurrently, each from its own start time."""
    run_concurrently(
        warehouse.spark,
        [partial(load_mart, mart, raw, warehouse, mode, late_days) for mart in MARTS],
    )


def repair_marts(
    raw: RawTables, warehouse: Warehouse, changed_days: Mapping[str, Collection[int]]
) -> None:
    """Rebuild the affected days of all marts concurrently, given the ``changed_days`` per event type."""
    days = {day for event_days in changed_days.values() for day in event_days}
    if days:
        _log.info("Rebuilding up to %d days of each mart", len(days))
        events = raw.on_days(days).materialized() if raw.in_lake else raw
        run_concurrently(
            warehouse.spark,
            [
                partial(repair_days, mart, events, warehouse, changed_days)
                for mart in MARTS
            ],
        )


def write_report(report: Report, raw: RawTables, warehouse: Warehouse) -> None:
    """Rebuild one report from its stored mart, or from all page views."""
    if report.source:
        df = report.build(warehouse[report.source].read())
    elif isinstance(raw, LakeTables):
        df = report.build(hourly_page_views(raw.lake, warehouse), weight="views")
    elif isinstance(raw, ParsedLake):
        df = report.build(record_hourly_page_views(raw, warehouse), weight="views")
    else:
        df = report.build(staging.stage_events(raw, PAGE_VIEW))
    warehouse[report].overwrite(df)


def _prepare_raw_tables(
    raw: RawTables, warehouse: Warehouse, mode: LoadMode, late_days: int
) -> tuple[RawTables, RawTables]:
    """Return the events the marts need, and all events. Lake input is parsed once up front, since the marts share it."""
    if not raw.in_lake:
        return raw, raw
    start_times = [get_load_start(mart, warehouse, mode, late_days) for mart in MARTS]
    if None in start_times:
        all_events = raw.materialized()
        return all_events, all_events
    return raw.since(min(start_times)).materialized(), raw


def run_daily(
    raw: RawTables,
    warehouse: Warehouse,
    layers: Collection[str] = LAYERS,
    mode: LoadMode = LoadMode.REPLACE,
    late_days: int = 0,
    checks: Sequence[Check] = GRAIN_CHECKS,
) -> None:
    """Update the marts and rebuild the reports, or run only the selected ``layers``.

    Quality checks always run on the stored marts. If a check fails, :class:`QualityGateError` is raised
    and the reports are left unchanged.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers: {sorted(unknown)}")
    if "marts" in layers:
        _log.info("Loading the marts in %s mode", mode.value)
        staging.create_views(raw)
        mart_events, raw = _prepare_raw_tables(raw, warehouse, mode, late_days)
        load_marts(mart_events, warehouse, mode, late_days)
    elif interrupted_marts := [
        mart.name for mart in MARTS if LoadLog(warehouse, mart).was_stopped()
    ]:
        raise RuntimeError(
            f"load the marts first: the last load of {', '.join(interrupted_marts)} did not finish"
        )
    _log.info("Running %d checks on the marts", len(checks))
    enforce_checks(warehouse, checks)
    if "reports" in layers:
        _log.info("Rebuilding the reports")
        run_concurrently(
            warehouse.spark,
            [partial(write_report, report, raw, warehouse) for report in REPORTS],
        )


def run_from_topic(
    messages: DataFrame,
    lake: Lake,
    quarantine: Quarantine | None,
    warehouse: Warehouse,
    load_id: str | None = None,
) -> None:
    """Run the pipeline end to end: ingest the messages, then run the daily job over the lake."""
    ingest(messages, lake, quarantine, load_id)
    run_daily(lake.raw_tables(), warehouse)
