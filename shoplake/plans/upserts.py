"""Tables with one row per key, maintained by upserting batches of newly stored events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from shoplake.models import dimensions
from shoplake.models.cleaning import (
    CLEAN_EVENTS,
    EVENTS_WITHOUT_ID,
    clean_raw_events,
    has_id,
)
from shoplake.models.dimensions import CURRENT_SALES, SALES_WITHOUT_ID, USER_PROFILES
from shoplake.schema import DATE_PARTITION_COLUMNS
from shoplake.session import run_concurrently
from shoplake.sources.batches import Batch
from shoplake.sources.keyed import LOAD, KeyedSpec, KeyedTable
from shoplake.sources.lake import LakeTables
from shoplake.sources.raw import RawTables
from shoplake.sources.warehouse import Warehouse


def merge_sales(raw: RawTables, warehouse: Warehouse, batch: Batch) -> None:
    """Upsert a batch of purchases: insert late arrivals, apply corrections and drop duplicates.

    Purchases without an id cannot be merged and are written to ``sales_without_id``. The merge is
    idempotent, so batches can be replayed.
    """
    versions = dimensions.to_sale_versions(_read_batch_events(raw, batch))
    has_key = col("transaction_id").isNotNull()
    missing_id_df = versions.where(~has_key).withColumn("load", lit(batch.name))
    run_concurrently(
        warehouse.spark,
        [
            partial(
                KeyedTable(warehouse, CURRENT_SALES).upsert,
                versions.where(has_key),
                batch.name,
            ),
            partial(warehouse[SALES_WITHOUT_ID].replace_partitions, missing_id_df),
        ],
    )


def merge_users(raw: RawTables, warehouse: Warehouse, batch: Batch) -> None:
    """Incrementally update the user profiles from a batch of events, matching the result of a full load.

    Snapshot rows are additive, so an already merged batch is skipped and an overlapping batch is rejected.
    In a lake, a redelivered event replaces its earlier copy in the same date partition. Each partition's
    contribution is therefore tracked separately and recomputed when the batch touches that partition.
    """
    if not isinstance(raw, LakeTables):
        _upsert_once(
            USER_PROFILES,
            dimensions.to_profile_updates(batch.of(raw)),
            warehouse,
            batch,
        )
        return
    load_id = concat_ws("-", *DATE_PARTITION_COLUMNS).alias(LOAD)
    load_ids = [
        name
        for (name,) in _read_batch_events(raw, batch)
        .events()
        .select(load_id)
        .distinct()
        .collect()
    ]
    updates = dimensions.to_profile_updates(raw.where(load_id.isin(load_ids)), load_id)
    KeyedTable(warehouse, USER_PROFILES).restate(
        dimensions.combine_profiles(updates, LOAD), load_ids
    )


def merge_clean_events(
    raw: RawTables, catalog: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    """Upsert a batch into the clean events exactly once. Rows without an id are written to ``events_without_id``."""
    batch_tables = _read_batch_events(raw, batch)
    _upsert_once(
        CLEAN_EVENTS, clean_raw_events(batch_tables, catalog), warehouse, batch
    )
    missing_id_df = (
        batch_tables.events().where(~has_id()).withColumn("load", lit(batch.name))
    )
    warehouse[EVENTS_WITHOUT_ID].replace_partitions(missing_id_df)


def _read_batch_events(raw: RawTables, batch: Batch) -> RawTables:
    """Read all events stored in the batch's time range, including duplicates. Older lake files are skipped."""
    if isinstance(raw, LakeTables):
        raw = (
            raw.lake.written_since(batch.since)
            if batch.since
            else raw.lake.raw_tables(every_copy=True)
        )
    return batch.of(raw)


def _upsert_once(
    spec: KeyedSpec, updates: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    table = KeyedTable(warehouse, spec)
    if any(map(batch.partly_repeats, table.applied_loads())):
        raise ValueError(f"some events of {batch} are already in {spec.name}")
    table.upsert(updates, batch.name, exactly_once=True)
