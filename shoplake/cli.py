"""Run clickstream jobs on Apache Spark. Each job is a subcommand that any scheduler can call."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoplake.catalog import QUERIES, get_query_summary, get_time_parameter
from shoplake.ingestion import jobs
from shoplake.ingestion.validation import to_raw_tables
from shoplake.models import staging
from shoplake.models.cleaning import CLEAN_EVENTS
from shoplake.models.dimensions import CURRENT_SALES, USER_PROFILES
from shoplake.models.marts import MARTS
from shoplake.models.reports import REPORTS
from shoplake.plans import revisions
from shoplake.plans.daily import LAYERS, repair_marts, run_daily
from shoplake.plans.incremental import LoadMode, collect_event_days
from shoplake.plans.names import register_tables
from shoplake.plans.upserts import merge_clean_events, merge_sales, merge_users
from shoplake.quality.gate import GRAIN_CHECKS, STRICT_CHECKS, QualityGateError
from shoplake.session import build_session
from shoplake.sources import snapshot, topic
from shoplake.sources.batches import Batch
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.lake import Lake
from shoplake.sources.quarantine import RETENTION, Quarantine
from shoplake.sources.raw import RawTables
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming import carts, events, messages

_log = logging.getLogger(__name__)

_MESSAGE_STREAMS = {
    "sales": messages.start_live_sales,
    "reject-alerts": messages.start_reject_alerts,
}
_EVENT_STREAMS = {
    "user-sessions": events.start_user_sessions,
    "hourly-traffic": events.start_hourly_traffic,
    "product-windows": events.start_product_windows,
    "conversions": events.start_conversions,
    "cart-alerts": carts.start_cart_alerts,
}
_KEYED_TABLES = (
    CURRENT_SALES,
    USER_PROFILES,
    CLEAN_EVENTS,
    messages.LIVE_SALES,
    events.LIVE_USER_SESSIONS,
    carts.CART_ALERTS,
)

_OPTIONS = {
    "--lake": {"help": "folder of the JSON lake"},
    "--quarantine": {"help": "folder of the quarantine"},
    "--warehouse": {"help": "folder of the marts, reports and live tables"},
    "--snapshot": {"help": "folder that holds each table as <name>.parquet"},
    "--topic": {"help": "folder of Parquet messages"},
    "--envelopes": {
        "help": "folder of JSON lines, each a pushed message in its envelope"
    },
    "--kafka": {
        "nargs": 2,
        "metavar": ("SERVERS", "TOPIC"),
        "help": "a Kafka topic; needs Spark's Kafka connector",
    },
    "--load": {
        "help": "names this input, so that a retry adds nothing; by default it is named after its content"
    },
    "--merge": {
        "action": "store_true",
        "help": "rewrite the affected folders, dropping overwritten copies at once",
    },
    "--name": {
        "default": "topic",
        "help": "tells apart the checkpoints of several sources that feed one lake",
    },
    "--every": {
        "help": 'keep running at this interval, such as "5 minutes"; by default catch up and stop'
    },
    "--batch-bytes": {
        "type": int,
        "default": topic.BATCH_BYTES,
        "help": "of files in one batch; default: %(default)s",
    },
    "--batch-messages": {
        "type": int,
        "default": 10**8,
        "help": "from Kafka in one batch; default: %(default)s",
    },
    "--database": {
        "help": "keep the lake's and the warehouse's tables registered by name in this database"
    },
    "--catalog": {
        "help": "Parquet table of the products on sale; with it the clean events are merged too"
    },
    "--users": {"help": "Parquet table with the column user_id"},
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "only these folder dates; default: all changed",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to measure age at; by default now",
    },
    "--retention-days": {
        "type": float,
        "default": RETENTION.days,
        "help": "default: %(default)s",
    },
    "--only": {"choices": LAYERS, "help": "build just this layer"},
    "--mode": {
        "choices": [mode.value for mode in LoadMode],
        "default": LoadMode.REPLACE.value,
        "help": "default: %(default)s",
    },
    "--late-days": {
        "type": int,
        "default": 0,
        "help": "also take in events that are up to so many days late",
    },
    "--strict": {
        "action": "store_true",
        "help": "also demand that every sale has a price and an id of its own",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "the events that the lake got from this time on",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "the events that the lake got before this time",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the query's split, cutoff or as-of time, if it has one",
    },
    "--output": {
        "help": "write the result to this new Parquet folder; by default its first rows are shown"
    },
}
_EVENT_SOURCE_OPTIONS = ("--lake", "--snapshot")
_MESSAGE_SOURCE_OPTIONS = ("--topic", "--envelopes", "--kafka")
_MICRO_BATCH_OPTIONS = ("--every", "--batch-bytes", "--batch-messages")


def _open_existing_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = Lake(spark, args.lake)
    if not lake.location.exists():
        # A mistyped path would read as an empty lake, and a full refresh would then truncate every table.
        raise SystemExit(f"there is no lake at {args.lake}")
    return lake


def _load_raw_tables(spark: SparkSession, args: Namespace) -> RawTables:
    return (
        snapshot.raw_tables(spark, args.snapshot)
        if args.snapshot
        else _open_existing_lake(spark, args).raw_tables()
    )


def _read_messages(spark: SparkSession, args: Namespace, streaming: bool) -> DataFrame:
    reader = spark.read
    if streaming:
        reader = spark.readStream.options(
            maxBytesPerTrigger=args.batch_bytes,
            maxOffsetsPerTrigger=args.batch_messages,
        )
    if args.envelopes:
        return topic.from_envelopes(
            reader.text(args.envelopes, recursiveFileLookup=True)
        )
    if args.kafka:
        servers, topic_name = args.kafka
        options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": topic_name,
            "startingOffsets": "earliest",
        }
        return topic.from_kafka(reader.load(format="kafka", **options))
    if streaming:
        return topic.stream_folder(spark, args.topic, args.batch_bytes)
    return topic.read_folder(spark, args.topic)


def _open_quarantine(spark: SparkSession, args: Namespace) -> Quarantine | None:
    return Quarantine(spark, args.quarantine) if args.quarantine else None


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _init_lake(spark: SparkSession, args: Namespace) -> None:
    """Initialize a lake with a placeholder event for each raw table."""
    Lake(spark, args.lake).initialize()


def _import_history(spark: SparkSession, args: Namespace) -> None:
    """Import a snapshot's raw tables into a lake."""
    Lake(spark, args.lake).import_history(snapshot.raw_tables(spark, args.snapshot))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a lake and its quarantine as a new snapshot for the built-in queries."""
    snapshot.write(
        args.snapshot,
        _open_existing_lake(spark, args).raw_tables(),
        _open_quarantine(spark, args),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Encode stored events as messages, to replay them through ingestion."""
    topic.publish(_load_raw_tables(spark, args), args.topic)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate and ingest a batch of messages, writing rejects to the quarantine if one is given."""
    job = jobs.merge_backlog if args.merge else jobs.ingest
    job(
        _read_messages(spark, args, streaming=False),
        Lake(spark, args.lake),
        _open_quarantine(spark, args),
        args.load,
    )


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a stream of messages, resuming from the last checkpoint."""
    message_stream = _read_messages(spark, args, streaming=True)
    lake = Lake(spark, args.lake)
    quarantine = _open_quarantine(spark, args)
    messages.start_ingest(
        message_stream, lake, quarantine, args.every, args.name
    ).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact lake partitions, keeping only the latest version of each event."""
    _open_existing_lake(spark, args).compact(args.days)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete quarantined records that are past the retention period."""
    _open_quarantine(spark, args).expire(
        args.as_of or datetime.now(UTC), timedelta(days=args.retention_days)
    )


def _upkeep(spark: SparkSession, args: Namespace) -> None:
    """Ingest a batch of messages, compact changed lake partitions, and expire old quarantined records."""
    message_batch = _read_messages(spark, args, streaming=False)
    lake = Lake(spark, args.lake)
    as_of = args.as_of or datetime.now(UTC)
    retention = timedelta(days=args.retention_days)
    jobs.run_nightly_maintenance(
        message_batch, lake, _open_quarantine(spark, args), as_of, retention
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Move recoverable events from the quarantine to the lake."""
    jobs.replay_quarantine(
        _open_quarantine(spark, args), Lake(spark, args.lake)
    ).groupBy("outcome").count().show()


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Update the marts, run quality checks, and rebuild the reports if the checks pass."""
    layers = [args.only] if args.only else LAYERS
    checks = STRICT_CHECKS if args.strict else GRAIN_CHECKS
    run_daily(
        _load_raw_tables(spark, args),
        Warehouse(spark, args.warehouse),
        layers,
        LoadMode(args.mode),
        args.late_days,
        checks,
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill all marts for the dates affected by newly stored events, regardless of age."""
    raw = _load_raw_tables(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    new_events = (
        _open_existing_lake(spark, args).written_since(args.since)
        if args.lake
        else Batch(since=args.since).of(raw)
    )
    repair_marts(
        raw,
        warehouse,
        collect_event_days(
            _open_existing_lake(spark, args).copies_at(new_events)
            if args.lake
            else new_events
        ),
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Ingest a batch of messages, recompute the affected mart dates, and rebuild the reports if quality checks pass."""
    lake = _open_existing_lake(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    revisions.catch_up(
        _read_messages(spark, args, streaming=False),
        lake,
        _open_quarantine(spark, args),
        warehouse,
    )


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the lake, the quarantine, the marts and the reports."""
    lake = _open_existing_lake(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    revisions.erase(
        spark.read.parquet(args.users), lake, _open_quarantine(spark, args), warehouse
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of stored events into the current sales and user profile tables."""
    raw = _load_raw_tables(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    batch = Batch(args.since, args.until)
    merge_sales(raw, warehouse, batch)
    merge_users(raw, warehouse, batch)
    if args.catalog:
        merge_clean_events(raw, spark.read.parquet(args.catalog), warehouse, batch)


def _fold(spark: SparkSession, args: Namespace) -> None:
    """Compact the keyed tables written by merge and streaming jobs to one row per key."""
    for spec in _KEYED_TABLES:
        KeyedTable(Warehouse(spark, args.warehouse), spec).compact()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to a live table from messages or from new files in a snapshot's raw tables."""
    if args.table in _MESSAGE_STREAMS:
        if args.snapshot:
            raise SystemExit(
                f"{args.table} is built from messages, not from raw tables"
            )
        start_stream = _MESSAGE_STREAMS[args.table]
        source = _read_messages(spark, args, streaming=True)
    elif args.snapshot:
        start_stream = _EVENT_STREAMS[args.table]
        source = snapshot.raw_streams(spark, args.snapshot, args.batch_bytes)
    else:
        start_stream = _EVENT_STREAMS[args.table]
        source = to_raw_tables(_read_messages(spark, args, streaming=True))
    start_stream(
        source, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the raw tables and staging views, plus marts, reports and keyed tables if a warehouse is given."""
    raw = _load_raw_tables(spark, args)
    raw.create_views()
    staging.create_views(raw)
    if args.warehouse:
        warehouse = Warehouse(spark, args.warehouse)
        warehouse.create_views(*MARTS, *REPORTS)
        for spec in _KEYED_TABLES:
            KeyedTable(warehouse, spec).read().createOrReplaceTempView(spec.name)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a snapshot."""
    time_parameter = get_time_parameter(args.name)
    if args.at and not time_parameter:
        raise SystemExit(f"{args.name} takes no time")
    _write_or_show(
        QUERIES[args.name](
            spark, args.snapshot, **({time_parameter: args.at} if args.at else {})
        ),
        args,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shoplake", description=__doc__, epilog="Times without an offset are UTC."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        one_of: Sequence[str] = (),
        required: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, database=None)
        if one_of:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            for option in one_of:
                source_group.add_argument(option, **_OPTIONS[option])
        for option in (*required, *optional):
            subparser.add_argument(
                option, required=option in required, **_OPTIONS[option]
            )
        return subparser

    add_command("init-lake", _init_lake, required=["--lake"])
    add_command("import-history", _import_history, required=["--snapshot", "--lake"])
    add_command(
        "export", _export, required=["--lake", "--snapshot"], optional=["--quarantine"]
    )
    add_command("publish", _publish, _EVENT_SOURCE_OPTIONS, ["--topic"])
    add_command(
        "ingest",
        _ingest,
        _MESSAGE_SOURCE_OPTIONS,
        ["--lake"],
        ["--quarantine", "--load", "--merge"],
    )
    add_command(
        "stream-ingest",
        _stream_ingest,
        _MESSAGE_SOURCE_OPTIONS,
        ["--lake"],
        ["--quarantine", "--name", *_MICRO_BATCH_OPTIONS],
    )
    add_command("compact", _compact, required=["--lake"], optional=["--days"])
    add_command(
        "expire",
        _expire,
        required=["--quarantine"],
        optional=["--as-of", "--retention-days"],
    )
    add_command(
        "upkeep",
        _upkeep,
        _MESSAGE_SOURCE_OPTIONS,
        ["--lake", "--quarantine"],
        ["--as-of", "--retention-days"],
    )
    add_command("replay", _replay, required=["--quarantine", "--lake"])
    add_command(
        "daily",
        _daily,
        _EVENT_SOURCE_OPTIONS,
        ["--warehouse"],
        ["--only", "--mode", "--late-days", "--strict", "--database"],
    )
    add_command(
        "repair",
        _repair,
        _EVENT_SOURCE_OPTIONS,
        ["--warehouse", "--since"],
        ["--database"],
    )
    add_command(
        "catch-up",
        _catch_up,
        _MESSAGE_SOURCE_OPTIONS,
        ["--lake", "--warehouse"],
        ["--quarantine", "--database"],
    )
    add_command(
        "erase",
        _erase,
        required=["--users", "--lake", "--quarantine", "--warehouse"],
        optional=["--database"],
    )
    add_command(
        "merge",
        _merge,
        _EVENT_SOURCE_OPTIONS,
        ["--warehouse", "--until"],
        ["--since", "--catalog"],
    )
    add_command("fold", _fold, required=["--warehouse"])
    follow_parser = add_command(
        "follow",
        _follow,
        [*_MESSAGE_SOURCE_OPTIONS, "--snapshot"],
        ["--warehouse"],
        _MICRO_BATCH_OPTIONS,
    )
    follow_parser.add_argument("table", choices=[*_MESSAGE_STREAMS, *_EVENT_STREAMS])
    sql_parser = add_command(
        "sql", _sql, _EVENT_SOURCE_OPTIONS, optional=["--warehouse", "--output"]
    )
    sql_parser.add_argument("statement")
    query_parser = add_command(
        "query", _query, required=["--snapshot"], optional=["--at", "--output"]
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the quality gate blocked the report rebuild."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name in QUERIES:
            print(f"{name:31}{get_query_summary(name)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoplake").setLevel(logging.INFO)
    if args.database and not args.lake:
        raise SystemExit(
            "--database names the tables of a lake, not those of a snapshot"
        )
    spark, exit_code = build_session(), 0
    try:
        args.run(spark, args)
    except QualityGateError as error:
        _log.error("The reports were not rebuilt. %s", error)
        exit_code = 1
    if args.database:
        register_tables(
            args.database, Lake(spark, args.lake), Warehouse(spark, args.warehouse)
        )
    return exit_code
