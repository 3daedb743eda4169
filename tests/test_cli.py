"""Test CLI commands in the sequences a scheduler would run them. All messages are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from shoplake.catalog import QUERIES
from shoplake.cli import main
from tests.builders import (
    make_payload,
    make_event,
    read_json_lines,
    make_message,
    write_snapshot,
)
from tests.compare import collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command, *extra_args: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()] + list(extra_args)
    )


def write_push_envelopes(
    directory, filename: str, publish_time: str, *payloads
) -> None:
    envelopes = [
        {
            "message": {
                "data": make_message(message_id, payload)["data"],
                "messageId": str(message_id),
                "publishTime": publish_time,
            }
        }
        for message_id, payload in enumerate(payloads)
    ]
    directory.mkdir(exist_ok=True)
    (directory / filename).write_text("\n".join(map(json.dumps, envelopes)))


def test_two_day_pipeline_from_push_ingestion_to_report_query(run, tmp_path):
    product = {"product_id": "p", "product_name": "Lamp", "location": "US", "price": 20}
    ingest_command = (
        "stream-ingest --envelopes @pushed --lake @lake --quarantine @quarantine"
    )
    daily_command = "daily --lake @lake --warehouse @warehouse"

    def make_session_payloads(day: str) -> list[dict]:
        return [
            make_payload(f"{event_type}-{day}", f"{day}T10:00", event_type, **product)
            for event_type in ("page_view", "purchase")
        ]

    write_push_envelopes(
        tmp_path / "pushed",
        "monday",
        "2026-01-19T10:01:00Z",
        *make_session_payloads("2026-01-19"),
        "torn",
    )
    assert [run("init-lake --lake @lake"), run(ingest_command), run(daily_command)] == [
        0,
        0,
        0,
    ]

    missing_timestamp = {"event_id": "timeless", "event_type": "purchase", **product}
    write_push_envelopes(
        tmp_path / "pushed",
        "tuesday",
        "2026-01-20T10:01:00Z",
        *2 * make_session_payloads("2026-01-20"),
        missing_timestamp,
    )
    maintenance_commands = [
        "replay --quarantine @quarantine --lake @lake",
        "compact --lake @lake --days 2026-01-20",
    ]
    assert [
        run(command)
        for command in (ingest_command, *maintenance_commands, daily_command)
    ] == [0, 0, 0, 0]

    statement = "SELECT units_sold, total_revenue FROM rpt_top_products WHERE product_name = 'Lamp'"
    run("sql --lake @lake --warehouse @warehouse --output @answer", statement)
    assert collect_rows(pq.read_table(tmp_path / "answer")) == [(3, 60.0)]

    run("export --lake @lake --quarantine @quarantine --snapshot @snapshot")
    for day, expected_rows in (("2026-02-02", [("torn",)]), ("2026-02-03", [])):
        run(
            f"query quarantine_retention --snapshot @snapshot --at {day} --output @{day}"
        )
        assert (
            collect_rows(pq.read_table(tmp_path / day, columns=["payload"]))
            == expected_rows
        )
    run("expire --quarantine @quarantine --as-of 2026-02-03")
    assert read_json_lines(tmp_path / "quarantine") == []


def test_published_history_is_deduplicated_in_batch_and_streaming_tables(run, tmp_path):
    write_snapshot(
        tmp_path / "snapshot",
        2
        * [make_event("purchase", "2026-01-19", event_id="a", user_id="u", price=5.0)],
    )
    run("publish --snapshot @snapshot --topic @topic")
    run("ingest --topic @topic --lake @lake --merge")
    assert [record["price"] for record in read_json_lines(tmp_path / "lake")] == [5.0]

    run("follow sales --topic @topic --warehouse @warehouse")
    run("merge --lake @lake --warehouse @warehouse --until 2026-01-20")
    run("repair --lake @lake --warehouse @warehouse --since 2026-01-01")
    run("fold --warehouse @warehouse")
    revenue_columns = dict.fromkeys(
        ("live_sales", "current_sales", "dim_user", "fct_sales_transactions"), "revenue"
    )
    revenue_columns["fct_user_sessions"] = "total_session_revenue"
    for table, column in revenue_columns.items():
        assert collect_rows(
            pq.read_table(tmp_path / "warehouse" / table, columns=[column])
        ) == [(5.0,)]


def test_matches_conversions_directly_from_push_envelopes(run, tmp_path):
    purchase = make_payload("order", "2026-01-19T10:30", session_id="s")
    late_click = make_payload("click", "2026-01-19T10:00", "ad_click", session_id="s")
    for filename, publish_time, payload in (
        ("first", "2026-01-19T10:31", purchase),
        ("next", "2026-01-20T09:00", late_click),
    ):
        write_push_envelopes(tmp_path / "pushed", filename, publish_time, payload)
        run("follow conversions --envelopes @pushed --warehouse @warehouse")
    matches = pq.read_table(
        tmp_path / "warehouse/click_conversions", columns=["click_id", "transaction_id"]
    )
    assert collect_rows(matches) == [("click", "order")]


def test_quality_gate_failure_returns_nonzero_exit_code(run, tmp_path):
    write_snapshot(tmp_path / "snapshot", [make_event("purchase", "2026-01-19")])
    assert run("daily --snapshot @snapshot --warehouse @warehouse --strict") == 1
    assert not list(tmp_path.glob("warehouse/rpt_*"))


def test_rejects_nonexistent_lake_path(run):
    with pytest.raises(SystemExit, match="no lake"):
        run("daily --lake @lkae --warehouse @warehouse --mode full")


def test_all_queries_are_listed(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
