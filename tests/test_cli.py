"""End-to-end CLI tests that chain commands into typical operator workflows."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    make_arrow_table,
    at,
    append_parquet_file,
    message,
    make_record,
    collect_sorted,
    topic,
)
from windrow import schemas
from windrow.cli import main
from windrow.stores.csv_export import read_export
from windrow.stores.rejects import DeadLetters
from windrow.streaming.alerts import RainOnsets
from windrow.streaming.dashboards import HourlyDropRates


@pytest.fixture
def run(spark, capsys):
    def run_command(name, *flags, status=0, **options):
        option_pairs = [
            (f"--{key.replace('_', '-')}", str(value)) for key, value in options.items()
        ]
        assert (
            main([name, *flags, *(arg for pair in option_pairs for arg in pair)])
            == status
        )
        return capsys.readouterr().out.strip()

    return run_command


def test_feed_ingest_repair_and_export_workflow(spark, run, tmp_path):
    source = tmp_path / "topic"
    home = tmp_path / "home"
    state = tmp_path / "elsewhere"
    archive = home / "archive"
    # The second message is synthetic and intentionally malformed.
    records = [
        make_record(0, 0, message(1, humidity=90)),
        make_record(1, 1, f"[{message(2)}]"),
    ]
    append_parquet_file(source, make_arrow_table(records, schemas.TOPIC_RECORD_SCHEMA))
    responses = [
        (1, 99, at(0), 200, '{"current":{"temperature_2m":3.5}}'),
        (2, 99, at(30), 503, None),
    ]
    landing_dir = tmp_path / "polls"
    append_parquet_file(
        landing_dir, make_arrow_table(responses, schemas.FEED_RESPONSE_SCHEMA)
    )

    outcomes = run(
        "publish-feeds", "--once", source=landing_dir, sink=source, checkpoint=home
    )
    assert json.loads(outcomes) == {"published": 1, "http_error": 1}
    run("ingest", "--once", source=source, home=home, state=state)
    assert sorted(run("state-keys", state=state).split()) == ["1", "99"]
    run("state-get", state=state, key=2, status=1)

    assert json.loads(run("repair", home=home, state=state)) == {"repaired": 1}
    assert run("state-get", state=state, key=2) == message(2)
    assert json.loads(run("archive-catch-up", archive=archive, records=source)) == {
        "added": 0
    }

    envelope = (
        f'{{"original_key":"3","original_value":{message(3)},"error":"disk full"}}'
    )
    append_parquet_file(
        tmp_path / "letters",
        make_arrow_table([(1, at(5), "3", envelope)], schemas.ENVELOPE_RECORD_SCHEMA),
    )
    dlq_options = {
        "letters": tmp_path / "letters",
        "unreadable": tmp_path / "unreadable",
    }
    assert json.loads(run("import-dead-letters", archive=archive, **dlq_options)) == {
        "replayed": 1
    }

    assert len(run("archive-compact", archive=archive).splitlines()) == 4
    report = run("index-backfill", archive=archive, indexes=tmp_path, index_name="flat")
    assert json.loads(report) == {"rows_read": 4, "refused": 0, "documents": 4}
    export_path = run("index-export", archive=archive, output=tmp_path / "bulk")
    assert Path(export_path, "_mapping.json").exists()
    assert (
        len(run("archive-expire", archive=archive, cutoff="2030-01-01").splitlines())
        == 4
    )
    run("state-recover", state=state, log=tmp_path / "no-log")
    assert json.loads(run("state-size", state=state)) == {"status": "ok", "keys": 0}
    run("state-rebuild", state=state, archive=archive)
    run("archive-republish", archive=archive, sink=tmp_path / "replay")
    exported = read_export(spark, run("state-export", state=state, output=tmp_path))
    replayed = spark.read.parquet(str(tmp_path / "replay"))
    assert collect_sorted(exported) == collect_sorted(replayed, "msg_key", "msg_value")

    alert_options = {
        "sink": tmp_path / "alerts",
        "checkpoint": tmp_path / "alert-progress",
    }
    alert = run("alerts", "--once", "--echo", source=source, **alert_options)
    assert json.loads(alert)["humidity"] == 90


def test_bulk_files_use_configured_index_name(run, tmp_path):
    append_parquet_file(
        tmp_path / "topic",
        make_arrow_table([make_record(0, 0, message())], schemas.TOPIC_RECORD_SCHEMA),
    )
    run(
        "index-live",
        "--once",
        source=tmp_path / "topic",
        home=tmp_path,
        index_name="trial",
    )
    text = "".join(path.read_text() for path in (tmp_path / "bulk").rglob("part-*"))
    assert text.splitlines() == ['{"index":{"_index":"trial"}}', message()]


def test_monitors_consume_topic_records_and_index_documents(
    spark, run, sample_folder, tmp_path
):
    for name, table in [
        ("rain-onsets", "status_messages"),
        ("drop-rates", "index_documents"),
    ]:
        source = f"{sample_folder}/{table}.parquet"
        run("monitor", name, "--once", source=source, home=tmp_path / name)
    assert (
        RainOnsets(spark, f"{tmp_path}/rain-onsets/tables").changes.read().count() > 0
    )
    assert HourlyDropRates(spark, f"{tmp_path}/drop-rates/tables").read().count() > 0


def test_drop_rate_monitor_tracks_ingest_index_updates(spark, run, tmp_path):
    source = tmp_path / "topic"
    home = tmp_path / "home"
    payloads = [message(7, s_no) for s_no in (1, 2, 2, 10, None)] + [
        message(8),
        "no JSON",
    ]
    records = [make_record(n, n, payload) for n, payload in enumerate(payloads)]
    append_parquet_file(source, make_arrow_table(records, schemas.TOPIC_RECORD_SCHEMA))
    totals = run(
        "ingest", "--once", source=source, home=home, invalid_topic=tmp_path / "invalid"
    )
    assert list(json.loads(totals).values()) == [7, 1, 5, 1, 2]
    assert spark.read.parquet(str(tmp_path / "invalid")).count() == 1

    def refresh_drop_rates():
        run(
            "monitor",
            "drop-rates",
            "--once",
            source=home / "index",
            home=tmp_path / "panel",
        )
        rates = HourlyDropRates(spark, f"{tmp_path}/panel/tables").read()
        return collect_sorted(
            rates, "station_id", "attempts", "received", "drop_rate_pct"
        )

    assert refresh_drop_rates() == [(7, 10, 3, 70.0), (8, 1, 1, 0.0)]
    failed = topic(spark, [make_record(9, 9, message(7, 3))]).selectExpr(
        "*", "'disk full' AS error_text", "3 AS attempts", "array('index') AS stores"
    )
    DeadLetters(spark, str(home / "dead_letters")).store(failed, "outage")
    run("replay-dead-letters", home=home)
    assert len(run("fold", "index", table=home / "index").splitlines()) == 2
    assert refresh_drop_rates() == [(7, 10, 4, 60.0), (8, 1, 1, 0.0)]


def test_query_prints_or_writes_results(spark, run, sample_folder, tmp_path):
    assert "Other" in run("query", "drop_rate_table", tables=sample_folder)
    run("query", "drop_rate_table", tables=sample_folder, output=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 11


def test_backfill_fails_on_missing_archive(run, tmp_path):
    run("index-backfill", archive=tmp_path / "absent", indexes=tmp_path, status=1)
