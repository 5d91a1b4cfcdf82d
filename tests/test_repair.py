"""Corrupt known messages, repair them, and compare with the originals. All corruption is synthetic."""

import json

from pyspark.sql.functions import col, lit

from tests.builders import (
    START_EPOCH_S,
    make_df,
    message,
    make_reading,
    make_record,
    collect_sorted,
    topic,
)
from tests.consumers import reference_dedup_by_time
from windrow.jobs.repair import (
    reingest_repairs,
    malformed_message_repair,
    repair_messages,
)
from windrow.operators.parsing import parse_messages
from windrow.schemas import READING_FIELDS, READING_KEY
from windrow.sources.tables import read_table
from windrow.streaming.ingest import StorePaths, build_central_ingest

VALUES = {
    "station": 12,
    "s_no": 345,
    "sent": START_EPOCH_S + 678,
    "humidity": 91,
    "temperature": -23,
}
VALID_MESSAGE = message(**VALUES)
EXPECTED_READING = dict(zip(READING_FIELDS, make_reading(**VALUES)))


def repaired(spark, payloads, key="12"):
    rejected_df = make_df(
        spark,
        [(key, p) for p in payloads],
        "original_key string, original_value string",
    )
    return repair_messages(rejected_df)


def test_repairs_and_classifies_lossless_corruption(spark):
    cases = {
        f"[{VALID_MESSAGE}]": "wrapped",
        f'{{"payload":{VALID_MESSAGE}}}': "wrapped",
        json.dumps(VALID_MESSAGE): "wrapped",
        f"modem ready\r\n{VALID_MESSAGE}": "wrapped",
        VALID_MESSAGE.replace('"', "'"): "loose_syntax",
        VALID_MESSAGE.replace('"s_no"', "s_no"): "loose_syntax",
        VALID_MESSAGE.replace("345", "00345"): "loose_syntax",
        VALID_MESSAGE[:-1] + ",}": "loose_syntax",
        VALID_MESSAGE[:-1]: "cut_off",
        VALID_MESSAGE.replace("s_no", "seq"): "renamed_field",
        VALID_MESSAGE.replace("station_id", "Station_ID"): "renamed_field",
        VALID_MESSAGE.replace('"station_id":12,', ""): "id_from_key",
    }
    rows = repaired(spark, cases).collect()
    assert {(row.outcome, row.repaired_value) for row in rows} == {
        ("repaired", VALID_MESSAGE)
    }
    assert {row.original_value: row.damage for row in rows} == cases


def test_truncated_messages_never_yield_incorrect_values(spark):
    repairs_df = repaired(
        spark, [VALID_MESSAGE[:length] for length in range(len(VALID_MESSAGE))]
    )
    min_recoverable_length = VALID_MESSAGE.index('"weather"')
    for row in repairs_df.collect():
        assert all(
            row[name] in (None, value) for name, value in EXPECTED_READING.items()
        ), row
        assert (row.outcome == "unrecoverable") == (
            len(row.original_value) < min_recoverable_length
        )
    assert repairs_df.filter("outcome = 'repaired'").count() == 1
    parsed_df = parse_messages(
        repairs_df.select("repaired_value").dropna(), "repaired_value"
    )
    assert collect_sorted(parsed_df.select("reason").distinct()) == [(None,)]


def test_reingest_is_idempotent_skips_partial_repairs_and_keeps_latest_state(
    spark, tmp_path
):
    paths = StorePaths.under(str(tmp_path))
    newer_message = message(12, 3_601)
    without_wind = message(12, 2).partition('"wind_speed"')[0]
    payloads = [
        VALID_MESSAGE[:-1],
        without_wind,
        newer_message,
        f"[{newer_message}]",
        f"[{VALID_MESSAGE}]",
    ]
    ingest = build_central_ingest(spark, paths)
    ingest.process(
        topic(
            spark,
            [make_record(n, 3_600 * n, payload) for n, payload in enumerate(payloads)],
        ),
        "a",
    )
    for _ in range(2):
        reingest_repairs(repair_messages(ingest.quarantine.read()), paths)
        archived = collect_sorted(
            ingest.courier.stores["archive"].read(), *READING_FIELDS
        )
        assert archived == [make_reading(**VALUES), make_reading(12, 3_601)]
    assert ingest.courier.stores["state"].get("12") == newer_message


def test_repair_does_not_guess_missing_or_ambiguous_values(spark):
    payloads = [
        None,
        "",
        f"[{VALID_MESSAGE},{message()}]",
        message(s_no=2**64),
        VALID_MESSAGE.replace('"station_id":12,', ""),
    ]
    assert set(collect_sorted(repaired(spark, payloads, key="null"), "outcome")) == {
        ("unrecoverable",)
    }
    row = repaired(spark, [VALID_MESSAGE.replace("91", "NaN")]).first()
    assert (row.outcome, row.humidity, row.temperature) == ("partial", None, -23)


def test_recovers_and_deduplicates_most_quarantined_messages(spark, sample_folder):
    report_df = malformed_message_repair(spark, sample_folder)
    envelopes_df = read_table(spark, sample_folder, "invalid_envelopes")
    assert report_df.count() == envelopes_df.count()
    recovered_df = report_df.filter(col("outcome") != "unrecoverable").join(
        envelopes_df, "record_id"
    )
    assert recovered_df.count() > 0.6 * report_df.count()
    fully_repaired_df = recovered_df.filter("outcome = 'repaired'")
    rows = collect_sorted(
        fully_repaired_df, "arrived_at", lit(0), "record_id", *READING_KEY
    )
    first_arrivals = {row[3:]: row[:5] for row in reversed(rows)}.values()
    assert collect_sorted(
        report_df.filter("is_ingested"), lit(0), "record_id"
    ) == reference_dedup_by_time(first_arrivals)
