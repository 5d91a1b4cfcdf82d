"""Tests for the central ingest under store failures, crashes, and arbitrary batch boundaries."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    make_arrow_table,
    at,
    append_parquet_file,
    message,
    make_record,
    collect_sorted,
    topic,
)
from tests.comparison import assert_matches_definition
from windrow import schemas, settings
from windrow.definitions import definition
from windrow.functions.messages import may_have_missing_field
from windrow.operators.parsing import parse_valid_messages
from windrow.plans.dashboards import filter_station_documents
from windrow.sources.topics import read_topic, stream_topic
from windrow.stores.archive import Archive
from windrow.stores.index import BulkFiles, LiveIndex
from windrow.stores.table import VerificationError
from windrow.stores.totals import Totals
from windrow.streaming.delivery import ConstrainedStore, RetryingWriter
from windrow.streaming.ingest import (
    StorePaths,
    build_bulk_ingest,
    build_central_ingest,
    reconcile_bulk_lines,
)
from windrow.streaming.redelivery import Redelivery
from windrow.streaming.restart import (
    CrashingStateStore,
    PlannedCrash,
    compute_store_totals,
)
from windrow.streaming.runner import StreamRunner

RECORDS = [
    make_record(n, n, message(s_no=n), key=None if n == 2 else "1") for n in range(1, 5)
]


class FlakyStore:
    """Store wrapper that fails the first `failures` non-empty writes, then delegates."""

    def __init__(self, target, failures):
        self.target = target
        self.failures = failures
        self.calls = 0

    def store(self, messages, label):
        self.calls += not messages.isEmpty()
        if self.calls <= self.failures:
            raise OSError(f'cannot open "C:\\bulk", try {self.calls}\nsecond line')
        self.target.store(messages, label)


class PoisonMessageStore:
    """Store wrapper that fails any write containing a poison message, without identifying it."""

    def __init__(self, target, poison_condition):
        self.target = target
        self.poison = poison_condition
        self.refused_alone = []

    def store(self, messages, label):
        if not messages.filter(self.poison).isEmpty():
            if len(first_rows := messages.select("log_offset").take(2)) == 1:
                self.refused_alone.append(first_rows[0].log_offset)
            raise ValueError("write failed")
        self.target.store(messages, label)


@pytest.fixture
def paths(tmp_path):
    return StorePaths.under(str(tmp_path))


@pytest.fixture
def index(spark, paths):
    return LiveIndex(spark, paths.index)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes one file per batch and ingests the files one at a time."""

    def write_and_ingest(ingest, *batches, flush=True):
        for batch in batches:
            append_parquet_file(
                tmp_path / "topic", make_arrow_table(batch, schemas.TOPIC_RECORD_SCHEMA)
            )
            time.sleep(0.01)
        records = stream_topic(spark, str(tmp_path / "topic"), batch_limit=1)
        ingest.run(records, StreamRunner(str(tmp_path / "progress")), flush)

    return write_and_ingest


def with_crashing_memory(ingest):
    return replace(
        ingest,
        memory=CrashingStateStore(ingest.memory.spark, ingest.memory.folder.path),
    )


def test_batch_records_are_routed_and_counted(spark, paths, index):
    # Synthetic malformed message.
    malformed = make_record(9, 9, 'back\\slash "and"\nnewline', key=None)
    ingest = build_central_ingest(spark, paths)
    for _ in range(2):
        batch = topic(
            spark,
            [*RECORDS, RECORDS[0], malformed, malformed, make_record(10, 9, None)],
        )
        ingest.process(batch, "a")
    expected = Totals(
        consumed=8, invalid=3, processed=4, duplicates_skipped=1, state_keys=1
    )
    assert ingest.totals.current() == expected
    quarantined = ingest.quarantine.read().orderBy("log_offset").collect()
    assert [
        (row.msg_key, *json.loads(row.msg_value).values()) for row in quarantined
    ] == [
        (key, key or "null", value, "JSON parse error", quarantined[0].routed_ms)
        for key, value in [(None, malformed[4]), (None, malformed[4]), ("1", None)]
    ]
    station_documents = filter_station_documents(index.read(), 1, at(0), at(1))
    expected = [(s_no, "high", 50) for s_no in (1, 2, 3, 4)]
    assert (
        collect_sorted(station_documents, "s_no", "battery_status", "humidity")
        == expected
    )


def test_index_reparses_only_messages_that_may_have_missing_fields(spark, index):
    # Synthetic edge-case values.
    non_strings = [
        "null",
        "true",
        "false",
        "-7",
        "1e999",
        "-1e999",
        "0.12345678901234567",
        "[]",
    ]
    battery_values = ['"high"', ' "N/A"', '"null"', '""', '"7"', *non_strings]
    payloads = [message().replace('"high"', battery) for battery in battery_values]
    payloads += [message(wind=0), message(wind=None)]
    messages = parse_valid_messages(
        topic(spark, [make_record(n, n, payload) for n, payload in enumerate(payloads)])
    )
    assert collect_sorted(messages.filter(~may_have_missing_field()), "log_offset") == [
        (0,),
        (1,),
    ]
    index.store(messages, "a")
    expected = [(battery, 5) for battery in ("high", "N/A", "null", "", "7")]
    expected += [(None, 5)] * len(non_strings) + [("high", 0), ("high", None)]
    actual = collect_sorted(index.read(), "log_offset", "battery_status", "wind_speed")
    assert [row[1:] for row in actual] == expected


def test_write_succeeding_on_last_attempt_produces_no_dead_letters(spark, paths, index):
    ingest = build_central_ingest(spark, paths).with_stores(
        {"index": FlakyStore(index, failures=2)}
    )
    ingest.process(topic(spark, RECORDS), "a")
    assert (index.read().count(), ingest.dead_letters.read().count()) == (4, 0)


def test_outage_dead_letters_each_message_once_and_replay_backfills_stores(
    spark, paths, tmp_path
):
    dead_letter_topic = str(tmp_path / "letters")
    ingest = build_central_ingest(spark, paths, dead_letter_topic=dead_letter_topic)
    failing_stores = {
        name: FlakyStore(None, failures=99) for name in ("index", "state")
    }
    ingest.with_stores({**ingest.courier.stores, **failing_stores}).process(
        topic(spark, RECORDS), "a"
    )
    assert [store.calls for store in failing_stores.values()] == [3, 3]
    dead_letters = ingest.dead_letters.read().orderBy("log_offset").collect()
    assert [json.loads(row.msg_value) for row in dead_letters] == [
        {
            "original_key": key or "null",
            "original_value": value,
            "error": 'OSError: cannot open "C:\\bulk", try 3',
            "attempts": 3,
            "stores": ["index", "state"],
            "origin": {
                "partition_id": 0,
                "log_offset": offset,
                "arrived_us": arrival.timestamp() * 1e6,
            },
            "timestamp": dead_letters[0].routed_ms,
        }
        for _, offset, arrival, key, value in RECORDS
    ]
    message_columns = ("msg_key", "msg_value")
    published = read_topic(spark, dead_letter_topic)
    assert collect_sorted(published, *message_columns) == collect_sorted(
        ingest.dead_letters.read(), *message_columns
    )

    ingest.process(topic(spark, [make_record(5, 5, message(s_no=5))]), "b")
    for checkpoint in ("first", "forgotten"):
        replay = Redelivery(
            ingest.courier, ingest.dead_letters, str(tmp_path / "ledger")
        )
        replay.run(
            stream_topic(spark, dead_letter_topic),
            StreamRunner(str(tmp_path / checkpoint)),
        )
    assert collect_sorted(compute_store_totals(spark, paths)) == [
        (1, 5, 5, message(s_no=5))
    ]


def test_poison_message_stays_isolated_after_crash_recovery(spark, paths, index):
    batch = topic(
        spark, [make_record(n, n, message(s_no=n)) for n in range(100)]
    ).coalesce(1)
    with pytest.raises(PlannedCrash):
        failing_stores = {"index": PoisonMessageStore(index, "s_no = 37")}
        with_crashing_memory(build_central_ingest(spark, paths)).with_stores(
            failing_stores
        ).process(batch, "a")
    recovered = build_central_ingest(spark, paths).with_stores({"index": index})
    recovered.process(batch, "a")
    assert collect_sorted(index.read(), "s_no") == [(n,) for n in range(100) if n != 37]
    dead_letters = collect_sorted(
        recovered.dead_letters.read(), "log_offset", "attempts", "error_text"
    )
    assert dead_letters == [(37, 3, "ValueError: write failed")]


def test_each_message_is_tried_individually_when_only_empty_writes_succeed(
    spark, tmp_path
):
    failing_store = PoisonMessageStore(FlakyStore(None, 0), "true")
    failing_store.target.store = lambda *_: None
    batch = topic(spark, [make_record(n, n, None) for n in range(300)])
    assert (
        RetryingWriter({"full": failing_store}, str(tmp_path), pause_s=0)
        .deliver(batch, "a")
        .count()
        == 300
    )
    assert sorted(failing_store.refused_alone) == list(range(300))


def test_valid_messages_are_stored_despite_many_poison_messages(spark, tmp_path):
    stored = []
    failing_store = PoisonMessageStore(FlakyStore(None, 0), "log_offset % 10 != 0")
    failing_store.target.store = lambda messages, _: stored.extend(
        collect_sorted(messages, "log_offset")
    )
    batch = topic(spark, [make_record(n, n, None) for n in range(40)])
    dead_letters = RetryingWriter(
        {"picky": failing_store}, str(tmp_path), pause_s=0
    ).deliver(batch, "a")
    assert sorted(stored) == [(0,), (10,), (20,), (30,)]
    assert collect_sorted(dead_letters, "log_offset") == [
        (n,) for n in range(40) if n % 10
    ]


def test_constraint_violations_are_tried_three_times_and_valid_rows_are_stored(
    spark, paths, index
):
    counting_store = FlakyStore(
        ConstrainedStore(index, col("s_no") != 2, "no twos"), failures=0
    )
    ingest = build_central_ingest(spark, paths).with_stores({"index": counting_store})
    ingest.process(topic(spark, RECORDS), "a")
    assert (collect_sorted(index.read(), "s_no"), counting_store.calls) == (
        [(1,), (3,), (4,)],
        3 + 1,
    )
    dead_letters = collect_sorted(
        ingest.dead_letters.read(), "log_offset", "error_text"
    )
    assert dead_letters == [(2, "Refusal: no twos")]


def test_failed_bulk_write_is_retried_with_paired_action_and_document_lines(
    spark, tmp_path
):
    bulk = BulkFiles(spark, str(tmp_path / "bulk"), documents_per_file=1)
    ingest = build_bulk_ingest(spark, str(tmp_path))
    receipts = ingest.courier.stores["receipts"]
    ingest = ingest.with_stores({"bulk": FlakyStore(bulk, 3), "receipts": receipts})
    batch = topic(spark, [*RECORDS, make_record(5, 5, '{"station_id":1,\r\n"s_no":5}')])
    with pytest.raises(OSError, match="could not be stored"):
        ingest.process(batch, "a")
    ingest.process(batch, "a")
    lines_per_file = [
        path.read_text().splitlines() for path in (tmp_path / "bulk").rglob("part-*")
    ]
    documents = [row[4] for row in RECORDS] + ['{"station_id":1,  "s_no":5}']
    action = '{"index":{"_index":"weather-status"}}'
    assert sorted(filter(None, lines_per_file)) == sorted(
        [action, document] for document in documents
    )
    expected = [(0, n, action, document) for n, document in enumerate(documents, 1)]
    assert collect_sorted(reconcile_bulk_lines(bulk, receipts)) == expected
    bulk.store(topic(spark, RECORDS[:1]), "doubled")
    with pytest.raises(VerificationError):
        reconcile_bulk_lines(bulk, receipts)


def test_output_is_unaffected_by_partition_lag_batch_slicing_and_crash(
    spark, paths, run, configure, tmp_path, awkward_rows, awkward_folder
):
    configure(settings.SLICE_MAX_ROWS.key, 1_000)
    rows = sorted(awkward_rows["status_messages"], key=lambda row: (row[2], *row[:2]))
    partitions = sorted({row[0] for row in rows}, reverse=True)
    logs = [[row for row in rows if row[0] == partition] for partition in partitions]
    split_points = [len(log) * 3 // (4 + 2 * i) for i, log in enumerate(logs)]

    def snapshot_archive():
        return {
            path: path.read_bytes()
            for path in (tmp_path / "archive").rglob("*.parquet")
        }

    with pytest.raises(Exception, match="PlannedCrash"):
        crashing_ingest = with_crashing_memory(
            build_central_ingest(spark, paths, n_partitions=len(logs))
        )
        run(crashing_ingest, *(log[:split] for log, split in zip(logs, split_points)))
    before = snapshot_archive()
    run(
        ingest := build_central_ingest(spark, paths),
        *(log[split:] for log, split in zip(logs, split_points)),
    )

    assert before and before.items() <= snapshot_archive().items()
    assert_matches_definition(
        compute_store_totals(spark, paths),
        definition("central_ingest_restart"),
        awkward_folder,
    )
    assert_matches_definition(
        ingest.totals.by_minute(), definition("ingest_running_totals"), awkward_folder
    )
    run(build_central_ingest(spark, paths), rows[:50])
    archived = Archive(spark, paths.archive).read().drop("station_group")
    assert_matches_definition(archived, definition("central_ingest"), awkward_folder)


def test_deduplicates_messages_from_partition_lagging_three_days(
    spark, paths, index, run
):
    ingest = build_central_ingest(spark, paths).with_stores({"index": index})
    duplicate = make_record(7, 900, message(), partition=1)
    late_duplicate = make_record(8, 1_900, message(), partition=1)
    run(
        ingest,
        [duplicate],
        [make_record(0, 0, message()), make_record(1, 1_800, message())],
    )
    run(ingest, [make_record(2, 3 * 86_400, message(s_no=2))])
    run(build_central_ingest(spark, paths), [late_duplicate])
    assert collect_sorted(index.read(), "log_offset") == [(0,), (1,), (2,)]


def test_continuous_run_skips_idle_partitions_and_flushes_on_stop(
    spark, paths, index, tmp_path
):
    source = tmp_path / "topic"
    ingest = build_central_ingest(spark, paths, n_partitions=2)
    runner = StreamRunner(str(tmp_path / "progress"), interval_s=3_600)
    append_parquet_file(
        source, make_arrow_table(RECORDS[:2], schemas.TOPIC_RECORD_SCHEMA)
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(ingest.run, stream_topic(spark, str(source)), runner)
        while not index.exists() and not future.done():
            time.sleep(0.05)
        append_parquet_file(
            source, make_arrow_table(RECORDS[2:], schemas.TOPIC_RECORD_SCHEMA)
        )
        runner.stop()
        future.result()
    assert collect_sorted(compute_store_totals(spark, paths)) == [
        (1, 4, 4, RECORDS[-1][4])
    ]
    assert not ingest.dead_letters.exists()
