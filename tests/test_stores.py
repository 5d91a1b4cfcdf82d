"""Tests for atomic, idempotent table writes, the archive layout, and the latest-state table."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import (
    START_EPOCH_S,
    at,
    make_df,
    make_reading,
    readings,
    collect_sorted,
)
from windrow import schemas
from windrow.filesystem import Folder
from windrow.jobs.state import COMPACTED_ENTRY_SCHEMA, compact_log, read_log, recover
from windrow.sources.topics import publish, read_topic
from windrow.stores.archive import Archive
from windrow.stores.csv_export import export_pairs, read_export
from windrow.stores.kept_numbers import DedupKeyStore
from windrow.stores.state import StateTable, log_to_state_rows
from windrow.stores.table import (
    Commit,
    MergeOnReadTable,
    Table,
    VerificationError,
    verify_equal,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my table"), "id bigint")


def ids(table):
    return [row[0] for row in collect_sorted(table.read())]


def make_write_log(spark, pairs, per_segment=100):
    entries = [(*divmod(n, per_segment), n // 3, *pair) for n, pair in enumerate(pairs)]
    return make_df(spark, entries, schemas.STATE_ENTRY_SCHEMA)


def test_append_is_idempotent_per_label(spark, table):
    assert ids(table) == []
    for label in ("first", "first", "second"):
        table.append(spark.range(2), label)
    assert ids(table) == [0, 0, 1, 1]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    failing_df = spark.range(8).select(
        when(col("id") < 7, 1).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("id"))
    with pytest.raises(VerificationError):
        table.replace(
            spark.range(5), verify=lambda df: verify_equal("rows", 4, df.count())
        )
    assert ids(table) == [0, 1]


def test_replace_preserves_reader_snapshots_and_concurrent_appends(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    base_commits = table.visible_commits()
    table.append(spark.range(5, 6))
    table.replace(spark.range(9, 10), based_on=base_commits)
    assert ids(table) == [5, 9]
    assert collect_sorted(snapshot_df) == [(0,), (1,)]


def test_compaction_preserves_totals_and_removes_only_own_commits(spark, tmp_path):
    def open_table():
        return MergeOnReadTable(
            spark,
            str(tmp_path),
            "id bigint",
            lambda df: df.agg(F.sum("id").alias("id")),
            2,
        )

    open_table().upsert(spark.range(1, 2), "earlier-run")
    table = open_table()
    for batch_id in [*range(13), 12]:
        table.upsert(spark.range(1, 2), f"batch-{batch_id}")
    assert ids(table) == [14]
    assert table.find("earlier-run") and not table.find("batch-0")
    assert len(table.visible_commits()) <= 4


def test_dedup_key_store_reads_only_batches_in_time_range(spark, tmp_path):
    key_store = DedupKeyStore(spark, str(tmp_path))
    for batch_id, second in enumerate([100, 900_000, 0, 200]):
        keys_df = make_df(spark, [(1, second, at(second))], key_store.schema.toDDL())
        key_store.remember(keys_df.coalesce(1), f"batch-{batch_id}")

    def read_range(*seconds):
        return key_store.between(
            *((START_EPOCH_S + second) * 1_000_000 for second in seconds)
        )

    assert collect_sorted(read_range(50, 250), "s_no") == [(100,), (200,)]
    assert len(read_range(50, 250).inputFiles()) == 2
    assert collect_sorted(read_range(201, 900_000), "s_no") == [(900_000,)]
    assert read_range(900_001, 999_999) is None


def test_batch_lists_one_directory_despite_thousands_of_commits(
    spark, tmp_path, monkeypatch
):
    for number in range(1, 5_001):
        (tmp_path / Commit(number, range(0), f"stream-{number}").name).mkdir(
            parents=True
        )
    listed_paths, original_names = set(), Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed_paths.add(self.path) or original_names(self),
    )
    table = Table(spark, str(tmp_path), "id bigint")
    for _ in range(2):
        assert table.append(spark.range(2), "stream-5001").number == 5_001
    assert len(listed_paths) == 1
    table.fold()
    listed_paths.clear()
    assert (ids(table), len(table.visible_commits()), len(listed_paths)) == (
        [0, 1],
        1,
        1,
    )


def test_rapid_publishes_get_distinct_record_ids(spark, tmp_path):
    for _ in range(4):
        publish(
            make_df(spark, [("1", "a"), ("1", "a")], schemas.KEYED_MESSAGE_SCHEMA),
            str(tmp_path),
        )
    assert (
        read_topic(spark, str(tmp_path)).select(*schemas.RECORD_KEY).distinct().count()
        == 8
    )


def test_archive_layout(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), station_groups=4, rows_per_file=10)
    rows = [
        make_reading(station, n, START_EPOCH_S - n % 2)
        for station in (1, 2, 2**40)
        for n in range(50)
    ]
    archive.append(readings(spark, [*rows, make_reading(sent=START_EPOCH_S * 1000)]))
    assert collect_sorted(archive.read().groupBy("reading_date").count()) == [
        (None, 1),
        (date(2025, 3, 31), 75),
        (date(2025, 4, 1), 75),
    ]
    for path in tmp_path.rglob("*.parquet"):
        metadata = pq.read_metadata(path)
        assert path.match("reading_date=*/station_group=*/*")
        assert metadata.num_rows <= 10
        assert metadata.row_group(0).column(0).compression == "SNAPPY"
    assert archive.read_station(2**40).count() == archive.read_station(2).count() == 50


def test_last_write_wins_regardless_of_upsert_order(spark, tmp_path):
    updates_df = log_to_state_rows(
        make_write_log(spark, [("a", "80"), ("b", ""), ("a", "85"), ("a", "90")])
    )
    state = StateTable(spark, str(tmp_path))
    for value in ("90", "", "80", "85", "80"):
        state.upsert(updates_df.filter(col("entry_value") == value))
    assert (state.get("a"), state.get("b"), state.get("c")) == ("90", "", None)
    assert state.read().count() == 2


def test_recovery_replaces_state_and_clears_it_when_log_is_missing(spark, tmp_path):
    state = StateTable(spark, str(tmp_path / "state"))
    recover(state, make_write_log(spark, [("large", "x" * 100_000)]))
    assert StateTable(spark, str(tmp_path / "state")).get("large") == "x" * 100_000
    recover(state, read_log(spark, str(tmp_path / "no-log")))
    assert state.read().count() == 0


def test_in_place_compaction_keeps_latest_value_per_key(spark, tmp_path):
    pairs = [
        (f"key-{key}", f"version-{version}")
        for version in range(5)
        for key in range(200)
    ]
    table = Table(spark, str(tmp_path), COMPACTED_ENTRY_SCHEMA)
    table.append(make_write_log(spark, pairs).withColumn("merged", lit(False)))
    for _ in range(2):
        compact_log(table)
        assert table.read().count() == 300
    state = StateTable(spark, str(tmp_path / "state"))
    recover(state, read_log(spark, str(tmp_path)))
    assert collect_sorted(state.read(), "entry_key", "entry_value") == sorted(
        pairs[-200:]
    )


def test_single_closed_segment_is_not_merged(spark, tmp_path):
    table = Table(spark, str(tmp_path), COMPACTED_ENTRY_SCHEMA)
    compact_log(table, make_write_log(spark, [("a", "1")] * 4, per_segment=3))
    assert collect_sorted(table.read(), "merged") == [(False,)] * 4


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(8)
    tokens = [
        *'",\\\n\r \t#\0\ufeff\x85\u20280é🌧',
        "\r\n",
        '""',
        "null",
        "key",
        "value",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    pairs = [(random_text(), random_text()) for _ in range(5_000)] + [("key", "value")]
    state_df = make_df(spark, pairs, "entry_key string, entry_value string")
    path = Path(export_pairs(state_df, str(tmp_path)))
    assert path.stem.isdigit()
    assert all(
        part.read_bytes().startswith(b"key,value\n") for part in path.glob("part-*")
    )
    assert collect_sorted(read_export(spark, str(path))) == sorted(pairs)
