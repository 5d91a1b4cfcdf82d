"""Tests for the output and idempotency of the maintenance jobs."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    START_EPOCH_S,
    make_arrow_table,
    at,
    append_parquet_file,
    make_reading,
    readings,
    collect_sorted,
)
from windrow import schemas
from windrow.jobs import archive as archive_jobs
from windrow.jobs import dead_letters, index
from windrow.jobs.range_checks import CHECKED_READING_SCHEMA, split_by_range
from windrow.sources.archives import read_archive
from windrow.sources.tables import read_table
from windrow.stores.archive import Archive
from windrow.stores.index import FLAT_DOCUMENT_SCHEMA
from windrow.stores.table import Table


@pytest.fixture
def read(spark, awkward_folder):
    return lambda name: read_table(spark, awkward_folder, name)


@pytest.fixture
def archive(spark, awkward_folder):
    return archive_jobs.copy_archive(spark, awkward_folder)


def test_catch_up_is_append_only_and_idempotent(archive, read):
    before = archive.read()
    added = archive_jobs.catch_up(archive, read("status_messages"))
    assert added.count() > 0
    assert archive_jobs.catch_up(archive, read("status_messages")).count() == 0
    assert collect_sorted(archive.read()) == collect_sorted(before.union(added))


def test_dead_letter_replay_is_idempotent(spark, archive, read, tmp_path):
    dead_letter_df = dead_letters.parse_legacy_dead_letters(read("dead_letters"))
    quarantine = Table(spark, str(tmp_path), schemas.ENVELOPE_RECORD_SCHEMA)
    initial_count = archive.read().count()
    first_outcomes, second_outcomes = (
        dict(
            dead_letters.replay(dead_letter_df, archive, quarantine)
            .groupBy("outcome")
            .count()
            .collect()
        )
        for _ in range(2)
    )
    assert first_outcomes.keys() == {
        "unreadable",
        "already_archived",
        "repeat",
        "replayed",
    }
    assert second_outcomes.keys() == {"unreadable", "already_archived"}
    assert archive.read().count() == initial_count + first_outcomes["replayed"]
    assert quarantine.read().count() == first_outcomes["unreadable"]


def test_in_place_compaction_deduplicates_into_one_file(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for battery in ("low", "low ", "low"):
        archive.append(readings(spark, [make_reading(battery=battery)]))
    for _ in range(2):
        archive_jobs.compact(archive)
        assert collect_sorted(archive.read(), "battery_status") == [("low",), ("low ",)]
        assert len(archive.read().inputFiles()) == 1
    assert read_archive(spark, str(tmp_path)).count() == 2


def test_incremental_compaction_preserves_older_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    compacted_files = set()
    for day in (1, 2):
        for _ in range(2):
            archive.append(readings(spark, [make_reading(s_no=day)]))
        archive_jobs.compact(archive, recent_only=True)
        assert compacted_files < set(archive.read().inputFiles())
        compacted_files = set(archive.read().inputFiles())
    assert collect_sorted(archive.read(), "s_no") == [(1,), (2,)]
    assert (len(compacted_files), len(archive.retired_paths())) == (2, 4)


def test_expiry_rewrites_only_partitions_with_expired_rows(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), station_groups=1)
    day_s = 86_400
    expired = [
        make_reading(1, 1, START_EPOCH_S - 3 * day_s),
        make_reading(1, 2, START_EPOCH_S - 1),
        make_reading(2, 1, START_EPOCH_S - 9),
    ]
    retained = [
        make_reading(1, 0, 0),
        make_reading(1, 3, START_EPOCH_S),
        *[make_reading(2, 2, START_EPOCH_S - 5)] * 2,
    ]
    archive.append(readings(spark, expired + retained))
    initial_files = set(archive.read().inputFiles())
    assert collect_sorted(archive_jobs.expire(archive, at(0))) == [(1, 2), (2, 1)]
    assert collect_sorted(archive_jobs.expire(archive, at(0))) == []
    assert (
        len(initial_files & set(archive.read().inputFiles())),
        len(archive.retired_paths()),
    ) == (2, 2)
    archive.append(readings(spark, late := [make_reading(3, 1, START_EPOCH_S - 2)]))
    assert collect_sorted(archive.read(), *schemas.READING_FIELDS) == retained + late
    archive_jobs.compact(archive)
    assert collect_sorted(archive.read(), *schemas.READING_FIELDS) == sorted(
        {*retained, *late}
    )


def test_bulk_export_replaces_previous_export_and_includes_mapping(spark, tmp_path):
    for _ in range(2):
        archive = readings(spark, [make_reading()] * 2_500).coalesce(1)
        files = index.export_bulk(archive, str(tmp_path), "x")
    counts_per_file = files.read().groupBy("bulk_file").count()
    assert collect_sorted(counts_per_file, "count") == [(500,), (1_000,), (1_000,)]
    export_dir = tmp_path / files.newest().name
    action, document, *_, last_line = (
        next(export_dir.glob("part-*")).read_text().split("\n")
    )
    mapping = json.loads((export_dir / "_mapping.json").read_text())["mappings"][
        "properties"
    ]
    assert (action, list(json.loads(document)), last_line) == (
        '{"index":{"_index":"x"}}',
        [*mapping],
        "",
    )


def test_republished_files_are_in_replay_order(read, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    archive_jobs.republish(read("archive_readings"), str(tmp_path))
    files = sorted(tmp_path.glob("*.parquet"))
    sort_columns = ["station_id", "status_timestamp", "s_no"]
    rows = [
        row
        for path in files
        for row in pq.read_table(path, columns=sort_columns).to_pylist()
    ]
    sort_keys = [tuple(row.values()) for row in rows]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_backfill_reads_legacy_layout_and_replaces_index(spark, tmp_path):
    legacy_dir = tmp_path / "old"
    append_parquet_file(
        legacy_dir / "station_1/date=2025-04-01",
        make_arrow_table([make_reading()] * 2, schemas.READING_SCHEMA),
    )
    append_parquet_file(
        legacy_dir / "station_2/date=1970-01-01",
        make_arrow_table([make_reading(2, sent=-1)], schemas.READING_SCHEMA),
    )
    append_parquet_file(
        legacy_dir,
        make_arrow_table([make_reading(3, humidity=None)], schemas.READING_SCHEMA),
    )
    (legacy_dir / "notes.txt").write_text("not Parquet")
    table = Table(spark, str(tmp_path / "index"), FLAT_DOCUMENT_SCHEMA)
    for _ in range(2):
        report = index.backfill(table, read_archive(spark, str(legacy_dir)))
        assert report == index.BackfillReport(rows_read=4, refused=1, documents=3)
    null_timestamp_flags = table.read().select(
        "station_id", col("timestamp_dt").isNull()
    )
    assert collect_sorted(null_timestamp_flags) == [(1, False), (1, False), (2, True)]


def test_missing_or_empty_archive_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_archive(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        read_archive(spark, str(tmp_path))


def test_migration_quarantines_documents_with_null_keys(spark, read, tmp_path):
    documents = read("index_documents")
    quarantine = Table(spark, str(tmp_path / "quarantine"), documents.schema)
    index.migrate(
        documents,
        Table(spark, str(tmp_path / "new"), index.KEYED_DOCUMENT_SCHEMA),
        quarantine,
    )
    null_key_documents = documents.exceptAll(
        documents.dropna(subset=schemas.READING_KEY)
    )
    assert (
        collect_sorted(quarantine.read(), "doc_id")
        == collect_sorted(null_key_documents, "doc_id")
        != []
    )


def test_clean_and_quarantined_readings_reconcile_with_archive(spark, read, tmp_path):
    clean = Table(spark, str(tmp_path / "clean"), schemas.READING_SCHEMA)
    quarantine = Table(spark, str(tmp_path / "quarantine"), CHECKED_READING_SCHEMA)
    split_by_range(read("archive_readings"), read("stations"), clean, quarantine)
    combined = clean.read().union(quarantine.read().drop("violations"))
    assert collect_sorted(combined) == collect_sorted(
        read("archive_readings"), *schemas.READING_FIELDS
    )
