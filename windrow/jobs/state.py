"""State table maintenance: recovery from the log or archive, log compaction, and export."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, col, count, desc, lit, xxhash64

from windrow import schemas
from windrow.filesystem import Folder
from windrow.operators.parsing import parse_messages
from windrow.operators.ranking import last_per_key
from windrow.operators.readings import filter_timestamped
from windrow.sources.tables import read_table, table_path
from windrow.stores.csv_export import export_pairs, read_export
from windrow.stores.state import (
    StateTable,
    get_latest_entries,
    log_to_state_rows,
    readings_to_state_rows,
)
from windrow.stores.table import Table, verify_equal
from windrow.workspace import new_job_folder

COMPACTED_ENTRY_SCHEMA = f"{schemas.STATE_ENTRY_SCHEMA}, merged boolean"

# The archive has no arrival time, so order by event time and break ties on the other fields.
_READING_ORDER = ("status_timestamp", "s_no", *schemas.MEASURES, "battery_status")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a write log stored as plain Parquet or a table. A missing log is read as empty."""
    table = Table(spark, path, schemas.STATE_ENTRY_SCHEMA)
    if Folder(spark, path).exists() and not table.exists():
        return spark.read.schema(schemas.STATE_ENTRY_SCHEMA).parquet(path)
    return table.read()


def recover(state: StateTable, log: DataFrame) -> None:
    """Overwrite the state with the latest write log entry for each key."""
    state.replace(log_to_state_rows(get_latest_entries(log)))


def rebuild(state: StateTable, archive: DataFrame) -> None:
    """Overwrite the state with each station's latest archived reading, as a standard message."""
    readings = filter_timestamped(archive).select(*schemas.READING_FIELDS)
    state.replace(
        readings_to_state_rows(last_per_key(readings, ["station_id"], _READING_ORDER))
    )


def merge_closed_segments(log: DataFrame) -> DataFrame:
    """Compact the closed segments to one entry per key, flagged as ``merged``.

    The active segment is still being written and is left unchanged. With fewer than two closed
    segments, the merge is not worth the cost and is skipped.
    """
    segments = log.select("segment_id").distinct().orderBy(desc("segment_id")).take(3)
    unmerged = log.withColumn("merged", lit(False))
    if len(segments) < 3:
        return unmerged
    is_active = col("segment_id") == segments[0].segment_id
    merged = get_latest_entries(log.filter(~is_active)).withColumn("merged", lit(True))
    return unmerged.filter(is_active).unionByName(merged)


def compact_log(table: Table, source: DataFrame | None = None) -> None:
    """Compact a log table in place, or overwrite it with a compacted older ``source`` log.

    The old segments are retired only after verifying that the new log has the same live entries.
    """
    commits = table.visible_commits()
    log = table.read(commits) if source is None else source
    table.replace(
        merge_closed_segments(log),
        verify=lambda new_log: verify_equal(
            "live entries", _state_checksum(log), _state_checksum(new_log)
        ),
        based_on=commits,
    )


def _state_checksum(log: DataFrame) -> Row:
    hashed = log.withColumn("entry_value", xxhash64("entry_key", "entry_value"))
    return get_latest_entries(hashed).agg(count("*"), bit_xor("entry_value")).first()


def state_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the state table from the write log, and return all keys and values."""
    state = StateTable(spark, new_job_folder(spark, "recovered-state"))
    recover(state, read_log(spark, table_path(folder, "state_entries")))
    return state.read().select(
        "entry_key",
        "entry_value",
        "written_ms",
        col("position")[0].alias("segment_id"),
        col("position")[1].alias("byte_offset"),
    )


def state_rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the state table from the archive, and return each station's latest reading."""
    state = StateTable(spark, new_job_folder(spark, "rebuilt-state"))
    rebuild(state, read_table(spark, folder, "archive_readings"))
    return parse_messages(state.read(), "entry_value").select(*schemas.READING_FIELDS)


def state_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the write log, and return the retained entries."""
    table = Table(spark, new_job_folder(spark, "compacted-log"), COMPACTED_ENTRY_SCHEMA)
    compact_log(table, read_table(spark, folder, "state_entries"))
    return table.read()


def state_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the latest value for each key to CSV, and read the export back."""
    latest = get_latest_entries(read_table(spark, folder, "state_entries"))
    return read_export(spark, export_pairs(latest, new_job_folder(spark, "exports")))
