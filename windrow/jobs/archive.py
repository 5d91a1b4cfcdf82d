"""Archive maintenance: catch up from the topic, compact, expire and republish."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, least, lit, when

from windrow.functions.epoch import is_valid_nonzero_epoch
from windrow.functions.messages import serialize_reading, station_key
from windrow.operators.parsing import parse_valid_messages
from windrow.operators.ranking import first_per_key
from windrow.operators.readings import distinct_readings
from windrow.operators.skew import LookupTable, lookup_join
from windrow.schemas import (
    ARRIVAL_ORDER,
    KEYED_MESSAGE_SCHEMA,
    READING_FIELDS,
    READING_KEY,
)
from windrow.sources.tables import read_table
from windrow.sources.topics import publish
from windrow.stores.archive import (
    PARTITION_COLUMNS,
    Archive,
    summarize_archive,
    reading_date,
)
from windrow.stores.table import verify_equal
from windrow.workspace import materialize, new_job_folder

_REPLAY_ORDER = ("station_id", "status_timestamp", "s_no")


def catch_up(archive: Archive, records: DataFrame) -> DataFrame:
    """Append readings from a topic replay that are missing from the archive, and return them."""
    messages = parse_valid_messages(records).select(*READING_FIELDS, *ARRIVAL_ORDER)
    incoming = materialize(first_per_key(messages, READING_KEY, ARRIVAL_ORDER))
    missing = incoming.join(archive.holdings(incoming), list(READING_KEY), "left_anti")
    return archive.read([archive.append(missing)])


def compact(
    archive: Archive, source: DataFrame | None = None, recent_only: bool = False
) -> None:
    """Compact the archive into fewer files and deduplicate its readings.

    Pass ``source`` to merge in readings from an older archive. With ``recent_only``, only data
    appended since the last compaction is rewritten. The row count is verified before the new files
    are committed, and ingestion can keep appending concurrently.
    """
    commits = archive.recent_appends() if recent_only else archive.visible_commits()
    readings = archive.read(commits)
    if source is not None:
        readings = readings.unionByName(source, allowMissingColumns=True)
    readings = distinct_readings(readings)
    archive.replace(
        readings,
        verify=lambda written: verify_equal(
            "readings", readings.count(), written.count()
        ),
        based_on=commits,
    )


def expire(archive: Archive, cutoff: datetime) -> DataFrame:
    """Remove readings older than the cutoff, and return ``rows_expired`` per station.

    Each station's latest readings are retained so its state can be rebuilt. Readings without a
    valid timestamp are also retained. Only affected partitions are rewritten, in one atomic commit,
    so the job is safe to interrupt and rerun. ``Archive.retired_paths`` lists the old directories.
    """
    commits = archive.visible_commits()
    ts = F.col("status_timestamp")
    readings = archive.read(commits)
    latest = (
        readings.filter(is_valid_nonzero_epoch(ts)).groupBy("station_id").agg(F.max(ts))
    )
    candidates = readings.filter(F.col("reading_date") <= cutoff.astimezone(UTC).date())
    candidates = lookup_join(
        candidates, latest.toDF("station_id", "newest"), ["station_id"], "left"
    )
    is_expired = is_valid_nonzero_epoch(ts) & (
        ts < least("newest", lit(cutoff.timestamp()))
    )
    expired_counts = materialize(
        candidates.filter(is_expired).groupBy("station_id", *PARTITION_COLUMNS).count()
    )
    affected_partitions = LookupTable.of(
        expired_counts.select(*PARTITION_COLUMNS).distinct()
    )
    retained = affected_partitions.join(
        candidates.filter(~is_expired), PARTITION_COLUMNS, "left_semi"
    )
    archive.replace_partitions(retained, affected_partitions.table, commits)
    return expired_counts.groupBy("station_id").agg(
        F.sum("count").alias("rows_expired")
    )


def republish(readings: DataFrame, topic: str) -> None:
    """Publish each distinct reading as a standard message keyed by station.

    When the topic is a directory, each run's files are sorted by station, timestamp and sequence
    number, and include those columns. A high-volume station spans multiple files.
    """
    messages = (
        distinct_readings(readings)
        .orderBy(*_REPLAY_ORDER)
        .select(
            station_key().alias("msg_key"),
            serialize_reading().alias("msg_value"),
            *_REPLAY_ORDER
        )
    )
    publish(messages, topic)


def copy_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Create a partitioned working copy of the flat archive for jobs that modify it."""
    archive = Archive(spark, new_job_folder(spark, "archive"))
    archive.append(read_table(spark, data_dir, "archive_readings"))
    return archive


def archive_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of the archive, and return the readings that were added."""
    added = catch_up(
        copy_archive(spark, data_dir), read_table(spark, data_dir, "status_messages")
    )
    return added.select(*READING_FIELDS, "reading_date")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the flat archive, and compare row and file counts per station and date."""
    source = read_table(spark, data_dir, "archive_readings")
    archive = Archive(spark, new_job_folder(spark, "compacted-archive"))
    compact(archive, source)
    before = source.groupBy("station_id", reading_date()).agg(
        count("*").alias("rows_before"),
        count_distinct("batch_id").alias("files_before"),
    )
    after = summarize_archive(archive.read())
    join_condition = [
        before[col].eqNullSafe(after[col]) for col in ("station_id", "reading_date")
    ]
    return before.join(after, join_condition).select(
        before["*"],
        after.readings.alias("rows_after"),
        after.files.alias("files_after"),
    )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 30, tzinfo=UTC),
) -> DataFrame:
    """Expire old readings in a copy of the archive, and return retention statistics per station."""
    archive = copy_archive(spark, data_dir)
    expired_counts = expire(archive, cutoff)
    valid_timestamp = when(
        is_valid_nonzero_epoch("status_timestamp"), F.col("status_timestamp")
    )
    retained_stats = (
        archive.read()
        .groupBy("station_id")
        .agg(
            count("*").alias("rows_after"),
            count_if(valid_timestamp.isNull()).alias("undated_rows"),
            F.min(valid_timestamp).alias("first_timestamp"),
            F.max(valid_timestamp).alias("last_timestamp"),
        )
    )
    return expired_counts.join(retained_stats, "station_id", "right").fillna(
        0, "rows_expired"
    )


def archive_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as keyed messages, and return them."""
    topic = new_job_folder(spark, "republished")
    republish(read_table(spark, data_dir, "archive_readings"), topic)
    return spark.read.schema(KEYED_MESSAGE_SCHEMA).parquet(topic)
