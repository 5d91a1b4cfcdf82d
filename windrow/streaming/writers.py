"""Streaming jobs that each maintain a single table, independently of the central ingest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when
from pyspark.sql.types import StructType

from windrow.functions.feeds import reported_weather
from windrow.functions.weather import celsius
from windrow.operators.parsing import parse_valid_messages, with_struct_fields
from windrow.operators.readings import get_station_ids
from windrow.operators.skew import LookupTable
from windrow.sources.tables import read_table, stream_table
from windrow.stores.archive import Archive, summarize_archive
from windrow.stores.state import FROM_TOPIC, StateTable, log_to_state_rows
from windrow.streaming.runner import StreamRunner
from windrow.workspace import new_job_folder

ROWS_PER_FLUSH = 10_000

MERGED_READING_SCHEMA = (
    "origin string, station_id bigint, status_timestamp bigint, humidity double, "
    "temperature_c double, wind_speed double"
)


def archive_stream(readings: DataFrame, archive: Archive, runner: StreamRunner) -> None:
    """Append a stream of flattened readings to an archive, including duplicates and late rows."""
    runner.run(archive=runner.each_batch(readings, archive.store))


def upsert_stream(records: DataFrame, state: StateTable, runner: StreamRunner) -> None:
    """Upsert a stream's valid messages by station key, with last-write-wins semantics."""
    runner.run(state=runner.each_batch(parse_valid_messages(records), state.store))


def merge_streams(
    records: DataFrame,
    responses: DataFrame,
    stations: DataFrame,
    path: str,
    runner: StreamRunner,
) -> None:
    """Append station messages and complete feed responses to a Parquet table, all in Celsius.

    Message temperatures are converted from Fahrenheit unless the station is configured as a feed.
    """
    schema = StructType.fromDDL(MERGED_READING_SCHEMA)
    topic_readings = parse_valid_messages(records).select(
        lit("topic").alias("origin"),
        "station_id",
        "status_timestamp",
        "humidity",
        "temperature",
        "wind_speed",
    )
    feed_readings = (
        with_struct_fields(responses, reported_weather())
        .withColumns(
            {"origin": lit("feed"), "status_timestamp": unix_seconds("polled_at")}
        )
        .select(*schema.names)
        .dropna()
    )
    feed_stations = LookupTable.of(
        get_station_ids(stations, "feed").withColumn("is_feed", lit(True))
    )
    temperature_c = coalesce(
        "temperature_c",
        when(col("is_feed"), col("temperature")),
        celsius("temperature"),
    )
    readings = topic_readings.unionByName(feed_readings, allowMissingColumns=True)
    merged = feed_stations.join(readings, ["station_id"], "left").withColumn(
        "temperature_c", temperature_c
    )
    runner.run(
        merge=merged.to(schema).writeStream.format("parquet").option("path", path)
    )


def archive_writer(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FLUSH
) -> DataFrame:
    """Stream the flattened readings into a new archive and return a summary of each partition."""
    job_dir = new_job_folder(spark, "archive-writer")
    archive = Archive(spark, f"{job_dir}/archive", rows_per_file=rows_per_file)
    readings = stream_table(spark, data_dir, "archive_readings")
    archive_stream(readings, archive, StreamRunner(f"{job_dir}/progress"))
    return summarize_archive(archive.read())


def latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the state recovered from the log and return each key's outcome."""
    job_dir = new_job_folder(spark, "state-upsert")
    state = StateTable(spark, f"{job_dir}/state")
    state.upsert(log_to_state_rows(read_table(spark, data_dir, "state_entries")))
    existing_keys = state.read().select("entry_key", lit(True).alias("existed"))
    records = stream_table(spark, data_dir, "status_messages")
    upsert_stream(records, state, StreamRunner(f"{job_dir}/progress"))
    outcome = (
        when(col("existed").isNull(), "inserted")
        .when(col("origin") == FROM_TOPIC, "updated")
        .otherwise("unchanged")
    )
    return (
        state.read()
        .join(existing_keys, "entry_key", "left")
        .select("entry_key", "entry_value", "written_ms", outcome.alias("outcome"))
    )


def merge_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic and feed streams into one table, normalized to Celsius, and return it."""
    job_dir = new_job_folder(spark, "merged-producers")
    merge_streams(
        stream_table(spark, data_dir, "status_messages"),
        stream_table(spark, data_dir, "feed_responses"),
        read_table(spark, data_dir, "stations"),
        f"{job_dir}/readings",
        StreamRunner(f"{job_dir}/progress"),
    )
    return spark.read.schema(MERGED_READING_SCHEMA).parquet(f"{job_dir}/readings")
