"""Read and write topics of keyed messages, backed by Kafka or a Parquet directory.

An address is a path, or ``kafka://HOST:PORT[,HOST:PORT]/TOPIC``. The latter requires Spark's Kafka
connector on the classpath.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from windrow import schemas
from windrow.sources.tables import stream_files
from windrow.stores.table import CommitLog

# Default maximum number of Kafka records per micro-batch.
BATCH_OFFSETS = 10_000_000
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def kafka_options(address: str, topic_option: str) -> dict[str, str] | None:
    """Return the connector options for a Kafka address, or None if the address is a path."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return None
    topic = parts.path.strip("/")
    if not parts.netloc or not topic:
        raise ValueError(f"Expected kafka://HOST:PORT/TOPIC, got {address}")
    return {"kafka.bootstrap.servers": parts.netloc, topic_option: topic}


def records_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the topic record schema."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def stream_topic(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a topic from the beginning, at most ``batch_limit`` offsets or files per batch."""
    options = kafka_options(address, "subscribe")
    if options is None:
        return stream_files(spark, address, schemas.TOPIC_RECORD_SCHEMA, batch_limit)
    # minPartitions splits the offset range of a hot topic partition across several tasks.
    reader = spark.readStream.format("kafka").options(
        **options,
        startingOffsets="earliest",
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    reader = reader.option("maxOffsetsPerTrigger", batch_limit or BATCH_OFFSETS)
    return records_from_kafka(reader.load())


def read_topic(spark: SparkSession, address: str) -> DataFrame:
    """Read all records currently in a topic as a batch DataFrame."""
    options = kafka_options(address, "subscribe")
    if options is None:
        return spark.read.schema(schemas.TOPIC_RECORD_SCHEMA).parquet(address)
    return records_from_kafka(spark.read.format("kafka").options(**options).load())


def _to_kafka_columns(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def topic_writer(messages_df: DataFrame, address: str) -> DataStreamWriter:
    """Build a writer for a stream with ``msg_key`` and ``msg_value`` columns.

    A Kafka sink writes those two columns at least once. A file sink writes all columns exactly
    once.
    """
    options = kafka_options(address, "topic")
    if options is None:
        return messages_df.writeStream.format("parquet").option("path", address)
    return _to_kafka_columns(messages_df).writeStream.format("kafka").options(**options)


def publish(messages_df: DataFrame, address: str) -> None:
    """Append a batch with ``msg_key`` and ``msg_value`` columns to a topic."""
    options = kafka_options(address, "topic")
    if options is None:
        _to_topic_records(messages_df, address).write.mode("append").parquet(address)
    else:
        _to_kafka_columns(messages_df).write.format("kafka").options(**options).save()


def _to_topic_records(messages_df: DataFrame, path: str) -> DataFrame:
    """Assign a broker-style partition, offset and arrival time, unless offsets already exist.

    Each write first reserves the next block of offsets from a commit log in the topic directory.
    """
    if "log_offset" in messages_df.columns:
        return messages_df
    offset_block = (
        CommitLog(messages_df.sparkSession, f"{path}/_offsets").mark("taken").number
    )
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return messages_df.withColumns(
        {
            "partition_id": spark_partition_id().cast("bigint"),
            "log_offset": row_index + (offset_block << _ROW_BITS),
            "arrived_at": current_timestamp(),
        }
    )
