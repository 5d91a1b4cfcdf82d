"""Sinks for rejected records: a quarantine for invalid messages and a dead-letter queue.

Both can be read as topics: ``msg_value`` is a JSON envelope keyed by the rejected record's
``msg_key``. The envelope's fields are also stored as columns for inspection and reprocessing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    struct,
    unix_micros,
    unix_millis,
)

from windrow.functions.envelopes import envelope, original_key
from windrow.schemas import ARRIVAL_ORDER, RECORD_KEY, TOPIC_RECORD_SCHEMA
from windrow.sources.topics import publish
from windrow.stores.table import CommitLog, Table

# Dead-letter envelope fields required for replay.
DEAD_LETTER_SCHEMA = (
    "original_value string, stores array<string>, timestamp bigint, "
    "origin struct<partition_id: bigint, log_offset: bigint, arrived_us: bigint>"
)

_REJECT_SCHEMA = f"{TOPIC_RECORD_SCHEMA}, original_key string, original_value string, routed_ms bigint"


def invalid_envelopes(invalid_df: DataFrame) -> DataFrame:
    """Build envelopes for invalid records with a ``reason`` column."""
    return _wrap_in_envelopes(invalid_df, ["reason"], envelope("reason"))


def build_dead_letter_envelopes(failed_df: DataFrame) -> DataFrame:
    """Build envelopes for records with ``error_text``, ``attempts`` and the failed ``stores``."""
    origin = struct(*RECORD_KEY, unix_micros("arrived_at").alias("arrived_us")).alias(
        "origin"
    )
    payload = envelope(col("error_text").alias("error"), "attempts", "stores", origin)
    return _wrap_in_envelopes(failed_df, ["error_text", "attempts", "stores"], payload)


def _wrap_in_envelopes(
    records_df: DataFrame, detail_cols: list[str], payload: Column
) -> DataFrame:
    return records_df.select(
        *ARRIVAL_ORDER,
        "msg_key",
        original_key().alias("original_key"),
        col("msg_value").alias("original_value"),
        unix_millis(current_timestamp()).alias("routed_ms"),
        *detail_cols,
    ).withColumn("msg_value", payload)


class _RejectSink(Table):
    """A table of envelopes that optionally publishes to a topic with at-least-once delivery."""

    def __init__(
        self, spark: SparkSession, path: str, detail_schema: str, topic: str | None
    ):
        super().__init__(spark, path, f"{_REJECT_SCHEMA}, {detail_schema}")
        self._topic = topic
        self._published = CommitLog(spark, f"{path}/_published")

    def _route(self, envelopes_df: DataFrame, label: str) -> None:
        commit = self.append(envelopes_df, label, [count("*")])
        if (
            self._topic is not None
            and any(commit.facts)
            and not self._published.find(label)
        ):
            publish(self.read([commit]).select("msg_key", "msg_value"), self._topic)
            self._published.mark(label)


class Quarantine(_RejectSink):
    """Messages that failed validation."""

    def __init__(self, spark: SparkSession, path: str, topic: str | None = None):
        super().__init__(spark, path, "reason string", topic)

    def store(self, invalid_df: DataFrame, label: str) -> None:
        """Quarantine a batch's invalid records."""
        self._route(invalid_envelopes(invalid_df), label)


class DeadLetters(_RejectSink):
    """Valid messages that could not be written to a store."""

    def __init__(self, spark: SparkSession, path: str, topic: str | None = None):
        detail_schema = "error_text string, attempts int, stores array<string>"
        super().__init__(spark, path, detail_schema, topic)

    def store(self, failed_df: DataFrame, label: str) -> None:
        """Write a batch's failed records to the dead-letter queue."""
        self._route(build_dead_letter_envelopes(failed_df), label)
