"""Publish raw weather API responses as station status messages."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from windrow.functions.columns import all_not_null
from windrow.functions.feeds import HTTP_OK, publishable_weather
from windrow.functions.messages import serialize_reading, station_key
from windrow.operators.parsing import with_struct_fields
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import lookup_join
from windrow.schemas import KEYED_MESSAGE_SCHEMA, MEASURES
from windrow.sources.tables import read_table
from windrow.sources.topics import publish
from windrow.stores.table import MergeOnReadTable
from windrow.streaming.runner import StreamRunner
from windrow.workspace import materialize, new_job_folder

POLL_INTERVAL_S = 30
NO_BATTERY = "N/A"

FEED_MESSAGE_SCHEMA = (
    f"poll_id bigint, station_id bigint, s_no bigint, {KEYED_MESSAGE_SCHEMA}"
)

log = logging.getLogger(__name__)


def classify_polls(responses: DataFrame) -> DataFrame:
    """Return each poll with its measures and ``outcome`` (``published`` or a failure reason)."""
    outcome = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != HTTP_OK, "http_error")
        .when(all_not_null(MEASURES), "published")
        .otherwise("bad_body")
    )
    return with_struct_fields(responses, publishable_weather()).select(
        "poll_id", "station_id", "polled_at", *MEASURES, outcome.alias("outcome")
    )


class FeedAdapter:
    """Publishes valid polls to a topic and counts all polls by outcome.

    Sequence numbers start at 1 for each feed and follow poll order within a batch. A batch
    replayed after a crash gets the same sequence numbers, so the ingest can deduplicate it.
    """

    def __init__(self, spark: SparkSession, counters_path: str, topic: str):
        self.outcomes: Counter[str] = Counter()
        self._topic = topic
        self._counters = MergeOnReadTable(
            spark,
            counters_path,
            "station_id bigint, sent bigint",
            lambda df: df.groupBy("station_id").agg(F.sum("sent").alias("sent")),
        )

    def run(self, responses: DataFrame, runner: StreamRunner) -> None:
        """Process a stream of raw feed responses."""
        runner.run(feeds=runner.each_batch(responses, self.process))

    def process(self, responses: DataFrame, label: str) -> None:
        """Publish one batch, then update the sequence counters."""
        if self._counters.find(label):
            return
        polls = materialize(classify_polls(responses))
        valid_polls = polls.filter(col("outcome") == "published")
        publish(self._messages(valid_polls), self._topic)
        self._counters.upsert(valid_polls.withColumn("sent", lit(1)), label)
        outcome_counts = dict(polls.groupBy("outcome").count().collect())
        self.outcomes.update(outcome_counts)
        log.info("Batch %s: %s", label, outcome_counts)

    def _messages(self, polls: DataFrame) -> DataFrame:
        sequenced_polls = (
            OrderedRows.of(polls, ["station_id"], ["polled_at", "poll_id"])
            .with_running_sum(s_no=lit(1))
            .rows()
        )
        if self._counters.exists():
            sequenced_polls = lookup_join(
                sequenced_polls, self._counters.read(), ["station_id"], "left"
            )
            sequenced_polls = sequenced_polls.withColumn(
                "s_no", col("s_no") + coalesce("sent", lit(0))
            )
        return (
            sequenced_polls.withColumn("battery_status", lit(NO_BATTERY))
            .withColumn("status_timestamp", unix_seconds("polled_at"))
            .withColumns({"msg_key": station_key(), "msg_value": serialize_reading()})
            .select("poll_id", "station_id", "s_no", "msg_key", "msg_value")
        )


def feed_adapter_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw feed responses as status messages and return the messages."""
    job_dir = new_job_folder(spark, "feed-adapter")
    adapter = FeedAdapter(spark, f"{job_dir}/counters", f"{job_dir}/topic")
    adapter.process(read_table(spark, data_dir, "feed_responses"), "landed")
    return spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(f"{job_dir}/topic")
