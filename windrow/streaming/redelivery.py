"""Replay messages from a dead-letter topic into the stores where their writes failed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, from_json, timestamp_micros

from windrow.operators.parsing import parse_valid_messages, with_struct_fields
from windrow.operators.skew import lookup_join
from windrow.schemas import RECORD_KEY
from windrow.stores.rejects import DEAD_LETTER_SCHEMA, DeadLetters
from windrow.stores.table import MergeOnReadTable
from windrow.streaming.delivery import RetryingWriter
from windrow.streaming.runner import StreamRunner
from windrow.workspace import materialize, materialize_with_metrics

_DEAD_LETTER_ID_COLUMNS = [*RECORD_KEY, "routed_ms"]

log = logging.getLogger(__name__)


def parse_dead_letters(records: DataFrame) -> DataFrame:
    """Parse the original messages and their target ``stores`` from dead-letter envelopes.

    Dead letters are deduplicated, and any other records on the topic are ignored.
    """
    envelope = from_json("msg_value", DEAD_LETTER_SCHEMA)
    dead_letters = with_struct_fields(records.select("msg_key", "msg_value"), envelope)
    original_records = dead_letters.filter(col("origin").isNotNull()).select(
        *(col("origin")[name].alias(name) for name in RECORD_KEY),
        timestamp_micros("origin.arrived_us").alias("arrived_at"),
        "msg_key",
        col("original_value").alias("msg_value"),
        col("timestamp").alias("routed_ms"),
        "stores",
    )
    return parse_valid_messages(
        original_records.dropDuplicates(_DEAD_LETTER_ID_COLUMNS)
    )


class Redelivery:
    """Replays each dead letter once. A message that fails again produces a new dead letter.

    Messages keep their original arrival time, so they never overwrite a newer value in the state
    table. The table at ``path`` tracks replayed dead letters independently of the checkpoint.
    """

    def __init__(self, courier: RetryingWriter, dead_letters: DeadLetters, path: str):
        self._courier = courier
        self._dead_letters = dead_letters
        schema = ", ".join(f"{name} bigint" for name in _DEAD_LETTER_ID_COLUMNS)
        self._ledger = MergeOnReadTable(dead_letters.spark, path, schema, lambda df: df)

    def run(self, records: DataFrame, runner: StreamRunner) -> None:
        """Replay the records of a dead-letter topic."""
        runner.run(replay=runner.each_batch(records, self._process))

    def _process(self, records: DataFrame, label: str) -> None:
        if self._ledger.find(label):
            return
        pending = lookup_join(
            parse_dead_letters(records),
            self._ledger.read(),
            _DEAD_LETTER_ID_COLUMNS,
            "left_anti",
        )
        messages, metrics = materialize_with_metrics(
            pending, materialize, letters=count("*")
        )
        if (
            failed := self._courier.deliver(messages.drop("routed_ms"), label)
        ) is not None:
            self._dead_letters.store(failed, label)
        self._ledger.upsert(messages, label)
        log.info("Replayed %d letters", metrics["letters"])
