"""The central ingest: validate, deduplicate, and write each accepted message to every store."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from windrow.functions.epoch import MAX_EPOCH_SECONDS, MICROS_PER_SECOND, is_valid_epoch
from windrow.operators.dedup import (
    DEDUP_WINDOW_S,
    deduplicate_messages,
    split_previously_seen,
)
from windrow.operators.key_sets import KeySet
from windrow.operators.parsing import filter_invalid, filter_valid, parse_messages
from windrow.operators.ranking import OTHER
from windrow.operators.skew import estimate_task_count
from windrow.plans.dashboards import compute_battery_shares, build_drop_rate_panel
from windrow.schemas import (
    ARRIVAL_ORDER,
    SEQUENCE_KEY,
    PARSED_RECORD_SCHEMA,
    READING_FIELDS,
    RECORD_KEY,
)
from windrow.sources.tables import stream_table
from windrow.sources.topics import topic_writer
from windrow.stores.archive import Archive
from windrow.stores.index import (
    INDEX_NAME,
    BulkFiles,
    BulkReceipts,
    LiveIndex,
    line_digest,
)
from windrow.stores.kept_numbers import DedupKeyStore
from windrow.stores.rejects import DeadLetters, Quarantine, invalid_envelopes
from windrow.stores.state import StateTable
from windrow.stores.table import verify_equal
from windrow.stores.totals import RunningTotals
from windrow.streaming.delivery import (
    ConstrainedStore,
    RetryingWriter,
    Store,
    run_in_parallel,
)
from windrow.streaming.ordering import ROW_ID_COLUMNS, ArrivalQueue, Slice
from windrow.streaming.runner import StreamRunner
from windrow.workspace import new_job_folder, scratch_tables

FLUSH_INTERVAL_S = 30

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ingest:
    """Writes to the stores as if a single consumer read all partitions in arrival order.

    Replaying a batch is idempotent. Without ``dead_letters``, a persistent write failure stops
    the ingest, so the write is retried after a restart and no data is lost.
    """

    courier: RetryingWriter
    queue: ArrivalQueue
    memory: DedupKeyStore
    totals: RunningTotals
    quarantine: Quarantine
    dead_letters: DeadLetters | None
    horizon_s: int = DEDUP_WINDOW_S

    def with_stores(self, stores: Mapping[str, Store]) -> Self:
        """Return a copy of this ingest that writes to the given stores."""
        return replace(self, courier=replace(self.courier, stores=stores))

    def run(self, records: DataFrame, runner: StreamRunner, flush: bool = True) -> None:
        """Ingest a stream.

        Without ``flush``, rows ahead of a lagging partition stay buffered until the next run.
        """
        self.queue.follow(parse_messages(records), runner, self._ingest, flush)
        self._report("Stopped")

    def process(self, records: DataFrame, label: str) -> None:
        """Ingest a batch immediately, assuming no earlier records follow. Idempotent per label."""
        self.queue.put(parse_messages(records), label)
        self.queue.release(self._ingest)

    def _ingest(self, time_slice: Slice) -> None:
        """Deduplicate and write one slice, committing the deduplication state last.

        If the slice fails before that commit, it is recomputed from the same state and accepts
        the same messages. Stores that have already committed its label skip the write.
        """
        if self.memory.find(time_slice.label):
            return
        duplicate_ids = KeySet.of(self._duplicates(time_slice), ROW_ID_COLUMNS)
        with scratch_tables(time_slice.rows.sparkSession) as save:
            flagged = duplicate_ids.mark(
                time_slice.rows, "is_skipped", save
            ).withColumn("is_kept", col("reason").isNull() & ~col("is_skipped"))
            accepted = flagged.filter("is_kept")
            writes = [
                partial(self._store, accepted, time_slice.label),
                partial(
                    self.quarantine.store,
                    filter_invalid(time_slice.rows),
                    time_slice.label,
                ),
                partial(self.totals.count, flagged, time_slice.label),
            ]
            run_in_parallel(accepted.sparkSession, writes)
            self.memory.remember(accepted, time_slice.label)
        self._report(f"Stored {time_slice.label}")

    def _duplicates(self, time_slice: Slice) -> DataFrame:
        """Return the duplicate rows, reading only keys, timestamps and IDs, never payloads."""
        messages = filter_valid(time_slice.rows).select(
            *SEQUENCE_KEY, *ARRIVAL_ORDER, *ROW_ID_COLUMNS
        )
        window_us = self.horizon_s * MICROS_PER_SECOND
        previously_seen = messages.limit(0)
        stored_keys = self.memory.between(
            time_slice.first_us - window_us, time_slice.last_us + window_us
        )
        if stored_keys is not None:
            messages, previously_seen = split_previously_seen(
                messages, stored_keys, self.horizon_s
            )
        _, candidates, retained = deduplicate_messages(messages, self.horizon_s)
        return previously_seen.unionByName(
            candidates.join(retained, list(ROW_ID_COLUMNS), "left_anti")
        )

    def _store(self, accepted: DataFrame, label: str) -> None:
        if self.dead_letters is None:
            self.courier.insist(accepted, label)
        elif (failed := self.courier.deliver(accepted, label)) is not None:
            self.dead_letters.store(failed, label)

    def _report(self, event: str) -> None:
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %s", event, self.totals.current())


@dataclass(frozen=True)
class StorePaths:
    """Table paths for the central ingest. ``work`` holds its internal state."""

    state: str
    archive: str
    index: str
    quarantine: str
    dead_letters: str
    totals: str
    work: str

    @classmethod
    def under(cls, home: str, **overrides: str | None) -> "StorePaths":
        """Build paths with each table in a subdirectory of ``home``, unless overridden."""
        names = [field.name for field in fields(cls)]
        return cls(**{name: overrides.get(name) or f"{home}/{name}" for name in names})


def build_central_ingest(
    spark: SparkSession,
    paths: StorePaths,
    invalid_topic: str | None = None,
    dead_letter_topic: str | None = None,
    n_partitions: int | None = None,
) -> Ingest:
    """Build an ingest that writes to the latest-state table, the archive and the search index.

    Rejected records go to their tables and to any topics given. Passing the source's partition
    count as ``n_partitions`` lets writes begin while a backlog is still being read.
    """
    stores = {
        "state": StateTable(spark, paths.state, reads_twice=True),
        "archive": Archive(spark, paths.archive),
        "index": LiveIndex(spark, paths.index),
    }
    return Ingest(
        RetryingWriter(stores, f"{paths.work}/failed_writes"),
        ArrivalQueue(spark, f"{paths.work}/queue", PARSED_RECORD_SCHEMA, n_partitions),
        DedupKeyStore(spark, f"{paths.work}/memory"),
        RunningTotals(spark, paths.totals),
        Quarantine(spark, paths.quarantine, invalid_topic),
        DeadLetters(spark, paths.dead_letters, dead_letter_topic),
    )


def build_bulk_ingest(
    spark: SparkSession, home: str, index_name: str = INDEX_NAME
) -> Ingest:
    """Build an ingest that writes bulk files to ``home``/bulk, plus a receipt for each record.

    There is no dead-letter queue, so a failed bulk write is always retried.
    """
    stores = {
        "bulk": BulkFiles(spark, f"{home}/bulk", index_name),
        "receipts": BulkReceipts(spark, f"{home}/receipts"),
    }
    return replace(
        build_central_ingest(spark, StorePaths.under(home)), dead_letters=None
    ).with_stores(stores)


def with_date_constraint(store: Store) -> Store:
    """Wrap a store to reject messages whose timestamp is outside the supported date range."""
    error_message = f"status_timestamp is outside 0..{MAX_EPOCH_SECONDS}"
    return ConstrainedStore(store, is_valid_epoch("status_timestamp"), error_message)


def ingest_topic_table(ingest: Ingest, data_dir: str) -> None:
    """Run a new ingest over the ``status_messages`` table in ``data_dir``."""
    spark = ingest.memory.spark
    runner = StreamRunner(new_job_folder(spark, "progress"))
    ingest.run(stream_table(spark, data_dir, "status_messages"), runner)


def central_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into empty stores and return the archive."""
    paths = StorePaths.under(new_job_folder(spark, "central-ingest"))
    ingest_topic_table(build_central_ingest(spark, paths), data_dir)
    return Archive(spark, paths.archive).read().select(*READING_FIELDS, "reading_date")


def ingest_to_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and compute both dashboard panels from the resulting index."""
    paths = StorePaths.under(new_job_folder(spark, "ingest-to-dashboards"))
    ingest = build_central_ingest(spark, paths)
    ingest_topic_table(ingest, data_dir)
    documents = LiveIndex(spark, paths.index).read()
    verify_equal("documents", ingest.totals.current().processed, documents.count())
    battery_panel = compute_battery_shares(documents).select(
        lit("battery"),
        "battery_status",
        "is_other",
        "documents",
        lit(None),
        "share_pct",
    )
    drop_rate_panel = build_drop_rate_panel(documents).select(
        lit("drops"),
        "bucket",
        col("bucket") == OTHER,
        "received",
        "attempts",
        "drop_rate_pct",
    )
    return battery_panel.union(drop_rate_panel).toDF(
        "panel", "bucket", "is_other", "documents", "attempts", "pct"
    )


def dead_letter_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an index that requires valid dates and return the dead letters."""
    paths = StorePaths.under(new_job_folder(spark, "dead-letters"))
    index = with_date_constraint(LiveIndex(spark, paths.index))
    ingest = build_central_ingest(spark, paths).with_stores({"index": index})
    ingest_topic_table(ingest, data_dir)
    return ingest.dead_letters.read().select(
        *RECORD_KEY,
        "original_key",
        "original_value",
        "attempts",
        "error_text",
        "routed_ms",
    )


def live_index_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted messages as bulk files and return each record's action and document lines."""
    ingest = build_bulk_ingest(spark, new_job_folder(spark, "bulk"))
    ingest_topic_table(ingest, data_dir)
    return reconcile_bulk_lines(**ingest.courier.stores)


def reconcile_bulk_lines(bulk: BulkFiles, receipts: BulkReceipts) -> DataFrame:
    """Return each record's action and document lines, raising if files and receipts differ.

    Payloads are shuffled only once. Partitioning by digest causes no skew, since a payload is
    accepted at most once per deduplication window.
    """
    bulk_lines = bulk.read().select("action_line", "document_line")
    expected = receipts.read()
    digest = line_digest(col("document_line"))
    n_tasks = estimate_task_count(expected)
    signed_counts = expected.select("digest", lit(-1).alias("count")).union(
        bulk_lines.select(digest, lit(1))
    )
    count_diffs = (
        signed_counts.repartition(n_tasks, "digest")
        .groupBy("digest")
        .agg(F.sum("count").alias("n"))
    )
    verify_equal(
        "lost, altered or doubled documents", 0, count_diffs.filter("n != 0").count()
    )
    distinct_lines = (
        bulk_lines.repartition(n_tasks, digest).withColumn("digest", digest).distinct()
    )
    partitioned_receipts = expected.repartition(n_tasks, "digest").hint("shuffle_hash")
    return distinct_lines.join(partitioned_receipts, "digest").select(
        *RECORD_KEY, *bulk_lines.columns
    )


def invalid_message_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish invalid messages to a separate topic as error envelopes and return the envelopes."""
    job_dir = new_job_folder(spark, "invalid-messages")
    records = stream_table(spark, data_dir, "status_messages")
    envelopes = invalid_envelopes(filter_invalid(parse_messages(records)))
    StreamRunner(f"{job_dir}/progress").run(
        invalid=topic_writer(envelopes, f"{job_dir}/invalid")
    )
    return (
        spark.read.schema(envelopes.schema)
        .parquet(f"{job_dir}/invalid")
        .select(*RECORD_KEY, "original_key", "original_value", "reason", "routed_ms")
    )
