"""Fault injection scenarios for recovery from ingest crashes and store failures."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    pmod,
    unix_seconds,
    when,
)

from windrow.filesystem import Folder
from windrow.functions.epoch import DAY, HOUR
from windrow.sources.tables import read_table
from windrow.sources.topics import publish, read_topic, stream_topic
from windrow.stores.archive import Archive
from windrow.stores.index import LiveIndex
from windrow.stores.kept_numbers import DedupKeyStore
from windrow.stores.state import StateTable
from windrow.stores.table import verify_equal
from windrow.streaming.delivery import ConstrainedStore
from windrow.streaming.ingest import (
    StorePaths,
    build_central_ingest,
    ingest_topic_table,
    with_date_constraint,
)
from windrow.streaming.redelivery import Redelivery, parse_dead_letters
from windrow.streaming.runner import StreamRunner
from windrow.workspace import new_job_folder


class PlannedCrash(Exception):
    """Raised to simulate an ingest crash."""


class CrashingStateStore(DedupKeyStore):
    """Crashes the ingest after a slice is written to all stores but before it is committed."""

    def remember(self, accepted: DataFrame, label: str) -> None:
        """Raise ``PlannedCrash`` instead of saving the deduplication keys."""
        raise PlannedCrash(label)


def _count_per_station(df: DataFrame, count_column: str) -> DataFrame:
    # The index preserves null station IDs, which are treated as 0 everywhere else.
    return (
        df.fillna(0, "station_id")
        .groupBy("station_id")
        .agg(count("*").alias(count_column))
    )


def compute_store_totals(spark: SparkSession, paths: StorePaths) -> DataFrame:
    """Return each station's archive count, index count and latest value, or null where missing."""
    state = StateTable(spark, paths.state).read()
    latest_values = state.select(
        col("entry_key").try_cast("bigint").alias("station_id"),
        col("entry_value").alias("latest_value"),
    )
    return (
        _count_per_station(Archive(spark, paths.archive).read(), "archived")
        .join(
            _count_per_station(LiveIndex(spark, paths.index).read(), "indexed"),
            "station_id",
            "full",
        )
        .join(latest_values, "station_id", "full")
    )


def simulate_restart(records: DataFrame, job_dir: str) -> StorePaths:
    """Replay records into new stores under ``job_dir``, simulating partition lag and a crash.

    Initially, half of the partitions deliver a third of the time range and the others two thirds.
    The ingest crashes while writing the rows below the watermark. After the restart, it replays
    that slice and then reads the remaining records in several batches, fast partitions first.
    """
    spark = records.sparkSession
    paths = StorePaths.under(job_dir)
    topic = f"{job_dir}/topic"
    arrival_s = unix_seconds("arrived_at")
    parity = pmod("partition_id", lit(2))
    quantiles = (
        percentile_approx(arrival_s, fraction, 100) for fraction in (1 / 3, 2 / 3)
    )
    slow_cutoff, fast_cutoff, slow_parity = records.agg(
        *quantiles, min_by(parity, arrival_s)
    ).first()
    is_slow = parity == lit(slow_parity)
    is_early = arrival_s <= when(is_slow, slow_cutoff).otherwise(fast_cutoff)
    runner = StreamRunner(f"{job_dir}/progress")

    publish(records.filter(is_early), topic)
    ingest = build_central_ingest(spark, paths)
    with suppress(PlannedCrash):
        crashing_ingest = replace(
            ingest, memory=CrashingStateStore(spark, ingest.memory.folder.path)
        )
        crashing_ingest.run(stream_topic(spark, topic), runner, flush=False)
    for partition_filter in (~is_slow, is_slow):
        publish(records.filter(~is_early & partition_filter), topic)
    files_per_batch = max(len(Folder(spark, topic).names()) // 3, 1)
    build_central_ingest(spark, paths).run(
        stream_topic(spark, topic, files_per_batch), runner
    )
    return paths


def central_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the ingest, then return totals showing that the stores are consistent."""
    records = read_table(spark, data_dir, "status_messages")
    return compute_store_totals(
        spark, simulate_restart(records, new_job_folder(spark, "restart"))
    )


def ingest_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest's running totals per minute after simulated partition lag and a crash."""
    records = read_table(spark, data_dir, "status_messages")
    paths = simulate_restart(records, new_job_folder(spark, "running-totals"))
    ingest = build_central_ingest(spark, paths)
    totals = ingest.totals.current()
    verify_equal(
        "archived readings",
        totals.processed,
        Archive(spark, paths.archive).read().count(),
    )
    verify_equal(
        "state keys", totals.state_keys, StateTable(spark, paths.state).read().count()
    )
    verify_equal(
        "quarantined records", totals.invalid, ingest.quarantine.read().count()
    )
    return ingest.totals.by_minute()


def store_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with rejected writes and a nightly index outage, then replay the dead letters."""
    job_dir = new_job_folder(spark, "store-failures")
    paths = StorePaths.under(job_dir)
    dlq_topic = f"{job_dir}/dead-letter-topic"
    Folder(spark, dlq_topic).make()
    ingest = build_central_ingest(spark, paths, f"{job_dir}/invalid-topic", dlq_topic)
    healthy_stores = ingest.courier.stores
    is_index_up = pmod(unix_seconds("arrived_at"), lit(DAY)) >= HOUR
    failing_stores = {
        "archive": with_date_constraint(healthy_stores["archive"]),
        "index": ConstrainedStore(
            healthy_stores["index"], is_index_up, "The index is down for the night"
        ),
    }
    ingest_topic_table(
        ingest.with_stores({**healthy_stores, **failing_stores}), data_dir
    )
    pre_replay_counts = _count_per_station(
        Archive(spark, paths.archive).read(), "archived_before"
    )
    dlq_counts = _count_per_station(
        parse_dead_letters(read_topic(spark, dlq_topic)), "dead_lettered"
    )

    redelivery = Redelivery(
        ingest.courier, ingest.dead_letters, f"{paths.work}/replayed"
    )
    redelivery.run(stream_topic(spark, dlq_topic), StreamRunner(f"{job_dir}/progress"))
    return (
        compute_store_totals(spark, paths)
        .join(dlq_counts, "station_id", "left")
        .join(pre_replay_counts, "station_id", "left")
        .select("station_id", "dead_lettered", "archived_before", "archived", "indexed")
        .fillna(0)
    )
