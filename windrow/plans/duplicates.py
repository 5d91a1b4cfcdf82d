"""Deduplication of a recorded topic: retained records, dropped duplicates and data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros, when

from windrow.functions.weather import is_rain, raises_alert
from windrow.operators.asof import asof_join
from windrow.operators.dedup import drop_recent_duplicates, deduplicate_messages
from windrow.operators.parsing import filter_valid, parse_messages, parse_valid_messages
from windrow.operators.ranking import first_per_key
from windrow.operators.recent_keys import drop_recent_keys
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import lookup_join
from windrow.schemas import ARRIVAL_ORDER, SEQUENCE_KEY, READING_KEY, RECORD_KEY
from windrow.sources.tables import read_table
from windrow.workspace import materialize

PROGRESS_EVERY = 100


def get_first_arrivals(records: DataFrame) -> DataFrame:
    """Return the first valid message per station and sequence number, with its copy count."""
    messages = parse_valid_messages(records).select(
        *READING_KEY, *ARRIVAL_ORDER, "msg_value"
    )
    readings = first_per_key(
        messages, READING_KEY, ARRIVAL_ORDER, count("*").alias("rows")
    )
    totals = (F.sum("rows").alias("copies"), count("*").alias("distinct_timestamps"))
    return first_per_key(readings, SEQUENCE_KEY, ARRIVAL_ORDER, *totals).select(
        *SEQUENCE_KEY,
        *RECORD_KEY,
        "arrived_at",
        "msg_value",
        "copies",
        "distinct_timestamps",
    )


def count_duplicates(records: DataFrame) -> DataFrame:
    """Count kept, redelivered, resent and collided rows per station.

    A duplicate is redelivered if it is an extra copy of a record, and resent if its timestamp
    matches that of the kept message. Otherwise it is a collision: a distinct reading dropped
    because its sequence number was reused.
    """
    messages = materialize(
        parse_valid_messages(records).select(*READING_KEY, *ARRIVAL_ORDER)
    )
    unique, candidates, retained = deduplicate_messages(messages)
    arrival_us = unix_micros("arrived_at")
    is_kept = struct(*RECORD_KEY) == struct(
        *(col(f"match.{name}") for name in RECORD_KEY)
    )
    outcome = (
        when(is_kept, "kept")
        .when(col("status_timestamp") == col("match.status_timestamp"), "resent")
        .otherwise("collided")
    )
    distinct_records = candidates.groupBy(*messages.columns).count()
    return (
        asof_join(distinct_records, retained, SEQUENCE_KEY, arrival_us, arrival_us)
        .select("station_id", "count", outcome.alias("outcome"))
        .union(unique.select("station_id", lit(1), lit("kept")))
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("valid_rows"),
            count_if(col("outcome") == "kept").alias("kept"),
            F.sum(col("count") - 1).alias("redelivered"),
            count_if(col("outcome") == "resent").alias("resent"),
            count_if(col("outcome") == "collided").alias("collided"),
        )
    )


def compute_progress_counters(
    records: DataFrame, interval: int = PROGRESS_EVERY
) -> DataFrame:
    """Return running station and duplicate counts after every ``interval`` kept messages."""
    messages = materialize(
        parse_valid_messages(records).select(*SEQUENCE_KEY, *ARRIVAL_ORDER)
    )
    unique, candidates, retained = deduplicate_messages(messages)
    key_cols = ["station_id", *ARRIVAL_ORDER]

    def to_deltas(df: DataFrame, kept: int, skipped: int) -> DataFrame:
        return df.select(
            *key_cols, lit(kept).alias("kept"), lit(skipped).alias("skipped")
        )

    # Count every duplicate candidate as skipped, then reclassify one as kept per retained record.
    deltas = (
        to_deltas(candidates, 0, 1)
        .union(to_deltas(retained, 1, -1))
        .groupBy(*key_cols)
        .agg(F.sum("kept").alias("kept"), F.sum("skipped").alias("skipped"))
        .union(to_deltas(unique, 1, 0))
    )
    # A station's first valid message is always kept, since it cannot be a duplicate.
    first_messages = first_per_key(
        messages.select(*key_cols), ["station_id"], ARRIVAL_ORDER
    )
    deltas = lookup_join(
        deltas, first_messages.withColumn("debut", lit(1)), key_cols, "left"
    )
    kept, skipped = col("kept"), col("skipped")
    return (
        OrderedRows.of(materialize(deltas.drop("station_id")), [], ARRIVAL_ORDER)
        .with_running_sum(processed=kept, state_keys=col("debut"), skips=skipped)
        .rows()
        .filter((kept == 1) & (col("processed") % interval == 0))
        .withColumn("duplicates_skipped", col("skips") - skipped)
        .select("processed", "arrived_at", "state_keys", "duplicates_skipped")
    )


def audit_alerts(records: DataFrame) -> DataFrame:
    """Count alerts from kept, skipped and invalid messages per station."""
    parsed = materialize(
        parse_messages(records).select(
            *SEQUENCE_KEY, *ARRIVAL_ORDER, "humidity", "reason"
        )
    )
    kept_alert_counts = (
        drop_recent_duplicates(filter_valid(parsed))
        .groupBy("station_id")
        .agg(count_if(is_rain()).alias("from_kept"))
    )
    from_skipped = col("alerts") - col("from_kept") - col("from_invalid")
    return (
        parsed.filter(raises_alert())
        .groupBy("station_id")
        .agg(count("*").alias("alerts"), count("reason").alias("from_invalid"))
        .join(kept_alert_counts, "station_id", "left")
        .fillna(0, "from_kept")
        .withColumn("from_skipped", from_skipped)
        .select("station_id", "alerts", "from_kept", "from_skipped", "from_invalid")
    )


def dedup_first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the whole topic by station and sequence number, keeping the first arrival."""
    return get_first_arrivals(read_table(spark, folder, "status_messages"))


def dedup_recent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each topic partition against its last 10,000 accepted keys."""
    return drop_recent_keys(
        parse_valid_messages(read_table(spark, folder, "status_messages"))
    )


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each station's true duplicates and readings lost to sequence number reuse."""
    return count_duplicates(read_table(spark, folder, "status_messages"))


def ingest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running ingestion counters after every 100 processed messages."""
    return compute_progress_counters(read_table(spark, folder, "status_messages"))


def alert_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rain alerts that have no corresponding stored reading."""
    return audit_alerts(read_table(spark, folder, "status_messages"))
