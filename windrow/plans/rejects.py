"""Inspect invalid messages and dead letters written by legacy producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    unix_seconds,
    when,
)

from windrow.functions.envelopes import legacy_dead_letter_error, unwrap_legacy_invalid
from windrow.functions.epoch import MINUTE, floor_div
from windrow.functions.messages import PARSE_ERROR
from windrow.operators.parsing import with_struct_fields
from windrow.operators.sessions import sessionize
from windrow.operators.skew import lookup_join
from windrow.sources.tables import read_table
from windrow.workspace import materialize

INCIDENT_GAP_S = 5 * MINUTE


def unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    """Extract each envelope's original key and message, and classify its rejection reason."""
    reason = col("reason")
    reason_class = (
        when(reason.startswith(PARSE_ERROR), "parse_error")
        .when(reason.startswith("Missing required fields"), "missing_fields")
        .when(reason.isNotNull(), "other")
    )
    return with_struct_fields(envelopes, unwrap_legacy_invalid(col("envelope"))).select(
        "record_id",
        reason.isNotNull().alias("is_readable"),
        "original_key",
        "original_value",
        reason_class.alias("reason_class"),
        "routed_ms",
    )


def group_incidents(dead_letters: DataFrame, gap_s: int = INCIDENT_GAP_S) -> DataFrame:
    """Sessionize dead letters into incidents by error message, with numbers masked."""
    masked_error = regexp_replace(
        legacy_dead_letter_error(col("envelope")), "[0-9]+", "#"
    )
    group_cols = ["error_class", "period"]
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    per_key = materialize(
        dead_letters.groupBy(
            coalesce(masked_error, lit("unreadable")).alias("error_class"),
            floor_div(unix_seconds("arrived_at"), gap_s).alias("period"),
            "msg_key",
        ).agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            count("*").alias("letters"),
        )
    )
    sessions = sessionize(
        per_key.groupBy(*group_cols).agg(*time_bounds), ["error_class"], gap_s
    )
    return (
        lookup_join(per_key, sessions.select(*group_cols, "session_no"), group_cols)
        .groupBy("error_class", "session_no")
        .agg(
            *time_bounds,
            F.sum("letters").alias("letters"),
            count_distinct("msg_key").alias("key_count"),
        )
        .drop("session_no")
    )


def invalid_envelope_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the original messages and reasons from badly escaped quarantine envelopes."""
    return unwrap_envelopes(read_table(spark, folder, "invalid_envelopes"))


def dead_letter_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group dead letters into incidents by error class and session window."""
    return group_incidents(read_table(spark, folder, "dead_letters"))
