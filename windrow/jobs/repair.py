"""Recover readings from quarantined messages and reingest them.

Instead of handling each corruption type separately, the repair extracts each field by name from
anywhere in the payload. This tolerates wrappers, prefixes, nonstandard quoting and truncation.
Values are never inferred: a value is accepted only if its terminator is present, and missing
fields are omitted from the repaired message.
"""

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from windrow.functions.columns import all_not_null
from windrow.functions.envelopes import unwrap_legacy_invalid
from windrow.functions.messages import NUMBER_TYPES, serialize_reading, station_key
from windrow.functions.strict_json import truncate_decimal
from windrow.operators.parsing import with_struct_fields
from windrow.operators.ranking import first_per_key
from windrow.schemas import (
    ARRIVAL_ORDER,
    PARSED_RECORD_SCHEMA,
    READING_FIELDS,
    READING_KEY,
)
from windrow.sources.tables import read_table
from windrow.stores.archive import Archive
from windrow.stores.index import LiveIndex
from windrow.streaming.ingest import StorePaths, build_central_ingest
from windrow.streaming.ordering import ArrivalQueue
from windrow.workspace import materialize, new_job_folder

# Legacy envelopes do not record the source partition or offset, so use a sentinel partition.
REPAIR_PARTITION = -1

# Case-insensitive patterns for the aliases that producers have used for each field.
_FIELD_NAME_PATTERNS = {
    "station_id": "station_?id",
    "s_no": "s_?no|seq(?:uence)?(?:_?no)?",
    "battery_status": "battery(?:_?status)?",
    "status_timestamp": "status_?timestamp",
    "humidity": "hum(?:idity)?",
    "temperature": "temp(?:erature)?",
    "wind_speed": "wind(?:_?speed)?",
}
_QUOTE_PATTERN = r"""\\*+["']"""
_NUMBER_PATTERN = rf"(?:{_QUOTE_PATTERN})?([+-]?\d++(?:\.\d++)?(?:e[+-]?\d++)?)(?:{_QUOTE_PATTERN}|\s*+[,}}])"
_TEXT_PATTERN = rf"""{_QUOTE_PATTERN}([^"'\\]*+){_QUOTE_PATTERN}"""
_STATION_KEY_PATTERN = r"^\s*+(?:station-)?(\d++)\s*+$"

# Patterns that detect each corruption type in the payload.
_DAMAGE_PATTERNS = {
    "wrapped": rf"(?s)^\s*+[^{{\s].*\{{|^\s*+\{{[^{{]*+\{{\s*+{_QUOTE_PATTERN}station_id",
    "loose_syntax": r"[{,]\s*+(?:'\w++'|\w++)\s*+:|,\s*+\}|:\s*+(?:0\d|NaN)",
    "cut_off": r"""(?s)^[^{]*+\{(?!.*\}\s*+,?\s*+\}|[^{]*\})""",
}


def _key_pattern(field: str) -> str:
    return rf"(?i)[{{,]\s*+(?:{_QUOTE_PATTERN})?(?:{_FIELD_NAME_PATTERNS[field]})(?:{_QUOTE_PATTERN})?\s*+:\s*+"


def _recover_fields(payload: Column) -> Column:
    def extract_field(field: str) -> Column:
        # A duplicated field may come from two different messages, so neither value is trusted.
        is_unique = regexp_count(payload, lit(_key_pattern(field))) == 1
        if field not in NUMBER_TYPES:
            values = regexp_extract_all(
                payload, lit(_key_pattern(field) + _TEXT_PATTERN)
            )
            return when(is_unique, get(values, 0))
        values = regexp_extract_all(payload, lit(_key_pattern(field) + _NUMBER_PATTERN))
        number = get(transform(values, truncate_decimal), 0)
        return when(is_unique, number.try_cast(NUMBER_TYPES[field]))

    return struct(*(extract_field(field).alias(field) for field in READING_FIELDS))


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Extract the recoverable fields from each ``original_value``.

    Adds the seven reading fields (null if missing), the corruption types found (``damage``), an
    ``outcome``, and a ``repaired_value`` in the standard format. The outcome is ``repaired`` if all
    fields were recovered, ``partial`` if at least the reading key was, else ``unrecoverable``. A
    missing station ID falls back to ``original_key``, since producers key messages by station.
    """
    payload = col("original_value")
    id_from_key = regexp_extract("original_key", _STATION_KEY_PATTERN, 1).try_cast(
        "bigint"
    )
    uses_key = (
        ~payload.rlike(_key_pattern("station_id"))
        & col("s_no").isNotNull()
        & id_from_key.isNotNull()
    )
    renamed_checks = [
        col(name).isNotNull() & ~payload.contains(name) for name in READING_FIELDS
    ]
    damage_checks = {
        name: payload.rlike(pattern) for name, pattern in _DAMAGE_PATTERNS.items()
    }
    damage_checks |= {
        "renamed_field": greatest(*renamed_checks),
        "id_from_key": uses_key,
    }
    damage = concat_ws(
        ",", *(when(check, name) for name, check in damage_checks.items())
    )
    outcome = (
        when(all_not_null(READING_FIELDS), "repaired")
        .when(all_not_null(READING_KEY), "partial")
        .otherwise("unrecoverable")
    )
    return (
        with_struct_fields(rejected, _recover_fields(payload))
        .withColumn("damage", damage)
        .withColumn(
            "station_id", when(uses_key, id_from_key).otherwise(col("station_id"))
        )
        .withColumn("outcome", outcome)
        .withColumn(
            "repaired_value", when(all_not_null(READING_KEY), serialize_reading())
        )
    )


def reingest_repairs(repairs: DataFrame, paths: StorePaths) -> None:
    """Reingest fully repaired records that are not already in the archive.

    Partial repairs are excluded because ingestion would archive a missing measure as 0. Each
    record keeps its original ID and arrival metadata, which republishing through a broker would
    replace, so it never overwrites a newer value in the state table.
    """
    spark = repairs.sparkSession
    complete = repairs.filter(col("outcome") == "repaired")
    candidates = materialize(first_per_key(complete, READING_KEY, ARRIVAL_ORDER))
    archived = Archive(spark, paths.archive).holdings(candidates)
    records = candidates.join(archived, list(READING_KEY), "left_anti").select(
        *ARRIVAL_ORDER,
        station_key().alias("msg_key"),
        col("repaired_value").alias("msg_value"),
    )
    queue = ArrivalQueue(spark, f"{paths.work}/repairs", PARSED_RECORD_SCHEMA)
    replace(build_central_ingest(spark, paths), queue=queue).process(
        records, f"repair_{uuid.uuid4().hex}"
    )


def parse_legacy_envelopes(envelopes: DataFrame) -> DataFrame:
    """Extract the original key and value from legacy invalid-message envelopes."""
    partition = lit(REPAIR_PARTITION).cast("bigint")
    position_cols = {"partition_id": partition, "log_offset": col("record_id")}
    unwrapped = with_struct_fields(envelopes, unwrap_legacy_invalid(col("envelope")))
    return unwrapped.drop("envelope").withColumns(position_cols)


def malformed_message_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair quarantined messages, reingest the complete ones, and return a per-message report."""
    rejected = parse_legacy_envelopes(read_table(spark, folder, "invalid_envelopes"))
    repairs = materialize(repair_messages(rejected))
    paths = StorePaths.under(new_job_folder(spark, "repair"))
    reingest_repairs(repairs, paths)
    indexed = LiveIndex(spark, paths.index).read().select("log_offset", "doc_id")
    return repairs.join(indexed, "log_offset", "left").select(
        "record_id",
        "outcome",
        "damage",
        *READING_FIELDS,
        "repaired_value",
        col("doc_id").isNotNull().alias("is_ingested"),
    )
