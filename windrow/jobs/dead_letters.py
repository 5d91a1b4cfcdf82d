"""Replay legacy dead letters into the archive without duplicating readings already stored.

Legacy dead letters do not record which store failed. For Windrow's own dead letters, see
``streaming.redelivery``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from windrow.functions.envelopes import legacy_dead_letter_message
from windrow.jobs.archive import copy_archive
from windrow.operators.parsing import filter_invalid, filter_valid, parse_messages
from windrow.operators.skew import lookup_join
from windrow.schemas import ENVELOPE_RECORD_SCHEMA, READING_KEY
from windrow.sources.tables import read_table
from windrow.stores.archive import Archive
from windrow.stores.table import Table
from windrow.workspace import materialize, new_job_folder


def replay(dead_letters: DataFrame, archive: Archive, quarantine: Table) -> DataFrame:
    """Append dead-lettered readings missing from the archive, and return each record's ``outcome``.

    Each record needs a unique, ordered ``record_id`` and its message in ``original_value``. The
    outcome is ``unreadable``, ``already_archived``, ``repeat`` (duplicate of an earlier record) or
    ``replayed``. The quarantine is overwritten with the invalid records, so replay is idempotent.
    """
    parsed = materialize(parse_messages(dead_letters, "original_value"))
    valid = filter_valid(parsed)
    invalid = filter_invalid(parsed)
    archived = archive.holdings(valid).withColumn("is_archived", lit(True))
    key_lookup = (
        valid.groupBy(*READING_KEY)
        .agg(F.min("record_id").alias("first_record"))
        .join(archived, list(READING_KEY), "left")
    )
    outcome = (
        when(col("is_archived"), "already_archived")
        .when(col("record_id") > col("first_record"), "repeat")
        .otherwise("replayed")
    )
    classified = lookup_join(valid, key_lookup, READING_KEY).withColumn(
        "outcome", outcome
    )
    archive.append(classified.filter(col("outcome") == "replayed"))
    quarantine.replace(invalid)
    return classified.select("record_id", *READING_KEY, "outcome").unionByName(
        invalid.select("record_id", lit("unreadable").alias("outcome")),
        allowMissingColumns=True,
    )


def parse_legacy_dead_letters(envelopes: DataFrame) -> DataFrame:
    """Add an ``original_value`` column extracted from legacy dead-letter envelopes."""
    return envelopes.withColumn(
        "original_value", legacy_dead_letter_message(col("envelope"))
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters into a copy of the archive, and return each record's outcome."""
    dead_letters = parse_legacy_dead_letters(
        read_table(spark, data_dir, "dead_letters")
    )
    quarantine = Table(
        spark, new_job_folder(spark, "unreadable-letters"), ENVELOPE_RECORD_SCHEMA
    )
    return replay(dead_letters, copy_archive(spark, data_dir), quarantine)
