"""Search index maintenance: backfill from the archive and migrate to a single document schema."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_if

from windrow.functions.columns import all_not_null
from windrow.operators.ranking import first_per_key
from windrow.schemas import READING_FIELDS, READING_KEY
from windrow.sources.archives import read_archive
from windrow.sources.tables import read_table, table_path
from windrow.stores.index import (
    FLAT_DOCUMENT_SCHEMA,
    INDEX_NAME,
    BulkFiles,
    flatten_documents,
    with_time_field,
)
from windrow.stores.table import Table, verify_equal
from windrow.workspace import new_job_folder

KEYED_DOCUMENT_SCHEMA = f"doc_key string, {FLAT_DOCUMENT_SCHEMA}, copies bigint"
DOCUMENTS_PER_EXPORT_FILE = 1_000

log = logging.getLogger(__name__)


class BackfillReport(NamedTuple):
    """Row counts for a backfill run."""

    rows_read: int
    refused: int
    documents: int


def backfill(index: Table, readings: DataFrame) -> BackfillReport:
    """Overwrite the index with one flat document per reading.

    Rows with a null field are rejected and counted. Readers keep seeing the old index until the
    new one is fully written and its row count is verified.
    """
    is_complete = all_not_null(READING_FIELDS)
    rows_read, rows_rejected = readings.agg(count("*"), count_if(~is_complete)).first()
    report = BackfillReport(rows_read, rows_rejected, rows_read - rows_rejected)
    index.replace(
        with_time_field(readings.filter(is_complete)),
        verify=lambda written: verify_equal(
            "documents", report.documents, written.count()
        ),
    )
    log.info("Reloaded %s: %s", index.folder.path, report)
    return report


def migrate(documents: DataFrame, index: Table, quarantine: Table) -> None:
    """Overwrite the index with one flat document per reading, keyed by its natural key.

    Deterministic keys make replays upsert documents instead of duplicating them. Documents with an
    incomplete key are quarantined. The new index is committed only if its counts reconcile with
    the source documents.
    """
    has_complete_key = all_not_null(READING_KEY)
    quarantine.replace(documents.filter(~has_complete_key))
    deduplicated = first_per_key(
        flatten_documents(documents.filter(has_complete_key)),
        READING_KEY,
        ["doc_id"],
        count("*").alias("copies"),
    )

    def reconcile_counts(written: DataFrame) -> None:
        total_copies = written.agg(F.sum("copies")).first()[0] or 0
        verify_equal(
            "documents", documents.count(), total_copies + quarantine.read().count()
        )

    keyed = deduplicated.withColumn("doc_key", concat_ws(":", *READING_KEY))
    index.replace(keyed, verify=reconcile_counts)


def export_bulk(
    readings: DataFrame, path: str, index_name: str = INDEX_NAME
) -> BulkFiles:
    """Overwrite the export at ``path`` with bulk files of all readings and their field mapping."""
    files = BulkFiles(
        readings.sparkSession, path, index_name, DOCUMENTS_PER_EXPORT_FILE
    )
    files.export(readings)
    return files


def archive_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full archive as bulk files for a search cluster, and return their lines."""
    readings = read_archive(spark, table_path(data_dir, "archive_readings"))
    return export_bulk(readings, new_job_folder(spark, "bulk-export")).read()


def index_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a search index from the full archive, and return its documents."""
    index = Table(
        spark, f"{new_job_folder(spark, 'indexes')}/{INDEX_NAME}", FLAT_DOCUMENT_SCHEMA
    )
    backfill(index, read_archive(spark, table_path(data_dir, "archive_readings")))
    return index.read()


def index_shape_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the index to flat documents with deterministic keys, and return them."""
    job_dir = new_job_folder(spark, "migrated-index")
    documents = read_table(spark, data_dir, "index_documents")
    index = Table(spark, f"{job_dir}/{INDEX_NAME}", KEYED_DOCUMENT_SCHEMA)
    migrate(documents, index, Table(spark, f"{job_dir}/quarantine", documents.schema))
    return index.read()
