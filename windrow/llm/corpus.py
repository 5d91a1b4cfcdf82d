"""Corpus table readers and input normalization shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from windrow.operators.skew import lookup_join
from windrow.sources.tables import table_path

# Defaults that limit the off-heap memory used by text. Existing session settings take precedence.
_BUFFER_SETTINGS = {
    # Each batch sent to Python is held in several copies, so the 64 MB default is too large.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    # Each vectored read thread retains a buffer the size of a row group's text column.
    "parquet.hadoop.vectored.io.enabled": False,
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``benchmark`` table in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.filter(col("doc_id").isNotNull())


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, followed by ``extra_cols``."""
    conf = documents.sparkSession.conf
    for name, value in _BUFFER_SETTINGS.items():
        if all(conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")):
            conf.set(name, value)
    return drop_null_doc_ids(documents).select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish different texts that share a ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring null, non-binary and conflicting labels."""
    value = col(label_col).try_cast("int")
    return (
        drop_null_doc_ids(labels)
        .filter(value.isin(0, 1))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(when(F.min(value) == F.max(value), F.min(value)).alias("label"))
        .dropna()
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, outcome: Column
) -> DataFrame:
    """Left join ``findings`` to the documents and append the fields of the ``outcome`` struct.

    ``findings`` is keyed by ``doc_id`` and ``text_hash``. ``outcome`` may reference ``text`` and
    the findings columns, which are null for unmatched documents. The input columns are packed
    into a struct during the join to avoid name collisions.
    """
    packed = select_texts(documents, text_hash(), struct("*").alias("document"))
    joined = lookup_join(packed, findings, ["doc_id", "text_hash"], "left")
    with_outcome = joined.select("document", outcome.alias("outcome"))
    added_cols = {
        name.lower() for name in with_outcome.schema["outcome"].dataType.names
    }
    passthrough_cols = (
        name for name in documents.columns if name.lower() not in added_cols
    )
    # inline() evaluates the struct once; selecting each field separately could re-evaluate it.
    return with_outcome.select(
        *(col("document")[name].alias(name) for name in passthrough_cols),
        inline(array("outcome")),
    )
