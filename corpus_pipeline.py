"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the table directory. Every
stage except the last preserves its input columns. Null, empty, very long and duplicate rows are
handled as documented by the stage's operator. Rows with a null ``doc_id`` are dropped, extra
columns do not affect processing, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from windrow.llm.corpus import read_corpus_table
from windrow.llm.decontamination import drop_contaminated
from windrow.llm.line_dedup import LineIndex
from windrow.llm.near_duplicates import drop_near_duplicates
from windrow.llm.packing import tokenize_and_split, pack
from windrow.llm.queries import SEQUENCE_TOKENS, word_encoding
from windrow.llm.toxicity import drop_toxic, is_held_out, train_toxicity
from windrow.workspace import new_job_folder, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Texts without words are kept."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, train_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate common lines across documents and update ``n_chars``. No document is dropped."""
    index = LineIndex(spark, new_job_folder(spark, "line-index"))
    index.insert(docs)
    stripped_df = index.strip(docs.select("doc_id", "text", struct("*").alias("own")))
    updated = col("own").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_dropped") > 0, updated).otherwise(col("own"))
    return stripped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (5-word shingles, 80% similarity)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words of one."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a training sequence."""
    chunks_df = tokenize_and_split(docs, word_encoding(), SEQUENCE_TOKENS)
    return pack(chunks_df, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), new_job_folder(spark, name))
    return docs
