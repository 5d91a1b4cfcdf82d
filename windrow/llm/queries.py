"""Queries that run each operator on a corpus folder, reporting texts and token IDs as digests."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from windrow.llm.corpus import read_corpus_table, text_or_empty
from windrow.llm.decontamination import find_contamination
from windrow.llm.kernels.minhash import SimilarityConfig
from windrow.llm.kernels.tokens import Encoding
from windrow.llm.language_model import score_likelihood, train_language_model
from windrow.llm.licences import scan_licences
from windrow.llm.line_dedup import LineIndex
from windrow.llm.near_duplicates import find_near_duplicate_groups
from windrow.llm.packing import tokenize_and_split, pack
from windrow.llm.quality import evaluate_quality
from windrow.llm.sharding import SlotMap, SlotMapStore, with_positions
from windrow.llm.token_store import TokenStore
from windrow.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from windrow.workspace import new_job_folder, store

SEQUENCE_TOKENS = 4_096


def byte_encoding(tokenizer_folder: str | None = None) -> Encoding:
    """Load the byte-level BPE encoding (EOS ID 2). The folder defaults to ``$TOKENIZER_DIR``."""
    return Encoding.from_file(
        _tokenizer_path(tokenizer_folder, "byte_bpe_50k.json"), end_id=2
    )


def word_encoding(tokenizer_folder: str | None = None) -> Encoding:
    """Load the end-of-word BPE encoding (EOS ID 1). The folder defaults to ``$TOKENIZER_DIR``."""
    return Encoding.from_file(
        _tokenizer_path(tokenizer_folder, "word_bpe_49k.json"), end_id=1
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder), SimilarityConfig(shingle_words=4)
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store and read it back, checksumming each document's tokens."""
    token_store = TokenStore(spark, new_job_folder(spark, "tokens"))
    token_store.write(_read_documents(spark, folder), byte_encoding())
    return token_store.read().withColumn("ids_crc32", crc32("ids")).drop("ids")


def shard_placement(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and position in it (``slot``), using a persisted slot map."""
    documents = _read_documents(spark, folder)
    map_store = SlotMapStore(spark, new_job_folder(spark, "slot-map"))
    version = map_store.save(SlotMap.fit(documents, n_shards))
    assigned = map_store.load(version).assign(documents)
    checksum = crc32(text_or_empty()).alias("text_crc32")
    digests = assigned.select("doc_id", "size", checksum, "shard", "virtual_slot")
    return with_positions(store(digests)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(version).alias("map_version"),
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate common lines and return each document's line counts and output text digest."""
    documents = _read_documents(spark, folder).select("doc_id", "text")
    index = LineIndex(spark, new_job_folder(spark, "line-index"))
    index.insert(documents)
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return index.strip(documents).select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and filter result, calibrated per language."""
    evaluated = evaluate_quality(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules, "stratum", "scale"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    pieces = tokenize_and_split(
        _read_documents(spark, folder), word_encoding(), SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best licence match, its line range, and all matching licence names."""
    best_match = get("matches", 0)
    licence_names = sort_array(array_distinct("matches.licence"))
    return scan_licences(_read_documents(spark, folder)).select(
        "doc_id",
        "licence",
        "dice",
        best_match.first_line.alias("first_line"),
        best_match.last_line.alias("last_line"),
        array_join(licence_names, ",").alias("all_licences"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    documents = _read_documents(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    model = train_toxicity(documents, labels.filter(~is_held_out()))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("sentences").alias("offending_sentences"),
    )


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a language model trained on the full corpus."""
    documents = _read_documents(spark, folder)
    return score_likelihood(documents, train_language_model(documents))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matching items."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    contamination = find_contamination(_read_documents(spark, folder), benchmark)
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _tokenizer_path(tokenizer_folder: str | None, name: str) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)
