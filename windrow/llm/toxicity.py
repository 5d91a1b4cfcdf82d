"""Sentence-level toxicity scoring from document-level labels, using multiple-instance learning."""

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, struct, xxhash64

from windrow.llm.corpus import binary_labels, select_texts
from windrow.llm.kernels.noisy_or import NoisyOr
from windrow.workspace import materialize

_SCORES_SCHEMA = (
    "score double, sentences array<struct<start: int, end: int, score: double>>"
)


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` belongs to the holdout fold."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 16 << 20,
    penalty: float = 0.25,
    n_steps: int = 150,
) -> NoisyOr:
    """Fit a sentence scorer to ``labels.toxic`` (0 or 1) using noisy-OR pooling.

    Training uses a stratified sample of whole labelled documents, taken in ``doc_id`` hash order.
    It is capped at ``max_documents`` and ``max_bytes`` of text, with half of each limit per class.
    Sample weights restore the original class distribution. Features come from the text only.

    Null and conflicting labels are ignored, and duplicate rows count once. If there are no toxic
    examples, the model scores every text 0.
    """
    texts = select_texts(documents)
    sizes = texts.groupBy("doc_id").agg(F.sum(octet_length("text")).alias("size"))
    labelled = materialize(sizes.join(binary_labels(labels, "toxic"), "doc_id"))
    class_counts = dict(labelled.groupBy("label").count().collect())
    sampled_ids = {
        label: _sample_doc_ids(
            labelled.filter(col("label") == label), max_documents // 2, max_bytes // 2
        )
        for label in class_counts
    }
    sample_fraction = sum(map(len, sampled_ids.values())) / max(
        sum(class_counts.values()), 1
    )
    sample_weights = pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "label": label,
                "weight": sample_fraction * class_counts[label] / len(doc_ids),
            }
            for label, doc_ids in sampled_ids.items()
            for doc_id in doc_ids
        ],
        pa.schema({"doc_id": pa.int64(), "label": pa.int32(), "weight": pa.float64()}),
    )
    sample = texts.join(
        broadcast(documents.sparkSession.createDataFrame(sample_weights)), "doc_id"
    )
    return NoisyOr.fit(sample.distinct().toArrow().sort_by("doc_id"), penalty, n_steps)


def score_toxicity(documents: DataFrame, model: NoisyOr) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and flagged ``sentences``.

    For documents scoring at least 0.5, every sentence scoring at least 0.5 is flagged. If none
    does, the highest-scoring sentence is flagged, including ties. Each has its own ``score`` and
    spans ``text[start:end]`` in code points. Null texts and texts without words score 0.
    Duplicate rows are scored separately.
    """
    return select_texts(documents).mapInArrow(
        model.score, f"doc_id bigint, {_SCORES_SCHEMA}"
    )


def drop_toxic(
    documents: DataFrame, model: NoisyOr, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged and without a shuffle."""
    packed = select_texts(documents, struct("*").alias("own"))
    scored = packed.mapInArrow(
        model.score, f"{packed.drop('text').schema.toDDL()}, {_SCORES_SCHEMA}"
    )
    return scored.filter(col("score") < threshold).select("own.*")


def _sample_doc_ids(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> list[int]:
    eligible = labelled.filter(col("size") <= max_bytes)
    rows = eligible.orderBy(xxhash64("doc_id")).take(max_documents)
    cumulative_bytes = itertools.accumulate(row.size for row in rows)
    return [
        row.doc_id for row, total in zip(rows, cumulative_bytes) if total <= max_bytes
    ]
