"""Test toxic sentence detection trained only on document labels. The insults are made-up words."""

import random

import pytest
from pyspark.sql.functions import avg

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    make_corpus,
    make_empty_corpus,
    sort_rows,
    random_text,
    with_edge_case_rows,
)
from windrow.llm.corpus import read_corpus_table
from windrow.llm.queries import toxicity_scores
from windrow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zorx", "Quuxhead", "wyrmjaw"]


def document(doc_id):
    """Return a generated text and its toxic sentence (None unless doc_id is a multiple of 4)."""
    rng = random.Random(doc_id)
    sentences = [random_text((doc_id, n), 6) for n in range(rng.randrange(1, 12))]
    toxic_sentence = (
        f"{random_text(doc_id, 3)} {rng.choice(INSULTS)}" if doc_id % 4 == 0 else None
    )
    if toxic_sentence:
        sentences.insert(rng.randrange(len(sentences)), toxic_sentence)
    return (
        "".join(sentence + rng.choice([". ", "!\n", "? "]) for sentence in sentences),
        toxic_sentence,
    )


ROWS = [(doc_id, document(doc_id)[0]) for doc_id in range(600)]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 1), LABELS[0], (600, 1), (9_999, 1)]
    labels = make_df(spark, LABELS + edge_case_labels, LABEL_SCHEMA)
    return train_toxicity(make_corpus(spark, [*ROWS, ROWS[0], (600, None)]), labels)


def test_classifies_unlabelled_documents_and_locates_toxic_sentences(spark, model):
    for row in score_toxicity(make_corpus(spark, ROWS[400:]), model).collect():
        text, toxic_sentence = document(row.doc_id)
        assert (row.score >= 0.5) == bool(toxic_sentence)
        flagged = [text[span.start : span.end] for span in row.sentences]
        assert flagged == ([toxic_sentence] if toxic_sentence else [])


def test_sentence_scores_combine_by_noisy_or(spark, model):
    texts = ["ba zorx", "ko di", "ba zorx. ko di", None, "", " ... "]
    documents = make_corpus(spark, list(enumerate(texts)))
    scores = collect_sorted(score_toxicity(documents, model), "doc_id", "score")
    first, second, combined, *no_word_scores = (score for _, score in scores)
    assert 1 - combined == pytest.approx((1 - first) * (1 - second))
    assert no_word_scores == [0, 0, 0]


def test_drops_only_toxic_rows_with_insult_at_end_of_long_text(spark, model):
    rows = with_edge_case_rows([ROWS[1][1], f"{'ba ko. ' * 20_000}zorx Quuxhead"])
    filtered = drop_toxic(documents := make_corpus(spark, rows), model)
    assert filtered.dtypes == documents.dtypes
    assert collect_sorted(filtered, "doc_id", "text") == sort_rows(
        row for row in rows if row[0] != 1
    )


def test_model_trained_on_capped_sample_is_accurate(spark):
    documents = make_corpus(spark, ROWS)
    sampled_model = train_toxicity(
        documents, make_df(spark, LABELS, LABEL_SCHEMA), 150, max_bytes=30_000
    )
    correct_predictions = score_toxicity(documents, sampled_model).filter(
        "(score >= 0.5) = (doc_id % 4 = 0)"
    )
    assert correct_predictions.count() > 0.98 * len(ROWS)


def test_model_trained_without_labels_scores_zero(spark):
    untrained = train_toxicity(
        make_empty_corpus(spark), make_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(make_empty_corpus(spark), untrained).collect() == []
    assert collect_sorted(score_toxicity(make_corpus(spark, ROWS[:1]), untrained)) == [
        (0, 0.0, [])
    ]


def test_accuracy_on_sample_holdout_set(spark, sample_folder):
    labels = read_corpus_table(spark, sample_folder, "labels")
    held_out = (
        toxicity_scores(spark, sample_folder).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6
