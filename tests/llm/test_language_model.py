"""Test that the window network is normalized, uses bidirectional context and favors typical text."""

import math
import random

import numpy as np
import pytest

from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_corpus,
    make_empty_corpus,
    random_text,
    with_edge_case_rows,
)
from windrow.llm.kernels.window_network import NetworkShape, WindowNetwork
from windrow.llm.language_model import score_likelihood, train_language_model

SMALL_SHAPE = NetworkShape(reach=2, embedding=8, hidden=16, branching=8)
# A synthetic language in which an article can only be predicted from the word that follows it.
PHRASES = ["el sol", "el mar", "el pan", "la luz", "la sal", "la paz"]


def random_sentence(seed):
    return " y ".join(random.Random(seed).choices(PHRASES, k=200))


@pytest.fixture(scope="module")
def network(spark):
    rows = [(n, random_sentence(n)) for n in range(600)] + [(600, None), (600, None)]
    return train_language_model(make_corpus(spark, rows), SMALL_SHAPE)


@pytest.fixture
def random_network():
    parameters, _ = SMALL_SHAPE.layers()
    parameters[:] = np.random.default_rng(9).normal(0, 0.4, len(parameters))
    return WindowNetwork(SMALL_SHAPE, None, parameters)


def score_texts(spark, network, texts):
    scored_df = score_likelihood(make_corpus(spark, list(enumerate(texts))), network)
    return [score for _, score in collect_sorted(scored_df, "doc_id", "log_likelihood")]


@pytest.mark.parametrize("sharpness", [1, 20])
def test_log_probabilities_match_reference(random_network, sharpness):
    def log_softmax(head, hidden):
        logits = heads[head] @ hidden + biases[head, :, 0]
        return logits - np.logaddexp.reduce(logits)

    def reference_log_prob(context, unit):
        hidden = np.tanh(embeddings[context].ravel().astype(float) @ hidden_weights)
        member, group = divmod(unit, SMALL_SHAPE.branching)
        return log_softmax(-1, hidden)[group] + log_softmax(group, hidden)[member]

    _, (embeddings, hidden_weights, heads, biases) = SMALL_SHAPE.layers(
        random_network.parameters
    )
    heads *= sharpness
    samples = np.random.default_rng(3).integers(SMALL_SHAPE.n_units, size=(3_000, 5))
    contexts, units = samples[:, 1:], samples[:, 0]
    log_probs = random_network.log_probabilities(contexts, units)
    assert log_probs == pytest.approx(
        list(map(reference_log_prob, contexts, units)), abs=1e-5 * sharpness
    )


def test_probabilities_sum_to_one(random_network):
    contexts = np.tile([3, 64, 9, 20], (SMALL_SHAPE.n_units, 1))
    log_probs = random_network.log_probabilities(
        contexts, np.arange(SMALL_SHAPE.n_units)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_gradients_match_finite_differences(random_network):
    rng = np.random.default_rng(10)
    contexts = rng.integers(0, 65, (50, 4))
    units = rng.integers(0, 64, 50)
    gradient, layer_gradients = SMALL_SHAPE.layers()
    random_network.log_probabilities(contexts, units, layer_gradients)

    def compute_loss(step):
        perturbed = random_network._replace(parameters=random_network.parameters + step)
        return -perturbed.log_probabilities(contexts, units).sum()

    for layer in range(len(layer_gradients)):
        step, layer_steps = SMALL_SHAPE.layers()
        layer_steps[layer][:] = rng.normal(0, 0.003, layer_steps[layer].shape)
        assert (compute_loss(step) - compute_loss(-step)) / 2 == pytest.approx(
            gradient @ step, rel=0.02
        )


def test_score_sums_all_tokens_with_bidirectional_context(spark, network):
    correct, wrong_article, shuffled, unseen = score_texts(
        spark,
        network,
        ["el sol y la luz", "la sol y la luz", "y luz el la sol", "el sol y la xyz"],
    )
    assert correct > max(wrong_article, shuffled, unseen) + 3


def test_outperforms_unigram_baseline_on_held_out_text(spark, network):
    (score,) = score_texts(spark, network, [random_sentence("held out")])
    # Given left and right context, only the noun (one token in three) is uncertain.
    assert math.log(3) / 3 - 0.02 < -score / 599 < 0.6


def test_scores_all_edge_case_rows(spark, network):
    rows = with_edge_case_rows([random_sentence(1)])
    actual = collect_sorted(score_likelihood(make_corpus(spark, rows), network))
    assert [row[0] for row in actual] == sorted(doc_id for doc_id, _ in rows)
    assert [row[1:] for row in actual if row[0] in (1, 2, 3)] == [(0, 0.0, None)] * 3
    assert all(1 < row[3] < math.inf for row in actual if row[1])
    assert max(row[1] for row in actual) == 60_000
    assert actual[1] == pytest.approx(actual[2])


def test_tokens_outside_shortlist_are_scored_by_frequency(spark):
    frequent_words = " ".join(f"w{n}" for n in range(40))
    rows = [
        *((n, frequent_words) for n in range(10)),
        (10, "walking " * 6 + "singing " * 2),
    ]
    model = train_language_model(make_corpus(spark, rows), SMALL_SHAPE, n_listed=40)
    texts = [f"w1 {word} w2 {word}" for word in ("walking", "singing", "xqzng")]
    seen_six_times, seen_twice, unseen = score_texts(spark, model, texts)
    assert seen_six_times - seen_twice == pytest.approx(2 * math.log(3), abs=1e-4)
    assert seen_twice - unseen == pytest.approx(2 * math.log(2), abs=1e-4)


def test_shortlist_size_does_not_affect_scores(spark, large_data_paths):
    documents = make_corpus(
        spark, with_edge_case_rows([random_text(n, 300) for n in range(20)])
    )
    models = (
        train_language_model(documents, SMALL_SHAPE, n_listed)
        for n_listed in (0, 1 << 20)
    )
    join_scores, shortlist_scores = (
        collect_sorted(score_likelihood(documents, model)) for model in models
    )
    assert join_scores == [pytest.approx(row) for row in shortlist_scores]


def test_model_trained_on_empty_corpus_is_uniform(spark):
    model = train_language_model(make_empty_corpus(spark), SMALL_SHAPE)
    assert score_likelihood(make_empty_corpus(spark), model).collect() == []
    assert score_texts(spark, model, ["a b, c"]) == [
        pytest.approx(-4 * math.log(SMALL_SHAPE.n_units))
    ]
