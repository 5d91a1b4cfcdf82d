"""Test quality signals against a Python reference and check the calibration risk bound."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, rand

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_corpus,
    make_empty_corpus,
    random_text,
    with_edge_case_rows,
)
from windrow.llm.quality import (
    RiskControl,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    compute_quality_signals,
)

DOCUMENT_WITH_LANG_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 5 * len(repeated_positions) > len(words),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(6)
    fragments = ["a ", "b ", "A ", "é\n", "#| ", " \n", "🌧  "]
    texts = ["".join(rng.choices(fragments[: 2 + n % 6], k=n)) for n in range(150)]
    rows = with_edge_case_rows([*texts, "again " * 50_000])
    documents = make_corpus(
        spark, [(*row, None) for row in rows], DOCUMENT_WITH_LANG_SCHEMA
    )
    expected = sorted(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert (
        collect_sorted(compute_quality_signals(documents), "doc_id", *METRIC_COLUMNS)
        == expected
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 72), (3, 200), (10, 10), (950, 20_000)]
    df = make_df(spark, cases, "k bigint, n bigint")
    df = df.withColumn("p", binomial_cdf(col("k"), col("n"), 0.05))
    assert collect_sorted(df) == [
        (
            k,
            n,
            pytest.approx(
                sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
            ),
        )
        for k, n in cases
    ]


def test_false_rejection_bound_holds_per_stratum_when_stricter_cutoffs_are_favoured(
    spark,
):
    """Signals are uniform, so a cutoff c rejects a fraction 1 - c of the good population."""
    signals = spark.range(120_000).select(
        col("id").alias("doc_id"),
        (col("id") % 40).alias("stratum"),
        lit(False).alias("base_failed"),
        (rand(1) * (1 + col("id") % 40 / 200)).alias("noise"),
    )
    labels = signals.select(
        "doc_id", (col("doc_id") % 3 == 0).cast("int").alias("quality")
    )
    cutoffs = calibrate_cutoffs(
        signals, labels, RiskControl(limits={"noise": 1.0})
    ).collect()
    rejection_rates = [
        max(0, 1 - row.scale / (1 + row.stratum / 200)) for row in cutoffs
    ]
    assert len(cutoffs) == 40 and all(row.p_value <= 0.1 / 40 for row in cutoffs)
    assert 0.02 < max(rejection_rates) <= 0.05


def test_rules_apply_only_to_strata_with_enough_labels(spark):
    strata = ["en"] * 100 + [None] * 100 + ["rare"] * 20
    noisy_text = random_text("junk", 20).replace(" ", " | ")
    rows = [
        (n, random_text(n, 20) if n % 10 else noisy_text, lang)
        for n, lang in enumerate(strata)
    ]
    labels = [(n, int(n % 10 > 0)) for n in range(220)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 1),
    ]
    rows += [(300, None, "en"), (301, "too short", "new"), *[rows[201]] * 200]
    result = evaluate_quality(
        make_corpus(spark, rows, DOCUMENT_WITH_LANG_SCHEMA),
        make_df(spark, labels, LABEL_SCHEMA),
    )
    assert result.count() == len(rows)
    assert collect_sorted(result.filter("NOT kept"), "doc_id", "failed_rules") == [
        *((n, ["symbols_per_word"]) for n in range(0, 200, 10)),
        (300, []),
        (301, []),
    ]


def test_empty_tables(spark):
    empty_labels = make_df(spark, [], LABEL_SCHEMA)
    assert (
        evaluate_quality(
            make_empty_corpus(spark, DOCUMENT_WITH_LANG_SCHEMA), empty_labels
        ).collect()
        == []
    )
    documents = make_corpus(
        spark, [(1, random_text(1, 20).upper(), "en")], DOCUMENT_WITH_LANG_SCHEMA
    )
    assert collect_sorted(
        evaluate_quality(documents, empty_labels), "kept", "scale"
    ) == [(True, None)]
