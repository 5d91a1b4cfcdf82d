"""Test that sequence packing is valid, space-efficient and lossless."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    make_corpus,
    make_empty_corpus,
    random_text,
    with_edge_case_rows,
)
from tests.llm.test_token_store import reference_token_ids
from windrow.llm.kernels.patterns import (
    best_fit,
    enumerate_full_patterns,
    non_negative_least_squares,
    plan_layouts,
)
from windrow.llm.packing import assemble_sequences, tokenize_and_split, pack
from windrow.llm.queries import word_encoding


def count_sequences(layouts):
    return sum(layout.repeats for layout in layouts)


@pytest.mark.parametrize("seed", range(3))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    patterns = enumerate_full_patterns(60)
    demand = np.random.default_rng(seed).integers(0, 900, 61) / np.arange(1, 62) ** seed
    demand[0] = 0
    matrix = (patterns[:, :, None] == np.arange(1, 61)).sum(axis=1)
    repeats = non_negative_least_squares(patterns, demand)
    neg_gradient = matrix @ (demand[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-5
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)), st.integers(1, 60))
def test_planned_layouts_match_length_histogram(histogram, n_classes):
    packed_counts = Counter()
    for layout in plan_layouts(histogram, 50, n_classes):
        assert (
            0
            <= layout.free
            == 50 - sum(length * copies for length, copies in layout.runs)
        )
        for length, copies in layout.runs:
            packed_counts[length] += copies * layout.repeats
    assert packed_counts == Counter(histogram)


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 22: 600, 37: 1_200}
    assert count_sequences(plan_layouts(histogram, 100, 100)) == 1_200
    assert count_sequences(best_fit([], histogram, 100)) > 1_250


def test_long_tailed_corpus_packs_near_lower_bound():
    lengths = (
        np.random.default_rng(7).lognormal(6.5, 1, 100_000).astype(int).clip(1, 4_096)
    )
    layouts = plan_layouts(Counter(lengths.tolist()), 4_096, 512)
    assert count_sequences(layouts) < 1.003 * lengths.sum() / 4_096


def test_packing_round_trips_every_document(spark, any_paths):
    rows = with_edge_case_rows(
        [random_text(seed, seed % 40) for seed in range(200)] + ["same text"] * 150
    )
    packed = pack(
        tokenize_and_split(make_corpus(spark, rows), word_encoding(), 64), 64
    ).checkpoint()
    encoded = reference_token_ids(word_encoding(), [text for _, text in rows])
    assert collect_sorted(packed, "doc_id", "piece", "start", "ids") == sorted(
        (doc_id, start // 64, start, np.array(ids[start : start + 64], "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, len(ids), 64)
    )
    sequences = dict(collect_sorted(assemble_sequences(packed), "sequence_id", "ids"))
    assert list(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= sum(map(len, encoded)) / 64 + 2
    for chunk in packed.collect():
        assert (
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            == chunk.ids
        )


def test_longest_chunks_do_not_skew_partitions(spark, any_paths, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    chunks = spark.range(0, 4_000, numPartitions=8).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 10 = 0, 256, 1 + id % 7) AS length"
    )
    packed = pack(chunks, 256).withColumn("task", spark_partition_id())
    n_tokens = [total for _, total in packed.groupBy("task").sum("length").collect()]
    assert max(n_tokens) < sum(n_tokens) / 3


def test_chunks_with_duplicate_keys_get_unique_positions_and_keep_columns(
    spark, any_paths
):
    rows = [(7, 0, 16, n, f"order {n}") for n in range(6)] + [
        (None, None, 16, None, None)
    ] * 2
    chunks = make_df(
        spark, rows, "doc_id bigint, piece int, length bigint, row_id int, order string"
    )
    packed = pack(chunks, 64)
    assert packed.columns == [*chunks.columns, "sequence_id", "offset"]
    assert collect_sorted(packed, *chunks.columns) == collect_sorted(chunks)
    assert collect_sorted(packed, "sequence_id", "offset") == [
        (n // 4, n % 4 * 16) for n in range(8)
    ]


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack(
            tokenize_and_split(make_empty_corpus(spark), word_encoding(), 64), 64
        ).collect()
        == []
    )
    chunks = make_df(
        spark, [(1, 0, 65), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(chunks, 64)
