"""Test SuperMinHash against the published algorithm and duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    make_corpus,
    make_empty_corpus,
    random_text,
    with_edge_case_rows,
)
from windrow.llm.components import find_component_roots
from windrow.llm.kernels.minhash import SimilarityConfig, super_minhash
from windrow.llm.kernels.text import GOLDEN_RATIO, mix64
from windrow.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from windrow.workspace import store


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {tuple(words[i : i + shingle_size]) for i in starts} - {()}

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(doc_shingles, 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and y and 5 * len(x & y) >= 4 * len(x | y)
    ]
    roots = reference_component_roots(dict(doc_shingles), edges)
    return sorted(
        (node, len(shingles), roots[node], roots[node] == node)
        for node, shingles in doc_shingles
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice("xy")
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 3, 40, 500])
def test_early_stopping_matches_full_permutation_signature(size):
    elements = mix64(np.arange(size, dtype=np.uint64))
    n_slots = 32
    expected = [2**64] * n_slots
    for element in elements:
        draws = mix64(
            element + GOLDEN_RATIO * np.arange(1, n_slots + 1, dtype=np.uint64)
        ).tolist()
        slots = list(range(n_slots))
        for rank, draw in enumerate(draws):
            swap_idx = rank + ((draw >> 32) * (n_slots - rank) >> 32)
            slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
            expected[slots[rank]] = min(
                expected[slots[rank]], rank << 32 | draw & 0xFFFFFFFF
            )
    assert (
        super_minhash([elements[:0], elements, elements[:2]], n_slots)[1].tolist()
        == expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(2_000 * 60, dtype=np.uint64)).reshape(2_000, 60)
    left, right = (
        super_minhash(list(sets), 64) for sets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 64)


def test_link_skips_blank_texts_and_self_matches():
    rows = [(1, ""), (2, " "), (2, "a b"), (2, "a b"), (3, "A  b"), (4, "a b c")]
    tile = pa.table(dict(zip(("doc_id", "text"), zip(*rows))))
    assert SimilarityConfig().link(tile).to_pylist() == [{"node": 3, "root": 2}]
    assert SimilarityConfig().link(tile[:2]).num_rows == 0


def test_union_find_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, node) for node in range(100, 200))]
    edges += [rng.sample(range(200, 400), 2) for _ in range(120)]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    expected = reference_component_roots(range(1_000), edges).items()
    assert collect_sorted(find_component_roots(edges_df, store).table) == [
        row for row in expected if row[0] != row[1]
    ]


def test_duplicate_groups_match_brute_force(spark, any_paths):
    base = random_text("base", 150)
    chain = random_text("chain", 200).split()
    boilerplate = random_text("shared", 90)
    texts = [apply_random_edits(base, seed, seed % 6) for seed in range(60)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 9)]
    texts += [f"{boilerplate} {random_text(seed, 5 + seed)}" for seed in range(40)]
    texts += [base.upper().replace(" ", "\n ")] * 30
    random.Random(2).shuffle(texts)
    rows = [*with_edge_case_rows(texts), (5, random_text("second text of one id", 30))]
    result = find_near_duplicate_groups(
        make_corpus(spark, rows), SimilarityConfig(shingle_words=4), block_size=4
    )
    assert collect_sorted(result) == reference_near_duplicates(rows, 4)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = random_text("ten shingles", 14).split()
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[:n]) for n in (14, 12, 10)
    )
    documents = make_corpus(
        spark,
        [
            (3, ten_shingles),
            (3, ten_shingles),
            (4, eight_shingles),
            (5, six_shingles),
            (6, None),
            (7, None),
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (3, ten_shingles),
        (5, six_shingles),
        (6, None),
        (7, None),
    ]


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(make_empty_corpus(spark)).collect() == []
