"""Test that shard assignments are balanced, stable and complete."""

import zlib
from collections import Counter

import pytest

from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_corpus,
    make_empty_corpus,
    sort_rows,
    random_text,
    with_edge_case_rows,
)
from windrow.llm.corpus import read_corpus_table
from windrow.llm.queries import shard_placement
from windrow.llm.sharding import SlotMap, SlotMapStore, with_positions

ROWS = [
    (doc_id, random_text(doc_id % 1_900, 1 + doc_id % 50)) for doc_id in range(2_000)
]


def skew_ratio(assigned):
    shard_sizes = [
        size for _, size in collect_sorted(assigned.groupBy("shard").sum("size"))
    ]
    return max(shard_sizes) / min(shard_sizes)


def test_edge_case_rows_get_unique_contiguous_positions(spark, any_paths, tmp_path):
    rows = with_edge_case_rows([text for _, text in ROWS[:200]])
    documents = make_corpus(spark, rows)
    slot_map = SlotMap.fit(documents, 3)
    assigned = with_positions(slot_map.assign(documents))
    sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert collect_sorted(assigned, "doc_id", "size") == sorted(sizes)
    positions = collect_sorted(assigned, "shard", "position")
    counts = Counter(shard for shard, _ in positions)
    assert positions == [(shard, i) for shard in range(3) for i in range(counts[shard])]
    slot_map.write_shards(documents, str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == sort_rows(rows)


def test_duplicate_texts_are_colocated_unless_they_cause_skew(spark):
    hot_key_rows = [
        (doc_id, random_text("flood", 25)) for doc_id in range(2_000, 3_000)
    ]
    documents = make_corpus(spark, ROWS + hot_key_rows)
    assigned = SlotMap.fit(documents, 8).assign(documents)
    assert skew_ratio(assigned) < 1.01
    shards_per_text = (
        assigned.select("text", "shard").distinct().groupBy("text").count()
    )
    assert collect_sorted(shards_per_text.filter("count > 1")) == [
        (hot_key_rows[0][1], 8)
    ]


def test_rebalancing_limits_data_movement_and_keeps_old_versions(spark, tmp_path):
    documents = make_corpus(spark, ROWS)
    map_store = SlotMapStore(spark, str(tmp_path))
    original = SlotMap.fit(documents, 8)
    expanded = original.rebalanced(documents, 9)
    assert (map_store.save(original), map_store.save(expanded)) == (1, 2)
    assert (map_store.load(1), map_store.load()) == (original, expanded)
    moved_bytes = sum(
        expanded.slot_bytes[slot] for slot in expanded.moves_from(original)
    )
    assert moved_bytes < 1.1 * sum(expanded.slot_bytes) / 9
    assert expanded.rebalanced(documents) == expanded
    for slot_map in (expanded, expanded.rebalanced(documents, 5)):
        assert set(slot_map.shards) == set(range(slot_map.n_shards))
        assert skew_ratio(slot_map.assign(documents)) < 1.01


def test_slot_map_fitted_on_empty_corpus_assigns_new_documents(spark):
    slot_map = SlotMap.fit(make_empty_corpus(spark), 4)
    assert with_positions(slot_map.assign(make_empty_corpus(spark))).collect() == []
    assert skew_ratio(slot_map.assign(make_corpus(spark, ROWS))) < 1.3
    with pytest.raises(ValueError, match="shards"):
        slot_map.rebalanced(make_empty_corpus(spark), 0)


def test_sample_shards_are_balanced_with_correct_checksums(spark, sample_folder):
    assigned = shard_placement(spark, sample_folder)
    texts = collect_sorted(
        read_corpus_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in texts]
    assert collect_sorted(assigned, "doc_id", "text_crc32") == expected
    assert skew_ratio(assigned) < 1.01
