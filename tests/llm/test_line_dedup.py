"""Test incremental inserts and deletes on the line index against a full recomputation."""

import random
from collections import defaultdict

import numpy as np

from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_corpus,
    make_empty_corpus,
    sort_rows,
    random_text,
    with_edge_case_rows,
)
from windrow.llm.kernels.cuckoo import CuckooFilter
from windrow.llm.kernels.text import mix64
from windrow.llm.line_dedup import LineIndex, LineDedupConfig

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


def test_cuckoo_filter_has_no_false_negatives_after_deletes():
    keys = mix64(np.arange(200_000, dtype=np.uint64)).view(np.int64)
    members, non_members = keys[:3_800], keys[3_800:]
    cuckoo = CuckooFilter.holding(members[:3_000])
    assert cuckoo.insert(members[3_000:])
    assert cuckoo.contains(non_members).mean() < 3e-4
    cuckoo.delete(members[::2])
    reloaded = CuckooFilter(cuckoo.to_bytes())
    assert (
        reloaded.contains(members[1::2]).all()
        and reloaded.contains(members[::2]).sum() < 3
    )
    assert not reloaded.insert(non_members[:3_000])


def test_inserts_and_deletes_match_full_recomputation(spark, any_paths, tmp_path):
    rng = random.Random(5)
    line_pool = [random_text(seed, 12) for seed in range(60)] + ["é" * 39, "é" * 40, ""]
    line_pool += [f"\t {line.replace('a', 'A')}\r" for line in line_pool[:20]]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 8))) for _ in range(90)
    ]
    rows = [
        *with_edge_case_rows([*texts, "\n".join([line_pool[0]] * 20_000)]),
        (1, line_pool[0]),
        (500, line_pool[0]),
    ]

    def open_index():
        return LineIndex(spark, str(tmp_path), LineDedupConfig(n_shards=2))

    for batch in (rows[:40], rows[30:]):
        open_index().insert(make_corpus(spark, batch))
    assert collect_sorted(
        open_index().strip(make_corpus(spark, rows)), *COLUMNS
    ) == sort_rows(reference_line_dedup(rows))

    deleted_ids = {*range(60, 90), 500, 12_345}
    open_index().delete(make_corpus(spark, [(doc_id, None) for doc_id in deleted_ids]))
    remaining = [row for row in rows if row[0] not in deleted_ids]
    assert collect_sorted(
        open_index().strip(make_corpus(spark, remaining)), *COLUMNS
    ) == sort_rows(reference_line_dedup(remaining))


def test_delete_and_reinsert_at_dedup_threshold_restores_index(spark, tmp_path):
    line = random_text("notice", 12)
    documents = make_corpus(spark, [(doc_id, line) for doc_id in range(5)])
    index = LineIndex(spark, str(tmp_path))
    fifth_document = documents.filter("doc_id = 4")
    index.insert(documents)
    index.delete(fifth_document)
    assert collect_sorted(index.strip(documents), "text") == [(line,)] * 5
    index.insert(fifth_document)
    assert collect_sorted(index.counts(), "n_documents", "keeper") == [(5, 4)]
    assert collect_sorted(index.strip(documents), "text") == [("",)] * 4 + [(line,)]


def test_empty_index_drops_no_lines(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    assert collect_sorted(
        index.strip(make_corpus(spark, [(1, "x" * 50)])), *COLUMNS
    ) == [(1, "x" * 50, 1, 0)]
    index.insert(make_empty_corpus(spark))
    assert index.strip(make_empty_corpus(spark)).collect() == []
