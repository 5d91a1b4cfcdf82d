"""Test contamination detection against a brute-force search. Benchmark items are synthetic."""

import random
import re

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    make_corpus,
    make_empty_corpus,
    random_text,
    with_edge_case_rows,
)
from windrow.llm import decontamination
from windrow.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, width):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def test_contamination_matches_brute_force_search(spark, any_paths):
    rng = random.Random(11)

    def generate_text(n_words):
        separators = rng.choices([" ", "_", "'\n"], k=n_words)
        return "".join(rng.choice("aAbéÉ7") + separator for separator in separators)

    items = [(n, generate_text(n)) for n in (0, 2, 3, 5, 9)]
    items += [items[3], (9, generate_text(6)), (None, "one"), (20, None)]
    items.append((21, random_text("long", 60_000)[-60:]))
    rows = [
        *with_edge_case_rows([generate_text(n % 40) for n in range(200)]),
        (3, generate_text(30)),
    ]
    result_df = find_contamination(
        make_corpus(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), width=4
    )
    expected = sorted(
        (doc_id, *reference_contamination(text, items, 4)) for doc_id, text in rows
    )
    assert collect_sorted(result_df, *COLUMNS) == expected


def test_removes_only_contaminated_spans_or_documents(spark):
    benchmark = make_df(
        spark, [(1, "How many legs has a spider?"), (2, "Name it")], BENCHMARK_SCHEMA
    )
    rows = [
        (1, " Quiz: HOW many legs, has a dog? Name  it"),
        (2, "how many legs"),
        (3, None),
    ]
    documents = make_corpus(spark, rows)
    assert collect_sorted(find_contamination(documents, benchmark, 4), "spans")[-1] == (
        [(2, 6), (8, 9)],
    )
    stripped_df = cut_contaminated_spans(documents, benchmark, 4)
    filtered_df = drop_contaminated(documents, benchmark, 4)
    assert collect_sorted(stripped_df, "doc_id", "text") == [
        (1, " Quiz: dog? "),
        *rows[1:],
    ]
    assert (filtered_df.dtypes, collect_sorted(filtered_df, "doc_id", "text")) == (
        documents.dtypes,
        rows[1:],
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_hashes", lambda words: words.try_cast("array<bigint>")
    )
    documents = make_corpus(spark, [(1, "red blue green"), (2, "blue red green")])
    result_df = find_contamination(
        documents, make_df(spark, [(7, "red green")], BENCHMARK_SCHEMA)
    )
    assert collect_sorted(result_df, *COLUMNS) == [(1, 3, 0, []), (2, 3, 2, [7])]


def test_empty_tables(spark):
    empty_benchmark = make_df(spark, [], BENCHMARK_SCHEMA)
    benchmark = make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    result_df = find_contamination(make_corpus(spark, [(1, "a")]), empty_benchmark)
    assert collect_sorted(result_df, *COLUMNS) == [(1, 1, 0, [])]
    assert find_contamination(make_empty_corpus(spark), benchmark).collect() == []
