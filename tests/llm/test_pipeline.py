"""End-to-end pipeline tests with injected cases. The insult and benchmark item are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table, append_parquet_file, collect_sorted
from tests.llm.corpora import make_corpus, sort_rows, random_text, with_edge_case_rows
from tests.llm.test_token_store import reference_token_ids
from windrow.llm.queries import word_encoding
from windrow.workspace import store

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = random_text("footer", 55)
QUESTION = random_text("question", 14)


def make_document_rows(rows):
    return [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in rows
    ]


def write_corpus_tables(folder, rows, labels, benchmark_items):
    append_parquet_file(
        folder / "documents.parquet",
        make_arrow_table(make_document_rows(rows), DOCUMENT_SCHEMA),
    )
    append_parquet_file(
        folder / "labels.parquet", make_arrow_table(labels, "doc_id bigint, toxic int")
    )
    append_parquet_file(
        folder / "benchmark.parquet",
        make_arrow_table(benchmark_items, "item_id bigint, text string"),
    )
    return str(folder)


@pytest.fixture
def tables(spark, tmp_path):
    rows = [
        (n, f"{random_text(n, 20)}. {'you zorx' * (n % 3 == 0)}") for n in range(150)
    ]
    return write_corpus_tables(
        tmp_path, rows, [(n, int(n % 3 == 0)) for n in range(150)], [(1, QUESTION)]
    )


def test_each_stage_removes_only_its_target_content(spark, tables):
    texts = [random_text(("clean", n), 120) for n in range(12)]
    texts[1] += ". you zorx!"
    texts[8], texts[9] = texts[7].replace(" ", "  "), f"{texts[7]} and more"
    texts[10] += f" {QUESTION}"
    cleaned = with_edge_case_rows([*texts[:6], f"{texts[6]}\n{FOOTER}", *texts[7:]])
    rows = [(n, f"{text}\n{FOOTER}" if 2 <= n <= 5 else text) for n, text in cleaned]
    expected = [
        [row for row in rows if row[0] != 1],
        [row for row in cleaned if row[0] != 1],
        [row for row in set(cleaned) if row[0] not in (1, 8, 9, 16)],
        [row for row in set(cleaned) if row[0] not in (1, 8, 9, 16, 10)],
    ]
    stage_df = input_df = make_corpus(spark, make_document_rows(rows), DOCUMENT_SCHEMA)
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        stage_df = store(stage(spark, stage_df, tables))
        assert stage_df.dtypes == input_df.dtypes
        assert collect_sorted(stage_df, *input_df.columns[:5]) == sort_rows(
            make_document_rows(expected_rows)
        ), name

    chunks = collect_sorted(
        corpus_pipeline.pack_sequences(spark, stage_df, tables),
        "doc_id",
        "piece",
        "ids",
    )
    ids = reference_token_ids(
        word_encoding(), [text for _, text in sort_rows(expected[-1])]
    )
    assert (
        b"".join(chunk[2] for chunk in chunks)
        == np.concatenate(ids).astype("<u4").tobytes()
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_tables(tmp_path, [], [], [])).collect()
        == []
    )
