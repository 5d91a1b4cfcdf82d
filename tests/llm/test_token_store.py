"""Test token IDs against the reference tokenizer and check storage round trips."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_empty_corpus,
    random_text,
    with_edge_case_rows,
)
from windrow.llm.kernels.elias_fano import EliasFano
from windrow.llm.kernels.segments import Segment, write_segments
from windrow.llm.kernels.tokens import Encoding
from windrow.llm.queries import byte_encoding, word_encoding
from windrow.llm.token_store import TokenStore


def reference_token_ids(encoding, texts):
    tokenizer = Tokenizer.from_str(encoding.definition)
    tokenizer.encode_special_tokens = True
    encoded = (tokenizer.encode(text or "", add_special_tokens=False) for text in texts)
    return [[*tokens.ids, encoding.end_id] for tokens in encoded]


def make_batch(texts):
    return pa.record_batch({"doc_id": range(len(texts)), "text": texts})


def tokenize_in_blocks(encoding, texts):
    blocks = encoding.blocks([make_batch(texts)])
    return [
        ids.tolist()
        for block in blocks
        for ids in np.split(block.ids, block.bounds[1:-1])
    ]


@pytest.mark.parametrize("load", [byte_encoding, word_encoding])
def test_word_cache_preserves_token_ids(load):
    fragments = [*"aZé×ßÿÞİΣ1.,'!_ \n\t\r\x1c\x85\xa0   　́日🌧", "'s", "'ll"]
    fragments += [" ", " ", " the", "<|endoftext|>", *map(chr, range(0xC0, 0x100, 3))]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(fragments, rng.integers(12))) for _ in range(20_000)]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        *(f"a{chr(code)}b {chr(code)}" for code in range(256)),
    ]
    assert load().splits_at_words
    assert tokenize_in_blocks(load(), texts) == reference_token_ids(load(), texts)


def test_unknown_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    definition = json.loads(byte_encoding().definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    encoding = Encoding.from_file(str(tmp_path / "other.json"), end_id=0)
    assert not encoding.splits_at_words
    assert tokenize_in_blocks(encoding, EDGE_CASE_TEXTS[1:]) == reference_token_ids(
        encoding, EDGE_CASE_TEXTS[1:]
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1),
    st.integers(1, 99),
    st.data(),
)
def test_elias_fano_round_trips_any_range(values, repeats, data):
    values = sorted(values * repeats)
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    assert encoded.select(start, end).tolist() == values[start:end]


def test_encoded_offsets_use_near_minimal_space():
    offsets = np.cumsum(np.random.default_rng(4).integers(1, 2_000, 100_000))
    assert 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < 2.2 + np.log2(
        1_000
    )


def test_token_store_round_trips_corpus(spark, any_paths, tmp_path):
    rows = [
        *with_edge_case_rows([random_text(seed, seed) for seed in range(300)]),
        (7, "Another text"),
    ]
    token_store = TokenStore(spark, f"file:{tmp_path}/my tokens")
    token_store.write(make_corpus(spark, rows), byte_encoding())
    (tmp_path / "my tokens/segments/0-of-a-lost-executor.ids").write_bytes(b"half")

    rows.sort(key=lambda row: (row[0], (row[1] or "").encode()))
    ids = reference_token_ids(byte_encoding(), [text for _, text in rows])
    starts = np.cumsum([0, *map(len, ids)])
    assert collect_sorted(token_store.read()) == [
        (doc_id, start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), start, doc_tokens in zip(rows, starts, ids)
    ]
    assert [token_store.find(rows[i][0]).tolist() for i in (0, 99, -1)] == [
        ids[0],
        ids[99],
        ids[-1],
    ]
    assert token_store.find(-5) is None
    with pytest.raises(FileExistsError):
        token_store.write(make_empty_corpus(spark), byte_encoding())


def test_segments_roll_over_support_large_ids_and_detect_truncation(tmp_path):
    encoding = byte_encoding()._replace(end_id=70_000)
    texts = ["a b"] * 20_000
    manifest = pa.Table.from_batches(
        write_segments(encoding, str(tmp_path), 100, [make_batch(texts)])
    )
    assert manifest["serial"].to_pylist() == [0, 1, 2]
    last_file = tmp_path / manifest["file"][-1].as_py()
    with Segment(str(tmp_path), last_file.name) as segment:
        assert [segment.find(19_999).tolist()] == reference_token_ids(encoding, ["a b"])
    last_file.write_bytes(last_file.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a whole segment"):
        Segment(str(tmp_path), last_file.name)


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    token_store = TokenStore(spark, str(tmp_path))
    token_store.write(make_empty_corpus(spark), byte_encoding())
    assert (token_store.read().collect(), token_store.find(0)) == ([], None)
