"""Tokenize blocks of texts, caching results so that each distinct word is tokenized only once."""

import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from windrow.llm.kernels.memory import releasing
from windrow.llm.kernels.text import (
    TextBlock,
    lengths_to_offsets,
    byte_lookup_table,
    byte_strings,
    spread,
    iter_text_blocks,
)

_BLOCK_BYTES = 2 << 20
_MEMORY_CHUNKS = 1 << 20
_IS_GAP = byte_lookup_table(b" \n")
_IS_STOP = byte_lookup_table(b",.")
_IS_ASCII_LETTER = byte_lookup_table(
    bytes(code for code in range(128) if chr(code).isalpha())
)
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Pre-tokenizer regex used by BPE vocabularies with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class TokenBlock(NamedTuple):
    """Tokenized documents: little-endian uint32 ``ids``, with document offsets in ``bounds``."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


class Encoding(NamedTuple):
    """A Hugging Face ``tokenizers`` definition and the end-of-document token id.

    No other special token is added, and special token strings in the input are encoded as text.
    """

    definition: str
    end_id: int
    splits_at_words: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoding":
        """Load a tokenizer JSON file. Its contents are sent to the executors with the tasks."""
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        return cls(definition, end_id, _splits_at_words(json.loads(definition)))

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
        """Tokenize batches of ``doc_id`` and ``text``, preserving row order."""
        cache = None
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            if cache is None or cache.is_full():
                cache = _ChunkMemory(self)
            splits = (
                _word_boundaries(block)
                if self.splits_at_words
                else np.unique(block.bounds)
            )
            ids, chunk_offsets = cache.encode(byte_strings(block.data, splits))
            doc_offsets = chunk_offsets[np.searchsorted(splits, block.bounds)]
            yield TokenBlock(
                block.rows["doc_id"].to_numpy(),
                np.insert(ids, doc_offsets[1:], self.end_id),
                doc_offsets + np.arange(len(doc_offsets)),
            )


def _splits_at_words(definition: dict) -> bool:
    """Return whether the tokenizer is known never to emit tokens that span a word boundary."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{"type": None}]
    is_byte_level = first["type"] == "ByteLevel" and first.get("use_regex", True)
    is_word_split = (
        first.get("pattern") == {"Regex": _WORD_PATTERN}
        and first["behavior"] == "Removed"
    )
    return (
        (is_byte_level or is_word_split and first["invert"])
        and all(step["type"] == "ByteLevel" for step in rest)
        and not first.get("add_prefix_space")
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )


def _word_boundaries(block: TextBlock) -> np.ndarray:
    """Return the byte offsets at which to split a block into words.

    Splits occur at text boundaries, at a space or newline after a visible character, and at a
    comma or period after an ASCII letter.
    """
    data = block.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_GAP.take(data[1:]) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    before_punct = np.flatnonzero(_IS_STOP.take(data[1:]))
    is_boundary[before_punct + 1] = _IS_ASCII_LETTER[data[before_punct]]
    is_boundary[block.bounds] = True
    return np.flatnonzero(is_boundary)


def _spelling(tokenizer: Tokenizer) -> list[str]:
    """Build a translation table from Latin-1 characters to their normalized, pre-tokenized form.

    The pre-tokenizer never splits a plain word, so translating it skips two thirds of the work.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return [
        "".join(piece for piece, _ in split(normalize(chr(code))))
        for code in range(256)
    ]


class _ChunkMemory:
    """Per-task cache that maps text chunks to their token ids."""

    def __init__(self, encoding: Encoding):
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = (
            _spelling(self._tokenizer) if encoding.splits_at_words else None
        )
        self._chunks = pa.array([], pa.large_binary())
        self._ids = np.empty(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def is_full(self) -> bool:
        return len(self._chunks) > _MEMORY_CHUNKS or len(self._ids) > 8 * _MEMORY_CHUNKS

    def encode(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the chunks and the offsets that delimit them."""
        encoded = chunks.dictionary_encode()
        cache_idx = self._places(encoded.dictionary)
        starts = self._bounds[cache_idx]
        codes = encoded.indices.to_numpy()
        lengths = (self._bounds[cache_idx + 1] - starts)[codes]
        return self._ids[spread(starts[codes], lengths)], lengths_to_offsets(lengths)

    def _places(self, unique_chunks: pa.Array) -> np.ndarray:
        matches = (
            pc.index_in(self._chunks, value_set=unique_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_idx = np.full(len(unique_chunks), -1)
        cache_idx[matches[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(unique_chunks.take(misses))
        return cache_idx

    def _learn(self, chunks: pa.Array) -> None:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        ends = []
        for chunk in (
            chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ):
            if self._spelling and _PLAIN_WORD.fullmatch(chunk):
                ids += [token.id for token in tokenize(chunk.translate(self._spelling))]
            else:
                ids += self._tokenizer.encode(chunk, add_special_tokens=False).ids
            ends.append(len(ids))
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.array(ends, np.int64)]
        )
        self._ids = np.concatenate([self._ids, np.array(ids, "<u4")])
        self._chunks = pa.concat_arrays([self._chunks, chunks])


@releasing
def cut_pieces(
    encoding: Encoding, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split each text into pieces of ``capacity`` tokens. The last may be shorter."""
    for block in encoding.blocks(batches):
        n_pieces = -(-np.diff(block.bounds) // capacity)
        piece_idx = spread(np.zeros_like(n_pieces), n_pieces)
        offsets = np.append(
            np.repeat(block.bounds[:-1], n_pieces) + piece_idx * capacity,
            len(block.ids),
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(block.doc_ids, n_pieces),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(offsets),
                "ids": byte_strings(block.ids, offsets).cast(pa.binary()),
            }
        )
