"""Vectorized word splitting and hashing over blocks of texts stored as contiguous bytes."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from windrow.llm.kernels.memory import release_memory

BLOCK_BYTES = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that is True for each byte value in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")
IS_WORD_BYTE = byte_lookup_table(
    bytes(code for code in range(256) if code > 127 or chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_all(items: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``data``, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """The dictionary-encoded words of a block, in order. Word ``i`` is ``distinct[codes[i]]``."""

    distinct: list[bytes]
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Word offsets per row: row ``r`` contains ``codes[bounds[r] : bounds[r + 1]]``.
    bounds: np.ndarray


class TextBlock(NamedTuple):
    """A batch of rows, with concatenated UTF-8 texts in ``data`` and byte offsets in ``bounds``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def words(self, class_table: np.ndarray) -> Words:
        """Split texts into maximal runs of the same nonzero byte class, lowercasing A-Z."""
        byte_class = class_table.take(self.data)
        is_boundary = np.ones(len(byte_class) + 1, bool)
        is_boundary[1:-1] = byte_class[1:] != byte_class[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = byte_class[boundaries[:-1]] != 0
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        word_bytes = np.frombuffer(
            self.data[byte_class != 0].tobytes().lower(), np.uint8
        )
        encoded = byte_strings(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = encoded.indices.to_numpy()
        return Words(
            distinct, codes, starts, ends, np.searchsorted(starts, self.bounds)
        )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split batches with non-null ``text`` into blocks of at most ``block_bytes`` plus one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["text"].cast(pa.large_binary())
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data or b"", np.uint8)
        block_ids = (offsets[:-1] + _ROW_BYTES * np.arange(len(texts))) // block_bytes
        splits = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
        for start, stop in zip(splits, splits[1:]):
            bounds = offsets[start : stop + 1]
            yield TextBlock(
                batch.slice(start, stop - start),
                data[bounds[0] : bounds[-1]],
                bounds - bounds[0],
            )
    release_memory()
