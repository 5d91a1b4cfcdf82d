"""Shingling, SuperMinHash signatures, and exact Jaccard comparison within a tile."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from windrow.llm.kernels.memory import release_memory, releasing
from windrow.llm.kernels.text import (
    GOLDEN_RATIO,
    IS_WHITESPACE,
    TextBlock,
    lengths_to_offsets,
    hash_all,
    mix64,
    spread,
    iter_text_blocks,
)
from windrow.llm.kernels.union_find import spanning_edges

_EMPTY_SLOT = np.iinfo(np.uint64).max
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_COLUMN_BATCH_SIZE = 4_096
# Word shingle sets use dozens of times more memory than the source text.
_LARGE_TILE_BYTES = 64 << 10


def shingle_hashes(block: TextBlock, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes for each text."""
    words = block.words(~IS_WHITESPACE)
    word_hashes = hash_all(words.distinct)[words.codes]
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = spread(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        word_hash = word_hashes.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )
        hashes = hashes * GOLDEN_RATIO + word_hash
    return [
        _deduplicate_sorted(row)
        for row in np.split(mix64(hashes), lengths_to_offsets(counts)[1:-1])
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def super_minhash(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a signature for each set (Ertl, "SuperMinHash", 2017).

    Each element seeds a permutation of the slots and gives the slot at rank j a candidate value
    of j plus a random fraction. Each slot keeps its minimum. An element produces few small values,
    which correlates the slots negatively and lowers the variance of the similarity estimate. Each
    Fisher-Yates step is vectorized over all elements. A set exits early once all its slots are
    filled, since later ranks cannot lower a minimum. Large sets exit after the first step.
    """
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT, np.uint64)
    rng_state = np.concatenate(sets)
    set_idx = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    is_active = np.array([len(hashes) > 0 for hashes in sets])
    for rank in range(n_slots):
        rng_state = rng_state + GOLDEN_RATIO
        rand = mix64(rng_state)
        swap_idx = rank + ((rand >> _HALF) * np.uint64(n_slots - rank) >> _HALF).astype(
            np.intp
        )
        slot = perms[row, swap_idx] if rank else swap_idx
        candidates = (rand & _LOW_HALF) | np.uint64(rank << 32)
        np.minimum.at(signatures.reshape(-1), set_idx * n_slots + slot, candidates)

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        mask = is_active[set_idx]
        if not mask.any():
            break
        rng_state = rng_state[mask]
        set_idx = set_idx[mask]
        swap_idx = swap_idx[mask]
        if rank == 0:
            row = np.arange(len(rng_state))
            perms = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), (len(row), 1)
            )
        else:
            row = row[mask]
        perms[row, swap_idx] = perms[row, rank]
    return signatures


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair with Jaccard similarity s is missed with probability (1 - s ** rows_per_band) ** n_bands.
    With the defaults, that is 1.3e-7 at 80% similarity and 3e-16 at 90%. Lower thresholds need
    fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 40
    rows_per_band: int = 5

    @releasing
    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's shingle count, 128-bit shingle set digest, and LSH bucket per band."""
        for block in iter_text_blocks(batches):
            shingle_sets = shingle_hashes(block, self.shingle_words)
            signatures = super_minhash(shingle_sets, self.n_bands * self.rows_per_band)
            buckets = mix64(np.arange(1, self.n_bands + 1, dtype=np.uint64))
            for band_row in np.split(signatures, self.rows_per_band, axis=1):
                buckets = mix64(buckets + band_row)
            offsets = np.arange(len(shingle_sets) + 1) * self.n_bands
            yield pa.record_batch(
                {
                    "doc_id": block.rows["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.ravel().view(np.int64)
                    ),
                }
            )

    @releasing
    def shingles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with a ``shingles`` column of shingle hashes."""
        for block in iter_text_blocks(batches):
            sets = [
                hashes.view(np.int64)
                for hashes in shingle_hashes(block, self.shingle_words)
            ]
            yield block.rows.drop_columns("text").append_column(
                "shingles", pa.array(sets)
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges for a tile's near-duplicates, comparing unhashed shingles."""
        edges = self._links(tile)
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return edges

    def _links(self, tile: pa.Table) -> pa.Table:
        texts = tile["text"].cast(pa.large_binary())
        rows = set(zip(tile["doc_id"].to_pylist(), texts.to_pylist()))
        vocab: dict[tuple[bytes, ...], int] = {}
        shingle_ids, sizes = [], []
        for _, text in rows:
            words = text.lower().split()
            shingle_size = min(self.shingle_words, len(words))
            shingles = set(zip(*(words[offset:] for offset in range(shingle_size))))
            shingle_ids += [
                vocab.setdefault(shingle, len(vocab)) for shingle in shingles
            ]
            sizes.append(len(shingles))
        doc_ids = np.array([doc_id for doc_id, _ in rows])
        sizes = np.array(sizes)
        overlap = _intersection_sizes(np.array(shingle_ids, np.intp), sizes)
        is_match = (overlap > 0) & (
            100 * overlap >= self.percent * (sizes[:, None] + sizes - overlap)
        )
        src, dst = np.nonzero(np.triu(is_match, 1))
        return pa.Table.from_batches([spanning_edges(doc_ids[src], doc_ids[dst])])


def _intersection_sizes(shingle_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix. The diagonal is not valid."""
    is_shared = np.bincount(shingle_ids) > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    batch_ids, columns = np.divmod(columns, _COLUMN_BATCH_SIZE)
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sizes), columns[in_batch].max() + 1), np.float32)
        incidence[rows[in_batch], columns[in_batch]] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
