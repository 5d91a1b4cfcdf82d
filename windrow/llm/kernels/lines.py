"""Kernels for hashing lines and for updating and probing per-shard cuckoo filters."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from windrow.llm.kernels.cuckoo import CuckooFilter
from windrow.llm.kernels.memory import releasing
from windrow.llm.kernels.text import iter_text_blocks


@releasing
def key_lines(
    min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with one row per line, holding its 1-based number and 128-bit hash.

    Lines shorter than ``min_chars`` after stripping whitespace are skipped.
    """
    for block in iter_text_blocks(batches):
        row_indices, line_numbers, digests = [], [], []
        data = block.data.tobytes().lower()
        bounds = block.bounds.tolist()
        for row_index, (start, end) in enumerate(zip(bounds, bounds[1:])):
            for line_number, line in enumerate(data[start:end].split(b"\n"), 1):
                key = line.strip()
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    digests.append(xxhash.xxh3_128_digest(key))
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        yield (
            block.rows.drop_columns("text")
            .take(pa.array(row_indices, pa.int64()))
            .append_column("line_no", pa.array(line_numbers, pa.int32()))
            .append_column("key_high", pa.array(high))
            .append_column("key_low", pa.array(low))
        )


def edit_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's filter, inserting newly common keys and deleting those no longer common."""
    if not keys.num_rows:
        return stored
    low, was_common, is_common = (
        keys[name].to_numpy() for name in ("key_low", "was_common", "is_common")
    )
    if stored.num_rows:
        cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
        cuckoo_filter.delete(low[was_common & ~is_common])
    if not stored.num_rows or not cuckoo_filter.insert(low[is_common & ~was_common]):
        cuckoo_filter = CuckooFilter.holding(low[is_common])
    return pa.table({"shard": keys["shard"][:1], "filter": [cuckoo_filter.to_bytes()]})


def probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the lines whose keys may be in their shard's filter."""
    if not stored.num_rows or not lines.num_rows:
        return lines[:0]
    is_candidate = CuckooFilter(stored["filter"][0].as_py()).contains(
        lines["key_low"].to_numpy()
    )
    return lines.filter(is_candidate)
