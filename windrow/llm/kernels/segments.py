"""Read and write segment files of token ids.

Files are little-endian and contain, in order: the concatenated token ids (uint16 if all fit,
otherwise uint32); the Elias-Fano encoded document offsets; each document's delta from the first
``doc_id``, also Elias-Fano encoded; and a footer. Token ids start at byte 0 so that a trainer
can memory-map them.
"""

import bisect
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from windrow.llm.kernels.elias_fano import EliasFano
from windrow.llm.kernels.text import lengths_to_offsets, byte_strings
from windrow.llm.kernels.tokens import Encoding, TokenBlock

# First doc_id, byte sizes of the two encoded sequences, bytes per token id, and magic bytes.
_FOOTER_FORMAT = "<qIIB4s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"WTK1"
_IDS_PER_BATCH = 1 << 20


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    if not urlsplit(folder).scheme:
        return fs.LocalFileSystem(), os.path.abspath(os.path.join(folder, name))
    return fs.FileSystem.from_uri(quote(f"{folder}/{name}", safe=":/@"))


def write_segments(
    encoding: Encoding, folder: str, segment_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts in ascending ``doc_id`` order into new files; yield a metadata row for each."""
    buffer, n_buffered, serial = [], 0, 0
    for block in encoding.blocks(batches):
        buffer.append(block._replace(ids=block.ids.astype(_id_dtype(block.ids))))
        n_buffered += len(block.ids)
        if n_buffered >= segment_ids:
            yield _write_segment_file(folder, serial, buffer)
            buffer, n_buffered, serial = [], 0, serial + 1
    if buffer:
        yield _write_segment_file(folder, serial, buffer)


def _id_dtype(ids: np.ndarray) -> str:
    return "<u2" if ids.max() < 1 << 16 else "<u4"


def _write_segment_file(
    folder: str, serial: int, blocks: list[TokenBlock]
) -> pa.RecordBatch:
    doc_ids = np.concatenate([block.doc_ids for block in blocks])
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(block.bounds) for block in blocks])
    )
    encoded = [
        EliasFano.of(values).to_bytes() for values in (offsets, doc_ids - doc_ids[:1])
    ]
    byte_width = max(block.ids.itemsize for block in blocks)
    # File names are unique per task attempt, so a retry never sees a partially written file.
    name = f"{doc_ids[0]}-{uuid.uuid4().hex}.ids"
    filesystem, path = _resolve_path(folder, name)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as file:
        for block in blocks:
            file.write(block.ids.astype(f"<u{byte_width}", copy=False))
        file.write(b"".join(encoded))
        file.write(
            struct.pack(
                _FOOTER_FORMAT, doc_ids[0], *map(len, encoded), byte_width, _MAGIC
            )
        )
    metadata = {
        "file": name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "serial": serial,
        "n_documents": len(doc_ids),
        "n_tokens": offsets[-1],
        "boundary_bytes": len(encoded[0]),
    }
    return pa.RecordBatch.from_pylist([metadata])


class Segment:
    """Segment file reader. Only the encoded offsets and ``doc_id`` deltas are held in memory."""

    def __init__(self, folder: str, name: str):
        filesystem, path = _resolve_path(folder, name)
        self._file = filesystem.open_input_file(path)
        footer_pos = self._file.size() - _FOOTER_BYTES
        footer = self._file.read_at(_FOOTER_BYTES, max(footer_pos, 0))
        if footer_pos < 0 or not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{path} is not a whole segment of token ids")
        self._first_doc_id, offsets_len, deltas_len, self._width, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        encoded = self._file.read_at(
            offsets_len + deltas_len, footer_pos - offsets_len - deltas_len
        )
        self._bounds = EliasFano.from_bytes(encoded[:offsets_len])
        self._distances = EliasFano.from_bytes(encoded[offsets_len:])

    def __enter__(self) -> "Segment":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def find(self, doc_id: int) -> np.ndarray | None:
        """Look up the token ids of the first ``doc_id`` match using binary search and one read."""
        n_docs = self._distances.size
        idx = bisect.bisect_left(
            range(n_docs), doc_id, key=lambda i: self._doc_ids(i, i + 1)[0]
        )
        if idx == n_docs or self._doc_ids(idx, idx + 1)[0] != doc_id:
            return None
        return self._ids(*self._bounds.select(idx, idx + 2).tolist())

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches. ``base_offset`` is the segment's global token offset."""
        offsets = self._bounds.select(0, self._bounds.size).astype(np.int64)
        splits = [
            0,
            *(np.flatnonzero(np.diff(offsets[:-1] // _IDS_PER_BATCH)) + 1),
            len(offsets) - 1,
        ]
        for start, stop in zip(splits, splits[1:]):
            batch_offsets = offsets[start : stop + 1]
            ids = byte_strings(
                self._ids(batch_offsets[0], batch_offsets[-1]),
                batch_offsets - batch_offsets[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": self._doc_ids(start, stop),
                    "start": base_offset + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": ids.cast(pa.binary()),
                }
            )

    def _doc_ids(self, start: int, stop: int) -> np.ndarray:
        return self._distances.select(start, stop).astype(np.int64) + self._first_doc_id

    def _ids(self, start: int, stop: int) -> np.ndarray:
        data = self._file.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}").astype("<u4")


def read_segments(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the documents from the segments listed in the ``file`` and ``start`` columns."""
    for batch in batches:
        for entry in batch.to_pylist():
            with Segment(folder, entry["file"]) as segment:
                yield from segment.batches(entry["start"])
