"""Elias-Fano encoding of a non-decreasing sequence, with random access."""

import struct
from typing import NamedTuple

import numpy as np

# Header fields: value count, low bits per value, and upper bit vector size in bytes.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_INTERVAL = 256


class EliasFano(NamedTuple):
    """A sequence of n values up to u, encoded in about 2 + log2(u / n) bits per value.

    The low bits of each value are packed verbatim. For the high bits, value i sets bit i + (value
    >> low_width) of the upper bit vector, so locating the i-th set bit recovers them. The position
    of every 256th set bit is sampled, at a cost of 1/8 bit per value, so a select only scans
    between the surrounding samples.
    """

    size: int
    low_width: int
    samples: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of unsigned 64-bit integers."""
        values = values.astype(np.uint64)
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(
            len(values)
        )
        upper_bits = np.zeros(positions[-1] + 1, bool)
        upper_bits[positions] = True
        return cls(
            len(values),
            width,
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
            np.packbits(upper_bits, bitorder="little"),
            np.packbits(low_bits.astype(bool), bitorder="little"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of ``to_bytes`` without decoding the values."""
        size, width, n_upper = struct.unpack_from(_HEADER_FORMAT, data)
        samples = np.frombuffer(
            data, "<u4", -(-size // _SAMPLE_INTERVAL), _HEADER_BYTES
        )
        payload = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + samples.nbytes)
        return cls(size, width, samples, payload[:n_upper], payload[n_upper:])

    def to_bytes(self) -> bytes:
        """Serialize the header, samples, upper bits and lower bits, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.size, self.low_width, len(self.upper))
        return b"".join([header, self.samples, self.upper, self.lower])

    def select(self, first: int, end: int) -> np.ndarray:
        """Decode the values at positions ``[first, end)``, reading only the surrounding bits."""
        if not 0 <= first < end <= self.size:
            raise IndexError(f"No positions {first} to {end} among {self.size}")
        start_sample, offset = divmod(first, _SAMPLE_INTERVAL)
        end_sample = -(-end // _SAMPLE_INTERVAL)
        start = int(self.samples[start_sample])
        stop = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.upper)
        )
        positions = np.flatnonzero(_unpack_bits(self.upper, start, stop))[
            offset : offset + end - first
        ]
        high = (start + positions - np.arange(first, end)).astype(np.uint64)
        width = self.low_width
        low_bits = _unpack_bits(self.lower, first * width, end * width).reshape(
            end - first, width
        )
        low = low_bits @ (np.uint64(1) << np.arange(width, dtype=np.uint64))
        return (high << np.uint64(width)) | low


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 : start % 8 + stop - start]
