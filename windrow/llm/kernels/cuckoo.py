"""A cuckoo filter (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014)."""

import numpy as np

from windrow.llm.kernels.text import mix64

_BUCKET_SLOTS = 4
_MAX_KICKS = 500
_INITIAL_LOAD = 0.75


class CuckooFilter:
    """An approximate membership filter for 64-bit hashes that supports deletion.

    A key's 16-bit fingerprint is stored in one of two buckets, and either bucket index can be
    derived from the other and the fingerprint. There are no false negatives, and the false
    positive rate is about 1 in 10,000.
    """

    def __init__(self, data: bytes):
        self._buckets = np.frombuffer(data, "<u2").reshape(-1, _BUCKET_SLOTS).copy()
        self._mask = np.uint64(len(self._buckets) - 1)

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing the given keys, with spare capacity."""
        n_buckets = 1 << int(len(keys) / _BUCKET_SLOTS / _INITIAL_LOAD).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _BUCKET_SLOTS * n_buckets))).insert(
            keys
        ):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the buckets. The bucket count is a power of two, and 0 marks an empty slot."""
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        fingerprints, *buckets = self._places(keys)
        return np.any(
            [self._buckets[bucket] == fingerprints[:, None] for bucket in buckets],
            axis=(0, 2),
        )

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow, which loses a key and requires a rebuild."""
        rng = np.random.default_rng(0)
        for fingerprint, primary, bucket in zip(*self._places(keys)):
            if self._replace(primary, 0, fingerprint):
                continue
            for _ in range(_MAX_KICKS):
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = rng.integers(_BUCKET_SLOTS)
                fingerprint, self._buckets[bucket, slot] = (
                    self._buckets[bucket, slot],
                    fingerprint,
                )
                bucket = self._other_home(bucket, np.array([fingerprint], np.uint64))[0]
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys, each of which must have been inserted."""
        for fingerprint, primary, alternate in zip(*self._places(keys)):
            if not (
                self._replace(primary, fingerprint, 0)
                or self._replace(alternate, fingerprint, 0)
            ):
                raise KeyError("A key to delete is not in the filter")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        fingerprints = (keys >> np.uint64(48)) % np.uint64(0xFFFF) + np.uint64(1)
        primary = keys & self._mask
        return fingerprints, primary, self._other_home(primary, fingerprints)

    def _other_home(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints) & self._mask)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
