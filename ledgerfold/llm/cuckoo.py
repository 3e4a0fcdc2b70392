"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014): approximate membership with deletion."""

import random

import numpy as np

from ledgerfold.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
INITIAL_LOAD_FACTOR = 0.7
# XOR offset for each 16-bit fingerprint that maps either of its two candidate buckets to the other.
ALT_BUCKET_OFFSETS = (mix64(np.arange(1 << 16)) >> np.uint64(33)).astype(np.int32)


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit key in one of two buckets. Lookups have no false negatives."""

    def __init__(self, content: bytes) -> None:
        self._buckets = np.frombuffer(bytearray(content), np.uint16).reshape(
            -1, SLOTS_PER_BUCKET
        )
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing the keys, with spare capacity for further inserts."""
        n_buckets = (
            1 << int(len(keys) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._buckets.tobytes()

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be present. The false positive rate is about 1 in 10,000."""
        fingerprints, primary_buckets, alt_buckets = self._places(keys)
        return (
            (self._buckets[primary_buckets] == fingerprints[:, None])
            | (self._buckets[alt_buckets] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert the keys. Return False if the filter is full, in which case it has lost a key and must be rebuilt."""
        rng = random.Random(0)
        entries = zip(*(column.tolist() for column in self._places(keys)))
        return all(
            self._swap(primary, 0, fingerprint)
            or self._push(alternate, fingerprint, rng)
            for fingerprint, primary, alternate in entries
        )

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting a key that was never inserted may remove another key's fingerprint."""
        for fingerprint, primary, alternate in zip(
            *(column.tolist() for column in self._places(keys))
        ):
            if not (
                self._swap(primary, fingerprint, 0)
                or self._swap(alternate, fingerprint, 0)
            ):
                raise KeyError("the filter does not hold a key that is to be deleted")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        fingerprints = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        primary_buckets = (hashes & np.uint64(self._mask)).astype(np.int64)
        return (
            fingerprints,
            primary_buckets,
            primary_buckets ^ (ALT_BUCKET_OFFSETS[fingerprints] & self._mask),
        )

    def _push(self, bucket: int, fingerprint: int, rng: random.Random) -> bool:
        for _ in range(MAX_KICKS):
            if self._swap(bucket, 0, fingerprint):
                return True
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._buckets[bucket, slot] = (
                int(self._buckets[bucket, slot]),
                fingerprint,
            )
            bucket ^= int(ALT_BUCKET_OFFSETS[fingerprint]) & self._mask
        return False

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
