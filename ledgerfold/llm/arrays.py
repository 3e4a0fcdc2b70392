"""Vectorized NumPy helpers for batches of texts: tokenization, span hashing and sliding windows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TextBlock:
    """Consecutive texts of a column in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. ``positions`` must be sorted."""
        return np.repeat(np.arange(len(self)), self.counts(positions))

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be sorted."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of True in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def piece_edges(self, cut_points: np.ndarray, max_bytes: int) -> np.ndarray:
        """Merge the text boundaries with ``cut_points`` and split oversized chunks every ``max_bytes`` bytes.

        All returned offsets are aligned to UTF-8 character boundaries.
        """
        boundaries = _sorted_union(self._between_characters(cut_points), self.offsets)
        oversized = np.flatnonzero(np.diff(boundaries) > max_bytes)
        chunk_idx, split_idx = enumerate_parts(
            (boundaries[oversized + 1] - boundaries[oversized] - 1) // max_bytes
        )
        return _sorted_union(
            boundaries,
            self._between_characters(
                boundaries[oversized[chunk_idx]] + (split_idx + 1) * max_bytes
            ),
        )

    def _between_characters(self, positions: np.ndarray) -> np.ndarray:
        for _ in range(3):
            positions = positions - ~is_utf8_char_start(self.data[positions])
        return positions


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield blocks of whole texts sized to fit the CPU cache. ``texts`` must be a binary column without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        block_offsets = offsets[start : stop + 1]
        yield TextBlock(
            slice(start, stop),
            data[block_offsets[0] : block_offsets[-1]],
            block_offsets - block_offsets[0],
        )
        start = stop


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose row ``i`` contains the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(sizes_to_offsets(lengths).astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the number of parts per item, return each part's item index and its index within that item."""
    item_idx = np.repeat(np.arange(len(counts)), counts)
    return item_idx, np.arange(len(item_idx)) - sizes_to_offsets(counts)[item_idx]


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code produced by ``factorize``."""
    return is_group_start(np.maximum.accumulate(codes))


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    codes = factorize(keys)
    return np.bincount(codes)[codes] > 1


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` for the positions covered by windows of ``width`` beginning at ``starts``."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data + (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with SplitMix64. The mapping is bijective, so distinct values never collide."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte position, preserving lexicographic order. The end is zero-padded."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, processing eight bytes at a time."""
    lane_counts = (ends - starts + 7) >> 3
    span_idx, lane_idx = enumerate_parts(lane_counts)
    positions = starts[span_idx] + 8 * lane_idx
    bytes_left = (ends[span_idx] - positions).astype(np.uint64)
    values = sliding_uint64(data)[positions] >> (
        np.uint64(64) - np.uint64(8) * np.minimum(bytes_left, np.uint64(8))
    )
    return segment_sums(
        mix64(mix64(values) + bytes_left), sizes_to_offsets(lane_counts)
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the 64-bit values between consecutive offsets, wrapping on overflow."""
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[
            offsets
        ]
    )


def hash_windows(
    hashes: np.ndarray, text_idx: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and combined hash of each window of ``width`` hashes that lies within one text."""
    n_windows = max(0, len(hashes) - width + 1)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + n_windows]
    starts = np.flatnonzero(
        text_idx[:n_windows] == text_idx[width - 1 : width - 1 + n_windows]
    )
    return starts, window_hashes[starts]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array. Return a mask of the keys found and their indices in that array."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = np.insert(left, np.searchsorted(left, right), right)
    return merged[is_group_start(merged)]
