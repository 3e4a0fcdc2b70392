"""Shingle sets and their parity sketches.

Each shingle flips one bit of a sketch. Shingles common to two sets cancel out, so the Hamming distance between
their sketches is at most the size of their symmetric difference. If the sketches are split into more blocks than
the maximum allowed difference, two similar sets must therefore match exactly on at least one block.

A block holds only a few shingles, so narrow blocks from unrelated texts would often collide. The sketch used for
the join therefore has one bit per possible shingle hash, and each block is stored as the XOR of the hashes of its
set bits. A dense sketch with four bits per shingle then filters the candidates by Hamming distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ledgerfold.llm.arrays import (
    TextBlock,
    enumerate_parts,
    hash_spans,
    hash_windows,
    is_space,
    lower_ascii,
    mix64,
    sizes_to_offsets,
    is_group_start,
    segment_sums,
)

# Extra blocks let each document drop its most frequent ones, such as empty blocks and boilerplate.
SPARE_BLOCKS = 0.25
# With fewer blocks, a short text's shingles could hash to so few of them that it would have to join on empty blocks.
MIN_BLOCKS = 32


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``threshold`` or more."""

    words: int
    threshold: Fraction

    def max_difference(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two similar sets, given the sum of their sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return combined_sizes * ratio.numerator // ratio.denominator

    def max_partner(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the size of the largest set that can be similar to a set of each given size."""
        return sizes * self.threshold.denominator // self.threshold.numerator

    def shingle_sets(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
        starts, ends = block.runs(~is_space(block.data))
        word_hashes = hash_spans(lower_ascii(block.data), starts, ends)
        n_words = block.counts(starts)
        shingles = hash_windows(word_hashes, block.owners(starts), self.words)[1]
        sizes = np.maximum(n_words - self.words + 1, 0)

        short = np.flatnonzero((n_words > 0) & (sizes == 0))
        text_idx, positions = enumerate_parts(n_words[short])
        pos_hashes = mix64(
            word_hashes[sizes_to_offsets(n_words)[short[text_idx]] + positions]
            + mix64(positions)
        )
        shingles = np.insert(
            shingles,
            sizes_to_offsets(sizes)[short],
            segment_sums(pos_hashes, sizes_to_offsets(n_words[short])),
        )
        sizes[short] = 1

        offsets = sizes_to_offsets(sizes)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        distinct = is_group_start(shingles)
        distinct[offsets[:-1][sizes > 0]] = True
        return shingles[distinct], np.diff(sizes_to_offsets(distinct)[offsets])

    def block_keys(
        self, shingles: np.ndarray, sizes: np.ndarray, parity: int
    ) -> tuple[np.ndarray, ...]:
        """Compute join keys for the blocks of each set's sketch in its even or odd size band.

        A pair is joined in the band of its larger set. Bands are wide enough that any larger match is in a set's own
        band or the next, so a set belongs to at most one band of each parity. Returns the flattened keys, the key
        count per set, and how many more keys each set may drop: similar sets still share a key if each drops that
        many leading keys under any common ordering. The lowest bit of a key is the parity.
        """
        max_match_sizes = self.max_partner(sizes)
        upper_bounds = self._band_tops(int(max_match_sizes.max(initial=0)))
        own_band = np.searchsorted(upper_bounds, sizes)
        last_band = np.searchsorted(upper_bounds, max_match_sizes)
        band = np.where(own_band % 2 == parity, own_band, last_band)
        max_diff = self.max_difference(
            sizes + np.minimum(max_match_sizes, upper_bounds[band])
        )
        # A set with a maximum difference of zero matches only exact duplicates, which are detected by digest.
        in_band = (band % 2 == parity) & (max_diff > 0)
        target_blocks = (
            self.max_difference(2 * upper_bounds[band]) * (1 + SPARE_BLOCKS)
        ).astype(np.int64) + 2
        n_blocks = in_band * np.maximum(target_blocks, MIN_BLOCKS)

        bits = shingles[np.repeat(in_band, sizes)]
        block_hashes = _xor_into_words(bits, mix64(bits), sizes * in_band, n_blocks)
        set_idx, block_idx = enumerate_parts(n_blocks)
        keys = (
            mix64(block_hashes + mix64(band[set_idx] << 32 | block_idx)).view(np.int64)
            & -2
            | parity
        )

        # Empty blocks are the most frequent keys, so each set drops them in order, up to its number of spare blocks.
        n_spare = np.maximum(n_blocks - max_diff - 1, 0)
        is_empty = block_hashes == 0
        empty_cumsum = sizes_to_offsets(is_empty)
        dropped = is_empty & (
            empty_cumsum[:-1] - empty_cumsum[sizes_to_offsets(n_blocks)[set_idx]]
            < n_spare[set_idx]
        )
        n_dropped = np.bincount(set_idx[dropped], minlength=len(sizes))
        return keys[~dropped], n_blocks - n_dropped, n_spare - n_dropped

    def merge_similar(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge the clusters of similar sets, keeping the smaller label, and return the updated labels.

        Pairs that already share a label are skipped, and only pairs with close sketches are compared exactly.
        """
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        width = int(sizes.mean()) // 16 + 1
        sketches = build_parity_sketches(
            np.concatenate(sets), sizes, np.full(len(sets), width)
        ).reshape(-1, width)
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            max_diff = self.max_difference(sizes[:i] + sizes[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            for j in candidates[distances <= max_diff[candidates]].tolist():
                low, high = sorted((labels[i], labels[j]))
                if (
                    low != high
                    and len(np.setxor1d(sets[i], sets[j], assume_unique=True))
                    <= max_diff[j]
                ):
                    labels[labels == high] = low
        return labels

    def _band_tops(self, max_size: int) -> np.ndarray:
        upper_bounds = [1]
        while upper_bounds[-1] < max_size:
            upper_bounds.append(
                max(self.max_partner(upper_bounds[-1]), upper_bounds[-1] * 7 // 5) + 1
            )
        return np.array(upper_bounds)


def build_parity_sketches(
    shingles: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Build the concatenated sketches of sets with the given sizes. ``widths`` gives each width in 64-bit words."""
    return _xor_into_words(
        shingles, np.uint64(1) << (shingles & np.uint64(63)), sizes, widths
    )


def _xor_into_words(
    shingles: np.ndarray, patterns: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return ``widths`` words per set, each the XOR of the bit patterns of the shingles that hash to it."""
    offsets = sizes_to_offsets(widths)
    word_idx = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
        widths, sizes
    ) >> 31
    words = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(words, np.repeat(offsets[:-1], sizes) + word_idx, patterns)
    return words
