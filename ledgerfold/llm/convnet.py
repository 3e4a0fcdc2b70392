"""Shared components of the two byte-level CNNs: windowing, max-pooled filters, the optimizer and data sampling."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided, sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, create_map, lit, xxhash64

from ledgerfold.llm.arrays import (
    TextBlock,
    binary_array,
    enumerate_parts,
    sizes_to_offsets,
    iter_text_blocks,
)
from ledgerfold.llm.corpus import text_bytes

# Pads texts that are shorter than a window. This byte never occurs in UTF-8.
PADDING = 0xFF
WINDOWS_PER_MATMUL = 64
MAX_LABELS = 4096


@dataclass(frozen=True)
class ByteFilters:
    """A byte embedding and one bank of convolution filters per width, each max-pooled over a window."""

    embedding: np.ndarray
    kernels: list[np.ndarray]

    @classmethod
    def random(
        cls,
        rng: np.random.Generator,
        widths: Sequence[int],
        per_width: int,
        dims: int = 8,
    ) -> "ByteFilters":
        """Create randomly initialized filters."""
        kernels = [
            rng.normal(0, (width * dims) ** -0.5, (per_width, width, dims))
            for width in widths
        ]
        return cls(
            rng.normal(0, 0.5, (256, dims)).astype(np.float32),
            [kernel.astype(np.float32) for kernel in kernels],
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [self.embedding, *self.kernels]

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Return the max-pooled activation of each filter for each window."""
        features = []
        for start in range(0, len(windows), WINDOWS_PER_MATMUL):
            activations = self._responses(windows[start : start + WINDOWS_PER_MATMUL])
            features.append(
                np.concatenate([activation.max(axis=0) for activation in activations]).T
            )
        return np.concatenate(features)

    def pooled_with_gradient(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], list[np.ndarray]]]:
        """Return the ``pooled`` features and a backward function that maps feature gradients to parameter gradients."""
        activations = list(self._responses(windows))
        max_indices = [activation.argmax(axis=0) for activation in activations]

        def backward(grad_features: np.ndarray) -> list[np.ndarray]:
            grad_embedding = np.zeros_like(self.embedding)
            grad_kernels = []
            for kernel, max_idx, grad_output in zip(
                self.kernels, max_indices, np.split(grad_features.T, len(self.kernels))
            ):
                n_filters, width, dims = kernel.shape
                # Max pooling passes gradient only to the bytes at the argmax. Sum it per filter, tap and byte value.
                input_bytes = windows[
                    np.arange(len(windows)),
                    max_idx[:, None, :] + np.arange(width)[:, None],
                ]
                bins = (
                    np.arange(n_filters * width).reshape(n_filters, width, 1) * 256
                    + input_bytes
                )
                weights = np.broadcast_to(grad_output[:, None, :], bins.shape)
                grad_bins = np.bincount(
                    bins.ravel(), weights.ravel(), n_filters * width * 256
                ).reshape(-1, 256)
                grad_embedding += grad_bins.T @ kernel.reshape(-1, dims)
                grad_kernels.append((grad_bins @ self.embedding).reshape(kernel.shape))
            return [grad_embedding, *grad_kernels]

        return (
            np.concatenate([activation.max(axis=0) for activation in activations]).T,
            backward,
        )

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        # Use a (position, dimension, window) layout so a filter's input at each position is one contiguous matrix.
        embedded = np.ascontiguousarray(
            self.embedding.take(windows.T, axis=0).transpose(0, 2, 1)
        )
        n_positions, dims, n_windows = embedded.shape
        strides = tuple(
            embedded.itemsize * step for step in (dims * n_windows, n_windows, 1)
        )
        for kernel in self.kernels:
            width = kernel.shape[1]
            patches = as_strided(
                embedded, (n_positions - width + 1, width * dims, n_windows), strides
            )
            yield kernel.reshape(len(kernel), -1) @ patches


def split_into_windows(
    block: TextBlock, length: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into windows that cover every byte. Return the windows and the window count per text.

    The last window is aligned to the end of its text. A text shorter than ``length``, even an empty one, gets one
    padded window.
    """
    last_starts = np.maximum(block.lengths - length, 0)
    counts = 1 + -(-last_starts // stride)
    text_idx, window_idx = enumerate_parts(counts)
    padded = np.concatenate([block.data, np.full(length, PADDING, np.uint8)])
    windows = sliding_window_view(padded, length)[
        block.offsets[text_idx] + np.minimum(window_idx * stride, last_starts[text_idx])
    ]
    short_idx = np.flatnonzero(block.lengths[text_idx] < length)
    windows[short_idx] = np.where(
        np.arange(length) < block.lengths[text_idx[short_idx], None],
        windows[short_idx],
        PADDING,
    )
    return windows, counts


def minimise_with_adam(
    parameters: list[np.ndarray],
    grad_fn: Callable[[], list[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, grad_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sample_training_data(
    docs: DataFrame,
    labels_df: DataFrame,
    max_docs: int,
    max_windows: int,
    length: int,
    stride: int,
) -> tuple[list, list[np.ndarray]]:
    """Return labels and windows for a sample of up to ``max_docs`` documents, class-balanced where counts allow.

    ``labels_df`` has ``doc_id`` and ``label``. Ids are sampled by hash, so the result is independent of
    partitioning. Null ids are excluded. A long text contributes ``max_windows`` evenly spaced windows.
    """
    label_counts = labels_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    if not label_counts:
        return [], []

    @arrow_udf("binary")
    def sample_windows(texts: pa.Array) -> pa.Array:
        arrays = []
        for block in iter_text_blocks(texts):
            windows, counts = split_into_windows(block, length, stride)
            sample_sizes = np.minimum(counts, max_windows)
            text_idx, sample_idx = enumerate_parts(sample_sizes)
            window_idx = sizes_to_offsets(counts)[text_idx] + (
                2 * sample_idx + 1
            ) * counts[text_idx] // (2 * sample_sizes[text_idx])
            arrays.append(
                binary_array(
                    windows[window_idx].ravel(), sizes_to_offsets(sample_sizes) * length
                )
            )
        return pa.concat_arrays(arrays)

    count_by_label = create_map(*(lit(value) for row in label_counts for value in row))
    # A uniform hash in [0, 1) times the label's row count approximates the document's rank within that label.
    rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * count_by_label[col("label")]
    sampled_df = (
        labels_df.where("doc_id IS NOT NULL")
        .distinct()
        .orderBy(rank, "doc_id", "label")
        .limit(max_docs)
    )
    texts_df = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    examples_df = texts_df.groupBy("doc_id", "label").agg(
        F.min(sample_windows("text")).alias("windows")
    )
    rows = sorted(examples_df.collect())
    return [row.label for row in rows], [
        np.frombuffer(row.windows, np.uint8).reshape(-1, length) for row in rows
    ]
