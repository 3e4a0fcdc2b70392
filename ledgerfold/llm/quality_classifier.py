"""Document quality classifier using byte-level convolutions with max pooling over overlapping chunks.

Each chunk's pooled features go through a hidden layer. The activations are mean- and max-pooled across the
document's chunks, capturing each feature's prevalence and peak strength, and fed to a single logistic output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from ledgerfold.llm.arrays import TextBlock, sizes_to_offsets, iter_text_blocks
from ledgerfold.llm.convnet import (
    ByteFilters,
    split_into_windows,
    minimise_with_adam,
    sample_training_data,
)
from ledgerfold.llm.corpus import text_bytes, with_struct_fields

CHUNK_BYTES = 192
# Adjacent chunks overlap by more than the widest kernel, so no pattern is lost at a chunk boundary.
STRIDE = 176
KERNEL_WIDTHS = (1, 3, 5)
HIDDEN_SIZE = 24
BATCH_SIZE = 16


@dataclass(frozen=True)
class QualityNet:
    """A trained quality classifier."""

    filters: ByteFilters
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def combine(
        self, features: np.ndarray, n_chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's hidden activations, their mean and max per document, and each document's probability."""
        hidden = np.tanh(features @ self.hidden_weights + self.hidden_bias)
        starts = sizes_to_offsets(n_chunks)[:-1]
        pooled = np.hstack(
            [
                np.add.reduceat(hidden, starts) / n_chunks[:, None],
                np.maximum.reduceat(hidden, starts),
            ]
        )
        return (
            hidden,
            pooled,
            0.5 + 0.5 * np.tanh((pooled @ self.weights + self.bias) / 2),
        )

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """Predict the probability that each text is of good quality."""
        chunks, n_chunks = split_into_windows(block, CHUNK_BYTES, STRIDE)
        return self.combine(self.filters.pooled(chunks), n_chunks)[2]


def train_quality_net(
    docs: DataFrame,
    ratings: DataFrame,
    max_docs: int = 6000,
    max_chunks: int = 12,
    filters_per_width: int = 16,
    steps: int = 700,
) -> QualityNet:
    """Train a classifier on ``text``, using at most ``max_docs`` documents and ``max_chunks`` chunks per document.

    ``ratings`` has ``doc_id`` and ``quality``, which is 1 for good and 0 for bad; other values and nulls are
    ignored. Unless both classes are present, training is skipped and the model always predicts the smoothed
    fraction of good documents, which is 0.5 if there are no labels.
    """
    labelled = ratings.where(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    labels, examples = sample_training_data(
        docs, labelled, max_docs, max_chunks, CHUNK_BYTES, STRIDE
    )
    rng = np.random.default_rng(0)
    net = QualityNet(
        ByteFilters.random(rng, KERNEL_WIDTHS, filters_per_width),
        rng.normal(
            0, 0.05, (len(KERNEL_WIDTHS) * filters_per_width, HIDDEN_SIZE)
        ).astype(np.float32),
        np.zeros(HIDDEN_SIZE, np.float32),
        np.zeros(2 * HIDDEN_SIZE),
        np.log([(labels.count(1) + 1) / (labels.count(0) + 1)]),
    )
    if len(set(labels)) == 2:
        _fit(net, examples, np.array(labels), steps, rng)
    return net


def classify_quality(docs: DataFrame, net: QualityNet) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, and ``predicted``, which is 1 if ``score >= 0.5``.

    Only ``text`` is read. A null or empty text is scored as a single chunk of padding.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [net.probabilities(block) for block in iter_text_blocks(texts)]
            )
        )

    scored = with_struct_fields(docs, struct(predict_proba(text_bytes())), ["score"])
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _fit(
    net: QualityNet,
    examples: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    def compute_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(examples), size=BATCH_SIZE)
        n_chunks = np.array([len(examples[i]) for i in batch_idx])
        doc_idx = np.repeat(np.arange(BATCH_SIZE), n_chunks)
        features, backward = net.filters.pooled_with_gradient(
            np.concatenate([examples[i] for i in batch_idx])
        )
        hidden, pooled, probabilities = net.combine(features, n_chunks)
        error = probabilities - labels[batch_idx]
        d_mean, d_max = np.hsplit(np.outer(error, net.weights), 2)
        d_hidden = (d_mean / n_chunks[:, None])[doc_idx] + d_max[doc_idx] * (
            hidden == pooled[doc_idx, HIDDEN_SIZE:]
        )
        d_linear = d_hidden * (1 - hidden**2)
        d_filters = backward(d_linear @ net.hidden_weights.T)
        return [
            pooled.T @ error,
            error.sum(keepdims=True),
            features.T @ d_linear,
            d_linear.sum(axis=0),
            *d_filters,
        ]

    parameters = [
        net.weights,
        net.bias,
        net.hidden_weights,
        net.hidden_bias,
        *net.filters.parameters,
    ]
    minimise_with_adam(parameters, compute_gradients, steps, rate=0.01)
