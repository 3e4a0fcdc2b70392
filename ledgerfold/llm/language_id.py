"""Language identification with a byte-level CNN: multiple kernel widths, max pooling and a softmax output."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from ledgerfold.llm.arrays import (
    TextBlock,
    lower_ascii,
    sizes_to_offsets,
    iter_text_blocks,
)
from ledgerfold.llm.convnet import (
    PADDING,
    ByteFilters,
    split_into_windows,
    minimise_with_adam,
    sample_training_data,
)
from ledgerfold.llm.corpus import text_bytes, with_struct_fields

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 128
KERNEL_WIDTHS = (2, 3, 5)
BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageNet:
    """A trained language classifier and the language label for each output class."""

    languages: list[str]
    filters: ByteFilters
    weights: np.ndarray
    bias: np.ndarray

    def softmax(self, features: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window, given its pooled features."""
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """Return the language probabilities for each text, averaged over all of its windows."""
        windows, counts = split_into_windows(block, WINDOW_BYTES, WINDOW_BYTES)
        window_probs = self.softmax(
            self.filters.pooled(lower_ascii(windows)).astype(np.float64)
        )
        return (
            np.add.reduceat(window_probs, sizes_to_offsets(counts)[:-1])
            / counts[:, None]
        )


def train_language_net(
    docs: DataFrame,
    max_docs: int = 8000,
    max_windows: int = 6,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageNet:
    """Train a classifier to predict ``lang`` from ``text``.

    Uses at most ``max_docs`` documents and ``max_windows`` windows per document. Rows with a null id, a null language
    or no letters are skipped. If no rows remain, the network's only class is ``und``.
    """
    doc_labels = docs.select("doc_id", col("lang").alias("label")).where(
        "label IS NOT NULL"
    )
    with_letters = docs.where(col("text").rlike(LETTER_PATTERN))
    labels, examples = sample_training_data(
        with_letters, doc_labels, max_docs, max_windows, WINDOW_BYTES, WINDOW_BYTES
    )
    languages = sorted(set(labels)) or [UNDETERMINED]
    rng = np.random.default_rng(0)
    weights = rng.normal(
        0, 0.1, (len(KERNEL_WIDTHS) * filters_per_width, len(languages))
    ).astype(np.float32)
    filters = ByteFilters.random(rng, KERNEL_WIDTHS, filters_per_width)
    net = LanguageNet(languages, filters, weights, np.zeros(len(languages), np.float32))
    if len(languages) > 1:
        targets = np.repeat(
            [languages.index(label) for label in labels],
            [len(windows) for windows in examples],
        )
        _fit(net, lower_ascii(np.concatenate(examples)), targets, steps, rng)
    return net


def identify_language(docs: DataFrame, net: LanguageNet) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability as ``score``.

    Only ``text`` is used. Texts that are null, empty or contain no letters get ``und`` with a score of 0. Ties are
    broken alphabetically.
    """

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [net.probabilities(block) for block in iter_text_blocks(texts)]
        )
        columns = [
            pa.array(net.languages).take(probs.argmax(axis=1)),
            pa.array(probs.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    fallback = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    prediction = when(
        col("text").rlike(LETTER_PATTERN), predict_language(text_bytes())
    ).otherwise(fallback)
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def _fit(
    net: LanguageNet,
    windows: np.ndarray,
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(windows), size=BATCH_SIZE)
        # Randomly truncate a third of the windows so the network also learns to classify short texts.
        lengths = np.where(
            rng.random(BATCH_SIZE) < 1 / 3,
            rng.integers(8, WINDOW_BYTES // 2, BATCH_SIZE),
            WINDOW_BYTES,
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths[:, None], windows[batch_indices], PADDING
        )
        features, backward = net.filters.pooled_with_gradient(batch)
        grad_logits = net.softmax(features)
        grad_logits[np.arange(BATCH_SIZE), targets[batch_indices]] -= 1
        return [
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
            *backward(grad_logits @ net.weights.T),
        ]

    minimise_with_adam(
        [net.weights, net.bias, *net.filters.parameters],
        compute_gradients,
        steps,
        rate=0.02,
    )
