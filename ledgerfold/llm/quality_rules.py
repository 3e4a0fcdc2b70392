"""Document quality filtering with heuristic rules and per-language perplexity bounds.

Unusually high perplexity indicates noise; unusually low perplexity indicates templates, lists and other boilerplate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from ledgerfold.llm.arrays import (
    TextBlock,
    window_coverage_mask,
    hash_spans,
    hash_windows,
    is_duplicated,
    is_space,
    mix64,
    is_utf8_char_start,
    iter_text_blocks,
)
from ledgerfold.llm.corpus import join_results_as_struct, text_bytes, with_struct_fields
from ledgerfold.llm.kneser_ney import NgramModel, train_ngram_model, language_name
from ledgerfold.storage.scratch import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
RESULT_COLUMNS = (
    *STATISTIC_COLUMNS,
    "base_failed",
    "kept",
    "log_perplexity",
    "lower_band",
    "upper_band",
)
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
MIN_STDDEV = 0.1


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel | None = None,
    lower_z: float = 3.0,
    upper_z: float = 4.0,
) -> DataFrame:
    """Add the ``with_statistics`` columns, per-word ``log_perplexity``, its lower and upper bounds, and ``kept``.

    The bounds are ``lower_z`` and ``upper_z`` robust standard deviations from the median over all documents in the
    same ``lang`` that pass the heuristic rules. The default upper bound is looser because names and numbers raise
    the perplexity of good text, and both bounds widen for short texts, whose perplexity varies more. A null language
    has its own bounds. A language missing from the model has none, so only the heuristic rules apply. Null and empty
    texts are rejected.

    If no ``model`` trained on other texts is given, one is trained on all of ``docs`` and scores them leave-one-out.
    """
    version = xxhash64(text_bytes(), language_name())
    doc_stats = with_statistics(
        docs.select("doc_id", version.alias("version"), "text", "lang")
    )
    log_probs = (model or train_ngram_model(docs)).score(
        doc_stats, leave_one_out=model is None
    )
    scored = materialize(
        log_probs.withColumn("log_perplexity", expr("-log_p / (n_words + 1)"))
    )
    median = col("centre")
    stddev = expr("spread * sqrt(greatest(1, usual_words / (n_words + 1)))")
    # The baselines are small enough to broadcast: one row per language in the model.
    bounded = scored.join(
        broadcast(_compute_perplexity_baselines(scored)), "language", "left"
    )
    bounded = bounded.withColumns(
        {
            "lower_band": median - lower_z * stddev,
            "upper_band": median + upper_z * stddev,
        }
    )
    passes_rules = expr(
        "NOT base_failed AND nvl(log_perplexity BETWEEN lower_band AND upper_band, true)"
    )
    results = bounded.withColumn("kept", passes_rules).select(
        "doc_id", "version", *RESULT_COLUMNS
    )
    joined, result_col = join_results_as_struct(
        docs, results.dropDuplicates(["doc_id", "version"]), version=version
    )
    return with_struct_fields(
        joined,
        struct(*(col(result_col)[name] for name in RESULT_COLUMNS)),
        RESULT_COLUMNS,
    ).drop(result_col)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add text statistics (0 for a null text) and ``base_failed``, which flags too few words or too much repetition.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and of code points in them.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """

    @arrow_udf(", ".join(f"{name} BIGINT" for name in STATISTIC_COLUMNS))
    def compute_stats(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_statistics(block) for block in iter_text_blocks(texts)]
        )

    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_struct_fields(
        docs, compute_stats(text_bytes()), STATISTIC_COLUMNS
    ).withColumn("base_failed", expr(failed))


def _compute_statistics(block: TextBlock) -> pa.Array:
    starts, ends = block.runs(~is_space(block.data))
    doc_idx = block.owners(starts)
    word_bytes = np.bincount(doc_idx, ends - starts, len(block)).astype(np.int64)
    word_chars = word_bytes - block.counts(
        np.flatnonzero(~is_utf8_char_start(block.data))
    )
    n_symbols = block.counts(np.flatnonzero(IS_SYMBOL.take(block.data)))

    data = block.data.tobytes()
    offsets = block.offsets.tolist()
    doc_lines = (
        [line for line in data[start:stop].split(b"\n") if line.strip()]
        for start, stop in zip(offsets, offsets[1:])
    )
    n_dup_lines = np.array([len(lines) - len(set(lines)) for lines in doc_lines])

    ngram_starts, ngram_hashes = hash_windows(
        hash_spans(block.data, starts, ends), doc_idx, REPEAT_WINDOW
    )
    repeat_starts = ngram_starts[
        is_duplicated(
            ngram_hashes + mix64(np.arange(len(block)))[doc_idx[ngram_starts]]
        )
    ]
    n_repeat_words = np.bincount(
        doc_idx[window_coverage_mask(repeat_starts, REPEAT_WINDOW, len(starts))],
        minlength=len(block),
    )
    columns = [block.counts(starts), word_chars, n_symbols, n_dup_lines, n_repeat_words]
    return pa.StructArray.from_arrays(columns, STATISTIC_COLUMNS)


def _compute_perplexity_baselines(scored: DataFrame) -> DataFrame:
    """Compute the median and robust standard deviation of log perplexity, and the median word count, per language.

    Values are rounded first to reduce cardinality, so exact quantiles over all documents need little memory.
    """
    quartiles = expr("percentile(round(log_perplexity, 2), array(0.25, 0.5, 0.75))")
    stddev = greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(MIN_STDDEV))
    median_words = expr("exp(percentile(round(ln(n_words), 2), 0.5)) AS usual_words")
    valid_docs = scored.where("NOT base_failed AND log_perplexity IS NOT NULL")
    return valid_docs.groupBy("language").agg(
        quartiles[1].alias("centre"), stddev.alias("spread"), median_words
    )
