"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every n-gram in every document, without pruning. Weights are stored in shards of sorted hash arrays.
The shard key is the language and the last two context bytes, so a single shard can serve lookups for all orders;
only the small unigram and bigram tables are replicated. Precomputed probabilities for a bounded number of the most
frequent n-grams are also broadcast, so only rare n-grams are shuffled for scoring.

Byte n-grams need no vocabulary and suit scripts without spaces. Each n-gram is encoded as one integer, with the
language index in the high bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from ledgerfold.llm.arrays import (
    TextBlock,
    sliding_uint64,
    find_sorted,
    list_array,
    mix64,
    sizes_to_offsets,
    iter_text_blocks,
)
from ledgerfold.llm.corpus import text_bytes, with_struct_fields
from ledgerfold.llm.grouping import salted_join, unpack_column
from ledgerfold.session import shuffle_partitions
from ledgerfold.storage.scratch import materialize, release

# Sentinel bytes that never occur in UTF-8. START pads the context at the start of a text, and END marks its end.
START, END = 0xFF, 0xFE
LANGUAGE_SHIFT = 48
MAX_LANGUAGES = 4096
BLOCK_BYTES = 1 << 21
NGRAMS_PER_SHARD = 1 << 19
SHARD_SCHEMA = "shard BIGINT, hashes BINARY, weights BINARY"
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
WEIGHTS = ("share", "backoff", "other_share", "other_backoff")


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. Language ``languages[i]`` has index ``i + 1`` and is stored in ``parts[i]`` shards."""

    order: int
    languages: list[str]
    parts: list[int]
    counts: DataFrame
    shards: DataFrame

    def score(
        self, rows: DataFrame, leave_one_out: bool = False, max_cached: int = 1 << 22
    ) -> DataFrame:
        """Replace ``text`` and ``lang`` with ``language`` and ``log_p``, the log probability of the text.

        The end-of-text marker is also scored, so null and empty texts have a probability. ``log_p`` is null only for
        languages missing from the model. ``max_cached`` limits the number of broadcast n-grams (12 bytes each) and
        does not affect the result.

        The model overfits its training texts, especially noisy ones. When scoring training data, set
        ``leave_one_out`` to predict each byte with that occurrence excluded from the counts.
        """
        order = self.order
        compute_log_probs = partial(self._log_probabilities, leave_one_out)
        frequent_ngrams = compute_log_probs(self._commonest(max_cached)).toArrow()
        by_hash = _sort_by_hash(
            mix64(frequent_ngrams["gram"].to_numpy()),
            frequent_ngrams["log_p"].to_numpy(),
        )
        cache = rows.sparkSession.sparkContext.broadcast(by_hash)

        @arrow_udf("log_p DOUBLE, missed ARRAY<BIGINT>")
        def score_from_cache(texts: pa.Array, language_indices: pa.Array) -> pa.Array:
            blocks = iter_text_blocks(texts, BLOCK_BYTES)
            return pa.concat_arrays(
                [
                    _sum_cached_log_probs(block, language_indices, order, *cache.value)
                    for block in blocks
                ]
            )

        with_language = rows.withColumn("language", language_name())
        cache_results = with_struct_fields(
            with_language,
            score_from_cache(text_bytes(), _language_index(self.languages)),
            ["log_p", "missed"],
        )
        partial_scores = materialize(
            cache_results.drop("text", "lang").withColumn(
                "row", monotonically_increasing_id()
            )
        )
        cache_misses = partial_scores.select("row", explode("missed").alias("gram"))
        scored_misses = salted_join(
            cache_misses,
            compute_log_probs(cache_misses.select("gram").distinct()),
            ["gram"],
            "row",
        )
        uncached_scores = scored_misses.groupBy("row").agg(F.sum("log_p").alias("rest"))
        log_p = when(col("language").isin(self.languages), expr("log_p + nvl(rest, 0)"))
        scored = partial_scores.join(
            uncached_scores.hint("shuffle_hash"), "row", "left"
        ).withColumn("log_p", log_p)
        return scored.drop("row", "missed", "rest")

    def _log_probabilities(self, leave_one_out: bool, ngrams: DataFrame) -> DataFrame:
        """Compute ``log_p`` for the last byte of each distinct ``gram``, conditioned on the preceding bytes."""
        queries = ngrams.withColumn(
            "shard", _shard_id(_local_shard_index(self.parts))
        ).groupBy("shard")
        by_shard = queries.cogroup(self.shards.groupBy("shard"))
        return by_shard.applyInArrow(
            partial(_interpolate_log_probs, self.order, leave_one_out),
            "gram BIGINT, log_p FLOAT",
        )

    def _commonest(self, limit: int) -> DataFrame:
        count_bin = floor(log2("count"))
        histogram = sorted(
            self.counts.groupBy(count_bin).count().collect(), reverse=True
        )
        top_bins = [
            row[0]
            for row, running_total in zip(
                histogram, np.cumsum([row[1] for row in histogram])
            )
            if running_total <= limit
        ]
        return self.counts.where(count_bin.isin(top_bins)).select("gram")


def train_ngram_model(docs: DataFrame, order: int = 5) -> NgramModel:
    """Train a model on ``text`` for each ``lang``. Rows with a null language are modelled together as ``und``."""
    if not 3 <= order <= LANGUAGE_SHIFT // 8:
        raise ValueError(f"order must be between 3 and {LANGUAGE_SHIFT // 8}")
    languages = sorted(
        row[0]
        for row in docs.select(language_name())
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], BLOCK_BYTES):
                yield pa.record_batch(
                    [*np.unique_counts(_extract_ngrams(block, batch["number"], order))],
                    ["gram", "count"],
                )

    texts = docs.select(
        text_bytes().alias("text"), _language_index(languages).alias("number")
    )
    partial_counts = texts.mapInArrow(count_ngrams, "gram BIGINT, count BIGINT")
    counts_by_order = {
        order: materialize(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
    }
    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    for n in range(order - 1, 0, -1):
        counts_by_order[n] = materialize(
            counts_by_order[n + 1]
            .groupBy(col("gram").bitwiseAND(_suffix_mask(n)).alias("gram"))
            .count()
        )
    counts = reduce(
        DataFrame.union,
        [df.withColumn("n", lit(n)) for n, df in counts_by_order.items()],
    )

    language_sizes = [
        size for _, size in sorted(counts.groupBy(_ngram_language()).count().collect())
    ]
    shard_size = min(
        NGRAMS_PER_SHARD,
        sum(language_sizes) // shuffle_partitions(docs.sparkSession) + 1,
    )
    shard_counts = [-(-size // shard_size) for size in language_sizes]
    shard_indices = when(
        col("n") > 2, array(_local_shard_index(shard_counts))
    ).otherwise(sequence(lit(0), _language_shard_count(shard_counts) - 1))
    sharded_weights = (
        _compute_weights(counts)
        .withColumn("part", explode(shard_indices))
        .withColumn("shard", _shard_id(col("part")))
    )
    shards = materialize(
        sharded_weights.groupBy("shard").applyInArrow(_pack_shard, SHARD_SCHEMA)
    )
    release(*(counts_by_order[n] for n in range(1, order)))
    return NgramModel(order, languages, shard_counts, counts_by_order[order], shards)


def language_name() -> Column:
    """Return ``lang`` as a string column, defaulting to ``und`` when null."""
    return coalesce(col("lang").cast("string"), lit("und"))


def _compute_weights(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and its context's ``backoff`` weight for lower orders.

    ``other_share`` and ``other_backoff`` are the leave-one-out variants, with one occurrence of the n-gram removed.
    """
    count_of_counts = [count_if(col("count") == count) for count in (1, 2, 3, 4)]
    base_discount = try_divide(
        count_of_counts[0], count_of_counts[0] + 2 * count_of_counts[1]
    )
    estimates = [
        count
        - (count + 1)
        * base_discount
        * try_divide(count_of_counts[count], count_of_counts[count - 1])
        for count in (1, 2, 3)
    ]
    estimates_valid = (least(*count_of_counts) > 0) & (least(*estimates) > 0)
    discounts_agg = when(estimates_valid, array(*estimates)).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    counts = counts.withColumn("language", _ngram_language())
    # Small enough to broadcast: one row per language and order.
    discounts = broadcast(
        counts.groupBy("language", "n").agg(discounts_agg.alias("discounts"))
    )
    discount, leave_one_out_discount = (
        expr(f"nvl(get(discounts, int(least({count_sql}, 3)) - 1), 0)")
        for count_sql in ("count", "count - 1")
    )
    # Each window partition has at most 256 rows, one per byte that can follow the context.
    context_window = Window.partitionBy("n", shiftright("gram", 8))
    context_totals = {
        "size": F.sum("count").over(context_window),
        "freed": F.sum(discount).over(context_window),
    }
    with_totals = counts.join(discounts, ["language", "n"]).withColumns(
        {"discount": discount, "lesser": leave_one_out_discount, **context_totals}
    )
    return with_totals.selectExpr(
        "gram",
        "n",
        "(count - discount) / size AS share",
        "freed / size AS backoff",
        "nvl(try_divide(count - 1 - lesser, size - 1), 0) AS other_share",
        "nvl(try_divide(freed - discount + lesser, size - 1), 1) AS other_backoff",
    )


def _language_index(languages: list[str]) -> Column:
    """Return the 1-based index of the row's language in ``languages``, or 0 if it is absent."""
    return array_position(lit(languages).cast("array<string>"), language_name())


def _ngram_language() -> Column:
    return shiftright("gram", LANGUAGE_SHIFT)


def _language_shard_count(shard_counts: list[int]) -> Column:
    return element_at(
        lit(shard_counts).cast("array<bigint>"), _ngram_language().cast("int")
    )


def _local_shard_index(shard_counts: list[int]) -> Column:
    return pmod(
        xxhash64(col("gram").bitwiseAND(0xFFFF00)), _language_shard_count(shard_counts)
    )


def _shard_id(local_index: Column) -> Column:
    return shiftleft(_ngram_language(), 32) + local_index


def _suffix_mask(n: int) -> int:
    """Return a bitmask that keeps an n-gram's last ``n`` bytes and its language index."""
    return -1 << LANGUAGE_SHIFT | (1 << 8 * n) - 1


def _extract_ngrams(
    block: TextBlock, language_indices: pa.Array, order: int
) -> np.ndarray:
    """Return the encoded n-grams ending at each byte of each text, including its end-of-text marker."""
    terminated = np.insert(block.data, block.offsets[1:], END)
    padded = np.concatenate([np.full(order - 1, START, np.uint8), terminated])
    ngrams = (
        sliding_uint64(padded)[: len(terminated)] >> np.uint64(64 - 8 * order)
    ).view(np.int64)
    starts = sizes_to_offsets(block.lengths + 1)[:-1]
    for offset in range(order - 1):
        ngrams[starts[block.lengths >= offset] + offset] |= (1 << 8 * order) - (
            1 << 8 * (offset + 1)
        )
    ngrams |= np.repeat(
        language_indices.to_numpy()[block.rows] << LANGUAGE_SHIFT, block.lengths + 1
    )
    return ngrams


def _hash_weight_keys(
    weight_name: str, ngrams: np.ndarray, n: np.ndarray | int
) -> np.ndarray:
    """Return hashed lookup keys for one of the ``WEIGHTS``. ``backoff`` is keyed by context, ignoring the last byte."""
    return mix64(
        mix64(ngrams | 0xFF if weight_name == "backoff" else ngrams).view(np.int64)
        + 8 * WEIGHTS.index(weight_name)
        + n
    )


def _sort_by_hash(
    hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes, indices = np.unique(hashes, return_index=True)
    return hashes, values[indices].astype(np.float32)


def _look_up(
    hashes: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    # Search in ascending order for better CPU cache locality.
    order = np.argsort(queries)
    found, indices = find_sorted(hashes, queries[order])
    result = np.full(len(queries), default)
    result[order[found]] = values[indices]
    return result


def _pack_shard(shard: tuple, rows: pa.Table) -> pa.Table:
    hashes = np.concatenate(
        [
            _hash_weight_keys(name, rows["gram"].to_numpy(), rows["n"].to_numpy())
            for name in WEIGHTS
        ]
    )
    hashes, weights = _sort_by_hash(
        hashes, np.concatenate([rows[name].to_numpy() for name in WEIGHTS])
    )
    return pa.table(
        {
            "shard": [shard[0].as_py()],
            "hashes": [hashes.tobytes()],
            "weights": [weights.tobytes()],
        }
    )


def _interpolate_log_probs(
    order: int, leave_one_out: bool, asked: pa.Table, shard: pa.Table
) -> pa.Table:
    ngrams = asked["gram"].to_numpy()
    shard_arrays = unpack_column(shard["hashes"], np.uint64), unpack_column(
        shard["weights"], np.float32
    )

    def get_weights(name: str, n: int, default: float) -> np.ndarray:
        return _look_up(
            *shard_arrays, _hash_weight_keys(name, ngrams & _suffix_mask(n), n), default
        )

    probability = 0.0
    remaining_mass = 1.0
    held_out = np.full(len(ngrams), leave_one_out)
    for n in range(order, 0, -1):
        discounted_prob = np.where(
            held_out, get_weights("other_share", n, 0.0), get_weights("share", n, 0.0)
        )
        probability += remaining_mass * discounted_prob
        remaining_mass *= np.where(
            held_out,
            get_weights("other_backoff", n, 1.0),
            get_weights("backoff", n, 1.0),
        )
        # The lower-order continuation count decreases only if this n-gram's count drops to zero.
        held_out &= discounted_prob == 0
    probability += remaining_mass / 256
    return pa.table({"gram": ngrams, "log_p": np.log(probability).astype(np.float32)})


def _sum_cached_log_probs(
    block: TextBlock,
    language_indices: pa.Array,
    order: int,
    hashes: np.ndarray,
    log_p: np.ndarray,
) -> pa.Array:
    """Return each text's total log probability over cached n-grams, and its cache misses if the language is known."""
    ngrams = _extract_ngrams(block, language_indices, order)
    encoded = pa.array(ngrams).dictionary_encode()
    offsets = sizes_to_offsets(block.lengths + 1)
    scores = _look_up(hashes, log_p, mix64(encoded.dictionary.to_numpy()), np.nan).take(
        encoded.indices.to_numpy()
    )
    miss_indices = np.flatnonzero(np.isnan(scores))
    scores[miss_indices] = 0
    miss_indices = miss_indices[ngrams[miss_indices] >> LANGUAGE_SHIFT > 0]
    cache_misses = list_array(
        ngrams[miss_indices], np.diff(np.searchsorted(miss_indices, offsets))
    )
    return pa.StructArray.from_arrays(
        [np.add.reduceat(scores, offsets[:-1]), cache_misses], ["log_p", "missed"]
    )
