"""Detect documents that contain benchmark test items, even when the matching passages are reordered or have gaps.

Tokens are lowercase words with punctuation removed. Documents and items are joined on seeds, which are short token
n-grams. Pairs with enough shared seeds are verified by greedy string tiling and match if the tiles cover enough of
the item.

Seeds common to many items, such as those from a question template, would join all of those items to every document
containing them. As long as they cannot reach the coverage threshold alone, these seeds are deferred: they are looked
up only for the candidate pairs that other seeds produce.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from ledgerfold.llm.arrays import (
    TextBlock,
    hash_spans,
    hash_windows,
    list_array,
    sizes_to_offsets,
    iter_text_blocks,
)
from ledgerfold.llm.corpus import (
    join_results_as_struct,
    text_bytes,
    text_version,
    with_struct_fields,
)
from ledgerfold.llm.grouping import salted_join, collect_sum, with_group_aggregates
from ledgerfold.llm.tiling import Tile, greedy_string_tiling
from ledgerfold.storage.scratch import materialize, release

TILE_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
SEED_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("seed", "item_start", "places")])
)
IS_WORD_BYTE = np.array([value >= 0x80 or chr(value).isalnum() for value in range(256)])
# Maximum size of the benchmark seed Bloom filter, in 64-bit words (32 MB). Each seed sets one bit per shift.
MAX_FILTER_WORDS = 1 << 22
FILTER_SHIFTS = (40, 46, 52, 58)
# A seed that appears in at least this many items is treated as part of a template.
TEMPLATE_ITEMS = 8
PAIR_COLUMNS = ("text_key", "item", "size")


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return document-item pairs whose tiles of at least ``min_match`` tokens cover ``min_coverage`` of the item.

    The result has ``doc_id``, ``version`` (a hash of the document text), ``item_id``, ``n_items``, ``coverage`` and
    ``tiles`` (in token positions). ``benchmark`` must have ``item_id`` and ``text``. Items with identical text are
    reported under their smallest id, with ``n_items`` counting the ids. Duplicate items count once, and items that are
    null or shorter than ``min_match`` never match. Null ids are matched and reported like any other id.
    """
    items = materialize(_tokenize_items(benchmark, min_match))
    item_seeds = materialize(_build_item_seeds(items, min_match, min_coverage))
    doc_seeds = materialize(
        _prefilter_seeds(docs, _build_bloom_filter(items), min_match)
    )
    candidates = _find_candidate_pairs(doc_seeds, item_seeds, min_match, min_coverage)
    release(item_seeds, doc_seeds)

    @arrow_udf("ARRAY<STRUCT<item_start: BIGINT, doc_start: BIGINT, length: BIGINT>>")
    def tile_pairs(tokens: pa.Array, shared_seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_tiles(item.as_py(), seeds.as_py(), min_match)
                for item, seeds in zip(tokens, shared_seeds)
            ],
            TILE_TYPE,
        )

    pairs = salted_join(candidates, items.drop("seeds"), ["item"], "text_key")
    tiled = with_struct_fields(pairs, struct(tile_pairs("tokens", "shared")), ["tiles"])
    coverage = expr(
        "aggregate(tiles.length, 0L, (sum, length) -> sum + length) / size"
    ).alias("coverage")
    return tiled.select("text_key.*", "item_id", "n_items", coverage, "tiles").where(
        col("coverage") >= min_coverage
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Add ``contaminated``, the matched item count ``n_items``, and the best match's ``item_id`` and ``coverage``.

    Coverage ties are broken by the smallest item id. Uncontaminated documents, including those with null or empty
    text, get a null ``item_id`` and coverage 0. See ``find_benchmark_overlaps`` for the matching rules.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark, min_match, min_coverage)
    best_match = F.min(struct((-col("coverage")).alias("order"), "item_id", "coverage"))
    by_text = overlaps.groupBy("doc_id", "version").agg(
        F.sum("n_items").alias("n_items"), best_match.alias("best")
    )
    joined, result_col = join_results_as_struct(docs, by_text)
    result = col(result_col)
    contamination = struct(
        result.isNotNull(),
        coalesce(result["n_items"], lit(0)),
        result["best"]["item_id"],
        coalesce(result["best"]["coverage"], lit(0.0)),
    )
    return with_struct_fields(
        joined, contamination, ["contaminated", "n_items", "item_id", "coverage"]
    ).drop(result_col)


def _tokenize_blocks(
    texts: pa.Array, min_match: int
) -> Iterator[tuple[slice, pa.Array, pa.Array]]:
    """Yield the row slice, token hashes and seed hashes for each block of texts."""
    for block in iter_text_blocks(pc.utf8_lower(texts)):
        starts, ends = block.runs(_word_byte_mask(block))
        tokens = hash_spans(block.data, starts, ends)
        counts = block.counts(starts)
        seeds = hash_windows(tokens, block.owners(starts), min_match)[1]
        seed_counts = np.maximum(counts - min_match + 1, 0)
        yield block.rows, list_array(tokens.view(np.int64), counts), list_array(
            seeds.view(np.int64), seed_counts
        )


def _word_byte_mask(block: TextBlock) -> np.ndarray:
    data = block.data
    mask = IS_WORD_BYTE.take(block.data)
    # Exclude U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F: spaces, quotes, dashes and other punctuation.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [
                two_byte_starts,
                two_byte_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            ]
        )
    ] = False
    return mask


def _valid_text() -> Column:
    return make_valid_utf8(text_bytes().cast("string"))


def _tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    @arrow_udf("tokens ARRAY<BIGINT>, seeds ARRAY<BIGINT>")
    def tokenize(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.StructArray.from_arrays(arrays, ["tokens", "seeds"])
            for _, *arrays in _tokenize_blocks(texts, min_match)
        ]
        return pa.concat_arrays(chunks)

    by_text = benchmark.select("item_id", "text").distinct().groupBy("text")
    unique_items = by_text.agg(
        F.min("item_id").alias("item_id"), count("*").alias("n_items")
    )
    items = with_struct_fields(
        unique_items, tokenize(_valid_text()), ["tokens", "seeds"]
    )
    return items.drop("text").withColumn("item", monotonically_increasing_id())


def _build_item_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Split each item's seeds into ``probes`` and ``deferred``, and count the tokens the deferred seeds cover."""
    unique_seeds = (
        items.select(
            "item",
            F.size("tokens").alias("size"),
            posexplode("seeds").alias("place", "seed"),
        )
        .groupBy("seed", "item", "size")
        .agg(collect_list("place").alias("places"))
    )
    seed_counts = with_group_aggregates(
        unique_seeds, ["seed"], "item", holders=(F.sum, lit(1))
    )
    seeds_by_frequency = sort_array(
        collect_list(struct("holders", "seed", "places")), asc=False
    )
    seed_list_type = "ARRAY<STRUCT<seed: BIGINT, item_start: BIGINT, places: BIGINT>>"

    @arrow_udf(
        f"probes {seed_list_type}, deferred {seed_list_type}, deferred_tokens BIGINT"
    )
    def split_item_seeds(seed_lists: pa.Array, sizes: pa.Array) -> pa.Array:
        splits = [
            _split_seeds(seeds.as_py(), size.as_py(), min_match, min_coverage)
            for seeds, size in zip(seed_lists, sizes)
        ]
        return pa.array(
            splits,
            pa.struct(
                {
                    "probes": SEED_TYPE,
                    "deferred": SEED_TYPE,
                    "deferred_tokens": pa.int64(),
                }
            ),
        )

    by_item = seed_counts.groupBy("item", "size").agg(seeds_by_frequency.alias("seeds"))
    return with_struct_fields(
        by_item,
        split_item_seeds("seeds", "size"),
        ["probes", "deferred", "deferred_tokens"],
    ).drop("seeds")


def _split_seeds(
    seeds: list[dict], num_tokens: int, min_match: int, min_coverage: float
) -> tuple[list, list, int]:
    probes, deferred, covered = [], [], set()
    for seed in seeds:
        newly_covered = {
            start + offset for start in seed["places"] for offset in range(min_match)
        } - covered
        can_defer = (
            seed["holders"] >= TEMPLATE_ITEMS
            and (len(covered) + len(newly_covered)) / num_tokens < min_coverage
        )
        (deferred if can_defer else probes).append(
            (seed["seed"], min(seed["places"]), len(seed["places"]))
        )
        if can_defer:
            covered |= newly_covered
    return probes, deferred, len(covered)


def _find_candidate_pairs(
    doc_seeds: DataFrame, item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return document-item pairs that could reach ``min_coverage``, with both start positions of each ``shared`` seed."""
    doc_seeds = doc_seeds.select(
        struct("doc_id", "version").alias("text_key"), "seed", "doc_start"
    )
    probes = item_seeds.select("item", "size", "deferred_tokens", inline("probes"))
    shared_seeds = collect_set(struct("doc_start", "item_start")).alias("shared")
    # Tiles consist of shared seeds, so the tokens those seeds span give an upper bound on coverage.
    probe_matches = materialize(
        salted_join(doc_seeds, probes, ["seed"], "text_key")
        .groupBy(*PAIR_COLUMNS, "deferred_tokens")
        .agg(shared_seeds, F.sum("places").alias("places"))
        .where(
            (col("places") * min_match + col("deferred_tokens")) / col("size")
            >= min_coverage
        )
    )
    pending_pairs = probe_matches.where("deferred_tokens > 0").select(*PAIR_COLUMNS)
    deferred_seeds = salted_join(
        pending_pairs,
        item_seeds.select("item", inline("deferred")),
        ["item"],
        "text_key",
    )
    deferred_matches = (
        deferred_seeds.join(doc_seeds.hint("merge"), ["text_key", "seed"])
        .groupBy(*PAIR_COLUMNS)
        .agg(shared_seeds)
    )
    all_matches = probe_matches.select(*PAIR_COLUMNS, "shared").union(deferred_matches)
    pairs = materialize(
        all_matches.groupBy(*PAIR_COLUMNS).agg(
            flatten(collect_list("shared")).alias("shared")
        )
    )
    release(probe_matches)
    return pairs


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    words = np.zeros(
        min(MAX_FILTER_WORDS, 4 << collect_sum(items, F.size("seeds")).bit_length()),
        np.int64,
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in FILTER_SHIFTS
    )
    by_word = items.select(explode("seeds").alias("seed")).groupBy(
        expr(f"seed & {len(words) - 1} AS word")
    )
    nonzero_words = by_word.agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _prefilter_seeds(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words = broadcast_filter.value
        for batch in batches:
            for rows, _, seed_lists in _tokenize_blocks(batch["text"], min_match):
                seeds = seed_lists.flatten().to_numpy()
                offsets = sizes_to_offsets(seed_lists.value_lengths().to_numpy())
                filter_bits = words[seeds & (len(words) - 1)]
                hits = np.flatnonzero(filter_bits)
                for shift in FILTER_SHIFTS:
                    hits = hits[
                        filter_bits[hits] >> (seeds[hits] >> shift & 63) & 1 == 1
                    ]
                row_indices = np.searchsorted(offsets, hits, "right") - 1
                key_columns = {
                    name: batch[name][rows].take(row_indices)
                    for name in ("doc_id", "version")
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "seed": seeds[hits],
                        "doc_start": hits - offsets[row_indices],
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long"),
        text_version().alias("version"),
        _valid_text().alias("text"),
    )
    return texts.mapInArrow(
        apply_bloom_filter,
        "doc_id BIGINT, version BIGINT, seed BIGINT, doc_start BIGINT",
    )


def _compute_tiles(
    item_tokens: list[int], shared_seeds: list[dict], min_match: int
) -> list[Tile]:
    # Only document tokens within shared seeds can match, and those can be reconstructed from the item.
    doc_tokens = {
        seed["doc_start"] + offset: item_tokens[seed["item_start"] + offset]
        for seed in shared_seeds
        for offset in range(min_match)
    }
    positions = sorted(
        doc_tokens.keys() | {seed["doc_start"] + min_match for seed in shared_seeds}
    )
    tiles = greedy_string_tiling(
        item_tokens, [doc_tokens.get(position) for position in positions], min_match
    )
    return [tile._replace(doc_start=positions[tile.doc_start]) for tile in tiles]
