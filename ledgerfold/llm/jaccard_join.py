"""Exact Jaccard self-join on word shingles using parity sketches, returning clusters instead of pairs.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Join their sketch blocks within each size band. Each document keeps as many of its rarest shared blocks as the
   pigeonhole principle requires for it to share a block with every similar document.
3. Verify candidates in tiles of bounded size: first with the most central document they share a block with, then
   within any block that still spans multiple connected components.

A large cluster of near-duplicates therefore takes linear work. All-pairs comparison is needed only for documents
that share many blocks without being connected, which no exact method can avoid.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerfold.llm.arrays import (
    binary_array,
    mix64,
    sizes_to_offsets,
    segment_sums,
    iter_text_blocks,
)
from ledgerfold.llm.components import connected_components
from ledgerfold.llm.corpus import (
    join_results_as_struct,
    select_keyed_texts,
    with_struct_fields,
)
from ledgerfold.llm.grouping import (
    Entries,
    find_duplicate_entries,
    salted_join,
    collect_sum,
    with_group_aggregates,
)
from ledgerfold.llm.parity_sketch import SimilarityRule
from ledgerfold.storage.scratch import materialize, release

# Approximate number of block keys per shingle of allowed set difference.
KEYS_PER_DIFFERENCE = 3
# A tile contains one or two cells. These are the target shingle count and approximate document limit per cell.
CELL_SHINGLES = 1 << 20
CELL_DOCS = 256


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component of similar documents.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``shingle_words`` forms a single
    shingle; a text that is null or has no words has no shingles and matches nothing. The threshold is inclusive.
    If an id has several texts, the one with the most shingles is compared. A null id gets a null component.
    Also adds ``n_rows``, the number of rows with the same id and text.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    rule = SimilarityRule(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = select_keyed_texts(docs)
    digests = materialize(_with_shingle_digests(texts, rule))
    members = materialize(_with_representatives(digests))
    blocks = _build_candidate_blocks(
        texts, members.where("doc_id = representative"), rule
    )
    roots = _find_verified_components(blocks, texts, members, rule).toDF(
        "representative", "root"
    )
    release(blocks)

    sizes = digests.groupBy("doc_id", "version", "n_shingles").agg(
        count("*").alias("n_rows")
    )
    member_roots = salted_join(
        members.select("doc_id", "representative"),
        roots,
        ["representative"],
        "doc_id",
        "left",
    )
    components = member_roots.select(
        "doc_id", coalesce("root", "representative").alias("component_id")
    )
    joined, result_col = join_results_as_struct(
        docs, sizes.join(components, "doc_id", "left")
    )
    names = ["n_shingles", "component_id", "n_rows"]
    return with_struct_fields(
        joined, struct(*(col(result_col)[name] for name in names)), names
    ).drop(result_col)


def _with_shingle_digests(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Replace ``text`` with the size and a 128-bit digest of its shingle set."""

    @arrow_udf("n_shingles BIGINT, digest BINARY")
    def compute_digests(column: pa.Array) -> pa.Array:
        chunks = []
        for block in iter_text_blocks(column):
            shingles, sizes = rule.shingle_sets(block)
            digest_halves = np.stack(
                [
                    segment_sums(mix64(values), sizes_to_offsets(sizes))
                    for values in (shingles, ~shingles)
                ],
                axis=1,
            )
            digests = binary_array(digest_halves.ravel(), 2 * np.arange(len(block) + 1))
            chunks.append(
                pa.StructArray.from_arrays([sizes, digests], ["n_shingles", "digest"])
            )
        return pa.concat_arrays(chunks)

    return with_struct_fields(
        texts, compute_digests("text"), ["n_shingles", "digest"]
    ).drop("text")


def _with_representatives(digests: DataFrame) -> DataFrame:
    """Return one row per id, with ``representative`` set to the smallest id that has the same shingle set."""
    largest_version = F.max(struct("n_shingles", "version", "digest")).alias("text")
    docs = (
        digests.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(largest_version)
        .select("doc_id", "text.*")
    )
    grouped = with_group_aggregates(
        docs, ["digest"], "doc_id", representative=(F.min, col("doc_id"))
    )
    return grouped.withColumn(
        "representative", expr("if(n_shingles > 0, representative, doc_id)")
    ).drop("digest")


def _join_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(docs.hint("shuffle_hash"), ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )


def _build_candidate_blocks(
    texts: DataFrame, representatives: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Materialize ``key`` and ``doc_id`` rows such that any two similar representatives share a block key.

    ``leader`` is the key's most central document: the one whose blocks are shared by the most other documents.
    """

    def extract_block_keys(batch: pa.RecordBatch) -> Iterator[Entries]:
        for block in iter_text_blocks(batch["text"]):
            shingle_sets, doc_ids = (
                rule.shingle_sets(block),
                batch["doc_id"].to_numpy()[block.rows],
            )
            for keys, counts, spare_counts in (
                rule.block_keys(*shingle_sets, parity) for parity in (0, 1)
            ):
                yield {
                    "key": keys,
                    "doc_id": np.repeat(doc_ids, counts),
                    "spare": np.repeat(spare_counts, counts),
                }

    expected_entries = KEYS_PER_DIFFERENCE * rule.max_difference(
        2 * collect_sum(representatives, col("n_shingles"))
    )
    representative_texts = _join_texts(
        representatives.select("doc_id", "version"), texts
    )
    shared_keys = materialize(
        find_duplicate_entries(
            representative_texts,
            extract_block_keys,
            ["doc_id", "spare"],
            expected_entries,
        )
    )

    key_counts = with_group_aggregates(
        shared_keys, ["key"], "doc_id", holders=(F.sum, lit(1))
    )
    keys_by_frequency = sort_array(collect_list(struct("holders", "key")), asc=False)[
        "key"
    ]
    spare_aggs = [
        expr(f"int(max(if(key & 1 = {parity}, spare, 0))) AS spare_{parity}")
        for parity in (0, 1)
    ]
    by_doc = key_counts.repartition("doc_id").groupBy("doc_id")
    doc_keys = by_doc.agg(
        keys_by_frequency.alias("keys"), F.sum("holders").alias("echo"), *spare_aggs
    )
    rarest_keys = [
        expr(f"slice(filter(keys, key -> key & 1 = {p}), spare_{p} + 1, size(keys))")
        for p in (0, 1)
    ]
    centrality = expr("echo / n_shingles AS centrality")
    selected_keys = materialize(
        doc_keys.join(representatives, "doc_id").select(
            "doc_id", centrality, explode(concat(*rarest_keys)).alias("key")
        )
    )
    release(shared_keys)
    with_leaders = with_group_aggregates(
        selected_keys,
        ["key"],
        "doc_id",
        leader=(F.max, struct("centrality", "doc_id")),
        size=(F.sum, lit(1)),
    )
    blocks = materialize(
        with_leaders.where("size > 1").select("key", "doc_id", "leader")
    )
    release(selected_keys)
    return blocks


def _find_verified_components(
    blocks: DataFrame, texts: DataFrame, members: DataFrame, rule: SimilarityRule
) -> DataFrame:
    @arrow_udf("binary")
    def extract_shingles(column: pa.Array) -> pa.Array:
        shingle_sets = (rule.shingle_sets(block) for block in iter_text_blocks(column))
        return pa.concat_arrays(
            [
                binary_array(shingles, sizes_to_offsets(sizes))
                for shingles, sizes in shingle_sets
            ]
        )

    doc_leaders = blocks.groupBy("doc_id").agg(F.max("leader").alias("leader"))
    candidate_texts = _join_texts(
        doc_leaders.join(members.select("doc_id", "version", "n_shingles"), "doc_id"),
        texts,
    )
    candidates = materialize(
        candidate_texts.select(
            "doc_id", "n_shingles", "leader", extract_shingles("text").alias("shingles")
        )
    )

    cells = _assign_cells(
        candidates.selectExpr(
            "doc_id", "n_shingles", "leader.doc_id AS centre", "false AS outsider"
        )
    )
    leader_tiles = cells.selectExpr(
        "array(cell) AS tile", "explode(array(doc_id, centre)) AS doc_id"
    ).distinct()
    roots = connected_components(
        _find_tile_edges(
            leader_tiles, candidates.withColumn("label", col("doc_id")), rule
        )
    )

    labelled = candidates.join(
        roots.toDF("doc_id", "root").hint("shuffle_hash"), "doc_id", "left"
    )
    labelled = labelled.withColumn("label", coalesce("root", "doc_id"))
    labels = materialize(labelled.select("doc_id", "n_shingles", "leader", "label"))
    if (pending_tiles := _build_pending_tiles(blocks, labels)) is not None:
        roots = connected_components(
            roots.union(_find_tile_edges(pending_tiles, labelled, rule))
        )
        release(pending_tiles)
    release(candidates, labels)
    return roots


def _build_pending_tiles(blocks: DataFrame, labels: DataFrame) -> DataFrame | None:
    """Return tiles covering all document pairs with a shared key but different labels, or None if there are none."""
    block_docs = blocks.select(
        "key", "doc_id", expr("leader.doc_id = doc_id AS leads")
    ).join(labels, "doc_id")
    label = col("label")
    label_aggs = {
        "low": (F.min, label),
        "high": (F.max, label),
        "main": (F.max, when(col("leads"), label)),
    }
    by_key = with_group_aggregates(
        block_docs, ["key"], "doc_id", centre=(F.max, col("leader")), **label_aggs
    )
    unresolved = materialize(by_key.where("low < high"))
    if unresolved.isEmpty():
        return None

    # Grouping documents by their neighbours' leaders packs a large cluster's peripheral members into a few full cells.
    outsider_agg = expr("any(label <> main) AS outsider")
    docs = unresolved.groupBy("doc_id", "n_shingles").agg(
        outsider_agg, F.max("centre")["doc_id"].alias("centre")
    )
    cells = materialize(_assign_cells(docs).select("doc_id", "cell"))
    key_cells = materialize(
        unresolved.join(cells, "doc_id").groupBy("key", "cell").agg(outsider_agg)
    )
    cell_pairs = salted_join(
        key_cells,
        key_cells.where("outsider").selectExpr("key", "cell AS other"),
        ["key"],
        "cell",
    )
    tiles = cell_pairs.selectExpr(
        "array_distinct(sort_array(array(cell, other))) AS tile"
    ).distinct()
    tile_assignments = materialize(
        salted_join(
            tiles.withColumn("cell", explode("tile")), cells, ["cell"], "tile"
        ).drop("cell")
    )
    release(unresolved, cells, key_cells)
    return tile_assignments


def _assign_cells(docs: DataFrame) -> DataFrame:
    """Hash-partition the documents of each ``centre`` into cells.

    If a centre needs several cells, ``outsider`` documents get their own, since the remaining documents do not need
    to be compared with each other.
    """
    weight = greatest("n_shingles", lit(CELL_SHINGLES // CELL_DOCS))
    weight_aggs = {
        "weight": (F.sum, weight),
        "outside": (F.sum, weight * col("outsider").cast("int")),
    }
    subgroup_weight = expr("if(outsider, outside, weight - outside)")
    bucket = struct(
        "outsider",
        pmod(xxhash64("doc_id", "centre"), ceil(subgroup_weight / CELL_SHINGLES)),
    )
    cell = xxhash64("centre", when(col("weight") > CELL_SHINGLES, bucket))
    return with_group_aggregates(docs, ["centre"], "doc_id", **weight_aggs).withColumn(
        "cell", cell
    )


def _find_tile_edges(
    tile_assignments: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return label-to-label edges connecting the similar documents in each tile, at most one per tile assignment."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = rule.merge_similar(
            [
                np.frombuffer(packed, np.uint64)
                for packed in tile["shingles"].to_pylist()
            ],
            labels,
        )
        return pa.table(
            {"node": labels[merged != labels], "root": merged[merged != labels]}
        )

    tile_docs = salted_join(
        tile_assignments,
        shingle_sets.select("doc_id", "label", "shingles"),
        ["doc_id"],
        "tile",
    )
    return (
        tile_docs.drop("doc_id")
        .groupBy("tile")
        .applyInArrow(verify_tile, "node BIGINT, root BIGINT")
    )
