"""Exact deduplication of fixed-length byte substrings that also occur in an earlier document, using suffix sorting.

Sorting all suffixes would shuffle a hundred times the corpus size. Two lossless pruning steps run first:

- Identical windows have the same minimiser, the minimum hash of their half-length substrings. Only segments of
  consecutive windows whose minimisers occur in another document can be duplicates.
- Those segments are split by content-defined chunking. Identical chunks are sorted once and attributed to
  the first document that contains them.

Prefix doubling then sorts the suffixes of the chunks that still share a minimiser computed over longer substrings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
)

from ledgerfold.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    binary_array,
    sliding_uint64,
    enumerate_parts,
    mix64,
    sizes_to_offsets,
    sliding_min,
    is_group_start,
    iter_text_blocks,
)
from ledgerfold.llm.corpus import select_keyed_texts
from ledgerfold.llm.grouping import (
    Entries,
    find_duplicate_entries,
    salted_join,
    collect_sum,
)
from ledgerfold.llm.prefix_doubling import find_duplicate_spans
from ledgerfold.llm.spans import remove_spans
from ledgerfold.session import shuffle_partitions
from ledgerfold.storage.scratch import materialize, release

MIN_LENGTH = 16
MINIMISERS_PER_PIECE = 4
MINIMISERS_PER_TASK = 1 << 19
MAX_WINDOWS_PER_PIECE = 1024


def dedup_suffixes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Matches never cross document boundaries and are evaluated on the original input. Repeats within one document are
    kept. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (byte offsets) and ``kept_bytes``, which may contain
    partial characters at span boundaries. Null text is treated as empty. Rows with a null ``doc_id`` are kept intact.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    digest = substring(unhex(sha2("text", 256)), 1, 16).alias("digest")
    segments = _extract_shared_segments(
        texts, "doc_id", length, lanes=length // 16, cut=True
    )
    occurrences = materialize(
        segments.select(
            "doc_id", "version", "start", F.length("text").alias("size"), digest
        )
    )
    distinct_segments = segments.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    chunks = materialize(
        distinct_segments.withColumn("id", monotonically_increasing_id())
    )
    release(segments)

    candidates = _extract_shared_segments(
        chunks, "id", length, lanes=length // 8 - 1, cut=False
    )
    first_docs = materialize(chunks.select("id", digest, "doc_id"))
    release(chunks)
    sorted_candidates = candidates.repartitionByRange(
        "anchor", "id"
    ).sortWithinPartitions("anchor")
    duplicate_spans = find_duplicate_spans(sorted_candidates, length)
    spans = _find_spans_to_remove(occurrences, first_docs, duplicate_spans)
    release(occurrences, first_docs, candidates, duplicate_spans)
    return remove_spans(docs, spans)


def _find_spans_to_remove(
    occurrences: DataFrame, first_docs: DataFrame, duplicate_spans: DataFrame
) -> DataFrame:
    """Return the materialized spans to remove. In a chunk's first document, only its ``duplicate_spans`` are removed.

    Each chunk is joined only to its first document, so the occurrences of a frequent chunk do not skew one partition.
    """
    joined = materialize(
        occurrences.join(first_docs.hint("merge"), ["doc_id", "digest"], "left").drop(
            "digest"
        )
    )
    # All windows of a chunk occur in its first document, so the entire chunk is removed from later documents.
    full_spans = joined.where("id IS NULL").selectExpr(
        "doc_id", "version", "start", "start + size AS stop"
    )
    relative_spans = duplicate_spans.selectExpr("id", "start AS `from`", "stop AS `to`")
    matched = salted_join(
        joined.where("id IS NOT NULL"), relative_spans, ["id"], "start"
    )
    partial_spans = matched.selectExpr(
        "doc_id", "version", "start + `from` AS start", "start + `to` AS stop"
    )
    spans = materialize(full_spans.unionByName(partial_spans))
    release(joined)
    return spans


def find_minimiser_runs(
    block: TextBlock, length: int, lanes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and minimiser of each run of windows sharing a minimiser of ``8 * lanes`` bytes."""
    packed_bytes = sliding_uint64(
        np.concatenate([block.data, np.zeros(length, np.uint8)])
    ).astype(np.uint64)
    hashes = np.zeros(len(packed_bytes) - 8 * lanes, np.uint64)
    for lane in range(lanes):
        hashes += packed_bytes[8 * lane : 8 * lane + len(hashes)]
        hashes *= GOLDEN_GAMMA
    minimisers = sliding_min(hashes, length - 8 * lanes + 1)

    is_run_start = is_group_start(minimisers)
    is_run_start[block.offsets[:-1][block.lengths > 0]] = True
    starts = np.flatnonzero(is_run_start)
    ends = np.minimum(
        np.append(starts[1:], len(block.data)),
        block.offsets[block.owners(starts) + 1] - length + 1,
    )
    has_full_window = starts < ends
    return (
        starts[has_full_window],
        ends[has_full_window],
        minimisers[starts[has_full_window]].view(np.int64),
    )


def _extract_shared_segments(
    texts: DataFrame, id_col: str, length: int, lanes: int, cut: bool
) -> DataFrame:
    """Return one row per segment of consecutive windows whose minimisers also occur in another document.

    ``id_col`` identifies the source text. Each segment has its own ``text``, its ``start`` offset in the source, and
    an ``anchor`` hash that similar segments are likely to share.
    """

    def iter_minimisers(batch: pa.RecordBatch) -> Iterator[Entries]:
        for block in iter_text_blocks(batch["text"]):
            starts, _, minimisers = find_minimiser_runs(block, length, lanes)
            row_indices = block.owners(starts)
            yield {"key": minimisers} | {
                name: batch[name].to_numpy()[block.rows][row_indices]
                for name in key_cols
            }

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                starts, sizes, anchors = _find_segments(
                    block, batch["shared"][block.rows].flatten(), length, lanes, cut
                )
                row_indices, (segment_indices, byte_offsets) = block.owners(
                    starts
                ), enumerate_parts(sizes)
                columns = {
                    name: batch[name][block.rows].take(row_indices)
                    for name in passthrough_cols
                }
                text = binary_array(
                    block.data[starts[segment_indices] + byte_offsets],
                    sizes_to_offsets(sizes),
                )
                columns |= {
                    "start": starts - block.offsets[row_indices],
                    "anchor": anchors,
                    "text": text,
                }
                yield pa.record_batch(columns)

    passthrough_cols = [name for name in texts.columns if name != "text"]
    key_cols = sorted({id_col, "doc_id"})
    estimated_entries = 2 * collect_sum(texts, F.length("text")) // (length - 8 * lanes)
    duplicates = find_duplicate_entries(
        texts.select(*key_cols, "text"),
        iter_minimisers,
        key_cols,
        estimated_entries,
        across="doc_id",
    )
    # Materialize before grouping: materializing discards the partitioning, which the join needs to reuse.
    duplicate_keys = materialize(duplicates.select(id_col, "key"))
    num_partitions = max(
        shuffle_partitions(texts.sparkSession), estimated_entries // MINIMISERS_PER_TASK
    )
    shared_minimisers = (
        duplicate_keys.repartition(num_partitions, id_col)
        .groupBy(id_col)
        .agg(collect_list("key").alias("shared"))
    )
    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in (*passthrough_cols, "start", "anchor")),
            "text BINARY",
        ]
    )
    segments = materialize(
        texts.join(shared_minimisers.hint("shuffle_hash"), id_col).mapInArrow(
            extract_segments, schema
        )
    )
    release(duplicate_keys)
    return segments


def _find_segments(
    block: TextBlock, shared_minimisers: pa.Array, length: int, lanes: int, cut: bool
) -> tuple[np.ndarray, ...]:
    runs = find_minimiser_runs(block, length, lanes)
    is_shared = pc.is_in(runs[2], shared_minimisers).to_numpy(zero_copy_only=False)
    starts, ends, minimisers = (column[is_shared] for column in runs)
    is_segment_start = starts != np.roll(ends, 1)
    if cut:
        is_segment_start |= mix64(minimisers) % np.uint64(MINIMISERS_PER_PIECE) == 0
    anchors = np.minimum.reduceat(minimisers, np.flatnonzero(is_segment_start))
    starts = starts[is_segment_start]
    ends = ends[np.roll(is_segment_start, -1)]
    segment_indices, chunk_indices = enumerate_parts(
        -((starts - ends) // MAX_WINDOWS_PER_PIECE)
    )
    starts = starts[segment_indices] + chunk_indices * MAX_WINDOWS_PER_PIECE
    return (
        starts,
        np.minimum(ends[segment_indices] - starts, MAX_WINDOWS_PER_PIECE) + length - 1,
        anchors[segment_indices],
    )
