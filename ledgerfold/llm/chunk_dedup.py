"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunks end at its local minima. Each boundary therefore
depends only on nearby bytes: an insertion changes the chunks it touches without shifting the others. Using local
minima instead of a bit mask keeps chunk size variance low, so short duplicate passages are not missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from ledgerfold.llm.arrays import (
    TextBlock,
    mix64,
    sliding_min,
    is_group_start,
    iter_text_blocks,
)
from ledgerfold.llm.corpus import select_keyed_texts
from ledgerfold.llm.grouping import (
    Entries,
    find_duplicate_entries,
    collect_sum,
    with_group_aggregates,
)
from ledgerfold.llm.spans import remove_spans
from ledgerfold.storage.scratch import materialize, release

GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
# The hash shifts by one bit per byte, so its window size in bytes equals its width in bits.
GEAR_WINDOW = 16


def dedup_chunks(
    docs: DataFrame, radius: int = 20, max_chunk: int = 256, min_span: int = 100
) -> DataFrame:
    """Remove spans whose chunks all occur earlier in the same text or in a document with a lower id.

    Chunks are about ``2 * radius`` bytes long and are compared by a 128-bit digest. A run of duplicate chunks is
    removed if it is at least ``min_span`` bytes long or covers the whole text, which preserves common phrases.
    Chunk boundaries never split a character.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (byte offsets), ``kept_bytes`` and ``kept_text``. Null
    text yields an empty ``kept_text``. Nothing is removed from rows with a null ``doc_id``.
    """
    if not 4 <= radius < max_chunk:
        raise ValueError("radius must be at least 4 and less than max_chunk")

    def hash_chunks(batch: pa.RecordBatch) -> Iterator[Entries]:
        for block in iter_text_blocks(batch["text"]):
            boundaries = find_chunk_boundaries(block, radius, max_chunk)
            data, offsets = block.data.tobytes(), boundaries.tolist()
            digests = b"".join(
                [
                    xxhash.xxh3_128_digest(data[start:stop])
                    for start, stop in zip(offsets, offsets[1:])
                ]
            )
            digest_prefix, digest_suffix = (
                np.frombuffer(digests, np.int64).reshape(-1, 2).T
            )
            text_idx = block.owners(boundaries[:-1])
            text_starts = block.offsets[text_idx]
            doc_keys = {
                name: batch[name].to_numpy()[block.rows][text_idx]
                for name in ("doc_id", "version")
            }
            yield {
                "key": digest_prefix,
                "rest": digest_suffix,
                "start": boundaries[:-1] - text_starts,
                "stop": boundaries[1:] - text_starts,
                **doc_keys,
            }

    texts_df = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    estimated_chunks = collect_sum(texts_df, octet_length("text") + 2 * radius) // (
        2 * radius
    )
    duplicates_df = materialize(
        find_duplicate_entries(
            texts_df,
            hash_chunks,
            ["rest", "doc_id", "version", "start", "stop"],
            estimated_chunks,
        )
    )
    position = struct("doc_id", "start")
    redundant_df = with_group_aggregates(
        duplicates_df, ["key", "rest"], "doc_id", first=(F.min, position)
    ).where(position > col("first"))
    spans_df = materialize(redundant_df.select("doc_id", "version", "start", "stop"))
    release(duplicates_df)
    return remove_spans(docs, spans_df, min_span).withColumn(
        "kept_text", col("kept_bytes").cast("string")
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window size on each pass."""
    hashes, width = GEAR_TABLE.take(data), 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << np.uint16(width)
        width *= 2
    return hashes


def find_chunk_boundaries(block: TextBlock, radius: int, max_chunk: int) -> np.ndarray:
    """Return the sorted byte offsets of all chunk boundaries, including the text boundaries."""
    hashes = gear_hashes(block.data)
    window_mins = sliding_min(hashes, radius)
    center = hashes[radius:-radius]
    cut_points = (
        np.flatnonzero(
            (center <= window_mins[: len(center)])
            & (center <= window_mins[radius + 1 :])
        )
        + radius
        + 1
    )
    # Drop cut points near a text boundary, since they would depend on bytes from the adjacent text.
    text_idx = block.owners(cut_points)
    cut_points = cut_points[
        (cut_points - block.offsets[text_idx] >= radius + GEAR_WINDOW)
        & (block.offsets[text_idx + 1] - cut_points >= radius)
    ]
    # Periodic text repeats the minimum every period. Subsample those cut points to get equal chunks of normal size.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(cut_points, prepend=0) > radius, cut_points, 0)
    )
    return block.piece_edges(
        cut_points[
            is_group_start(run_starts, (cut_points - run_starts) // (2 * radius))
        ],
        max_chunk,
    )
