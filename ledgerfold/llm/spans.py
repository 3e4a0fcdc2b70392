"""Removal of byte ranges from texts, the final step of both substring deduplication methods."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from ledgerfold.llm.arrays import (
    TextBlock,
    binary_array,
    list_array,
    sizes_to_offsets,
    iter_text_blocks,
)
from ledgerfold.llm.corpus import join_results_as_struct, text_bytes, with_struct_fields

REMOVAL_FIELDS = {
    "n_bytes": "BIGINT",
    "n_removed": "BIGINT",
    "removed_spans": "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>",
    "kept_bytes": "BINARY",
}


def remove_spans(docs: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes`` to the documents.

    ``spans`` has ``doc_id``, ``version``, ``start`` and ``stop``. Overlapping or adjacent spans are merged. A merged
    span is removed if it is at least ``min_bytes`` long or covers the whole text.
    """

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in REMOVAL_FIELDS.items())
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_block_spans(block, span_lists[block.rows], min_bytes)
                for block in iter_text_blocks(texts)
            ]
        )

    spans_by_doc = spans.groupBy("doc_id", "version").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    joined, result_col = join_results_as_struct(docs, spans_by_doc)
    return with_struct_fields(
        joined,
        remove_spans_udf(text_bytes(), col(result_col)["spans"]),
        list(REMOVAL_FIELDS),
    ).drop(result_col)


def _remove_block_spans(block: TextBlock, spans: pa.Array, min_bytes: int) -> pa.Array:
    text_offsets = np.repeat(
        block.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        text_offsets + bounds.to_numpy() for bounds in spans.flatten().flatten()
    )
    starts, stops = block.runs(_span_mask(starts, stops, len(block.data)))
    long_enough = stops - starts >= np.minimum(
        min_bytes, block.lengths[block.owners(starts)]
    )
    starts, stops = starts[long_enough], stops[long_enough]

    row_indices = block.owners(starts)
    removed_counts = np.bincount(row_indices, stops - starts, len(block)).astype(
        np.int64
    )
    bounds = pa.StructArray.from_arrays(
        [bound - block.offsets[row_indices] for bound in (starts, stops)],
        ["start", "stop"],
    )
    removed_spans = list_array(bounds, block.counts(starts))
    kept_bytes = binary_array(
        block.data[~_span_mask(starts, stops, len(block.data))],
        sizes_to_offsets(block.lengths - removed_counts),
    )
    return pa.StructArray.from_arrays(
        [block.lengths, removed_counts, removed_spans, kept_bytes], list(REMOVAL_FIELDS)
    )


def _span_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    bounds = np.concatenate([starts, stops])
    order = np.argsort(bounds)
    overlap_depth = sizes_to_offsets(np.where(order < len(starts), 1, -1))
    return np.repeat(overlap_depth > 0, np.diff(bounds[order], prepend=0, append=size))
