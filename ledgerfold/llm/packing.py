"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ledgerfold.llm.corpus import text_version
from ledgerfold.llm.grouping import collect_sum
from ledgerfold.llm.tokens import with_token_counts, with_token_ids
from ledgerfold.storage.scratch import materialize

# Training cost in tokens for each sequence length: fixed overhead, a linear term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}
COPIES_PER_RUN = 10_000
PLACEMENT_SCHEMA = (
    "doc_id BIGINT, version BIGINT, token_start BIGINT, n_tokens BIGINT, "
    "sequence_id BIGINT, sequence_length BIGINT, sequence_offset BIGINT"
)


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    vocabulary: str | None = None,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Assign every token of every row to a sequence. The keys of ``costs`` are the allowed sequence lengths.

    A document is split only if it exceeds the maximum length. Pieces are hash-partitioned into shards, and each
    shard is packed longest first with ties broken by id, so the result is independent of the input partitioning.

    Returns one row per piece: ``doc_id``, ``version`` (a hash of the text), ``token_start`` and ``n_tokens`` in
    the document, and ``sequence_id``, ``sequence_length`` and ``sequence_offset``. Only ``doc_id`` and ``text`` are
    read. A null or empty text is one separator token. Duplicate rows and rows with a null id are packed as usual.
    """
    if min(costs, default=0) < 1:
        raise ValueError("there must be a permitted length, and all must be positive")
    max_length = max(costs)
    token_counts = materialize(
        with_token_counts(_select_versioned_texts(docs), vocabulary).drop("text")
    )
    n_shards = max(
        1,
        -(
            -collect_sum(token_counts, ceil(col("n_tokens") / max_length))
            // pieces_per_shard
        ),
    )
    pieces = (
        _with_copy_index(token_counts)
        .withColumn(
            "token_start",
            explode(sequence(lit(0), col("n_tokens") - 1, lit(max_length))),
        )
        .withColumn(
            "n_tokens", least(col("n_tokens") - col("token_start"), lit(max_length))
        )
        .withColumn(
            "shard",
            pmod(xxhash64("doc_id", "version", "copy", "token_start"), lit(n_shards)),
        )
    )

    def pack_shard(shard: tuple, rows: pa.Table) -> pa.Table:
        key_cols = ["doc_id", "version", "token_start"]
        rows = rows.sort_by(
            [("n_tokens", "descending"), *((name, "ascending") for name in key_cols)]
        )
        bin_ids, offsets, lengths = map(
            np.array, pack_best_fit(rows["n_tokens"].to_pylist(), costs)
        )
        seq_cols = {
            "sequence_id": bin_ids * n_shards + shard[0].as_py(),
            "sequence_length": lengths[bin_ids],
        }
        return pa.table(
            {name: rows[name] for name in (*key_cols, "n_tokens")}
            | seq_cols
            | {"sequence_offset": offsets}
        )

    return pieces.groupBy("shard").applyInArrow(pack_shard, PLACEMENT_SCHEMA)


def assemble_sequences(
    docs: DataFrame, placements: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Build unpadded token sequences from the placements returned by ``pack_documents``.

    Each row has ``sequence_id``, ``sequence_length``, ``token_ids``, and the ``doc_ids`` and ``offsets`` of its
    pieces, from which a trainer builds the attention mask.
    """
    by_doc = placements.groupBy("doc_id", "version").agg(
        collect_list(struct(*placements.columns)).alias("pieces")
    )
    texts = (
        _select_versioned_texts(docs)
        .dropDuplicates(["doc_id", "version"])
        .toDF("id", "text_version", "text")
    )
    joined = texts.join(by_doc, expr("id <=> doc_id AND text_version = version"))
    encoded = with_token_ids(joined.select("text", "pieces"), vocabulary).select(
        "token_ids", inline("pieces")
    )
    piece = expr(
        "struct(sequence_offset, doc_id, slice(token_ids, int(token_start) + 1, int(n_tokens)) AS ids)"
    )
    sequences = encoded.groupBy("sequence_id", "sequence_length").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    return sequences.selectExpr(
        "sequence_id",
        "sequence_length",
        "flatten(all.ids) AS token_ids",
        "all.doc_id AS doc_ids",
        "all.sequence_offset AS offsets",
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins and return each item's bin id, each item's offset, and each bin's length.

    Each item goes into the open bin with the tightest fit. If none fits, a new bin is opened with the length that
    has the lowest cost per expected token. Finally, each bin is resized to the cheapest length that holds its items.
    """
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, bin_loads = [], [], []
    remaining, total_free = sum(sizes), 0
    for size in sizes:
        best_idx = bisect_left(open_bins, (size, 0))
        if best_idx < len(open_bins):
            free, bin_id = open_bins.pop(best_idx)
        else:
            free = _choose_bin_length(
                costs, size, expected=max(size, remaining - total_free)
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
            total_free += free
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining = remaining - size
        total_free = total_free - size
        if free > size:
            insort(open_bins, (free - size, bin_id))
    return (
        bin_ids,
        offsets,
        [_choose_bin_length(costs, load, expected=load) for load in bin_loads],
    )


def _choose_bin_length(costs: Mapping[int, float], size: int, expected: int) -> int:
    return min(
        (cost / min(length, expected), length)
        for length, cost in costs.items()
        if length >= size
    )[1]


def _with_copy_index(df: DataFrame) -> DataFrame:
    """Add a ``copy`` index that distinguishes duplicate rows, without shuffling all duplicates to a single task."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    runs = counts.withColumn(
        "first", expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_RUN}))")
    )
    copy_index = expr(
        f"explode(sequence(first, least(first + {COPIES_PER_RUN}, copies) - 1)) AS copy"
    )
    return runs.repartition(*df.columns, "first").select(*df.columns, copy_index)


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), text_version().alias("version"), "text"
    )
