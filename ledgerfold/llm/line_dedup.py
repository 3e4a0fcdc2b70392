"""Incremental, reversible deduplication of lines that occur in many documents.

Texts are split on line feeds. Each line is normalized to a key by stripping ASCII whitespace and lowercasing A to Z;
blank lines are skipped. A counts table stores the exact document frequency of each key's 128-bit digest, and sharded
cuckoo filters hold the keys that have reached the threshold. Tasks use the filters to prefilter lines, so only
candidates are shuffled for the join with the counts table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
)

from ledgerfold.llm.arrays import is_group_start
from ledgerfold.llm.corpus import (
    join_results_as_struct,
    select_keyed_texts,
    with_struct_fields,
)
from ledgerfold.llm.cuckoo import CuckooFilter
from ledgerfold.llm.grouping import salted_join
from ledgerfold.session import shuffle_partitions
from ledgerfold.storage.scratch import materialize

TABLE_SCHEMAS = {
    "members": "doc_id BIGINT, keys ARRAY<STRUCT<key: BIGINT, rest: BIGINT>>",
    "counts": "key BIGINT, rest BIGINT, n_docs BIGINT",
    "filters": "shard BIGINT, content BINARY",
}
LINE_SCHEMA = "doc_id BIGINT, version BIGINT, line BIGINT, key BIGINT, rest BIGINT"


@dataclass(frozen=True)
class LineIndex:
    """Immutable line deduplication state. ``insert`` and ``delete`` return a new index.

    ``members`` stores each document's keys, so a delete needs only the id and decrements exactly the counts that
    the insert incremented.
    """

    min_docs: int
    shards: int
    members: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = 10, shards: int | None = None
    ) -> "LineIndex":
        """Create an empty index that drops lines found in at least ``min_docs`` documents.

        Defaults to one shard per shuffle partition.
        """
        if min_docs < 1:
            raise ValueError("min_docs must be at least 1")
        tables = {
            name: spark.createDataFrame([], schema).limit(0)
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(min_docs, shards or shuffle_partitions(spark), **tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by ``save``."""
        tables = {
            name: spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(
            **spark.read.parquet(f"{folder}/settings").first().asDict(), **tables
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. Settings are written last so that a partial write cannot be loaded."""
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = [
            lit(self.min_docs).alias("min_docs"),
            lit(self.shards).alias("shards"),
        ]
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. Null and already indexed ids are ignored, so inserts are idempotent."""
        doc_keys = (
            _hash_lines(docs)
            .groupBy("doc_id")
            .agg(collect_set(struct("key", "rest")).alias("keys"))
        )
        new_members = materialize(
            doc_keys.join(self.members.select("doc_id"), "doc_id", "left_anti")
        )
        return self._changed(new_members, 1, self.members.unionByName(new_members))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents by ``doc_id``, fully reverting their inserts. Unknown ids are ignored."""
        ids = docs.select("doc_id").distinct()
        remaining = materialize(self.members.join(ids, "doc_id", "left_anti"))
        return self._changed(
            self.members.join(ids, "doc_id", "left_semi"), -1, remaining
        )

    def clean(self, docs: DataFrame, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the text with currently frequent lines removed.

        A null or empty text counts as one empty line. Blank lines are kept, as are all lines of a row with a null
        ``doc_id``. Filters are broadcast up to ``max_broadcast_bytes``; every line in the other shards is a candidate.
        """
        candidates = materialize(_hash_lines(docs, self._screen(max_broadcast_bytes)))
        frequent = self.counts.where(col("n_docs") >= self.min_docs).select(
            "key", "rest"
        )
        matches = salted_join(candidates, frequent, ["key", "rest"], "doc_id")
        by_doc = matches.groupBy("doc_id", "version").agg(
            collect_set(col("line").cast("int")).alias("lines")
        )
        joined, result_col = join_results_as_struct(docs, by_doc)
        dropped_indices = coalesce(col(result_col)["lines"], array())

        def drop_frequent_lines(lines):
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), dropped_indices
            )
            text = array_join(transform(kept_indices, lambda i: lines[i]), "\n")
            return struct(
                size(lines).cast("long"), size(dropped_indices).cast("long"), text
            )

        # Bind the lines to a lambda argument so the split is evaluated once per text, not once per reference.
        cleaned = transform(
            array(split(coalesce("text", lit("")), "\n")), drop_frequent_lines
        )[0]
        return with_struct_fields(
            joined, cleaned, ["n_lines", "n_dropped", "kept_text"]
        ).drop(result_col)

    def _changed(
        self, changed_members: DataFrame, delta: int, members: DataFrame
    ) -> "LineIndex":
        changes = changed_members.select(
            inline("keys"), lit(0).alias("before"), lit(delta).alias("n_docs")
        )
        unioned = self.counts.withColumn("before", col("n_docs")).unionByName(changes)
        merged = materialize(
            unioned.groupBy("key", "rest").agg(
                F.sum("before").alias("before"), F.sum("n_docs").alias("n_docs")
            )
        )
        frequent = merged.select(
            pmod("key", lit(self.shards)).alias("shard"),
            "key",
            (col("before") >= self.min_docs).alias("was"),
            (col("n_docs") >= self.min_docs).alias("now"),
        ).where("was OR now")
        by_shard = frequent.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        filters = materialize(
            by_shard.applyInArrow(_update_filter, TABLE_SCHEMAS["filters"])
        )
        return replace(
            self,
            members=members,
            counts=merged.where("n_docs > 0").drop("before"),
            filters=filters,
        )

    def _screen(self, max_bytes: int) -> Callable[[np.ndarray], np.ndarray]:
        n_shards = self.shards
        max_filter_bytes = self.filters.agg(F.max(length("content"))).first()[0] or 1
        n_broadcast = max_bytes // max_filter_bytes
        serialized = {
            row.shard: bytes(row.content)
            for row in self.filters.where(col("shard") < n_broadcast).collect()
        }
        broadcast_filters = self.filters.sparkSession.sparkContext.broadcast(serialized)

        def is_candidate(keys: np.ndarray) -> np.ndarray:
            shard_ids = keys % n_shards
            mask = shard_ids >= n_broadcast
            order = np.argsort(shard_ids)
            for group in np.split(
                order, np.flatnonzero(is_group_start(shard_ids[order]))
            )[1:]:
                if content := broadcast_filters.value.get(shard_ids[group[0]]):
                    mask[group] = CuckooFilter(content).might_contain(keys[group])
            return mask

        return is_candidate


def dedup_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Build an index from the documents and remove their frequent lines. See ``LineIndex.clean``."""
    return LineIndex.empty(docs.sparkSession, min_docs).insert(docs).clean(docs)


def _hash_lines(
    docs: DataFrame, key_filter: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, line_indices, digests = [], [], bytearray()
            for row_idx, text in enumerate(batch["text"]):
                for line_idx, line in enumerate(text.as_py().lower().split(b"\n")):
                    if stripped := line.strip():
                        row_indices.append(row_idx)
                        line_indices.append(line_idx)
                        digests += xxhash.xxh3_128_digest(stripped)
            key, rest = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            doc_cols = {
                name: batch[name].to_numpy()[row_indices]
                for name in ("doc_id", "version")
            }
            lines = pa.record_batch(
                {
                    **doc_cols,
                    "line": np.array(line_indices, np.int64),
                    "key": key,
                    "rest": rest,
                }
            )
            yield lines.filter(key_filter(key)) if key_filter else lines

    return (
        select_keyed_texts(docs)
        .where("doc_id IS NOT NULL")
        .mapInArrow(hash_batches, LINE_SCHEMA)
    )


def _update_filter(shard: tuple, frequent: pa.Table, stored: pa.Table) -> pa.Table:
    keys, was_frequent, is_frequent = (
        frequent[name].to_numpy() for name in ("key", "was", "now")
    )
    updated = (
        CuckooFilter(stored["content"][0].as_py())
        if stored.num_rows
        else CuckooFilter.of(keys[was_frequent])
    )
    updated.delete(keys[was_frequent & ~is_frequent])
    if not updated.insert(keys[is_frequent & ~was_frequent]):
        updated = CuckooFilter.of(keys[is_frequent])
    return pa.table({"shard": [shard[0].as_py()], "content": [updated.to_bytes()]})
