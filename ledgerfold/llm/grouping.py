"""Aggregations and joins for skewed data, where a single hot key may account for most rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ledgerfold.llm.arrays import (
    binary_array,
    factorize,
    is_first_occurrence,
    mix64,
    is_group_start,
)
from ledgerfold.session import shuffle_partitions

Entries = Mapping[str, np.ndarray]
Aggregate = tuple[Callable[[Column], Column], Column]

SALT_COLUMN = "_slice"
ENTRIES_PER_BUCKET = 1 << 19
ENTRIES_PER_BATCH = 1 << 18


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Aggregate
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without sending a whole group to one task.

    Each aggregate is a ``(function, input column)`` pair. The function must be able to merge its own partial results,
    as ``F.min`` and ``F.sum`` can. Groups are salted on ``salt_by``, so the final aggregation sees only one row per
    group and salt value. Keys must not be null.
    """
    df = with_salt(df, salt_by)
    partials = df.groupBy(*keys, SALT_COLUMN).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: agg_fn(col(name)).over(window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return df.join(totals.hint("shuffle_hash"), [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join, replicating lookup rows only for the salt values present for each key."""
    df = with_salt(df, salt_by)
    salted_lookup = (
        df.select(*keys, SALT_COLUMN).distinct().join(lookup.hint("merge"), list(keys))
    )
    return df.join(salted_lookup.hint("merge"), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add ``SALT_COLUMN``, the hash of ``salt_by`` modulo the number of shuffle partitions."""
    return df.withColumn(
        SALT_COLUMN, pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    )


def find_duplicate_entries(
    source: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    fields: Sequence[str],
    expected_entries: int,
    across: str | None = None,
) -> DataFrame:
    """Extract entries from ``source`` and return those whose ``key`` occurs more than once.

    Intended for fingerprints, which are mostly unique and far too numerous to shuffle as rows. Entries are shuffled
    as packed arrays into buckets of bounded size, with the bucket count estimated from ``expected_entries``. A key
    repeated within one batch is a known duplicate, so only its first entry goes to the key's bucket and the rest are
    salted across buckets.

    ``key`` and the other ``fields`` are 64-bit integers. If ``across`` is set, a key must occur with different values
    of that field.
    """
    names = ["key", *fields]
    num_buckets = max(
        shuffle_partitions(source.sparkSession),
        -(-expected_entries // ENTRIES_PER_BUCKET),
    )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry_batch in batch_entries(
            entries for batch in batches for entries in extract_entries(batch)
        ):
            yield _partition_batch(
                {name: entry_batch[name] for name in names}, num_buckets, across
            )

    def select_duplicates(packed: pa.Table) -> pa.Table:
        entries = {name: unpack_column(packed[name]) for name in names}
        is_duplicate = _duplicate_mask(
            factorize(entries["key"]),
            entries.get(across),
            unpack_column(packed["repeats"], np.bool_),
        )
        return pa.table(
            {name: values[is_duplicate] for name, values in entries.items()}
        )

    # An entry's bucket depends on its batch, so a retried task must see its rows in the same order.
    sorted_source = source.sortWithinPartitions(*source.columns)
    bucketed = sorted_source.mapInArrow(
        partition_entries,
        "bucket BIGINT, repeats BINARY, "
        + ", ".join(f"{name} BINARY" for name in names),
    )
    return bucketed.groupBy("bucket").applyInArrow(
        select_duplicates, ", ".join(f"{name} BIGINT" for name in names)
    )


def collect_sum(df: DataFrame, column: Column) -> int:
    """Return the sum of an integer column, or 0 if it has no values."""
    return df.agg(F.sum(column)).first()[0] or 0


def batch_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    """Concatenate small chunks of 64-bit columns into batches large enough to shuffle efficiently."""

    def concat_chunks(buffer: list[Entries]) -> Entries:
        return {
            name: np.concatenate([chunk[name].view(np.int64) for chunk in buffer])
            for name in buffer[0]
        }

    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(next(iter(chunk.values())))
        if size >= ENTRIES_PER_BATCH:
            yield concat_chunks(buffer)
            buffer, size = [], 0
    if size:
        yield concat_chunks(buffer)


def pack_by_bucket(bucket_ids: np.ndarray, columns: Entries) -> pa.RecordBatch:
    """Return one row per bucket, with the bucket's entries packed as bytes in each column."""
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(is_group_start(bucket_ids[order]))
    packed = {
        name: binary_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
    )


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    """Unpack all rows of a binary column into a single array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _partition_batch(
    entries: Entries, num_buckets: int, across: str | None
) -> pa.RecordBatch:
    codes = factorize(entries["key"])
    is_duplicate = _duplicate_mask(codes, entries.get(across))
    salt = np.where(
        is_duplicate & ~is_first_occurrence(codes), np.arange(len(codes)), 0
    )
    bucket_ids = (mix64(entries["key"] ^ salt) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    return pack_by_bucket(bucket_ids, {"repeats": is_duplicate, **entries})


def _duplicate_mask(
    codes: np.ndarray,
    group_ids: np.ndarray | None,
    known_duplicates: np.ndarray | bool = False,
) -> np.ndarray:
    """Flag codes that repeat (across different ``group_ids``, if given) or have an entry in ``known_duplicates`` set."""
    is_first = is_first_occurrence(codes)
    is_repeat = (
        ~is_first if group_ids is None else group_ids != group_ids[is_first][codes]
    )
    return (
        np.bincount(codes[is_repeat | known_duplicates], minlength=len(codes))[codes]
        > 0
    )
