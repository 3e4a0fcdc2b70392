"""Size checks and hot-key detection for choosing a join strategy. They never affect a join's result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, grouping_id

from ledgerfold.functions.sql import quote_name
from ledgerfold.session import shuffle_partitions
from ledgerfold.storage.scratch import materialize

FIELD_BYTES = 8
SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 8
# A key with fewer sampled rows than this cannot be estimated reliably, and is small enough for one task anyway.
MIN_SALT_BUCKET_SIZE = 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, as they lie in memory, are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's statistics count compressed bytes, so rows that pass for small by them are also measured.
    """
    return _estimate_fits_broadcast(df) and _in_memory_bytes(
        df
    ) <= _broadcast_threshold(df)


def fits_hash_join(df: DataFrame, lookup: DataFrame) -> bool:
    """Return whether the lookup is small enough to be the build side of a shuffle hash join, which cannot spill.

    Both inputs should be materialized. The lookup's in-memory size per partition must be within
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. Its total size must also not exceed the on-disk size of
    ``df``, so that the limit still holds when Spark coalesces small partitions.
    """
    spark = df.sparkSession
    config_entry = (
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    partition_bytes = spark._jsparkSession.sessionState().conf().getConf(config_entry)
    return _in_memory_bytes(lookup) <= min(
        partition_bytes * shuffle_partitions(spark), _estimated_bytes(df)
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame if its estimated size exceeds the broadcast threshold.

    Spark estimates an aggregate to be about as large as its input. Materializing it gives accurate size statistics.
    """
    return df if _estimate_fits_broadcast(df) else materialize(df)


def find_hot_key_salts(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame | None:
    """Return the join keys that are too frequent for one task, or None if there are none.

    Each input holds only the join key columns of its side. The result has the left side's key columns, plus
    each side's number of salt buckets for that key in ``_left_slices`` and ``_right_slices``.
    A key is hot if it exceeds one salt bucket's share of all rows, so the number of hot keys is bounded by a
    multiple of the shuffle partition count, regardless of data size.
    """
    spark = left_keys.sparkSession
    keys = [quote_name(column) for column in left_keys.columns]
    num_buckets = SALTS_PER_PARTITION * shuffle_partitions(spark)
    sample = _sample_keys(left_keys, is_left=True).union(
        _sample_keys(right_keys, is_left=False)
    )
    # The grand total row sorts first and provides the sample size in the same pass.
    top_keys = (
        sample.groupingSets([keys, []], *keys)
        .agg(
            expr("count_if(_is_left) AS _on_left"),
            expr("count(*) AS _found"),
            grouping_id().alias("_level"),
        )
        .orderBy(desc("_level"), desc("_found"))
        .limit(num_buckets + 1)
        .toArrow()
    )
    sample_size, *key_counts = top_keys["_found"].to_pylist() or [0]
    bucket_size = max(MIN_SALT_BUCKET_SIZE, sample_size / num_buckets)
    hot_keys = top_keys.slice(1, sum(count > bucket_size for count in key_counts))
    if hot_keys.num_rows == 0:
        return None
    return spark.createDataFrame(hot_keys).selectExpr(
        *keys,
        f"greatest(1, ceil(_on_left / {bucket_size}D)) AS _left_slices",
        f"greatest(1, ceil((_found - _on_left) / {bucket_size}D)) AS _right_slices",
    )


def row_salt(columns: Sequence[str], num_buckets: str) -> str:
    """Return a SQL expression for an evenly distributed salt in ``[0, num_buckets)``.

    Unlike a random salt, it is deterministic across task retries. Including the partition ID also spreads out
    duplicate rows from different partitions.
    """
    return f"pmod(xxhash64(spark_partition_id(), {', '.join(map(quote_name, columns))}), {num_buckets})"


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _in_memory_bytes(df: DataFrame) -> int:
    size_exprs = [
        f"{FIELD_BYTES}L + nvl({_variable_bytes_sql(quote_name(name), dtype)}, 0)"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def _variable_bytes_sql(column: str, dtype: str) -> str:
    """Return SQL for a value's variable-length size in bytes. Nested types are estimated from their string form."""
    return (
        f"octet_length(string({column}))"
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
        else "0"
    )


def _sample_keys(keys: DataFrame, is_left: bool) -> DataFrame:
    return keys.sample(SAMPLE_FRACTION, seed=0).selectExpr(
        "*", f"{is_left} AS _is_left"
    )
