"""Ranking and top-N operators that avoid shuffling an entire table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr

from ledgerfold.functions.sql import bigint_array, quote_name
from ledgerfold.operators.skew import row_salt
from ledgerfold.session import shuffle_partitions

SKETCH_SIZE_PER_PARTITION = 32
MAX_SKETCH_SIZE = 65535


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark applies the limit to each partition before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def sort_with_rank(df: DataFrame, key: str, rank_column: str) -> DataFrame:
    """Sort by an integer column, nulls last, and add a global rank with SQL ``RANK`` semantics.

    Rows are range-partitioned on quantiles of the key. Each range is ranked independently and offset by the row
    count of the preceding ranges. Each boundary value gets its own range, as do nulls. A hot key always becomes
    a boundary, and because all its rows share one rank, its range can be salted across many tasks.

    Two scans of the key column compute the boundaries and range sizes. Full rows are read and shuffled only once.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    bucketed = _with_range_id(
        df, quote_name(key), _estimate_range_bounds(df, key, num_partitions)
    )
    # Safe to collect: at most two ranges per partition.
    range_sizes = dict(sorted(bucketed.groupBy("_range").count().collect())) or {0: 1}
    rows_per_task = sum(range_sizes.values()) / num_partitions
    task_counts = [
        ceil(size / rows_per_task) if range_id % 2 else 1
        for range_id, size in range_sizes.items()
    ]
    range_layout = {
        "_range": list(range_sizes),
        "_tasks": task_counts,
        "_first_task": list(accumulate(task_counts, initial=0))[:-1],
        "_rows_before": list(accumulate(range_sizes.values(), initial=0))[:-1],
    }
    local_rank_sql = (
        f"rank() OVER (PARTITION BY _task ORDER BY {quote_name(key)} NULLS LAST)"
    )
    return (
        bucketed.join(
            broadcast(df.sparkSession.createDataFrame(pa.table(range_layout))),
            "_range",
            "left",
        )
        .selectExpr(
            "*", f"int(_first_task + {row_salt(df.columns, '_tasks')}) AS _task"
        )
        .repartitionById(sum(task_counts), col("_task"))
        .selectExpr(
            "*", f"_rows_before + {local_rank_sql} AS {quote_name(rank_column)}"
        )
        .sortWithinPartitions("_task", asc_nulls_last(key))
        .select(rank_column, *df.columns)
    )


def _estimate_range_bounds(df: DataFrame, key: str, num_partitions: int) -> list[int]:
    """Estimate about one range boundary per partition, using a KLL sketch that preserves 64-bit key precision."""
    fractions = ", ".join(f"{(i + 1) / num_partitions}D" for i in range(num_partitions))
    sketch_sql = f"kll_sketch_agg_bigint({quote_name(key)}, {min(SKETCH_SIZE_PER_PARTITION * num_partitions, MAX_SKETCH_SIZE)})"
    bounds_sql = f"IF(count({quote_name(key)}) > 0, kll_sketch_get_quantile_bigint({sketch_sql}, array({fractions})), array())"
    return sorted(set(df.selectExpr(bounds_sql).first()[0]))


def _with_range_id(df: DataFrame, key: str, bounds: Sequence[int]) -> DataFrame:
    """Add a ``_range`` ID by binary search: even between boundaries, odd on a boundary, the last odd ID for null."""
    bounds_sql = bigint_array(bounds)
    df = df.selectExpr("*", "0 AS _below")
    for step in (1 << power for power in reversed(range(len(bounds).bit_length()))):
        df = df.withColumn(
            "_below",
            expr(
                f"_below + IF(get({bounds_sql}, _below + {step - 1}) < {key}, {step}, 0)"
            ),
        )
    range_id_sql = f"IF({key} IS NULL, {2 * len(bounds) + 1}, 2 * _below + IF(get({bounds_sql}, _below) = {key}, 1, 0))"
    return df.selectExpr("* EXCEPT (_below)", f"{range_id_sql} AS _range")
