"""Holdout splitting of labelled rows, for evaluating a model on unseen data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerfold.functions.sql import quote_name

NUM_BUCKETS = 500


def assign_holdout(
    df: DataFrame, label_col: str, key_cols: Sequence[str], fraction: float = 0.2
) -> DataFrame:
    """Flag about ``fraction`` of the labelled rows as ``held_out``, always staying below 1.5 times that target.

    Rows are bucketed by a hash of ``key_cols``, so duplicates land in the same split regardless of label value.
    Buckets are then selected by their actual row counts, which keeps the fraction on target for small tables
    and for tables with heavily duplicated rows.
    """
    bucket_expr = (
        f"pmod(xxhash64({', '.join(map(quote_name, key_cols))}), {NUM_BUCKETS})"
    )
    is_labelled = f"{quote_name(label_col)} IS NOT NULL"
    bucket_sizes = sorted(
        df.where(is_labelled).groupBy(expr(bucket_expr)).count().collect()
    )
    target_count = fraction * sum(size for _, size in bucket_sizes)
    holdout_buckets, holdout_count = [], 0
    for bucket_id, size in bucket_sizes:
        if holdout_count < target_count and holdout_count + size < 1.5 * target_count:
            holdout_buckets.append(str(bucket_id))
            holdout_count += size
    in_holdout_bucket = (
        f"{bucket_expr} IN ({', '.join(holdout_buckets)})"
        if holdout_buckets
        else "false"
    )
    return df.selectExpr("*", f"{is_labelled} AND {in_holdout_bucket} AS held_out")
