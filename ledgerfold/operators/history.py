"""Change log operators: latest record per key and point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    to_date,
    unix_date,
    xxhash64,
)

from ledgerfold.operators.joins import equi_join
from ledgerfold.operators.shape import union_by_name
from ledgerfold.session import shuffle_partitions


def get_latest_records(
    changes: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``order_cols``, treating null as earliest.

    Uses an aggregation, so each task emits one row per key regardless of how many changes the key has.
    """
    value_cols = [column for column in changes.columns if column != key]
    latest_records = changes.groupBy(key).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_winner")
    )
    return latest_records.select(key, "_winner.*").select(*changes.columns)


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Join each event to the value columns of the latest change for its key at or before its ``time_col``.

    ``order_cols`` ranks the changes and starts with the effective time; null means effective from the beginning.
    To avoid a range join, events and changes are unioned and partitioned by key and hour, and each partition is
    seeded with the change in effect at the start of the hour. Events are also salted, so even a bulk load under
    one key is spread across many tasks.
    """
    value_cols = [
        column
        for column in changes.columns
        if column != key and column not in order_cols
    ]
    effective_col = order_cols[0]
    latest_per_timestamp = changes.groupBy(key, effective_col).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_change")
    )
    bucketed_changes = _with_hour_bucket(latest_per_timestamp, effective_col).drop(
        effective_col
    )
    salt = pmod(xxhash64(*events.columns), lit(shuffle_partitions(events.sparkSession)))
    salted_events = _with_hour_bucket(events, time_col).withColumns(
        {"_is_event": lit(True), "_slice": salt}
    )

    by_hour = union_by_name([bucketed_changes, salted_events]).groupBy(key, "_hour")
    hourly_latest = by_hour.agg(
        F.max("_change").alias("_change"), collect_set("_slice").alias("_slice")
    )
    prior_hours_window = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = hourly_latest.withColumn(
        "_change", F.max("_change").over(prior_hours_window)
    )
    initial_states = initial_states.withColumn("_slice", explode("_slice"))
    # Join each initial state to the changes in its hour, keeping it even if there are none.
    joined = equi_join(
        initial_states.withColumnRenamed("_change", "_opening"),
        bucketed_changes,
        [key, "_hour"],
    )
    unpivot_expr = expr("stack(2, NULL, _opening, _at, _change) AS (_at, _change)")
    salted_changes = joined.select(key, "_hour", "_slice", unpivot_expr).where(
        "_change IS NOT NULL"
    )

    # _is_event is null for changes, so they sort before events with the same timestamp.
    time_window = Window.partitionBy(key, "_hour", "_slice").orderBy("_at", "_is_event")
    latest_change = F.max("_change").over(
        time_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = union_by_name([salted_changes, salted_events]).withColumn(
        "_change", latest_change
    )
    return timeline.where("_is_event").select(
        *events.columns, *(col("_change")[name].alias(name) for name in value_cols)
    )


def _with_hour_bucket(df: DataFrame, time_col: str) -> DataFrame:
    hour = unix_date(to_date(time_col)).cast("bigint") * 24 + F.hour(time_col)
    return df.withColumns({"_at": col(time_col), "_hour": hour})
