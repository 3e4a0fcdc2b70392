"""Tests that broadcast, shuffle and salted joins return the same rows and that hot keys span multiple partitions."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import count, spark_partition_id

from ledgerfold.operators.joins import JOIN_TYPES, equi_join, lookup_join
from ledgerfold.operators.skew import find_hot_key_salts
from ledgerfold.queries.detail import JOIN_LEFT_OVERWRITE_SQL, join_left_overwrite
from tests.helpers import row_multiset, create_df, physical_plan, run_sql, write_tables

LEFT_SCHEMA = "key STRING, shared BIGINT"
RIGHT_SCHEMA = "key STRING, shared BIGINT, extra BIGINT"

# Hot keys: "left" and null on the left side, "right" on the right side, and "alone", which has no match.
SKEWED_LEFT = [
    *[("left", 1)] * 9000,
    *((None, n) for n in range(9000)),
    *(("alone", n) for n in range(9000)),
    *(("right", n) for n in range(2)),
    *((f"cold{n}", n) for n in range(500)),
]
SKEWED_RIGHT = [
    ("left", None, 1),
    ("left", 7, 2),
    (None, 8, 3),
    *[("right", 9, 4)] * 12000,
    *((f"cold{n}", n, n) for n in range(250, 750)),
]


def reference_join(left, right, how):
    right_by_key = defaultdict(list)
    for row in right:
        right_by_key[row[0]].append(row)
    if how in ("semi", "anti"):
        return [row for row in left if (row[0] in right_by_key) == (how == "semi")]
    rows = [
        match
        for row in left
        for match in right_by_key.get(row[0], [] if how == "inner" else [(*row, None)])
    ]
    left_keys = {row[0] for row in left}
    return rows + [row for row in right if how == "full" and row[0] not in left_keys]


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    ("session", "is_salted"), [("spark", False), ("shuffling_spark", True)]
)
def test_skewed_join_matches_reference(request, session, is_salted, how):
    spark = request.getfixturevalue(session)
    joined_df = lookup_join(
        create_df(spark, SKEWED_LEFT, LEFT_SCHEMA),
        create_df(spark, SKEWED_RIGHT, RIGHT_SCHEMA),
        ["key"],
        how,
    )
    assert ("_left_slice" in physical_plan(joined_df)) == is_salted
    assert row_multiset(joined_df) == row_multiset(
        reference_join(SKEWED_LEFT, SKEWED_RIGHT, how)
    )


def test_salts_only_hot_keys_on_their_skewed_side(spark):
    left_df = create_df(spark, SKEWED_LEFT, LEFT_SCHEMA).select("key")
    right_df = create_df(spark, SKEWED_RIGHT, RIGHT_SCHEMA).select("key")
    salted_sides = {
        key: (n_left_salts > 1, n_right_salts > 1)
        for key, n_left_salts, n_right_salts in find_hot_key_salts(
            left_df, right_df
        ).collect()
    }
    assert salted_sides == {
        "left": (True, False),
        None: (True, False),
        "alone": (True, False),
        "right": (False, True),
    }
    assert find_hot_key_salts(spark.range(100_000), spark.range(1000)) is None


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    joined_df = lookup_join(
        skewed_df, session.range(5000).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id())
        .agg(count("found"))
        .collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 0.25 * 300_000


@pytest.mark.parametrize(("reason_length", "is_broadcast"), [(10, True), (3000, False)])
def test_broadcast_depends_on_decoded_size_not_file_size(
    spark, tmp_path, reason_length, is_broadcast
):
    spark.range(20_000).selectExpr(
        "id", f"repeat('x', {reason_length}) AS reason"
    ).write.parquet(f"{tmp_path}/t")
    joined_df = lookup_join(
        spark.range(10**7), spark.read.parquet(f"{tmp_path}/t"), ["id"]
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("hot_rows", [0, 9000])
def test_ratings_are_overwritten_without_sorting_invoices(
    shuffling_spark, tmp_path, hot_rows
):
    invoices = [
        (n, ("L", "", None)[n % 3], f"C{n % 500}" if n % 99 else None, 1, "ARAP", n)
        for n in range(3000)
    ]
    invoices += [(None, "L", None, 2, None, None)] * hot_rows
    overrides = [
        ("L", None, 7, "a"),
        ("L", None, None, None),
        (None, "C2", 8, ""),
        ("X", "C1", 9, "unused"),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "invoices": invoices,
            "rating_overrides": overrides + [("", "C1", 5, "b")] * 2,
        },
    )
    result_df = join_left_overwrite(shuffling_spark, data_dir)
    plan = physical_plan(result_df)
    assert (
        "ShuffledHashJoin" in plan
        and "Sort" not in plan
        and ("_left_slice" in plan) == bool(hot_rows)
    )
    assert row_multiset(result_df) == row_multiset(
        run_sql(data_dir, JOIN_LEFT_OVERWRITE_SQL)[1]
    )


@pytest.mark.parametrize(
    ("n_rows", "task_bytes", "join"),
    [
        (10**7, "1m", "ShuffledHashJoin"),
        (10**7, "100k", "SortMergeJoin"),
        (1000, "1m", "SortMergeJoin"),
    ],
)
def test_hash_join_requires_lookup_small_per_task_and_relative_to_left_side(
    spark, n_rows, task_bytes, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes)
    lookup_df = session.range(1000).selectExpr("id", "repeat('x', 3000) AS reason")
    assert join in physical_plan(
        lookup_join(session.range(n_rows), lookup_df, ["id"], prefer_hash=True)
    )


def test_differently_named_join_keys_are_both_preserved(spark):
    left_df = create_df(
        spark, [("a", None, 1), ("a", "", 2)], "x STRING, y STRING, n BIGINT"
    )
    right_df = create_df(
        spark, [("a", None, None), (None, "a", 9)], "p STRING, q STRING, n BIGINT"
    )
    joined_df = equi_join(left_df, right_df, {"left": ["x", "y"], "right": ["p", "q"]})
    assert joined_df.columns == ["x", "y", "n", "p", "q"]
    assert row_multiset(joined_df) == row_multiset(
        [("a", None, None, "a", None), ("a", "", 2, None, None)]
    )


@pytest.mark.parametrize(
    ("on", "how", "complaint"),
    [
        ({}, "left", "both sides"),
        ({"left": ["key"]}, "left", "both sides"),
        ([], "left", "non-empty list"),
        ("key", "left", "non-empty list"),
        ({"left": ["key"], "right": []}, "left", "non-empty list"),
        ({"left": ["key"], "right": ["key", "extra"]}, "left", "same number"),
        (["extra"], "left", "left side has no column extra"),
        (["key"], "cross", "unsupported join type"),
    ],
)
def test_rejects_invalid_join_arguments(spark, on, how, complaint):
    with pytest.raises(ValueError, match=complaint):
        lookup_join(
            create_df(spark, [], LEFT_SCHEMA),
            create_df(spark, [], RIGHT_SCHEMA),
            on,
            how,
        )
