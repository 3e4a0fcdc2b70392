"""Tests for the generic operators, checked against pure Python reference implementations."""

from bisect import bisect_left
from datetime import datetime, timedelta
from itertools import product
from math import inf
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from ledgerfold.functions.labels import decode_key, encode_key
from ledgerfold.functions.measures import MAX_VALUE, SUM_VALUE
from ledgerfold.operators.hierarchy import find_roots, find_cycle_members, roll_up
from ledgerfold.operators.history import as_of_join
from ledgerfold.operators.holdout import assign_holdout
from ledgerfold.operators.near_match import find_near_matches
from ledgerfold.operators.ranking import sort_with_rank, top_n_per_group
from ledgerfold.operators.shape import flatten, rename
from tests.helpers import row_multiset, create_df, collect_rows, physical_plan


def test_rename_overwrites_and_swaps_columns(spark):
    df = create_df(spark, [(1, 2, 3)], "a BIGINT, b BIGINT, c BIGINT")
    assert rename(df, {"a": "c"}).first().asDict() == {"c": 1, "b": 2}
    assert rename(df, {"a": "b", "b": "a"}).first().asDict() == {"b": 1, "a": 2, "c": 3}
    with pytest.raises(ValueError, match="no column z"):
        rename(df, {"z": "a"})
    with pytest.raises(ValueError, match="same name"):
        rename(df, {"a": "z", "b": "z"})


def test_flatten_replaces_struct_with_its_fields(spark):
    nested_df = spark.range(2).selectExpr(
        "IF(id = 0, named_struct('x', 5, 'y', 6), NULL) AS figures", "id"
    )
    flat_df = flatten(nested_df, "figures")
    assert flat_df.columns == ["x", "y", "id"]
    assert collect_rows(flat_df) == [(5, 6, 0), (None, None, 1)]


def test_group_keys_round_trip_unless_value_contains_hyphen(spark):
    groups_df = create_df(
        spark,
        [("L", "C", 1), (None, "C", 2), ("E-W", "C", -1)],
        "e STRING, c STRING, t BIGINT",
    )
    decoded_df = groups_df.select(encode_key(groups_df.columns).alias("key")).select(
        *decode_key("key", groups_df.columns)
    )
    assert collect_rows(decoded_df) == [
        ("L", "C", "1", 0),
        ("", "C", "2", 0),
        ("E", "W", "C", 2),
    ]


def test_ranks_are_exact_and_skewed_keys_span_partitions(spark):
    hot_key = 2**62 + 1
    key_expr = f"CASE id % 3 WHEN 0 THEN {hot_key} WHEN 1 THEN NULL ELSE {hot_key} + pmod(hash(id), 9000) - 4500 END AS key"
    ranked_df = sort_with_rank(
        spark.range(30_000).selectExpr(key_expr, "id"), "key", "rank"
    )
    rows = collect_rows(ranked_df.withColumn("task", spark_partition_id()))

    keys = [inf if key is None else key for _, key, _, _ in rows]
    assert keys == sorted(keys)
    assert [rank for rank, *_ in rows] == [bisect_left(keys, key) + 1 for key in keys]
    assert sorted(row[2] for row in rows) == list(range(30_000))
    assert max(row_multiset([row[3] for row in rows]).values()) < 0.2 * len(rows)


def test_top_n_applies_group_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS side", "id"), ["side"], [desc("id")], 2
    )
    plan = physical_plan(top_df)
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]
    assert row_multiset(top_df) == row_multiset(
        [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)]
    )


def test_as_of_join_matches_latest_effective_change(spark):
    rng = Random(3)
    keys = [None, "a", "b"]
    times = [
        datetime(1969, 12, 31, 22) + timedelta(minutes=20 * step) for step in range(30)
    ]
    changes = [
        (n, rng.choice(keys), rng.choice([None, *range(9)]), rng.choice(times))
        for n in range(40)
    ]
    changes.append((99, "a", 77, None))
    events = [
        (key, time) for key in (*keys, "unchanged") for time in times for _ in range(2)
    ]

    def get_tier_as_of(key, time):
        effective_changes = [
            (ts or datetime.min, n, tier)
            for n, k, tier, ts in changes
            if k == key and (ts or time) <= time
        ]
        return max(effective_changes)[2] if effective_changes else None

    joined_df = as_of_join(
        create_df(spark, events, "counter_party STRING, booked TIMESTAMP_NTZ"),
        create_df(spark, changes, "tier_changes"),
        "counter_party",
        "booked",
        ["effective_at", "change_id"],
    )
    assert row_multiset(joined_df) == row_multiset(
        [(key, time, get_tier_as_of(key, time)) for key, time in events]
    )


def generate_ownership_graph():
    """Return a parent map with a long chain, a long cycle and tail, a star, a self-loop, a missing parent and random edges."""
    rng = Random(5)
    return {
        **{f"chain{n}": f"chain{n + 1}" for n in range(70)},
        **{f"loop{n}": f"loop{(n + 1) % 19}" for n in range(19)},
        **{f"a-tail{n}": f"a-tail{n - 1}" if n else "loop7" for n in range(40)},
        **{f"ray{n}": "star" for n in range(50)},
        **{"star": None, "self": "self", "": "self", "x": "y", "y": "x"},
        **{
            f"r{n}": rng.choice([None, *(f"r{m}" for m in range(65))])
            for n in range(60)
        },
    }


def reference_ancestors(parents, node):
    """Return a node's ancestor path, starting with the node itself, and the nodes on that path that form a cycle."""
    path = [node]
    while (parent := parents.get(path[-1])) is not None:
        if parent in path:
            return path, path[path.index(parent) :]
        path.append(parent)
    return path, []


@pytest.fixture(scope="module")
def hierarchy(spark):
    parents = generate_ownership_graph()
    edges_df = create_df(spark, list(parents.items()), "node STRING, parent STRING")
    return edges_df, {node: reference_ancestors(parents, node) for node in parents}


def test_find_roots_returns_top_ancestor_or_smallest_cycle_member(hierarchy):
    edges_df, ancestry = hierarchy
    expected_roots = [
        (node, min(cycle, default=path[-1])) for node, (path, cycle) in ancestry.items()
    ]
    assert row_multiset(find_roots(edges_df)) == row_multiset(expected_roots)


def test_find_cycle_members_excludes_descendants_outside_cycle(hierarchy):
    edges_df, ancestry = hierarchy
    assert row_multiset(find_cycle_members(edges_df)) == row_multiset(
        [(node, min(cycle)) for node, (_, cycle) in ancestry.items() if node in cycle]
    )


def test_roll_up_counts_every_member_once(spark, hierarchy):
    edges_df, ancestry = hierarchy
    values = {node: index**2 - 900 for index, node in enumerate(ancestry)}
    node_values_df = create_df(
        spark,
        [(node, v, v) for node, v in values.items()],
        "node STRING, sum_value BIGINT, max_value BIGINT",
    )
    values_by_owner = {
        owner: [values[node] for node, (path, _) in ancestry.items() if owner in path]
        for owner in ancestry
    }
    expected = [
        (owner, sum(member_values), max(member_values))
        for owner, member_values in values_by_owner.items()
    ]
    assert row_multiset(
        roll_up(edges_df, node_values_df, [SUM_VALUE, MAX_VALUE])
    ) == row_multiset(expected)


def test_near_matches_are_exactly_the_names_within_edit_distance_one(spark):
    alphabet = "AB\U00020bb7"
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product(alphabet, repeat=length)
    ]

    def generate_single_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            prefix + c + rest
            for prefix, suffix in splits
            for c in ("", *alphabet)
            for rest in (suffix, suffix[1:])
        }
        return edits | {
            prefix + suffix[:2][::-1] + suffix[2:] for prefix, suffix in splits
        }

    names_df = create_df(
        spark, [(None,), *((f" {word.lower()}",) for word in words * 2)], "name STRING"
    )
    matches_df = find_near_matches(
        names_df,
        create_df(spark, [(None,), *((word,) for word in words)], "key STRING"),
    )
    expected = [
        (f" {a.lower()}", b, int(a != b))
        for a in words
        for b in generate_single_edits(a) & set(words)
    ]
    assert row_multiset(matches_df) == row_multiset(expected)


def test_near_matches_compare_long_names_without_truncation(spark):
    prefix = "".join(Random(9).choices("ABCDEF", k=100_000))
    names_df = create_df(spark, [(prefix + "XY",)], "name STRING")
    candidates_df = create_df(
        spark, [(prefix + suffix,) for suffix in ("YX", "X", "", "ZZ")], "key STRING"
    )
    assert sorted(
        match.candidate[len(prefix) :]
        for match in find_near_matches(names_df, candidates_df).collect()
    ) == ["X", "YX"]


@pytest.mark.parametrize("labelled", [5, 12, 200, 5000])
def test_holdout_fraction_is_stable_across_dataset_sizes(spark, labelled):
    df = spark.range(labelled + 50).selectExpr(
        "id", f"IF(id < {labelled}, 1, NULL) AS label"
    )
    holdout_df = assign_holdout(df, "label", ["id"]).where("held_out")
    assert holdout_df.where("label IS NULL").isEmpty()
    assert 0.1 <= holdout_df.count() / labelled <= 0.3


@pytest.mark.parametrize("copied", range(4))
def test_holdout_keeps_duplicate_keys_together_and_preserves_fraction(spark, copied):
    df = spark.range(3000).selectExpr(
        f"IF(id % 3 = 0, {copied}, id) AS key", "id AS label"
    )
    split_df = assign_holdout(df, "label", ["key"])
    assert split_df.where(f"key = {copied}").select("held_out").distinct().count() == 1
    assert 300 <= split_df.where("held_out").count() <= 900
