"""Tests that the shared grouping operators are independent of input partitioning and mitigate key skew."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, rand, spark_partition_id

from ledgerfold.llm.grouping import (
    find_duplicate_entries,
    salted_join,
    with_group_aggregates,
)
from tests.helpers import row_multiset, create_df


@pytest.mark.parametrize("across", [None, "owner"])
def test_finds_duplicates_within_and_across_partitions(split_spark, across):
    random = Random(1)
    owners_by_key = defaultdict(list)
    entries = [
        (random.choice([0, *random.choices(range(900), k=2)]), random.randrange(2))
        for _ in range(4000)
    ]
    for key, owner in entries:
        owners_by_key[key].append(owner)
    expected = [
        entry
        for entry in entries
        if len(set(owners_by_key[entry[0]]) if across else owners_by_key[entry[0]]) > 1
    ]

    def to_numpy_columns(batch):
        return [{name: batch[name].to_numpy() for name in batch.column_names}]

    source_df = create_df(split_spark, entries, "key BIGINT, owner BIGINT").repartition(
        3, rand(0)
    )
    assert row_multiset(
        find_duplicate_entries(
            source_df, to_numpy_columns, ["owner"], len(entries), across
        )
    ) == row_multiset(expected)


def test_skewed_key_is_spread_across_partitions(split_spark):
    skewed_df = split_spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    grouped_df = with_group_aggregates(
        skewed_df, ["key"], "id", least=(F.min, col("id"))
    )
    joined_df = salted_join(
        skewed_df,
        split_spark.range(30_000).selectExpr("id AS key", "id AS least"),
        ["key"],
        "id",
    )
    for result in (grouped_df, joined_df):
        partition_counts = (
            result.groupBy(spark_partition_id())
            .agg(count_if(col("least") == col("key")))
            .collect()
        )
        assert (
            sum(row[1] for row in partition_counts) == 30_000
            and max(row[1] for row in partition_counts) < 7500
        )
