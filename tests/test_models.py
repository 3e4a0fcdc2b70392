"""Tests that the models beat a constant baseline on the holdout set, avoid label leakage, and handle sparse data."""

from random import Random
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, expr, when

from ledgerfold.plans.profiles import estimate_ratings, flag_outliers
from ledgerfold.plans.tier_model import estimate_tiers
from ledgerfold.queries import estimates
from ledgerfold.sources.tables import INVOICE_COLUMNS, read_table, read_tables
from tests.helpers import row_multiset, create_df, collect_rows

MODELS = [
    pytest.param(
        estimates.predict_missing_rating, "rating", "predicted_rating", id="rating"
    ),
    pytest.param(
        estimates.predict_missing_tier, "known_tier", "predicted_tier", id="tier"
    ),
]


def split(rows):
    train_labels = [
        label for label, held_out, _ in rows if label is not None and not held_out
    ]
    return train_labels, [
        (label, predicted) for label, held_out, predicted in rows if held_out
    ]


@pytest.mark.parametrize(("query", "label", "prediction"), MODELS)
def test_holdout_mae_beats_median_baseline(spark, medium_dir, query, label, prediction):
    train_labels, holdout = split(
        collect_rows(query(spark, medium_dir).select(label, "held_out", prediction))
    )
    baseline = median(train_labels)
    assert mean(abs(actual - predicted) for actual, predicted in holdout) < 0.7 * mean(
        abs(actual - baseline) for actual, _ in holdout
    )


@pytest.mark.parametrize(("query", "label", "prediction"), MODELS)
def test_all_predictions_are_within_training_range(
    shuffling_spark, awkward_dir, query, label, prediction
):
    rows = collect_rows(
        query(shuffling_spark, awkward_dir).select(label, "held_out", prediction)
    )
    train_labels, holdout = split(rows)
    assert 0.1 <= len(holdout) / (len(holdout) + len(train_labels)) <= 0.3
    assert all(
        min(train_labels) <= predicted <= max(train_labels) for *_, predicted in rows
    )


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_tier_model_is_robust_to_outlier_labels(request, spark, data):
    invoices, tiers = read_tables(
        spark, request.getfixturevalue(data), "invoices", "tiers"
    )
    train_df = estimate_tiers(invoices, tiers).where(
        "known_tier IS NOT NULL AND NOT held_out"
    )
    is_corrupted = col("counter_party").isin(
        [row[0] for row in train_df.orderBy("counter_party").take(3)]
    )
    corrupted_tiers = tiers.withColumn(
        "tier", when(is_corrupted, 1_000_000).otherwise(col("tier"))
    )
    rows = collect_rows(
        estimate_tiers(invoices, corrupted_tiers).select(
            "known_tier", "held_out", "predicted_tier"
        )
    )
    train_labels, holdout = split(rows)
    assert max(train_labels) == 1_000_000
    assert (
        mean(
            abs(actual - predicted)
            for actual, predicted in holdout
            if actual < 1_000_000
        )
        < 1.5
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark, awkward_dir):
    invoices, tiers = read_tables(spark, awkward_dir, "invoices", "tiers")
    original_df = estimate_ratings(invoices, tiers)
    assert row_multiset(original_df.select(*INVOICE_COLUMNS)) == row_multiset(invoices)

    corrupted_df = original_df.withColumn(
        "rating", expr("IF(held_out, 1000, rating)")
    ).select(*INVOICE_COLUMNS)
    refit_df = estimate_ratings(
        create_df(spark, collect_rows(corrupted_df), "invoices"), tiers
    )
    compare_exprs = (
        "invoice_id",
        "counter_party",
        "held_out",
        "round(predicted_rating, 6)",
    )
    assert row_multiset(refit_df.selectExpr(*compare_exprs)) == row_multiset(
        original_df.selectExpr(*compare_exprs)
    )


def test_holdout_tiers_do_not_leak_into_predictions(spark, small_dir):
    invoices = read_table(spark, small_dir, "invoices")
    original_df = estimates.predict_missing_tier(spark, small_dir)
    assert row_multiset(original_df.select("counter_party")) == row_multiset(
        invoices.select("counter_party").dropna().distinct()
    )

    refit_df = estimate_tiers(
        invoices,
        original_df.selectExpr(
            "counter_party", "IF(held_out, 1000, known_tier) AS tier"
        ),
    )
    assert row_multiset(refit_df.drop("known_tier")) == row_multiset(
        original_df.drop("known_tier")
    )


@pytest.mark.parametrize(
    ("rating", "tiers", "expected"), [(None, [], None), (4, [("A", 4)], 4)]
)
def test_models_handle_zero_or_one_label(spark, rating, tiers, expected):
    invoices = create_df(
        spark,
        [(1, "L", "A", rating, "ARAP", None), (2, "L", "B", None, "ARAP", None)],
        "invoices",
    )
    tiers = create_df(spark, tiers, "tiers")
    assert (
        collect_rows(estimate_ratings(invoices, tiers).select("predicted_rating"))
        == [(expected,)] * 2
    )
    assert (
        collect_rows(estimate_tiers(invoices, tiers).select("predicted_tier"))
        == [(expected,)] * 2
    )
    assert flag_outliers(invoices, tiers).isEmpty()


def test_only_injected_outliers_are_flagged(spark):
    rng = Random(11)
    profiles = {f"C{n}": (rng.uniform(6, 16), rng.randint(2, 10)) for n in range(60)}
    profiles |= {"small": (6, 2), "large": (16, 10), None: (10, 5)}
    inliers = [
        (
            0,
            "L",
            party,
            base_rating + rng.choice([-1, 0, 0, 1]),
            "ARAP",
            int(rng.lognormvariate(log_mean, 0.5)),
        )
        for party, (log_mean, base_rating) in profiles.items()
        for _ in range(40)
    ]
    inliers.append((0, "L", "C0", profiles["C0"][1], "PEND", 10**15))
    # Synthetic outliers. The first two would be normal for the counterparty "large".
    outliers = {
        (1, "L", "small", 2, "ARAP", 2_000_000): "value",
        (2, "L", "small", 10, "ARAP", 400): "rating",
        (3, "L", "large", None, "ACCR", -(2**63)): "value",
        (4, "L", None, 55, "ARAP", 10**9): "value_and_rating",
        (5, "L", "seen once", 99, "ARAP", 0): "rating",
    }
    tiers = create_df(
        spark,
        [(party, base_rating) for party, (_, base_rating) in profiles.items()] * 2,
        "tiers",
    )
    flagged_df = flag_outliers(
        create_df(spark, [*inliers, *outliers], "invoices"), tiers
    )
    assert row_multiset(flagged_df.select(*INVOICE_COLUMNS, "finding")) == row_multiset(
        [(*row, finding) for row, finding in outliers.items()]
    )


def test_tier_model_learns_rare_tier_with_distinct_ratings(spark):
    parties = spark.range(2000).selectExpr(
        "string(id) AS counter_party", "IF(id % 100 < 8, 10L, 1L) AS tier"
    )
    predictions_df = estimate_tiers(
        parties.withColumnRenamed("tier", "rating"), parties
    )
    assert predictions_df.where("predicted_tier <> known_tier").isEmpty()


def test_consistently_extreme_counterparties_use_their_own_baseline(spark, medium_dir):
    invoices, tiers = read_tables(spark, medium_dir, "invoices", "tiers")
    # Synthetic counterparties and outliers.
    inliers = [(-n, "L", "vast", 3, "ARAP", 5 * 10**9 + n * 10**6) for n in range(100)]
    inliers += [(-n, "L", "risky", 20, "ARAP", 500) for n in range(100)]
    outliers = [
        (-100, "L", "vast", 3, "ARAP", 5 * 10**12),
        (-101, "L", "risky", 40, "ARAP", 500),
    ]
    all_invoices = invoices.union(create_df(spark, inliers + outliers, "invoices"))

    flagged_rows = collect_rows(
        flag_outliers(all_invoices, tiers).select(*INVOICE_COLUMNS)
    )
    assert row_multiset(
        [row for row in flagged_rows if row[2] in ("vast", "risky")]
    ) == row_multiset(outliers)
    assert len(outliers) < len(flagged_rows) < 0.002 * invoices.count()
    # No counterparty in the base dataset has a typical rating anywhere near 25.
    assert row_multiset(invoices.where("rating > 25")) <= row_multiset(flagged_rows)
    predicted = (
        estimate_ratings(all_invoices, tiers)
        .where("counter_party = 'risky'")
        .first()
        .predicted_rating
    )
    assert predicted == pytest.approx(20, abs=0.1)
