"""Predict tiers from invoice ratings for counterparties missing from the tier lookup."""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit

from ledgerfold.operators.holdout import assign_holdout
from ledgerfold.operators.joins import equi_join
from ledgerfold.plans.report import get_lowest_tiers
from ledgerfold.storage.scratch import materialize

MAX_BINS = 1000
COUNTERPARTIES_PER_BIN = 12
# With fewer known tiers than this, a single mislabelled tier could be the median of its bin.
MIN_TIERS = 3
# The mean of five central quantiles: as granular as a mean, but robust to a few outlier ratings.
TYPICAL_RATING_SQL = """aggregate(percentile_approx(double(rating), array(0.2, 0.35, 0.5, 0.65, 0.8), 1000),
                            0D, (total, part) -> total + part / 5)"""


def estimate_tiers(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each invoiced counterparty's ``known_tier`` and a ``predicted_tier`` fitted without ``held_out`` rows.

    Counterparties are binned by typical rating and assigned their bin's median tier. No known tier is excluded for
    being rare or large: the median suppresses a mislabelled tier, while a rare tier with distinct ratings is learned.
    Unrated counterparties form their own bin, and bins with too few known tiers fall back to the global median.
    """
    ratings = (
        invoices.dropna(subset="counter_party")
        .groupBy("counter_party")
        .agg(expr(f"{TYPICAL_RATING_SQL} AS rating"))
    )
    labels = get_lowest_tiers(tiers).withColumnRenamed("tier", "known_tier")
    dataset = assign_holdout(
        materialize(equi_join(ratings, labels, ["counter_party"])),
        "known_tier",
        ["counter_party"],
    )
    is_training = "known_tier IS NOT NULL AND NOT held_out"

    # Clamp the median: percentile_approx casts to double, which may round a very large tier out of range.
    median = expr(
        "least(greatest(percentile_approx(known_tier, 0.5), min(known_tier)), max(known_tier)) AS median"
    )
    global_median, n_rated = (
        dataset.where(is_training).agg(median, count("rating")).first()
    )
    n_bins = min(MAX_BINS, n_rated // COUNTERPARTIES_PER_BIN + 2)
    bin_edges = dataset.where(is_training).approxQuantile(
        "rating", [i / n_bins for i in range(1, n_bins)], 1e-4
    )
    splits = [-inf, *sorted(set(bin_edges) or {0.0}), inf]
    binned = Bucketizer(splits=splits, inputCol="rating", outputCol="band").transform(
        dataset
    )

    bin_medians = (
        binned.where(is_training).groupBy("band").agg(median, count("*").alias("tiers"))
    )
    # Safe to broadcast: there is only one row per bin.
    with_medians = equi_join(
        binned, broadcast(bin_medians.where(col("tiers") >= MIN_TIERS)), ["band"]
    )
    predicted_tier = coalesce("median", lit(global_median)).alias("predicted_tier")
    return with_medians.select(
        "counter_party", "known_tier", "held_out", predicted_tier
    )
