"""Per-counterparty statistical profiles for rating imputation and outlier detection.

A profile uses the median and interquartile range (IQR) of a counterparty's invoices, so it is robust to data entry
errors and needs no fixed upper bound on values. Small samples are shrunk towards the tier's profile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from ledgerfold.functions.measures import IS_REPORTED
from ledgerfold.operators.holdout import assign_holdout
from ledgerfold.operators.joins import equi_join, lookup_join
from ledgerfold.plans.report import get_lowest_tiers
from ledgerfold.storage.scratch import materialize, release

# Values span orders of magnitude, so compare their absolute values on a log scale.
LOG_MAGNITUDE = "ln(abs(double(value)))"
# The IQR of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# At this sample size, a single outlier cannot be a quartile. Smaller samples are not used for spreads or tier priors.
MIN_SAMPLE_SIZE = 5
# The weight of the tier prior in a counterparty's spread, as an equivalent number of invoices.
SPREAD_PRIOR_WEIGHT = 10
# Lower bound on the scale, so that small differences are not flagged when the variance is near zero.
MIN_SPREAD = {"magnitude": 0.1, "grade": 1.0}


def estimate_ratings(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` to each invoice: its counterparty's smoothed median, fitted without ``held_out`` rows."""
    split = assign_holdout(
        invoices,
        "rating",
        [column for column in invoices.columns if column != "rating"],
    )
    training = split.selectExpr(
        "counter_party", "IF(held_out, NULL, double(rating)) AS grade"
    )
    prediction_sql = (
        f"{_smoothed_median_sql('grade', evidence='grade_count')} AS predicted_rating"
    )
    predictions = _build_profiles(training, tiers, ["grade"]).selectExpr(
        "counter_party", prediction_sql
    )
    return lookup_join(split, predictions, ["counter_party"])


def flag_outliers(
    invoices: DataFrame, tiers: DataFrame, threshold: float = 4.5
) -> DataFrame:
    """Return invoices whose value or rating is over ``threshold`` standard deviations above the counterparty baseline.

    Only outliers that can distort the report are flagged: high outliers, and values only for reported statuses.
    The shrinkage sample size excludes the scored invoice, so a counterparty's only invoice is scored against its
    tier. ``finding`` names the outlying fields, and ``usual_value`` is the baseline absolute value.
    """
    features = invoices.selectExpr(
        "*", f"{LOG_MAGNITUDE} AS magnitude", "double(rating) AS grade"
    )
    baseline_exprs = [
        sql for feature in MIN_SPREAD for sql in _center_and_scale_sql(feature)
    ]
    profiles = _build_profiles(features, tiers, list(MIN_SPREAD)).selectExpr(
        "counter_party", "tier", *baseline_exprs
    )
    score_exprs = [f"({c} - {c}_usual) / {c}_unit AS {c}_score" for c in MIN_SPREAD]
    scored = lookup_join(features, profiles, ["counter_party"]).selectExpr(
        "*", *score_exprs
    )
    is_value_outlier = f"({IS_REPORTED} AND magnitude_score > {threshold})"
    is_rating_outlier = f"grade_score > {threshold}"
    return scored.where(f"{is_value_outlier} OR {is_rating_outlier}").selectExpr(
        *invoices.columns,
        "tier",
        f"concat_ws('_and_', IF({is_value_outlier}, 'value', NULL), IF({is_rating_outlier}, 'rating', NULL)) AS finding",
        "exp(magnitude_usual) AS usual_value",
        "magnitude_score AS value_score",
        "grade_usual AS usual_rating",
        "grade_score AS rating_score",
    )


def _build_profiles(
    invoices: DataFrame, tiers: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Compute ``_count``, ``_median``, ``_spread`` and the tier prior (``_typical``) per counterparty and feature.

    The prior holds the ``median`` and ``spread`` of a typical counterparty, and the spread ``between``
    counterparties. A tier with too few counterparties falls back to the global prior.
    """
    summary_exprs = [f"{_summary_stats_sql(c)} AS {c}" for c in feature_columns]
    summaries = invoices.groupBy("counter_party").agg(*map(F.expr, summary_exprs))
    stat_exprs = [
        f"{c}.{stat} AS {c}_{stat}"
        for c in feature_columns
        for stat in ("count", "median", "spread")
    ]
    with_tiers = equi_join(summaries, get_lowest_tiers(tiers), ["counter_party"])
    counterparty_stats = materialize(
        with_tiers.selectExpr("counter_party", "tier", *stat_exprs)
    )

    prior_exprs = [
        f"""struct({_summary_stats_sql(f"{c}_median")}.median AS median, {_summary_stats_sql(f"{c}_median")}.spread AS between,
                   {_summary_stats_sql(f"{c}_spread")}.median AS spread, count({c}_median) AS count) AS {c}_typical"""
        for c in feature_columns
    ]
    global_priors = counterparty_stats.selectExpr(*prior_exprs).first()
    tier_priors = materialize(
        counterparty_stats.groupBy("tier").agg(*map(F.expr, prior_exprs))
    )

    def resolve_prior(name: str, stat: str) -> Column:
        tier_stat = when(F.col(name)["count"] >= MIN_SAMPLE_SIZE, F.col(name)[stat])
        return coalesce(tier_stat, lit(global_priors[name][stat])).alias(stat)

    resolved_priors = {
        name: struct(
            *(resolve_prior(name, stat) for stat in ("median", "spread", "between"))
        )
        for name in global_priors.asDict()
    }
    profiles = materialize(
        lookup_join(counterparty_stats, tier_priors, ["tier"]).withColumns(
            resolved_priors
        )
    )
    release(counterparty_stats, tier_priors)
    return profiles


def _summary_stats_sql(expr: str) -> str:
    """Return SQL for the ``count``, ``median`` and ``spread`` (normalized IQR) of a group's values."""
    quartiles = f"percentile_approx({expr}, array(0.25, 0.5, 0.75), 1000)"
    spread = f"IF(count({expr}) >= {MIN_SAMPLE_SIZE}, ({quartiles}[2] - {quartiles}[0]) / {NORMAL_IQR}D, NULL)"
    return (
        f"struct(count({expr}) AS count, {quartiles}[1] AS median, {spread} AS spread)"
    )


def _shrinkage_weight_sql(evidence: str) -> str:
    """Return SQL for the tier prior's weight, which decays quadratically with the sample size ``evidence``."""
    return f"(1 / (1 + pow({evidence}, 2)))"


def _smoothed_median_sql(col: str, evidence: str) -> str:
    return f"nvl({col}_median + {_shrinkage_weight_sql(evidence)} * ({col}_typical.median - {col}_median), {col}_typical.median)"


def _center_and_scale_sql(col: str) -> list[str]:
    """Return SQL for the center (``_usual``) and scale (``_unit``) of a feature's robust z-score."""
    n_others = f"greatest({col}_count - 1, 0)"
    weight = f"nvl2({col}_spread, {col}_count, 0)"
    within_var = f"""({weight} * nvl(pow({col}_spread, 2), 0) + {SPREAD_PRIOR_WEIGHT} * nvl(pow({col}_typical.spread, 2), 0))
                 / ({weight} + {SPREAD_PRIOR_WEIGHT})"""
    # Widen the scale by the tier prior's uncertainty and the shrinkage bias, so that neither inflates the score.
    prior_var = (
        f"{_shrinkage_weight_sql(n_others)} * nvl(pow({col}_typical.between, 2), 0)"
    )
    squared_bias = f"IF({n_others} > 0, pow({col}_usual - {col}_median, 2), 0)"
    scale = f"greatest(sqrt({within_var} + {prior_var} + {squared_bias}), {MIN_SPREAD[col]}D)"
    return [
        f"{_smoothed_median_sql(col, evidence=n_others)} AS {col}_usual",
        f"{scale} AS {col}_unit",
    ]
