"""Approximate report metrics, computed from fixed-size sketches and samples to avoid large shuffles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, rand

from ledgerfold.functions.measures import IS_REPORTED, STATUS_SUMS, Measure
from ledgerfold.operators.aggregate import (
    LEVEL_COLUMN,
    aggregate,
    all_grouping_levels,
    group_by_levels,
    compute_subtotals,
)
from ledgerfold.operators.joins import lookup_join
from ledgerfold.operators.shape import zero_fill
from ledgerfold.plans.report import DIMENSIONS, PAIR_KEYS, SUMMARY_LEVELS, count_tiers
from ledgerfold.storage.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%, and near-exact results at low cardinality.
HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error of about 0.15%; downsampling it to 100 points adds at most 0.5%.
QUANTILE_SKETCH_SIZE = 2000
QUANTILE_POINTS = 100
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch that tracks this many names overcounts by less than 0.2% of its input rows.
MAX_TRACKED_NAMES = 2000


def estimate_report_size(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return ``estimated_rows`` for each grouping level of the outer report, without computing the report.

    Sketches are built in the same stage as the join. Only counterparty names are shuffled, to find those without invoices.
    """
    joined = lookup_join(
        invoices.select(*PAIR_KEYS),
        materialize(tiers.distinct()),
        ["counter_party"],
        "full",
    )
    # xxhash64 skips nulls, so add a null flag per dimension to distinguish (null, "a") from ("a", null).
    hashes = [
        f"xxhash64({', '.join(f'{d} IS NULL, {d}' for d in level)})"
        for level in all_grouping_levels(DIMENSIONS)
    ]
    estimates_sql = ", ".join(
        f"hll_sketch_estimate({_hll_sketch_sql(key_hash)})" for key_hash in hashes
    )
    sizes = joined.selectExpr(f"array({estimates_sql}) AS sizes")
    return sizes.selectExpr(f"posexplode(sizes) AS ({LEVEL_COLUMN}, estimated_rows)")


def estimate_distinct_counts(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Estimate distinct counterparty and invoice id counts per entity, tier and entity-tier subtotal.

    Distinct counts are not additive, but sketches are mergeable, so they are built once at the finest grain.
    """
    sketches = (
        lookup_join(
            invoices.select("invoice_id", *PAIR_KEYS),
            count_tiers(tiers),
            ["counter_party"],
        )
        .groupBy("legal_entity", "tier")
        .agg(
            F.expr("sum(coalesce(copies, 1)) AS row_count"),
            F.expr(
                f"{_hll_sketch_sql('nvl2(counter_party, xxhash64(counter_party), NULL)')} AS counterparties"
            ),
            F.expr(f"{_hll_sketch_sql('invoice_id')} AS invoices"),
        )
    )
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({c})) AS approx_{c}")
        for c in ("counterparties", "invoices")
    ]
    return group_by_levels(
        sketches,
        DIMENSIONS,
        [F.sum("row_count").alias("row_count"), *estimates],
        SUMMARY_LEVELS,
    )


def estimate_value_quantiles(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 values of ARAP and ACCR invoices per entity, tier and entity-tier subtotal.

    Each finest-grain group is summarised once as evenly spaced, equally weighted quantile points, which are
    merged for the coarser levels. Duplicate lookup rows increase the weight instead of fanning out invoices.
    """
    reported = invoices.where(f"value IS NOT NULL AND {IS_REPORTED}").select(
        *PAIR_KEYS, "status", "value"
    )
    midpoints = ", ".join(
        f"{(i + 0.5) / QUANTILE_POINTS}D" for i in range(QUANTILE_POINTS)
    )
    summaries = (
        lookup_join(reported, count_tiers(tiers), ["counter_party"])
        .groupBy("legal_entity", "tier", "status", "copies")
        .agg(
            F.expr("sum(coalesce(copies, 1)) AS weight"),
            # Unlike percentile_approx, which casts to double, this preserves full 64-bit precision.
            F.expr(f"kll_sketch_agg_bigint(value, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .selectExpr(
            "* EXCEPT (sketch)",
            f"kll_sketch_get_quantile_bigint(sketch, array({midpoints})) AS points",
        )
    )
    # Sketches are non-deterministic. Materialize the points so that a retried task shuffles the same data.
    points = materialize(summaries).withColumn("point", explode("points"))
    merged = compute_subtotals(
        points,
        DIMENSIONS,
        [Measure("weight", "sum", "weight")],
        SUMMARY_LEVELS,
        ["status", "point"],
    )

    group_keys = [LEVEL_COLUMN, "legal_entity", "tier", "status"]
    group_window = Window.partitionBy(*group_keys)
    cumulative_share = F.sum("weight").over(group_window.orderBy("point")) / F.sum(
        "weight"
    ).over(group_window)
    return (
        merged.withColumn("reached", cumulative_share)
        .groupBy(*group_keys)
        .agg(
            F.expr(f"sum(weight) DIV {QUANTILE_POINTS} AS value_count"),
            *(
                F.expr(f"min(point) FILTER (WHERE reached >= {rank}) AS {name}")
                for name, rank in QUANTILES.items()
            ),
        )
    )


def find_frequent_counterparties(invoices: DataFrame, share: float = 0.02) -> DataFrame:
    """Return all counterparties with at least ``share`` of an entity's invoices, and none below ``share / 2``."""
    if not 0.005 <= share <= 1:
        raise ValueError("the sketch resolves shares from 0.005 to 1")
    # At most 1 / cutoff names can reach the cutoff, so a top-k of at least that size includes them all.
    cutoff = 0.95 * share
    top_k_sql = f"approx_top_k(counter_party, {int(2 / share)}, {MAX_TRACKED_NAMES})"
    return (
        invoices.groupBy("legal_entity")
        .agg(count("*").alias("entity_rows"), F.expr(f"{top_k_sql} AS frequent"))
        .selectExpr(
            "legal_entity",
            "entity_rows",
            "inline(frequent) AS (counter_party, approx_rows)",
        )
        .where(col("approx_rows") >= cutoff * col("entity_rows"))
        .select("legal_entity", "counter_party", "entity_rows", "approx_rows")
    )


def estimate_sums_from_sample(
    invoices: DataFrame, one_in: int = 10, cutoff: int = 1_000_000, seed: int = 0
) -> DataFrame:
    """Estimate each entity's ARAP and ACCR sums, sampling invoices below ``cutoff`` in absolute value at ``1 / one_in``.

    All larger invoices are included, which removes most of the variance of a uniform sample.
    """
    weight_sql = f"CASE WHEN value >= {cutoff} OR value <= -{cutoff} THEN 1 WHEN draw < 1 / {one_in} THEN {one_in} END"
    sampled = invoices.withColumn("draw", rand(seed)).selectExpr(
        "legal_entity", "status", f"value * {weight_sql} AS value"
    )
    sums = zero_fill(aggregate(sampled, ["legal_entity"], STATUS_SUMS), STATUS_SUMS)
    return sums.toDF("legal_entity", "approx_arap", "approx_accr")


def _hll_sketch_sql(expr: str) -> str:
    return f"hll_sketch_agg({expr}, {HLL_LG_CONFIG_K})"
