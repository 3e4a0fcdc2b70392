"""Data quality checks to run before publishing the report: double counting, omissions and ambiguous labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from ledgerfold.functions.measures import (
    AMOUNT,
    MAX_RATING,
    REPORTED_STATUSES,
    ROW_COUNT,
    STATUS_SUMS,
    SUM_VALUE,
)
from ledgerfold.functions.text import trim_and_upper
from ledgerfold.operators.aggregate import (
    LEVEL_COLUMN,
    aggregate,
    all_grouping_levels,
    count_copies,
)
from ledgerfold.operators.joins import equi_join
from ledgerfold.operators.near_match import find_near_matches
from ledgerfold.operators.shape import zero_fill
from ledgerfold.plans.report import (
    DIMENSIONS,
    PAIR_KEYS,
    label_report,
    compute_typed_subtotals,
)

CONTROL_MEASURES = (ROW_COUNT, *STATUS_SUMS)


def reconcile_control_totals(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Reconcile each grouping level of the full-outer-join report against independent totals from the raw ledger."""
    level_totals = (
        compute_typed_subtotals(invoices, tiers, STATUS_SUMS, how="full")
        .groupBy(LEVEL_COLUMN)
        .agg(
            count("*").alias("group_count"),
            *(measure.of_parts() for measure in STATUS_SUMS),
        )
    )
    ledger_totals = zero_fill(
        aggregate(invoices, [], STATUS_SUMS), STATUS_SUMS
    ).selectExpr(
        f"explode(sequence(0, {len(all_grouping_levels(DIMENSIONS)) - 1})) AS {LEVEL_COLUMN}",
        "sum_arap AS ledger_arap",
        "sum_accr AS ledger_accr",
    )
    return equi_join(
        zero_fill(level_totals, STATUS_SUMS), ledger_totals, [LEVEL_COLUMN]
    ).selectExpr(
        *level_totals.columns,
        "sum_arap - ledger_arap AS arap_excess",
        "sum_accr - ledger_accr AS accr_excess",
    )


def find_unmatched_counterparties(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return counterparties present in only one of the two tables, with the affected row counts and amounts."""
    invoice_totals = aggregate(invoices, ["counter_party"], CONTROL_MEASURES)
    tier_counts = tiers.groupBy("counter_party").agg(count("*").alias("tier_rows"))
    unmatched = equi_join(invoice_totals, tier_counts, ["counter_party"], "full").where(
        "row_count IS NULL OR tier_rows IS NULL"
    )
    return zero_fill(unmatched, STATUS_SUMS).selectExpr(
        "counter_party",
        "IF(tier_rows IS NULL, 'no_tier', 'no_invoices') AS gap",
        "coalesce(row_count, tier_rows) AS row_count",
        "sum_arap",
        "sum_accr",
    )


def tier_suggestions(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Suggest all lookup keys within edit distance 1 of each invoiced counterparty that has no tier row."""
    unmatched = (
        find_unmatched_counterparties(invoices, tiers)
        .where("gap = 'no_tier'")
        .select("counter_party")
    )
    return find_near_matches(
        unmatched, tiers.select("counter_party")
    ).withColumnRenamed("name", "counter_party")


def measure_tier_fanout(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return duplicate keys in the tier lookup and the amount by which join fan-out inflates the report's sums."""
    duplicate_keys = (
        count_copies(tiers.select("counter_party", "tier"))
        .groupBy("counter_party")
        .agg(
            F.sum("copies").alias("tier_rows"),
            count("tier").alias("distinct_tiers"),
            F.min("tier").alias("lowest_tier"),
            F.max("tier").alias("highest_tier"),
        )
        .where("tier_rows > 1")
    )
    invoice_totals = aggregate(invoices, ["counter_party"], CONTROL_MEASURES)
    return zero_fill(
        equi_join(duplicate_keys, invoice_totals, ["counter_party"]), CONTROL_MEASURES
    ).selectExpr(
        *duplicate_keys.columns,
        "row_count AS invoice_rows",
        "(tier_rows - 1) * sum_arap AS arap_excess",
        "(tier_rows - 1) * sum_accr AS accr_excess",
    )


def find_duplicate_ids(invoices: DataFrame) -> DataFrame:
    """Return duplicate invoice IDs, with counts that distinguish exact duplicates from conflicting versions."""
    return (
        count_copies(invoices.where("invoice_id IS NOT NULL"))
        .groupBy("invoice_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            expr("sum((copies - 1) * coalesce(value, 0)) AS copied_value"),
        )
        .where("row_count > 1")
        .selectExpr("*", "version_count > 1 AS conflicting")
    )


def measure_override_effects(invoices: DataFrame, overrides: DataFrame) -> DataFrame:
    """Report how overrides affect each entity-counterparty pair's maximum rating, and flag conflicting overrides."""
    override_summary = (
        count_copies(
            overrides.selectExpr(
                "entity AS legal_entity", "party AS counter_party", "rating"
            )
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("copies").alias("override_rows"),
            expr("count(*) > 1 AS conflicting"),
            F.max("rating").alias("override_rating"),
        )
    )
    effect = """CASE WHEN row_count IS NULL THEN 'no_invoices' WHEN override_rating <=> max_rating THEN 'none'
                     WHEN override_rating IS NULL THEN 'withdrawn' WHEN max_rating IS NULL THEN 'first_rating'
                     WHEN override_rating > max_rating THEN 'raised' ELSE 'lowered' END"""
    return equi_join(
        override_summary,
        aggregate(invoices, PAIR_KEYS, [ROW_COUNT, MAX_RATING, AMOUNT]),
        PAIR_KEYS,
    ).selectExpr(
        *override_summary.columns,
        "max_rating AS booked_rating",
        f"{effect} AS effect",
        "coalesce(row_count, 0) AS invoice_rows",
        "coalesce(amount, 0) AS amount",
    )


def find_ambiguous_labels(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return label triples shared by multiple groups of the full-outer-join report, with their grouping level range."""
    return (
        label_report(compute_typed_subtotals(invoices, tiers, measures=(), how="full"))
        .groupBy("legal_entity", "counterparty", "tier")
        .agg(
            count("*").alias("group_count"),
            F.min(LEVEL_COLUMN).alias("lowest_level"),
            F.max(LEVEL_COLUMN).alias("highest_level"),
        )
        .where("group_count > 1")
    )


def find_unreported_statuses(invoices: DataFrame) -> DataFrame:
    """Sum the value excluded from both report sums by entity and status, with the likely intended status."""
    measures = (ROW_COUNT, SUM_VALUE)
    status = col("status")
    normalized_status = expr(trim_and_upper("status"))
    unreported = invoices.where(status.isNull() | ~status.isin(*REPORTED_STATUSES))
    suggested_status = when(
        normalized_status.isin(*REPORTED_STATUSES), normalized_status
    ).alias("looks_like")
    totals = zero_fill(
        aggregate(unreported, ["legal_entity", "status"], measures), measures
    )
    return totals.select(
        "legal_entity", "status", suggested_status, "row_count", "sum_value"
    )
