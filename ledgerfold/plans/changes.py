"""Impact of the invoice change feed and the tier decision log on the reported figures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from ledgerfold.functions.measures import REPORT_MEASURES, ROW_COUNT, STATUS_SUMS
from ledgerfold.operators.aggregate import (
    LEVEL_COLUMN,
    aggregate,
    combine,
    merge_measures,
)
from ledgerfold.operators.history import as_of_join, get_latest_records
from ledgerfold.operators.joins import lookup_join
from ledgerfold.operators.shape import union_by_name, zero_fill
from ledgerfold.operators.skew import materialize_if_large
from ledgerfold.plans.report import (
    DIMENSIONS,
    get_lowest_tiers,
    compute_typed_subtotals,
)
from ledgerfold.sources.tables import INVOICE_COLUMNS

# Sort keys that sequence changes regardless of arrival order. Null timestamps sort first.
MESSAGE_ORDER = ("changed_at", "message_id")
DECISION_ORDER = ("effective_at", "change_id")

IS_NEW = "change_kind = 'new'"
IS_LIVE = "NOT change_kind <=> 'void'"


def compute_restatement(
    invoices: DataFrame, feed: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Return the subtotals that change when each invoice's latest message is applied as an upsert or a void.

    Rows are flagged with ``is_before`` and ``is_after``, so a single aggregation pass computes both states.
    """
    messages = feed.where("invoice_id IS NOT NULL")
    changed_ids = materialize_if_large(
        messages.selectExpr("invoice_id", "false AS is_after").distinct()
    )
    existing = lookup_join(
        invoices.selectExpr("*", "true AS is_before", "true AS is_after"),
        changed_ids,
        ["invoice_id"],
    )
    upserts = get_latest_records(messages, "invoice_id", MESSAGE_ORDER).where(IS_LIVE)
    versions = union_by_name(
        [
            existing,
            upserts.selectExpr(
                *INVOICE_COLUMNS, "false AS is_before", "true AS is_after"
            ),
        ]
    )

    measures = [
        measure.where(f"is_{state}", f"{state}_{measure.name}")
        for state in ("before", "after")
        for measure in (ROW_COUNT, *REPORT_MEASURES)
    ]
    difference = """CASE WHEN before_row_count = 0 THEN 'added' WHEN after_row_count = 0 THEN 'removed'
                         ELSE 'changed' END"""
    deltas = zero_fill(
        compute_typed_subtotals(versions, tiers, measures), measures
    ).selectExpr(
        LEVEL_COLUMN,
        *DIMENSIONS,
        f"{difference} AS difference",
        "before_max_rating AS old_max_rating",
        "after_max_rating AS new_max_rating",
        "after_sum_arap - before_sum_arap AS arap_change",
        "after_sum_accr - before_sum_accr AS accr_change",
    )
    return deltas.where(
        "difference <> 'changed' OR old_max_rating <> new_max_rating OR arap_change <> 0 OR accr_change <> 0"
    )


def build_migration_matrix(
    invoices: DataFrame, tiers: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Count the counterparties with a tier decision and sum their invoiced value, by old and new tier."""
    new_tiers = get_latest_records(
        decisions, "counter_party", DECISION_ORDER
    ).selectExpr("counter_party", "tier AS new_tier")
    old_tiers = get_lowest_tiers(tiers).withColumnRenamed("tier", "old_tier")
    invoice_totals = aggregate(invoices, ["counter_party"], STATUS_SUMS)
    migrations = (
        merge_measures(
            [new_tiers, old_tiers, invoice_totals], ["counter_party"], "left"
        )
        .groupBy("old_tier", "new_tier")
        .agg(
            count("*").alias("counterparty_count"),
            *(measure.of_parts() for measure in STATUS_SUMS),
        )
    )
    return zero_fill(migrations, STATUS_SUMS)


def monthly_tier_totals(
    feed: DataFrame, tiers: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Compute monthly and running totals of new invoices by the tier in effect at booking time."""
    new_invoices = feed.where(f"{IS_NEW} AND changed_at IS NOT NULL")
    deduplicated = new_invoices.select(
        "message_id", "changed_at", "counter_party", "rating", "status", "value"
    ).distinct()
    bookings = aggregate(deduplicated, ["counter_party", "changed_at"], REPORT_MEASURES)
    # Exported tiers have no timestamp or ID, so they sort before every decision.
    tier_history = union_by_name([decisions, get_lowest_tiers(tiers)])
    tiered_bookings = as_of_join(
        bookings, tier_history, "counter_party", "changed_at", DECISION_ORDER
    )

    with_month = tiered_bookings.withColumn("month_start", trunc("changed_at", "month"))
    monthly_totals = zero_fill(
        combine(with_month, ["month_start", "tier"], REPORT_MEASURES), REPORT_MEASURES
    )
    running_window = Window.partitionBy("tier").orderBy("month_start")
    return monthly_totals.withColumns(
        {
            "running_arap": F.sum("sum_arap").over(running_window),
            "running_accr": F.sum("sum_accr").over(running_window),
        }
    )
