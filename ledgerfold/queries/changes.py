"""Batch processing of the invoice change feed and tier changes."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans import changes, maintenance
from ledgerfold.queries import statements as sql
from ledgerfold.sources.tables import INVOICE_COLUMNS, TIER_COLUMNS, read_tables
from ledgerfold.storage.scratch import create_scratch_folder


def invoice_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the invoices, upsert the change feed in monthly batches, and return the stored table."""
    invoices, feed = read_tables(spark, data_dir, "invoices", "invoice_feed")
    merged = maintenance.upsert_invoices(
        invoices, feed, folder or create_scratch_folder(spark, "invoices")
    )
    return merged.select(*INVOICE_COLUMNS, "message_id")


INVOICE_UPSERT_SQL = f"SELECT * FROM {sql.MERGED_INVOICES}"


def tier_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the tier lookup, upsert the tier changes, and return the stored table."""
    tiers, tier_changes = read_tables(spark, data_dir, "tiers", "tier_changes")
    merged = maintenance.upsert_tiers(
        tiers, tier_changes, folder or create_scratch_folder(spark, "tiers")
    )
    return merged.select(*TIER_COLUMNS, "change_id")


TIER_UPSERT_SQL = f"""
    SELECT counter_party, tier, NULL::BIGINT AS change_id
    FROM tiers t ANTI JOIN tier_changes c ON t.counter_party IS NOT DISTINCT FROM c.counter_party
    UNION ALL
    SELECT counter_party, tier, change_id FROM {sql.LATEST_DECISIONS} WHERE tier IS NOT NULL"""


def report_incremental_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the ledger's subtotals, merge in each month's new invoices, and return the stored subtotals."""
    invoices, feed, tiers = read_tables(
        spark, data_dir, "invoices", "invoice_feed", "tiers"
    )
    return maintenance.merge_new_invoices_into_subtotals(
        invoices, feed, tiers, folder or create_scratch_folder(spark, "subtotals")
    )


ALL_INVOICES = f"(SELECT * FROM invoices UNION ALL SELECT {sql.INVOICE_SELECT_LIST} FROM {sql.NEW_MESSAGES})"
REPORT_INCREMENTAL_MERGE_SQL = (
    f"SELECT * FROM {sql.subtotal_levels(sql.join_invoice_tiers(ALL_INVOICES))}"
)


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subtotals changed by the feed's new, amended and voided invoices, with their deltas."""
    return changes.compute_restatement(
        *read_tables(spark, data_dir, "invoices", "invoice_feed", "tiers")
    )


REPORT_RESTATEMENT_SQL = f"""
    SELECT coalesce(b.level_id, a.level_id) AS level_id, coalesce(b.legal_entity, a.legal_entity) AS legal_entity,
           coalesce(b.counter_party, a.counter_party) AS counter_party, coalesce(b.tier, a.tier) AS tier,
           CASE WHEN b.level_id IS NULL THEN 'added' WHEN a.level_id IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
           coalesce(b.max_rating, 0) AS old_max_rating, coalesce(a.max_rating, 0) AS new_max_rating,
           coalesce(a.sum_arap, 0) - coalesce(b.sum_arap, 0) AS arap_change,
           coalesce(a.sum_accr, 0) - coalesce(b.sum_accr, 0) AS accr_change
    FROM {sql.subtotal_levels(sql.join_invoice_tiers())} b FULL JOIN {sql.subtotal_levels(sql.join_invoice_tiers(sql.MERGED_INVOICES))} a
      ON b.level_id = a.level_id AND b.legal_entity IS NOT DISTINCT FROM a.legal_entity
     AND b.counter_party IS NOT DISTINCT FROM a.counter_party AND b.tier IS NOT DISTINCT FROM a.tier
    WHERE b.max_rating IS DISTINCT FROM a.max_rating OR b.sum_arap <> a.sum_arap OR b.sum_accr <> a.sum_accr"""


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tier migration matrix: counterparty counts and value totals by old and new tier."""
    return changes.build_migration_matrix(
        *read_tables(spark, data_dir, "invoices", "tiers", "tier_changes")
    )


TIER_MIGRATION_SQL = f"""
    SELECT t.tier AS old_tier, d.tier AS new_tier, count(DISTINCT change_id) AS counterparty_count, {sql.STATUS_SUMS}
    FROM {sql.LATEST_DECISIONS} d
    LEFT JOIN {sql.LOWEST_TIERS} t ON d.counter_party IS NOT DISTINCT FROM t.counter_party
    LEFT JOIN invoices i ON d.counter_party IS NOT DISTINCT FROM i.counter_party
    GROUP BY 1, 2"""


def monthly_tier_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and running tier totals for new invoices, using each invoice's tier as of its booking time."""
    return changes.monthly_tier_totals(
        *read_tables(spark, data_dir, "invoice_feed", "tiers", "tier_changes")
    )


MONTHLY_TIER_TOTALS_AS_OF_SQL = f"""
    WITH tiered AS (
        SELECT date_trunc('month', changed_at)::DATE AS month_start, IF(change_id IS NULL, m.tier, c.tier) AS tier,
               rating, status, value
        FROM {sql.join_invoice_tiers(sql.NEW_MESSAGES, sql.LOWEST_TIERS)} m
        LEFT JOIN tier_changes c ON m.counter_party IS NOT DISTINCT FROM c.counter_party
                                AND coalesce(effective_at, '-infinity') <= changed_at
        WHERE changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY effective_at DESC NULLS LAST, change_id DESC) = 1)
    SELECT *, sum(sum_arap) OVER so_far::BIGINT AS running_arap, sum(sum_accr) OVER so_far::BIGINT AS running_accr
    FROM (SELECT month_start, tier, {sql.MEASURES} FROM tiered GROUP BY 1, 2)
    WINDOW so_far AS (PARTITION BY tier ORDER BY month_start)"""
