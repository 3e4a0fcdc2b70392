"""Data quality checks for the invoice ledger, the tier lookup and the report."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans import audits
from ledgerfold.queries import statements as sql
from ledgerfold.sources.tables import read_table, read_tables


def level_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each of the report's seven subtotal levels with the invoice ledger."""
    return audits.reconcile_control_totals(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


LEVEL_CONTROL_TOTALS_SQL = f"""
    WITH ledger AS (SELECT {sql.STATUS_SUMS} FROM invoices)
    SELECT level_id, count(*) AS group_count, sum(r.sum_arap)::BIGINT AS sum_arap, sum(r.sum_accr)::BIGINT AS sum_accr,
           (sum(r.sum_arap) - (SELECT sum_arap FROM ledger))::BIGINT AS arap_excess,
           (sum(r.sum_accr) - (SELECT sum_accr FROM ledger))::BIGINT AS accr_excess
    FROM {sql.subtotal_levels(sql.join_invoice_tiers(how="FULL"))} r GROUP BY 1"""


def unmatched_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties with invoices but no tier row, or with tier rows but no invoices."""
    return audits.find_unmatched_counterparties(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


UNMATCHED_COUNTERPARTIES_SQL = f"""
    SELECT counter_party, 'no_tier' AS gap, count(*) AS row_count, {sql.STATUS_SUMS}
    FROM invoices i ANTI JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party GROUP BY 1
    UNION ALL
    SELECT counter_party, 'no_invoices', count(*), 0, 0
    FROM tiers t ANTI JOIN invoices i ON i.counter_party IS NOT DISTINCT FROM t.counter_party GROUP BY 1"""


def suggest_tier_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lookup keys within edit distance 1 of each unmatched counterparty, ignoring case and padding."""
    return audits.tier_suggestions(*read_tables(spark, data_dir, "invoices", "tiers"))


# DuckDB's edit distance functions count bytes, so this query compares characters instead: two names are one edit
# apart if removing their common prefix and suffix leaves a single character or an adjacent transposition.
SUGGEST_TIER_MATCHES_SQL = f"""
    WITH pairs AS (
        SELECT n.counter_party, c.counter_party AS candidate, a, b, least(length(a), length(b)) AS shorter,
               greatest(length(a), length(b)) AS longer
        FROM (SELECT DISTINCT counter_party, {sql.normalize_text("counter_party")} AS a
              FROM invoices ANTI JOIN tiers USING (counter_party)) n
        JOIN (SELECT DISTINCT counter_party, {sql.normalize_text("counter_party")} AS b FROM tiers) c
          ON abs(length(a) - length(b)) <= 1
         AND (left(a, length(a) // 2 - 1) = left(b, length(a) // 2 - 1)
              OR right(a, length(a) // 2 - 1) = right(b, length(a) // 2 - 1) OR length(a) < 2)),
    compared AS (
        SELECT *, len([k FOR k IN range(1, shorter + 1) IF left(a, k) = left(b, k)]) AS front,
               len([k FOR k IN range(1, shorter + 1) IF right(a, k) = right(b, k)]) AS back
        FROM pairs)
    SELECT counter_party, candidate, IF(a = b, 0, 1) AS distance FROM compared
    WHERE front + back >= longer - 1
       OR (shorter = longer AND front + back = longer - 2
           AND a[front + 1] = b[front + 2] AND a[front + 2] = b[front + 1])"""


def tier_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys and measure how much each key's join fan-out inflates the report's sums."""
    return audits.measure_tier_fanout(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


TIER_FANOUT_AUDIT_SQL = f"""
    SELECT t.*, coalesce(n, 0) AS invoice_rows, (tier_rows - 1) * coalesce(sum_arap, 0) AS arap_excess,
           (tier_rows - 1) * coalesce(sum_accr, 0) AS accr_excess
    FROM (SELECT counter_party, count(*) AS tier_rows, count(DISTINCT tier) AS distinct_tiers,
                 min(tier) AS lowest_tier, max(tier) AS highest_tier
          FROM tiers GROUP BY 1 HAVING count(*) > 1) t
    LEFT JOIN (SELECT counter_party, count(*) AS n, {sql.STATUS_SUMS} FROM invoices GROUP BY 1) i
      ON i.counter_party IS NOT DISTINCT FROM t.counter_party"""


def repeated_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice ids, which the report counts more than once."""
    return audits.find_duplicate_ids(read_table(spark, data_dir, "invoices"))


REPEATED_INVOICE_IDS_SQL = """
    SELECT invoice_id, a.n AS row_count, d.n AS version_count, (a.total - d.total)::BIGINT AS copied_value,
           d.n > 1 AS conflicting
    FROM (SELECT invoice_id, count(*) AS n, coalesce(sum(value), 0) AS total FROM invoices GROUP BY 1) a
    JOIN (SELECT invoice_id, count(*) AS n, coalesce(sum(value), 0) AS total
          FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1) d USING (invoice_id)
    WHERE a.n > 1"""


def rating_override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how overrides affect each entity-counterparty pair's maximum rating, flagging unused or conflicting ones."""
    return audits.measure_override_effects(
        *read_tables(spark, data_dir, "invoices", "rating_overrides")
    )


RATING_OVERRIDE_AUDIT_SQL = f"""
    SELECT o.*, booked_rating,
           CASE WHEN n IS NULL THEN 'no_invoices' WHEN override_rating > booked_rating THEN 'raised'
                WHEN override_rating < booked_rating THEN 'lowered'
                WHEN override_rating IS NULL AND booked_rating IS NOT NULL THEN 'withdrawn'
                WHEN override_rating IS NOT NULL AND booked_rating IS NULL THEN 'first_rating'
                ELSE 'none' END AS effect,
           coalesce(n, 0) AS invoice_rows, coalesce(amount, 0) AS amount
    FROM (SELECT entity AS legal_entity, party AS counter_party, count(*) AS override_rows,
                 count(DISTINCT [rating]) > 1 AS conflicting, max(rating) AS override_rating
          FROM rating_overrides GROUP BY 1, 2) o
    LEFT JOIN (SELECT legal_entity, counter_party, count(*) AS n, max(rating) AS booked_rating, {sql.AMOUNT}
               FROM invoices GROUP BY 1, 2) i
      ON i.legal_entity IS NOT DISTINCT FROM o.legal_entity
     AND i.counter_party IS NOT DISTINCT FROM o.counter_party"""


def ambiguous_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report labels shared by more than one group."""
    return audits.find_ambiguous_labels(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


AMBIGUOUS_REPORT_LABELS_SQL = f"""
    SELECT legal_entity, counterparty, tier, count(*) AS group_count,
           min(level_id) AS lowest_level, max(level_id) AS highest_level
    FROM {sql.labelled_report(sql.join_invoice_tiers(how="FULL"))} GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def unreported_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the invoice values excluded from both the ARAP and ACCR totals, by entity and status."""
    return audits.find_unreported_statuses(read_table(spark, data_dir, "invoices"))


UNREPORTED_STATUS_VALUES_SQL = f"""
    SELECT legal_entity, status, CASE {sql.normalize_text("status")} WHEN 'ARAP' THEN 'ARAP' WHEN 'ACCR' THEN 'ACCR' END
           AS looks_like, count(*) AS row_count, coalesce(sum(value), 0)::BIGINT AS sum_value
    FROM invoices WHERE status IS NULL OR status NOT IN ('ARAP', 'ACCR') GROUP BY 1, 2"""
