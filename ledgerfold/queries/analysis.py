"""Drill-downs and rollups of the subtotals: shares, top counterparties, invoice detail and ownership groups."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans import analysis, ownership
from ledgerfold.queries import statements as sql
from ledgerfold.sources.tables import read_table, read_tables


def counterparty_wide_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's maximum rating for a counterparty with the maximum across all entities."""
    return analysis.compute_rating_gaps(read_table(spark, data_dir, "invoices"))


COUNTERPARTY_WIDE_RATING_SQL = f"""
    SELECT legal_entity, counter_party, max(rating) AS pair_max_rating,
           max(max(rating)) OVER (PARTITION BY counter_party) AS counterparty_max_rating,
           counterparty_max_rating - pair_max_rating AS rating_gap, {sql.STATUS_SUMS}
    FROM invoices GROUP BY 1, 2"""


def subtotal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report detail row's share of its entity, counterparty and tier subtotals."""
    return analysis.compute_amount_shares(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


SUBTOTAL_SHARES_SQL = f"""
    SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY legal_entity), 0) AS entity_share,
           amount / nullif(sum(amount) OVER (PARTITION BY counter_party), 0) AS counterparty_share,
           amount / nullif(sum(amount) OVER (PARTITION BY tier), 0) AS tier_share
    FROM (SELECT legal_entity, counter_party, tier, {sql.AMOUNT} FROM {sql.join_invoice_tiers()} GROUP BY 1, 2, 3)"""


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten counterparties by amount for each entity, tier and entity-tier subtotal."""
    return analysis.largest_counterparties(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


TOP_COUNTERPARTIES_SQL = f"""
    SELECT level_id, legal_entity, tier,
           row_number() OVER (PARTITION BY level_id, legal_entity, tier
                              ORDER BY amount DESC, counter_party NULLS LAST)::INTEGER AS place,
           counter_party, amount
    FROM (SELECT {sql.SUMMARY_LEVEL_ID}, legal_entity, tier, counter_party, {sql.AMOUNT} FROM {sql.join_invoice_tiers()}
          GROUP BY counter_party, GROUPING SETS ((legal_entity, tier), (legal_entity), (tier)))
    QUALIFY place <= 10"""


def max_rating_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices with the maximum rating in each entity-tier subtotal."""
    return analysis.invoices_at_max_rating(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


MAX_RATING_INVOICES_SQL = f"""
    SELECT * FROM {sql.join_invoice_tiers()} QUALIFY rating = max(rating) OVER (PARTITION BY legal_entity, tier)"""


def entity_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures for each legal entity, including its direct and indirect subsidiaries."""
    return ownership.consolidate_entities(
        *read_tables(spark, data_dir, "invoices", "legal_entities")
    )


ENTITY_CONSOLIDATION_SQL = f"""
    WITH RECURSIVE members(owner, member) AS (
        SELECT legal_entity, legal_entity FROM legal_entities
        UNION
        SELECT owner, legal_entity FROM members JOIN legal_entities ON parent_entity = member)
    SELECT owner AS legal_entity, count(DISTINCT member) AS member_count, {sql.MEASURES}
    FROM members LEFT JOIN invoices ON invoices.legal_entity = member GROUP BY owner"""


def counterparty_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measures by counterparty ownership group."""
    return ownership.ownership_group_totals(
        *read_tables(spark, data_dir, "invoices", "counterparties")
    )


OWNERS_CTE = """
    owners(party, owner) AS (
        SELECT counter_party, parent_party FROM counterparties WHERE parent_party IS NOT NULL
        UNION
        SELECT party, parent_party FROM owners JOIN counterparties ON counter_party = owner
        WHERE parent_party IS NOT NULL)"""
COUNTERPARTY_GROUP_TOTALS_SQL = f"""
    WITH RECURSIVE {OWNERS_CTE},
    heads AS (
        SELECT party, min(owner) AS head FROM owners
        WHERE owner NOT IN (SELECT party FROM owners) OR owner IN (SELECT party FROM owners WHERE party = owner)
        GROUP BY 1)
    SELECT coalesce(head, counter_party) AS group_head, count(DISTINCT counter_party) AS counterparty_count,
           count(*) AS row_count, {sql.MEASURES}
    FROM invoices LEFT JOIN heads ON party = counter_party GROUP BY 1"""


def ownership_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties in an ownership cycle, i.e. those that directly or indirectly own themselves."""
    return ownership.find_ownership_cycles(
        *read_tables(spark, data_dir, "invoices", "counterparties")
    )


OWNERSHIP_LOOPS_SQL = f"""
    WITH RECURSIVE {OWNERS_CTE}
    SELECT counter_party, group_head, parent_party, {sql.AMOUNT}
    FROM (SELECT party AS counter_party, min(owner) AS group_head FROM owners GROUP BY 1
          HAVING bool_or(party = owner))
    JOIN counterparties USING (counter_party) LEFT JOIN invoices USING (counter_party)
    GROUP BY 1, 2, 3"""
