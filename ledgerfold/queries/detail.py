"""Invoice-level extracts: filters, joins and sorted listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerfold.operators.joins import lookup_join
from ledgerfold.operators.ranking import sort_with_rank
from ledgerfold.operators.shape import rename, zero_fill_all
from ledgerfold.queries import statements as sql
from ledgerfold.sources.tables import read_table, read_tables

OVERRIDE_JOIN_KEYS = {
    "left": ["legal_entity", "counter_party"],
    "right": ["entity", "party"],
}


def filter_status(
    spark: SparkSession, data_dir: str, status: str = "ARAP"
) -> DataFrame:
    """Filter invoices by exact status match, returning the detail rows for one of the report's sums."""
    return read_table(spark, data_dir, "invoices").where(col("status") == status)


FILTER_STATUS_SQL = "SELECT * FROM invoices WHERE status = 'ARAP'"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the feed's ``counter_party`` to ``counterparty`` and ``received_at`` to ``changed_at``, replacing it."""
    feed = read_table(spark, data_dir, "invoice_feed")
    return rename(feed, {"counter_party": "counterparty", "received_at": "changed_at"})


RENAME_COLUMNS_SQL = """
    SELECT message_id, received_at AS changed_at, change_kind, invoice_id, legal_entity,
           counter_party AS counterparty, rating, status, value
    FROM invoice_feed"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join invoices to tiers on counterparty. Unmatched invoices get a null tier."""
    return lookup_join(
        *read_tables(spark, data_dir, "invoices", "tiers"), ["counter_party"]
    )


JOIN_LEFT_SQL = f"SELECT * FROM {sql.join_invoice_tiers()}"


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join invoices to tiers on counterparty, keeping tier rows that have no invoices."""
    return lookup_join(
        *read_tables(spark, data_dir, "invoices", "tiers"), ["counter_party"], "full"
    )


JOIN_FULL_OUTER_SQL = f"SELECT * FROM {sql.join_invoice_tiers(how='FULL')}"


def join_left_multikey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join invoices to rating overrides on entity and counterparty."""
    invoices, overrides = read_tables(spark, data_dir, "invoices", "rating_overrides")
    return lookup_join(
        invoices, rename(overrides, {"rating": "override_rating"}), OVERRIDE_JOIN_KEYS
    )


OVERRIDES_JOIN = """
    invoices i LEFT JOIN (SELECT *, true AS found FROM rating_overrides) o
    ON i.legal_entity IS NOT DISTINCT FROM o.entity AND i.counter_party IS NOT DISTINCT FROM o.party"""
JOIN_LEFT_MULTIKEY_SQL = f"SELECT i.*, entity, party, o.rating AS override_rating, reason FROM {OVERRIDES_JOIN}"


def join_left_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join invoices to rating overrides, overwriting the rating and adding the reason for each match."""
    invoices, overrides = read_tables(spark, data_dir, "invoices", "rating_overrides")
    return lookup_join(invoices, overrides, OVERRIDE_JOIN_KEYS, prefer_hash=True).drop(
        *OVERRIDE_JOIN_KEYS["right"]
    )


JOIN_LEFT_OVERWRITE_SQL = f"SELECT i.* REPLACE (IF(found, o.rating, i.rating) AS rating), reason FROM {OVERRIDES_JOIN}"


def sanitize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the full outer join with 0 in every column except ``legal_entity``, as the report does."""
    return zero_fill_all(join_full_outer(spark, data_dir), keep=["legal_entity"])


SANITIZE_NULLS_SQL = f"""
    SELECT coalesce(invoice_id, 0) AS invoice_id, legal_entity, coalesce(counter_party, '0') AS counter_party,
           coalesce(rating, 0) AS rating, coalesce(status, '0') AS status, coalesce(value, 0) AS value,
           coalesce(tier, 0) AS tier
    FROM ({JOIN_FULL_OUTER_SQL})"""


def sort_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full outer join by ``invoice_id`` and add each row's rank."""
    return sort_with_rank(join_full_outer(spark, data_dir), "invoice_id", "sort_rank")


SORT_BY_INVOICE_SQL = f"""
    SELECT rank() OVER (ORDER BY invoice_id NULLS LAST) AS sort_rank, * FROM ({JOIN_FULL_OUTER_SQL}) ORDER BY 1"""
