"""Single-level aggregations, and queries that join or union separately computed aggregates."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.measures import (
    MAX_RATING,
    REPORT_MEASURES,
    REPORTED_STATUSES,
    SUM_ACCR,
    SUM_ARAP,
    SUM_VALUE,
    status_sum,
)
from ledgerfold.operators.aggregate import aggregate, merge_measures
from ledgerfold.operators.shape import pad_dimensions, union_by_name, zero_fill
from ledgerfold.plans.analysis import with_group_key
from ledgerfold.plans.report import (
    DIMENSIONS,
    PAIR_KEYS,
    join_tiers,
    count_tiers,
    compute_typed_subtotals,
)
from ledgerfold.plans.totals import (
    preaggregate_invoices,
    compute_status_totals,
    compute_totals,
)
from ledgerfold.queries import statements as sql
from ledgerfold.sources.tables import read_table, read_tables


def group_sum(
    spark: SparkSession, data_dir: str, key: str = "counter_party"
) -> DataFrame:
    """The total invoice value per key, over all statuses."""
    return compute_totals(read_table(spark, data_dir, "invoices"), [key], [SUM_VALUE])


GROUP_SUM_SQL = "SELECT counter_party, coalesce(sum(value), 0)::BIGINT AS sum_value FROM invoices GROUP BY 1"


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rating per entity and counterparty across all statuses, or null if all ratings are null."""
    return aggregate(read_table(spark, data_dir, "invoices"), PAIR_KEYS, [MAX_RATING])


GROUP_MAX_SQL = "SELECT legal_entity, counter_party, max(rating) AS max_rating FROM invoices GROUP BY 1, 2"


def group_sum_where(
    spark: SparkSession, data_dir: str, status: str = "ARAP"
) -> DataFrame:
    """Sum invoice values for one status per entity and counterparty, omitting pairs with no matching invoices."""
    return compute_status_totals(
        read_table(spark, data_dir, "invoices"), PAIR_KEYS, status
    )


GROUP_SUM_WHERE_SQL = """
    SELECT legal_entity, counter_party, coalesce(sum(value), 0)::BIGINT AS sum_arap
    FROM invoices WHERE status = 'ARAP' GROUP BY 1, 2"""


def merge_measures_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each pair's maximum rating to its two status sums. A sum is null if no invoice has that status."""
    invoices = preaggregate_invoices(read_table(spark, data_dir, "invoices"), PAIR_KEYS)
    status_totals = [
        compute_status_totals(invoices, PAIR_KEYS, status)
        for status in REPORTED_STATUSES
    ]
    return merge_measures(
        [aggregate(invoices, PAIR_KEYS, [MAX_RATING]), *status_totals],
        PAIR_KEYS,
        "left",
    )


NULLABLE_STATUS_SUMS = """
    sum(coalesce(value, 0)) FILTER (WHERE status = 'ARAP')::BIGINT AS sum_arap,
    sum(coalesce(value, 0)) FILTER (WHERE status = 'ACCR')::BIGINT AS sum_accr"""
MERGE_MEASURES_LEFT_SQL = f"""
    SELECT legal_entity, counter_party, max(rating) AS max_rating, {NULLABLE_STATUS_SUMS} FROM invoices GROUP BY 1, 2"""


def merge_measures_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the ARAP and ACCR sums on counterparty and tier."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    tier_counts = count_tiers(tiers)
    status_totals = [
        join_tiers(
            compute_status_totals(invoices, ["counter_party"], status),
            tier_counts,
            [status_sum(status)],
        )
        for status in REPORTED_STATUSES
    ]
    join_keys = ["counter_party", "tier"]
    return merge_measures(status_totals, join_keys, "full").select(
        *join_keys, "sum_arap", "sum_accr"
    )


MERGE_MEASURES_OUTER_SQL = f"""
    SELECT counter_party, tier, {NULLABLE_STATUS_SUMS}
    FROM {sql.join_invoice_tiers()} WHERE status IN ('ARAP', 'ACCR') GROUP BY 1, 2"""


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report measures per entity and counterparty, with nulls replaced by 0."""
    return zero_fill(
        aggregate(read_table(spark, data_dir, "invoices"), PAIR_KEYS, REPORT_MEASURES),
        REPORT_MEASURES,
    )


FILL_MEASURES_SQL = (
    f"SELECT legal_entity, counter_party, {sql.MEASURES} FROM invoices GROUP BY 1, 2"
)


def pad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity-level totals in the report layout, with counterparty and tier set to "Total"."""
    by_entity = compute_totals(
        read_table(spark, data_dir, "invoices"), ["legal_entity"], REPORT_MEASURES
    )
    return pad_dimensions(by_entity, DIMENSIONS)


PAD_TOTALS_SQL = f"""
    SELECT legal_entity, 'Total' AS counter_party, 'Total' AS tier, {sql.MEASURES} FROM invoices GROUP BY 1"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union entity-level and counterparty-level totals, which have different measures, by column name."""
    invoices = read_table(spark, data_dir, "invoices")
    by_entity = compute_totals(invoices, ["legal_entity"], [MAX_RATING, SUM_ARAP])
    by_counterparty = compute_totals(invoices, ["counter_party"], [SUM_ACCR, SUM_ARAP])
    return union_by_name(
        [pad_dimensions(level, PAIR_KEYS) for level in (by_entity, by_counterparty)]
    )


UNION_ALL_SQL = f"""
    SELECT legal_entity, 'Total' AS counter_party, max_rating, sum_arap, NULL::BIGINT AS sum_accr
    FROM (SELECT legal_entity, {sql.MEASURES} FROM invoices GROUP BY 1)
    UNION ALL
    SELECT 'Total', counter_party, NULL, {sql.STATUS_SUMS} FROM invoices GROUP BY counter_party"""


def group_key_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subtotal group with its entity-counterparty-tier group key."""
    return with_group_key(
        compute_typed_subtotals(
            *read_tables(spark, data_dir, "invoices", "tiers"), measures=()
        )
    )


GROUP_KEY_ENCODE_SQL = f"""
    SELECT level_id, legal_entity, counter_party, tier,
           IF(level_id & 4 > 0, 'Total', coalesce(legal_entity, '')) || '-' ||
           IF(level_id & 2 > 0, 'Total', coalesce(counter_party, '0')) || '-' ||
           IF(level_id & 1 > 0, 'Total', coalesce(tier, 0)::VARCHAR) AS group_key
    FROM {sql.subtotal_levels(sql.join_invoice_tiers())}"""
