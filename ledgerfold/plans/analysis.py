"""Drill-down analysis of subtotals: shares, top contributors and highest-rated invoices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, try_divide

from ledgerfold.functions.labels import encode_key
from ledgerfold.functions.measures import (
    AMOUNT,
    MAX_RATING,
    REPORT_MEASURES,
    STATUS_SUMS,
)
from ledgerfold.operators.aggregate import (
    LEVEL_COLUMN,
    aggregate,
    combine,
    compute_subtotals,
)
from ledgerfold.operators.joins import equi_join, lookup_join
from ledgerfold.operators.ranking import top_n_per_group
from ledgerfold.operators.shape import zero_fill
from ledgerfold.operators.skew import materialize_if_large
from ledgerfold.plans.report import (
    DIMENSIONS,
    PAIR_KEYS,
    SUMMARY_LEVELS,
    count_tiers,
    label_report,
    aggregate_pairs_with_tiers,
)
from ledgerfold.storage.scratch import materialize

SHARE_COLUMNS = {
    "legal_entity": "entity_share",
    "counter_party": "counterparty_share",
    "tier": "tier_share",
}


def with_group_key(totals: DataFrame) -> DataFrame:
    """Add ``group_key`` to typed subtotals by joining each group's three report labels with hyphens."""
    labelled = label_report(totals.selectExpr("*", "struct(*) AS typed"))
    return labelled.select(
        "typed.*",
        encode_key(["legal_entity", "counterparty", "tier"]).alias("group_key"),
    )


def compute_rating_gaps(invoices: DataFrame) -> DataFrame:
    """Compute each entity's maximum rating for a counterparty and its gap to the maximum across all entities."""
    pair_totals = zero_fill(
        aggregate(invoices, PAIR_KEYS, REPORT_MEASURES), STATUS_SUMS
    )
    # Each counterparty's window partition has one row per entity, regardless of invoice count.
    return pair_totals.selectExpr(
        "*", "max(max_rating) OVER (PARTITION BY counter_party) AS overall"
    ).selectExpr(
        *PAIR_KEYS,
        "max_rating AS pair_max_rating",
        "overall AS counterparty_max_rating",
        "overall - max_rating AS rating_gap",
        "sum_arap",
        "sum_accr",
    )


def compute_amount_shares(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute each detail row's reported ``amount`` as a fraction of its entity, counterparty and tier totals."""
    detail = result = materialize(
        zero_fill(aggregate_pairs_with_tiers(invoices, tiers, [AMOUNT]), [AMOUNT])
    )
    # Use joins, because a window would shuffle all rows of a large entity or tier into one task.
    for dimension, share_column in SHARE_COLUMNS.items():
        totals = materialize_if_large(
            combine(detail, [dimension], [AMOUNT]).toDF(dimension, "total")
        )
        result = lookup_join(
            result, totals, [dimension], store_rows=result is not detail
        )
        result = result.withColumn(share_column, try_divide("amount", "total")).drop(
            "total"
        )
    return result.select(*DIMENSIONS, "amount", *SHARE_COLUMNS.values())


def largest_counterparties(
    invoices: DataFrame, tiers: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` counterparties by reported ``amount`` in each entity, tier and entity-tier subtotal."""
    detail = aggregate_pairs_with_tiers(invoices, tiers, [AMOUNT]).withColumnRenamed(
        "counter_party", "competitor"
    )
    amounts = zero_fill(
        compute_subtotals(
            detail, DIMENSIONS, [AMOUNT], SUMMARY_LEVELS, within=["competitor"]
        ),
        [AMOUNT],
    )
    group_keys = [LEVEL_COLUMN, "legal_entity", "tier"]
    top_counterparties = top_n_per_group(
        amounts, group_keys, [desc("amount"), asc_nulls_last("competitor")], n
    )
    return top_counterparties.selectExpr(
        *group_keys, "place", "competitor AS counter_party", "amount"
    )


def invoices_at_max_rating(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return the invoices that have the maximum rating of their entity-tier subtotal, along with their tier.

    Maximums are computed from entity-counterparty aggregates, so only the few top pairs are joined back to the ledger.
    """
    group_keys = ["legal_entity", "tier"]
    rated_invoices = invoices.where("rating IS NOT NULL")
    pair_ratings = materialize(
        equi_join(
            aggregate(rated_invoices, PAIR_KEYS, [MAX_RATING]),
            count_tiers(tiers),
            ["counter_party"],
        )
    )
    max_ratings = combine(pair_ratings, group_keys, [MAX_RATING])
    top_pairs = lookup_join(
        pair_ratings, max_ratings, [*group_keys, "max_rating"], "semi"
    ).withColumnRenamed("max_rating", "rating")
    top_invoices = lookup_join(
        rated_invoices, materialize_if_large(top_pairs), [*PAIR_KEYS, "rating"], "inner"
    )
    return top_invoices.selectExpr(
        "*", "explode(sequence(1, coalesce(copies, 1)))"
    ).select(*invoices.columns, "tier")
