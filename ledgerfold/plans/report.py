"""Build the subtotal report: invoices joined to tiers and totalled by every combination of entity, counterparty, tier.

Before the join, invoices are pre-aggregated to *pair totals* (one row per legal entity and counterparty) and the
lookup is deduplicated with row counts. Partial maxima and sums are mergeable, so the result is unchanged. This
avoids join skew: even a counterparty with a third of all invoices contributes only one row per entity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerfold.functions.labels import TOTAL
from ledgerfold.functions.measures import MAX_RATING, REPORT_MEASURES, Measure
from ledgerfold.functions.text import clean_name
from ledgerfold.operators.aggregate import (
    LEVEL_COLUMN,
    aggregate,
    weight_by_copies,
    combine,
    count_copies,
    compute_subtotals,
)
from ledgerfold.operators.joins import equi_join, lookup_join
from ledgerfold.operators.shape import label_totals, zero_fill, zero_fill_all
from ledgerfold.storage.report_files import sort_report

PAIR_KEYS = ("legal_entity", "counter_party")
DIMENSIONS = (*PAIR_KEYS, "tier")
# Grouping levels that exclude the counterparty, so they stay small regardless of counterparty cardinality.
SUMMARY_LEVELS = (("legal_entity", "tier"), ("legal_entity",), ("tier",))


def join_tiers(
    pair_totals: DataFrame,
    tier_counts: DataFrame,
    measures: Sequence[Measure] = REPORT_MEASURES,
    how: str = "left",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join pair totals to the ``count_copies`` of a tier lookup. A duplicate join key counts once per lookup row."""
    return weight_by_copies(
        equi_join(pair_totals, tier_counts, [*within, "counter_party"], how), measures
    )


def aggregate_pairs_with_tiers(
    invoices: DataFrame,
    tiers: DataFrame,
    measures: Sequence[Measure] = REPORT_MEASURES,
    how: str = "left",
) -> DataFrame:
    """Aggregate measures by entity, counterparty and tier. A "full" join also keeps tier rows without invoices."""
    return join_tiers(
        aggregate(invoices, PAIR_KEYS, measures), count_tiers(tiers), measures, how
    )


def count_tiers(tiers: DataFrame) -> DataFrame:
    """Deduplicate a tier lookup, recording each row's occurrence count in ``copies``."""
    return count_copies(tiers.select("counter_party", "tier"))


def get_lowest_tiers(tiers: DataFrame) -> DataFrame:
    """Return the lowest tier for each counterparty."""
    return tiers.groupBy("counter_party").min("tier").toDF("counter_party", "tier")


def compute_typed_subtotals(
    invoices: DataFrame,
    tiers: DataFrame,
    measures: Sequence[Measure] = REPORT_MEASURES,
    how: str = "left",
) -> DataFrame:
    """Compute all seven grouping levels for downstream use, with typed dimensions, a ``level_id`` and no zero-filling."""
    return compute_subtotals(
        aggregate_pairs_with_tiers(invoices, tiers, measures, how), DIMENSIONS, measures
    )


def label_report(totals: DataFrame) -> DataFrame:
    """Format typed subtotals for display, keeping their ``level_id``.

    Nulls are filled after grouping, so a null tier and tier 0 remain separate rows. A null entity stays null.
    """
    labelled = zero_fill_all(label_totals(totals, DIMENSIONS), keep=["legal_entity"])
    return labelled.withColumnRenamed("counter_party", "counterparty")


def build_report(tiered_totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build the final report from ``aggregate_pairs_with_tiers`` output, or one report per ``within`` group."""
    return label_report(
        compute_subtotals(tiered_totals, DIMENSIONS, REPORT_MEASURES, within=within)
    ).drop(LEVEL_COLUMN)


def build_outer_report(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Build the sorted report, including counterparties that have a tier but no invoices."""
    return sort_report(
        build_report(aggregate_pairs_with_tiers(invoices, tiers, how="full"))
    )


def build_left_report(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Build the unsorted report, including only counterparties with invoices."""
    return build_report(aggregate_pairs_with_tiers(invoices, tiers))


def build_deduplicated_report(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Build the left report from deduplicated invoice rows, using each counterparty's lowest tier."""
    pair_totals = aggregate(invoices.distinct(), PAIR_KEYS, REPORT_MEASURES)
    return build_report(
        equi_join(pair_totals, get_lowest_tiers(tiers), ["counter_party"])
    )


def build_normalized_report(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Build the left report with normalized names and statuses, so that case and whitespace do not split groups."""
    group_keys = (*PAIR_KEYS, "status")
    # Pre-aggregate so that normalization runs once per distinct key rather than once per invoice.
    preaggregated = aggregate(
        invoices,
        group_keys,
        [Measure("rating", "max", "rating"), Measure("value", "sum", "value")],
    )
    return build_left_report(
        preaggregated.selectExpr(
            *(f"{clean_name(column)} AS {column}" for column in group_keys),
            "rating",
            "value",
        ),
        tiers.selectExpr(f"{clean_name('counter_party')} AS counter_party", "tier"),
    )


def build_report_with_overrides(
    invoices: DataFrame, overrides: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Build the left report, replacing each pair's invoice ratings with its highest override, even if withdrawn."""
    max_overrides = aggregate(overrides, ["entity", "party"], [MAX_RATING]).toDF(
        *PAIR_KEYS, MAX_RATING.name
    )
    pair_totals = equi_join(
        aggregate(invoices, PAIR_KEYS, REPORT_MEASURES), max_overrides, PAIR_KEYS
    )
    return build_report(join_tiers(pair_totals, count_tiers(tiers)))


def build_custom_report(
    facts: DataFrame,
    lookups: Sequence[DataFrame],
    dimensions: Sequence[str],
    measures: Sequence[Measure],
    total_label: str = TOTAL,
) -> DataFrame:
    """Compute subtotals for any fact table, with a ``level_id`` and the dimensions as strings.

    Each lookup is left-joined on the column names that it shares with the fact table or with earlier lookups.
    Dimensions may come from any of the tables; measures are computed from fact table columns only.
    """
    available_columns = set(facts.columns)
    join_keys = []
    for lookup in lookups:
        join_keys.append(
            [column for column in lookup.columns if column in available_columns]
        )
        if not join_keys[-1]:
            raise ValueError(
                f"the lookup with columns {lookup.columns} shares no column to join on"
            )
        available_columns.update(lookup.columns)
    if missing_dimensions := set(dimensions) - available_columns:
        raise ValueError(
            f"no table has the dimension {', '.join(sorted(missing_dimensions))}"
        )

    required_columns = set(dimensions).union(*join_keys)
    partials = aggregate(
        facts,
        [column for column in facts.columns if column in required_columns],
        measures,
    )
    for lookup, keys in zip(lookups, join_keys):
        lookup_counts = count_copies(
            lookup.select(
                *(column for column in lookup.columns if column in required_columns)
            )
        )
        partials = weight_by_copies(
            lookup_join(partials, lookup_counts, keys, store_rows=True), measures
        )
    totals = compute_subtotals(
        combine(partials, dimensions, measures), dimensions, measures
    )
    return zero_fill(label_totals(totals, dimensions, total_label), measures)
