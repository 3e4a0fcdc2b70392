"""Aggregation of measures over fact rows and partial aggregates, including multi-level subtotals."""

from collections.abc import Sequence
from functools import reduce
from itertools import compress, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerfold.functions.measures import Measure
from ledgerfold.functions.sql import quote_name
from ledgerfold.operators.joins import equi_join

LEVEL_COLUMN = "level_id"
COPIES_COLUMN = "copies"


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate fact rows into one row of measures per key. Null keys form their own group."""
    if not measures:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*(measure.of_rows() for measure in measures))


def combine(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge partial aggregates (rows that already contain the measures) into one row per key."""
    return partials.groupBy(*keys).agg(*(measure.of_parts() for measure in measures))


def count_copies(lookup: DataFrame) -> DataFrame:
    """Deduplicate a lookup table, recording each row's occurrence count in ``copies``."""
    return lookup.groupBy(*lookup.columns).agg(expr(f"count(*) AS {COPIES_COLUMN}"))


def weight_by_copies(joined: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Multiply sum measures by ``copies`` after a join to ``count_copies``, reproducing the fan-out of duplicates."""
    sum_cols = [measure.name for measure in measures if measure.kind == "sum"]
    weighted = {
        name: expr(f"{quote_name(name)} * coalesce({COPIES_COLUMN}, 1)")
        for name in sum_cols
    }
    return joined.withColumns(weighted).drop(COPIES_COLUMN)


def merge_measures(
    tables: Sequence[DataFrame], keys: Sequence[str], how: str
) -> DataFrame:
    """Join aggregate tables on ``keys``, keeping the keys of the first table ("left") or of any table ("full")."""
    return reduce(lambda merged, table: equi_join(merged, table, keys, how), tables)


def all_grouping_levels(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return every non-empty subset of the dimensions. A subset's index in the list is its level id."""
    masks = product((True, False), repeat=len(dimensions))
    return [tuple(compress(dimensions, mask)) for mask in masks if any(mask)]


def level_bits(dimensions: Sequence[str]) -> dict[str, int]:
    """Map each dimension to the bit it sets in the level id when not grouped. The last dimension is the lowest bit."""
    return {
        dimension: 1 << (len(dimensions) - position)
        for position, dimension in enumerate(dimensions, start=1)
    }


def group_by_levels(
    df: DataFrame,
    dimensions: Sequence[str],
    agg_exprs: Sequence[Column],
    levels: Sequence[Sequence[str]] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate at several levels in one shuffle. Defaults to ``all_grouping_levels``, which has no grand total.

    Dimensions that a level does not group by are null; only ``level_id`` distinguishes them from nulls in the data.
    The ``within`` columns are added to every grouping set, producing one set of levels for each of their values.
    """
    if not dimensions or len(set(dimensions)) != len(dimensions):
        raise ValueError("subtotals need at least one dimension, and each only once")
    levels = all_grouping_levels(dimensions) if levels is None else levels
    used_dimensions = [
        dimension
        for dimension in dimensions
        if any(dimension in level for level in levels)
    ]
    level_id = " + ".join(
        (
            f"{bit} * grouping({quote_name(dimension)})"
            if dimension in used_dimensions
            else str(bit)
        )
        for dimension, bit in level_bits(dimensions).items()
    )
    keys = {name: expr(quote_name(name)) for name in (*within, *used_dimensions)}
    grouping_sets = [[keys[name] for name in (*within, *level)] for level in levels]
    totals = df.groupingSets(grouping_sets, *keys.values()).agg(
        expr(f"{level_id} AS {LEVEL_COLUMN}"), *agg_exprs
    )
    leading_cols = [quote_name(name) for name in (*within, LEVEL_COLUMN)]
    return totals.selectExpr(*leading_cols, f"* EXCEPT ({', '.join(leading_cols)})")


def compute_subtotals(
    partials: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
    levels: Sequence[Sequence[str]] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Combine partial aggregates into subtotals at several levels. See ``group_by_levels``."""
    return group_by_levels(
        partials,
        dimensions,
        [measure.of_parts() for measure in measures],
        levels,
        within,
    )
