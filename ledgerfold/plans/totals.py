"""Totals at a single grouping level, for callers that do not need the full report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerfold.functions.measures import Measure, status_sum
from ledgerfold.operators.aggregate import aggregate
from ledgerfold.operators.shape import zero_fill
from ledgerfold.storage.scratch import materialize


def compute_totals(
    invoices: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """The measures per key, 0 where there was nothing to aggregate."""
    return zero_fill(aggregate(invoices, keys, measures), measures)


def compute_status_totals(
    invoices: DataFrame, keys: Sequence[str], status: str
) -> DataFrame:
    """Sum invoice values by key for one status. Keys with no invoices of that status are omitted."""
    return compute_totals(
        invoices.where(col("status") == status), keys, [status_sum(status)]
    )


def preaggregate_invoices(invoices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate invoices by key and status and materialize the result, so that several totals share one scan."""
    measures = [Measure("rating", "max", "rating"), Measure("value", "sum", "value")]
    return materialize(aggregate(invoices, [*keys, "status"], measures))
