"""Incremental maintenance of the invoice, tier and subtotal tables.

Writes are idempotent: each named batch is committed once, so restarting or rerunning a job yields the same table.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.measures import REPORT_MEASURES, Measure
from ledgerfold.operators.aggregate import (
    LEVEL_COLUMN,
    aggregate,
    all_grouping_levels,
    combine,
    compute_subtotals,
)
from ledgerfold.operators.shape import zero_fill
from ledgerfold.plans.changes import DECISION_ORDER, IS_LIVE, IS_NEW, MESSAGE_ORDER
from ledgerfold.plans.report import DIMENSIONS, PAIR_KEYS, join_tiers, count_tiers
from ledgerfold.sources.tables import SCHEMAS
from ledgerfold.storage.batches import BatchTable
from ledgerfold.storage.commits import (
    commit,
    list_committed,
    is_committed,
    read_folders,
)
from ledgerfold.storage.filesystem import Folder
from ledgerfold.storage.journal import ingest_new_entries
from ledgerfold.storage.upserts import UpsertTable

DIMENSION_TYPES = {
    "legal_entity": "STRING",
    "counter_party": "STRING",
    "tier": "BIGINT",
}
ARRIVAL_MONTH = "year(received_at) * 100 + month(received_at)"
LOOKUP_TABLE = "tiers"


def invoice_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the invoice table, which upserts feed messages that have an invoice id. A void deletes the invoice."""
    return UpsertTable(
        spark, folder, SCHEMAS["invoice_feed"], "invoice_id", MESSAGE_ORDER, IS_LIVE
    )


def tier_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the tier lookup table, which upserts tier changes. A null tier deletes the counterparty."""
    return UpsertTable(
        spark,
        folder,
        SCHEMAS["tier_changes"],
        "counter_party",
        DECISION_ORDER,
        "tier IS NOT NULL",
    )


def upsert_invoices(invoices: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Upsert unprocessed feed messages in monthly batches and return the updated invoices."""
    table = invoice_table(invoices.sparkSession, f"{folder}/invoices")
    table.start(invoices)
    ingest_new_entries(
        feed.where("invoice_id IS NOT NULL"),
        "message_id",
        ARRIVAL_MONTH,
        f"{folder}/journal",
        table.merge,
    )
    return table.read()


def upsert_tiers(tiers: DataFrame, tier_changes: DataFrame, folder: str) -> DataFrame:
    """Upsert unprocessed tier changes and return the updated tier lookup."""
    table = tier_table(tiers.sparkSession, f"{folder}/tiers")
    table.start(tiers)
    ingest_new_entries(
        tier_changes, "change_id", "'all'", f"{folder}/journal", table.merge
    )
    return table.read()


def merge_new_invoices_into_subtotals(
    invoices: DataFrame, feed: DataFrame, tiers: DataFrame, folder: str
) -> DataFrame:
    """Merge unprocessed new invoices in monthly batches and return the updated subtotals.

    For a previously ingested month, only messages added since the last run are processed.
    """
    table = SubtotalTable(tiers, f"{folder}/subtotals")
    table.start(invoices)
    ingest_new_entries(
        feed.where(IS_NEW), "message_id", ARRIVAL_MONTH, f"{folder}/journal", table.add
    )
    return table.read()


class SubtotalTable:
    """Persisted subtotals that are updated incrementally, without rereading earlier invoices.

    The tier lookup is snapshotted with the first batch and reused for all later batches and runs, so each
    counterparty's tier assignment stays consistent. Changing the lookup requires a new folder.

    ``within`` maps additional grouping columns of the invoices to their SQL types; each value gets its own subtotals.
    Groups whose merged measures do not satisfy the SQL predicate ``keep`` are dropped.
    """

    def __init__(
        self,
        tiers: DataFrame,
        folder: str,
        measures: Sequence[Measure] = REPORT_MEASURES,
        levels: Sequence[Sequence[str]] | None = None,
        within: Mapping[str, str] | None = None,
        keep: str = "true",
    ) -> None:
        self._tiers = count_tiers(tiers)
        self._folder = Folder(tiers.sparkSession, folder)
        self._measures = measures
        self._levels = levels or all_grouping_levels(DIMENSIONS)
        self._within = list(within or {})
        dim_types = {
            name: dtype
            for name, dtype in DIMENSION_TYPES.items()
            if any(name in level for level in self._levels)
        }
        key_types = {**(within or {}), LEVEL_COLUMN: "INT", **dim_types}
        column_types = {**key_types, **{measure.name: "BIGINT" for measure in measures}}
        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        self._table = BatchTable(
            tiers.sparkSession,
            folder,
            schema,
            merge=lambda partials: combine(partials, list(key_types), measures).where(
                keep
            ),
            key=(
                "counter_party"
                if "counter_party" in key_types
                else next(iter(key_types))
            ),
        )

    def start(self, invoices: DataFrame) -> None:
        """Initialize the table with the subtotals of ``invoices``, unless it is already initialized."""
        self._table.start(self._subtotals(invoices))

    def add(self, batches: Mapping[str, DataFrame]) -> None:
        """Add named batches of invoices, skipping batch names that were already added."""
        self._table.add_all(
            {name: self._subtotals(invoices) for name, invoices in batches.items()}
        )

    def compact(self) -> None:
        """Compact all batches into one set of subtotals. Compaction also runs automatically every few batches."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the subtotals of all invoices added so far, with typed dimensions and a ``level_id``."""
        return zero_fill(self._table.read(), self._measures)

    @cached_property
    def _counted_tiers(self) -> DataFrame:
        if not is_committed(self._folder, LOOKUP_TABLE):
            with commit(self._folder, LOOKUP_TABLE) as path:
                self._tiers.write.parquet(path, mode="append")
        return read_folders(
            self._tiers.sparkSession,
            self._tiers.schema,
            list_committed(self._folder, LOOKUP_TABLE).values(),
        )

    def _subtotals(self, invoices: DataFrame) -> DataFrame:
        pair_totals = aggregate(invoices, [*self._within, *PAIR_KEYS], self._measures)
        tiered_totals = join_tiers(pair_totals, self._counted_tiers, self._measures)
        return compute_subtotals(
            tiered_totals, DIMENSIONS, self._measures, self._levels, self._within
        )
