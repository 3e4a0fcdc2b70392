"""Streaming jobs that process invoices or feed messages against a static tier lookup.

None of the jobs sets a watermark, because a ledger must account for every message however late it arrives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_date

from ledgerfold.functions.measures import (
    MAX_RATING,
    REPORT_MEASURES,
    ROW_COUNT,
    STATUS_SUMS,
    Measure,
)
from ledgerfold.operators.aggregate import LEVEL_COLUMN, combine
from ledgerfold.operators.history import get_latest_records
from ledgerfold.operators.joins import lookup_join
from ledgerfold.operators.shape import union_by_name, zero_fill
from ledgerfold.plans.changes import IS_LIVE, IS_NEW, MESSAGE_ORDER
from ledgerfold.plans.maintenance import SubtotalTable
from ledgerfold.plans.report import DIMENSIONS, SUMMARY_LEVELS, label_report
from ledgerfold.sources.tables import SCHEMAS
from ledgerfold.storage.batches import BatchTable
from ledgerfold.streaming.runner import run_stream

LATE_ROWS = ROW_COUNT.where("received_at > changed_at + INTERVAL 24 HOURS", "late_rows")
LIVE_ROWS = Measure("live_rows", "sum", "sign")


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``. Only the IDs are kept in Spark's state store."""

    # Stateful deduplication does not pre-aggregate, so a heavily redelivered message would skew a single task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
            )

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )


class RunningReport:
    """Incrementally maintains the seven-level left-join report from a stream of invoices."""

    def __init__(self, tiers: DataFrame, folder: str) -> None:
        self._folder = folder
        self._subtotals = SubtotalTable(tiers, f"{folder}/subtotals")

    def run(self, invoices: DataFrame, trigger_interval: str | None = None) -> None:
        """Add each micro-batch of new invoices to the subtotals."""
        run_stream(
            invoices,
            self._folder,
            lambda batch_df, batch_name: self._subtotals.add({batch_name: batch_df}),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the report over all processed batches."""
        return label_report(self._subtotals.read()).drop(LEVEL_COLUMN)


class EnrichedFeed:
    """Enriches each feed message with its counterparty's tier and appends it to a table exactly once."""

    def __init__(self, tiers: DataFrame, folder: str) -> None:
        self._tiers = tiers.select("counter_party", "tier")
        self._folder = folder
        self._table = BatchTable(
            tiers.sparkSession,
            f"{folder}/messages",
            f"{SCHEMAS['invoice_feed']}, tier BIGINT",
        )

    def run(self, feed: DataFrame, trigger_interval: str | None = None) -> None:
        """Deduplicate the stream and append the new messages."""
        run_stream(
            deduplicate_messages(feed),
            self._folder,
            self._append,
            trigger_interval,
            hold_batch=True,
        )

    def read(self) -> DataFrame:
        """Return all messages appended so far."""
        return self._table.read()

    def _append(self, messages: DataFrame, batch_name: str) -> None:
        self._table.add(
            batch_name, lookup_join(messages, self._tiers, ["counter_party"])
        )


class DailySubtotals:
    """Maintains entity and tier subtotals of new invoices by booking day. Late messages update their booking day."""

    def __init__(self, tiers: DataFrame, folder: str) -> None:
        self._folder = folder
        measures = (ROW_COUNT, LATE_ROWS, *REPORT_MEASURES)
        self._subtotals = SubtotalTable(
            tiers,
            f"{folder}/subtotals",
            measures,
            SUMMARY_LEVELS,
            {"booking_day": "DATE"},
        )

    def run(self, feed: DataFrame, trigger_interval: str | None = None) -> None:
        """Deduplicate and aggregate the new-invoice messages that have a booking time."""
        new_invoices = deduplicate_messages(
            feed.where(f"{IS_NEW} AND changed_at IS NOT NULL")
        )
        dated_invoices = new_invoices.withColumn("booking_day", to_date("changed_at"))
        run_stream(
            dated_invoices,
            self._folder,
            lambda batch_df, batch_name: self._subtotals.add({batch_name: batch_df}),
            trigger_interval,
            hold_batch=True,
        )

    def read(self) -> DataFrame:
        """Return the daily subtotals over all processed batches."""
        return self._subtotals.read()


class CurrentSubtotals:
    """Maintains subtotals over the latest version of each invoice, retracting amended or voided versions.

    A new version is added with sign +1 and the version it replaces is retracted with sign -1. A maximum cannot
    be retracted, so subtotals are stored per rating with a count of live invoices: the maximum rating is the
    highest one with a positive count. Each batch looks up its invoices in the matching key ranges of the
    versions table, then aggregates and writes only those invoices.
    """

    def __init__(self, tiers: DataFrame, folder: str) -> None:
        self._folder = folder
        self._versions = BatchTable(
            tiers.sparkSession,
            f"{folder}/versions",
            SCHEMAS["invoice_feed"],
            _get_latest_versions,
            "invoice_id",
        )
        self._by_rating = SubtotalTable(
            tiers,
            f"{folder}/subtotals",
            (LIVE_ROWS, *STATUS_SUMS),
            within={"rating": "BIGINT"},
            keep="live_rows > 0",
        )

    def run(self, feed: DataFrame, trigger_interval: str | None = None) -> None:
        """Apply new messages from the stream. Duplicate and superseded messages have no effect."""
        run_stream(
            feed.where("invoice_id IS NOT NULL"),
            self._folder,
            self._apply,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return subtotals of the currently live invoices at all seven grouping levels."""
        live_subtotals = self._by_rating.read().withColumnRenamed(
            "rating", MAX_RATING.name
        )
        return zero_fill(
            combine(live_subtotals, [LEVEL_COLUMN, *DIMENSIONS], REPORT_MEASURES),
            REPORT_MEASURES,
        )

    def _apply(self, messages: DataFrame, batch_name: str) -> None:
        existing_df = self._versions.parts_like(messages)
        # Write the subtotals first: a batch replayed after a restart must still see the previous versions.
        self._by_rating.add({batch_name: _build_changelog(existing_df, messages)})
        self._versions.add(batch_name, _get_latest_versions(messages))


def _get_latest_versions(messages: DataFrame) -> DataFrame:
    return get_latest_records(messages, "invoice_id", MESSAGE_ORDER)


def _build_changelog(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """For each changed invoice, emit the old version with ``sign`` -1 and the new one with +1, each only if live."""
    version_expr = f"struct({', '.join(MESSAGE_ORDER)}, change_kind, legal_entity, counter_party, rating, status, value)"
    return (
        union_by_name([incoming_df, existing_df.withColumn("is_known", lit(True))])
        .groupBy("invoice_id")
        .agg(
            expr(f"max({version_expr}) FILTER (WHERE is_known) AS old"),
            expr(f"max({version_expr}) AS new"),
        )
        .where("NOT old <=> new")
        .selectExpr("stack(2, -1, old, 1, new) AS (sign, version)")
        .where("version IS NOT NULL")
        .selectExpr("sign", "version.*")
        .where(IS_LIVE)
        .withColumn("value", expr("sign * value"))
    )
