"""Queries that run the streaming jobs by replaying a full table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.queries import statements as sql
from ledgerfold.sources.tables import SCHEMAS, read_table, table_path
from ledgerfold.storage.scratch import create_scratch_folder
from ledgerfold.streaming.feed import (
    CurrentSubtotals,
    DailySubtotals,
    EnrichedFeed,
    RunningReport,
)
from ledgerfold.streaming.sources import replay_table

StreamingJob = RunningReport | EnrichedFeed | DailySubtotals | CurrentSubtotals


def _backfill(
    job_type: type[StreamingJob],
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str | None,
) -> DataFrame:
    folder = folder or create_scratch_folder(spark, "stream")
    job = job_type(read_table(spark, data_dir, "tiers"), folder)
    job.run(replay_table(spark, table_path(data_dir, table), SCHEMAS[table], folder))
    return job.read()


def stream_report_left(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the left-join report from the invoice stream."""
    return _backfill(RunningReport, spark, data_dir, "invoices", folder)


STREAM_REPORT_LEFT_SQL = sql.report(sql.join_invoice_tiers())


def stream_enrich_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate feed messages, enrich them with tiers, append them to a table, and return the stored rows."""
    return _backfill(EnrichedFeed, spark, data_dir, "invoice_feed", folder).drop(
        "received_at", "changed_at"
    )


STREAM_ENRICH_FEED_SQL = f"""
    SELECT * EXCLUDE (received_at, changed_at) FROM {sql.join_invoice_tiers("(SELECT DISTINCT * FROM invoice_feed)")}"""


def stream_daily_subtotals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute entity and tier subtotals of new invoices by booking day, including late-arriving messages."""
    return _backfill(DailySubtotals, spark, data_dir, "invoice_feed", folder)


STREAM_DAILY_SUBTOTALS_SQL = f"""
    SELECT changed_at::DATE AS booking_day, {sql.SUMMARY_LEVEL_ID}, legal_entity, tier, count(*) AS row_count,
           count(*) FILTER (WHERE received_at > changed_at + INTERVAL 24 HOURS) AS late_rows, {sql.MEASURES}
    FROM {sql.join_invoice_tiers(sql.NEW_MESSAGES)} WHERE changed_at IS NOT NULL
    GROUP BY changed_at::DATE, GROUPING SETS ((legal_entity, tier), (legal_entity), (tier))"""


def stream_current_subtotals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the seven subtotal levels from the latest version of each invoice in the feed."""
    return _backfill(CurrentSubtotals, spark, data_dir, "invoice_feed", folder)


STREAM_CURRENT_SUBTOTALS_SQL = (
    f"SELECT * FROM {sql.subtotal_levels(sql.join_invoice_tiers(sql.LIVE_MESSAGES))}"
)
