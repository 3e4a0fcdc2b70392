"""Batch validation, reporting and quarantine of manual uploads. Each job handles thousands of small report runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerfold.operators.joins import lookup_join
from ledgerfold.plans.file_reports import join_summary, summarize_records
from ledgerfold.plans.report import build_report
from ledgerfold.session import map_concurrently
from ledgerfold.sources.files import (
    IGNORED,
    COLUMNS_BY_ROLE,
    filter_recognised_records,
    split_file_records,
)
from ledgerfold.sources.records import BAD_INTEGER, WRONG_WIDTH, by_position
from ledgerfold.storage.commits import publish
from ledgerfold.storage.scratch import materialize

# Reports are partitioned into buckets by upload id. One partition per upload would create millions of small files.
NUM_BUCKETS = 16
UPLOAD_REPORT_SCHEMA = (
    "upload_id BIGINT, legal_entity STRING, counterparty STRING, tier STRING, "
    "max_rating BIGINT, sum_arap BIGINT, sum_accr BIGINT, shelf INT"
)
QUARANTINE = "quarantine"


def get_upload_status(uploads: DataFrame) -> DataFrame:
    """Return each upload's file counts by role, record counts by validation result, and expected report ``outcome``."""
    records = by_position(split_file_records(uploads))
    count_conditions = {
        "invoice_files": "is_header AND file_role = 'invoices'",
        "tier_files": "is_header AND file_role = 'tiers'",
        "ignored_files": f"is_header AND file_role = '{IGNORED}'",
        "good_records": f"file_role <> '{IGNORED}' AND reason IS NULL",
        "dropped_records": f"file_role <> '{IGNORED}' AND reason = '{WRONG_WIDTH}'",
        "bad_records": f"reason = '{BAD_INTEGER}'",
    }
    outcome = f"""CASE WHEN invoice_files = 0 THEN 'no_invoice_file' WHEN tier_files = 0 THEN 'no_tier_file'
                       WHEN bad_records > 0 THEN '{BAD_INTEGER}' ELSE 'ok' END"""
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in count_conditions.items()
    ]
    return (
        records.groupBy("upload_id")
        .agg(*counts)
        .selectExpr("*", f"{outcome} AS outcome")
    )


def build_upload_reports(uploads: DataFrame) -> DataFrame:
    """Build a separate left-join report for each upload whose outcome is "ok", keyed by ``upload_id``."""
    invalid_uploads = get_upload_status(uploads).where("outcome <> 'ok'")
    valid_uploads = lookup_join(uploads, invalid_uploads, ["upload_id"], "anti")
    summary = materialize(
        summarize_records(
            _validate_records(valid_uploads).where("reason IS NULL"), ["upload_id"]
        )
    )
    return build_report(
        join_summary(summary, within=["upload_id"]), within=["upload_id"]
    )


def publish_upload_reports(uploads: DataFrame, folder: str) -> None:
    """Publish ``build_upload_reports`` output as Parquet, partitioned by bucket and sorted for per-upload reads."""
    sort_columns = ("shelf", "upload_id", "legal_entity", "counterparty")
    bucketed_reports = build_upload_reports(uploads).selectExpr(
        "*", f"pmod(upload_id, {NUM_BUCKETS}) AS shelf"
    )
    with publish(uploads.sparkSession, folder) as path:
        bucketed_reports.orderBy(*sort_columns).write.partitionBy("shelf").parquet(
            path, mode="append"
        )


def read_upload_reports(
    spark: SparkSession, folder: str, upload_id: int | None = None
) -> DataFrame:
    """Read all published reports, or one upload's report by scanning only the matching partition and row groups."""
    reports = spark.read.schema(UPLOAD_REPORT_SCHEMA).parquet(folder)
    if upload_id is not None:
        reports = reports.where(
            (col("shelf") == upload_id % NUM_BUCKETS) & (col("upload_id") == upload_id)
        )
    return reports.drop("shelf")


def publish_triage(uploads: DataFrame, folder: str) -> None:
    """Route each invoice and tier record to one of three tables, and publish the tables together.

    Valid records go to ``invoices`` and ``tiers`` with typed columns. Invalid records go to ``quarantine`` as raw
    text, with the rejection reason and the first invalid field.
    """
    spark = uploads.sparkSession
    records = _validate_records(uploads).where("NOT is_header")
    lineage = ("file_id", "record_no", "upload_id")
    tables = {
        role: records.where(f"file_role = '{role}' AND reason IS NULL").selectExpr(
            *lineage, *columns
        )
        for role, columns in COLUMNS_BY_ROLE.items()
    }
    tables[QUARANTINE] = records.where("reason IS NOT NULL").selectExpr(
        *lineage, "reason", "bad_field", "record_text"
    )
    with publish(spark, folder) as path:
        map_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
        )


def read_triage(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the tables written by ``publish_triage``."""
    return spark.read.parquet(f"{folder}/{table}")


def _validate_records(uploads: DataFrame) -> DataFrame:
    return by_position(filter_recognised_records(split_file_records(uploads)))
