"""Build the outer report from standard CSV, supporting fractional amounts and quoted multiline names."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerfold.functions import text
from ledgerfold.functions.measures import REPORT_MEASURES
from ledgerfold.operators.joins import lookup_join
from ledgerfold.plans.file_reports import join_summary, summarize_records
from ledgerfold.plans.report import build_report
from ledgerfold.sources.files import read_text_files
from ledgerfold.sources.listing import list_files
from ledgerfold.storage.commits import publish
from ledgerfold.storage.report_files import (
    CSV_DIALECT,
    write_csv_file,
    write_csv_folders,
    write_csv_report,
)
from ledgerfold.storage.scratch import materialize, release

REQUIRED_COLUMNS = {
    "invoices": ("legal_entity", "counter_party", "rating", "status", "value"),
    "tiers": ("counter_party", "tier"),
}
NUMERIC_PARSERS = {
    "rating": text.to_finite_number,
    "value": text.to_finite_number,
    "tier": text.to_integer,
}


class RunReports(NamedTuple):
    """Report ``rows`` for valid uploads and ``failures`` with their ``reason``, both keyed by ``upload_id``."""

    rows: DataFrame
    failures: DataFrame


def build_csv_reports(records: DataFrame) -> RunReports:
    """Build one report per ``upload_id`` from its file records. An invalid upload does not affect the others.

    Failure reasons are ``no_invoice_file``, ``no_tier_file``, ``open_quote``, ``missing_column`` and ``bad_number``.
    Ratings and values are doubles, so fractional sums are subject to floating-point error.
    """
    summary = materialize(
        summarize_records(_parse_records(records), ["upload_id", "is_data", "fault"])
    )
    reason = """CASE WHEN NOT any(file_role = 'invoices') THEN 'no_invoice_file'
                     WHEN NOT any(file_role = 'tiers') THEN 'no_tier_file' ELSE max(fault) END AS reason"""
    failures = materialize(
        summary.groupBy("upload_id").agg(expr(reason)).where("reason IS NOT NULL")
    )
    valid_summary = lookup_join(
        summary.where("is_data"), failures, ["upload_id"]
    ).where("reason IS NULL")
    rows = materialize(
        build_report(join_summary(valid_summary, "full", ["upload_id"]), ["upload_id"])
    )
    release(summary)
    return RunReports(rows, failures)


def publish_csv_reports(reports: RunReports, folder: str) -> None:
    """Publish each report as sorted CSV in ``reports/upload_id=<id>``, and list invalid uploads in ``failures``."""
    with publish(reports.rows.sparkSession, folder) as path:
        write_csv_folders(
            _format_measures(reports.rows), "upload_id", f"{path}/reports"
        )
        reports.failures.write.options(**CSV_DIALECT).csv(f"{path}/failures")


def run_ordinary_report(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    single_file: bool = False,
) -> DataFrame:
    """Publish one report to ``output``, which is a folder, or the exact file path if ``single_file`` is set."""
    files = read_text_files(spark, list_files(spark, inputs), quoted_breaks=True)
    reports = build_csv_reports(files.records.withColumn("upload_id", lit(0)))
    release(*files.steps)
    if failure := reports.failures.first():
        raise ValueError(
            f"there is no report for {inputs}: {failure.reason.replace('_', ' ')}"
        )
    rows = reports.rows.drop("upload_id")
    (write_csv_file if single_file else write_csv_report)(
        _format_measures(rows), output
    )
    return rows


def _parse_records(records: DataFrame) -> DataFrame:
    def is_required(column: str) -> str:
        return f"file_role IN ({', '.join(repr(role) for role, required in REQUIRED_COLUMNS.items() if column in required)})"

    columns = sorted(
        {column for required in REQUIRED_COLUMNS.values() for column in required}
    )
    field_exprs = [
        f"IF({is_required(c)}, nullif(get(fields, header_index.{c}), ''), NULL) AS {c}_text"
        for c in columns
    ]
    has_missing_column = " OR ".join(
        f"{is_required(column)} AND header_index.{column} < 0" for column in columns
    )
    has_invalid_number = " OR ".join(
        f"{column} IS NULL AND {column}_text IS NOT NULL" for column in NUMERIC_PARSERS
    )
    return (
        records.withColumn(
            "record_text", expr(f"IF({is_required('counter_party')}, record_text, '')")
        )
        .selectExpr("*", f"{text.parse_csv_fields('record_text')} AS fields")
        .selectExpr("*", *field_exprs)
        .selectExpr(
            "*",
            *(f"{NUMERIC_PARSERS.get(c, str)(f'{c}_text')} AS {c}" for c in columns),
        )
        .selectExpr(
            "*",
            f"NOT is_header AND NOT {text.is_blank('record_text')} AS is_data",
            f"""CASE WHEN {text.has_unclosed_quote("record_text")} THEN 'open_quote' WHEN {has_missing_column} THEN 'missing_column'
                     WHEN is_data AND ({has_invalid_number}) THEN 'bad_number' END AS fault""",
        )
    )


def _format_measures(report: DataFrame) -> DataFrame:
    return report.withColumns(
        {
            measure.name: expr(text.format_plain_number(measure.name))
            for measure in REPORT_MEASURES
        }
    )
