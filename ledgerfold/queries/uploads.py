"""Validation and reporting jobs for manually prepared uploads."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans import uploads
from ledgerfold.plans.ordinary_csv import build_csv_reports, publish_csv_reports
from ledgerfold.queries import statements as sql
from ledgerfold.sources.csv import infer_column_types
from ledgerfold.sources.files import filter_recognised_records, split_file_records
from ledgerfold.sources.tables import read_table
from ledgerfold.storage.scratch import create_scratch_folder

VALIDATED_RECORDS = f"""(
    SELECT *, CASE WHEN len(f) <> n_fields THEN NULL
                   WHEN n_fields = 2 THEN IF({sql.parse_integer("f[2]")} IS NULL, 'tier', NULL)
                   WHEN {sql.parse_integer("f[1]")} IS NULL THEN 'invoice_id'
                   WHEN {sql.parse_integer("f[4]")} IS NULL THEN 'rating'
                   WHEN {sql.parse_integer("f[6]")} IS NULL THEN 'value' END AS bad_field,
           CASE WHEN len(f) <> n_fields THEN 'wrong_width' WHEN bad_field IS NOT NULL THEN 'bad_integer' END AS reason
    FROM {sql.records("uploads")} WHERE n_fields IN (2, 6))"""


def upload_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each upload's report run can succeed, with the failure reason if it cannot."""
    return uploads.get_upload_status(read_table(spark, data_dir, "uploads"))


UPLOAD_RUN_STATUS_SQL = f"""
    SELECT upload_id, invoice_files, tier_files, ignored_files, coalesce(good, 0) AS good_records,
           coalesce(dropped, 0) AS dropped_records, coalesce(bad, 0) AS bad_records,
           CASE WHEN invoice_files = 0 THEN 'no_invoice_file' WHEN tier_files = 0 THEN 'no_tier_file'
                WHEN bad > 0 THEN 'bad_integer' ELSE 'ok' END AS outcome
    FROM (SELECT upload_id, count(*) FILTER (WHERE n_fields = 6) AS invoice_files,
                 count(*) FILTER (WHERE n_fields = 2) AS tier_files,
                 count(*) FILTER (WHERE n_fields NOT IN (2, 6)) AS ignored_files
          FROM {sql.split_files("uploads")} GROUP BY 1)
    LEFT JOIN (SELECT upload_id, count(*) FILTER (WHERE reason IS NULL) AS good,
                      count(*) FILTER (WHERE reason = 'wrong_width') AS dropped, count(bad_field) AS bad
               FROM {VALIDATED_RECORDS} GROUP BY 1) USING (upload_id)"""


def report_per_upload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish a report for each valid upload and return the combined reports."""
    folder = folder or create_scratch_folder(spark, "upload-reports")
    uploads.publish_upload_reports(read_table(spark, data_dir, "uploads"), folder)
    return uploads.read_upload_reports(spark, folder)


VALID_UPLOADS_JOINED = f"""(
    SELECT *
    FROM {sql.join_invoice_tiers(sql.plain_invoices("uploads"), sql.plain_tiers("uploads"), also="i.upload_id = t.upload_id")}
    WHERE upload_id IN (SELECT upload_id FROM ({UPLOAD_RUN_STATUS_SQL}) WHERE outcome = 'ok'))"""
REPORT_PER_UPLOAD_SQL = sql.report(VALID_UPLOADS_JOINED, within="upload_id,")


def quarantine_upload_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route uploaded records to typed tables or a quarantine table, and return the quarantined records."""
    folder = folder or create_scratch_folder(spark, "triage")
    uploads.publish_triage(read_table(spark, data_dir, "uploads"), folder)
    return uploads.read_triage(spark, folder, uploads.QUARANTINE)


QUARANTINE_UPLOAD_RECORDS_SQL = f"""
    SELECT file_id, record_no, upload_id, reason, bad_field, record_text
    FROM {VALIDATED_RECORDS} WHERE reason IS NOT NULL"""


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file, revealing integer columns that contain decimals or text."""
    return infer_column_types(
        filter_recognised_records(
            split_file_records(read_table(spark, data_dir, "uploads"))
        )
    ).drop("path")


CSV_INFER_TYPES_SQL = rf"""
    WITH names AS (
        SELECT file_id, unnest(range(1, n_fields + 1))::INTEGER AS column_no,
               unnest(string_split(regexp_replace(header, '^\x{{FEFF}}', ''), ',')) AS column_name
        FROM {sql.split_files("uploads")} WHERE n_fields IN (2, 6)),
    cells AS (
        SELECT names.*, record_no, v[column_no] AS cell
        FROM names LEFT JOIN {sql.csv_records("uploads")} USING (file_id))
    SELECT file_id, column_no, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN count({sql.parse_integer("cell")}) = count(cell) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*'))
                THEN 'float' ELSE 'string' END AS inferred_type,
           count(cell) AS value_count, count(record_no) - count(cell) AS null_count
    FROM cells GROUP BY 1, 2, 3"""


def report_ordinary_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish and return the outer-join report of every upload, allowing decimal amounts and quoted line breaks."""
    reports = build_csv_reports(
        split_file_records(read_table(spark, data_dir, "uploads"), quoted_breaks=True)
    )
    publish_csv_reports(
        reports, folder or create_scratch_folder(spark, "ordinary-reports")
    )
    return reports.rows
