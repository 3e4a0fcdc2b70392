"""The subtotal report built from typed tables, with its variants and output formats."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.measures import (
    MAX_RATING,
    MAX_VALUE,
    REPORT_MEASURES,
    SUM_VALUE,
)
from ledgerfold.operators.shape import zero_fill
from ledgerfold.plans import report
from ledgerfold.plans.exports import export_entity_slices
from ledgerfold.queries import statements as sql
from ledgerfold.sources.tables import read_tables
from ledgerfold.storage import report_files
from ledgerfold.storage.scratch import create_scratch_folder


def report_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted outer-join report: maximum rating and ARAP and ACCR sums at seven subtotal levels.

    Includes counterparties with no invoices.
    """
    return report.build_outer_report(*read_tables(spark, data_dir, "invoices", "tiers"))


REPORT_OUTER_SQL = sql.report(sql.join_invoice_tiers(how="FULL"))


def report_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unsorted left-join report, which covers only counterparties with invoices."""
    return report.build_left_report(*read_tables(spark, data_dir, "invoices", "tiers"))


REPORT_LEFT_SQL = sql.report(sql.join_invoice_tiers())


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the left-join report by entity, counterparty and tier."""
    return report_files.sort_report(report_left(spark, data_dir))


REPORT_ORDER = (
    "legal_entity NULLS LAST, counterparty, try_cast(tier AS BIGINT) NULLS LAST"
)
SORT_REPORT_SQL = f"{REPORT_LEFT_SQL} ORDER BY {REPORT_ORDER}"


def subtotal_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven subtotal levels with typed dimensions and a level id, for downstream processing."""
    return zero_fill(
        report.compute_typed_subtotals(
            *read_tables(spark, data_dir, "invoices", "tiers")
        ),
        REPORT_MEASURES,
    )


SUBTOTAL_GROUPING_SETS_SQL = (
    f"SELECT * FROM {sql.subtotal_levels(sql.join_invoice_tiers())}"
)


def report_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the left-join report after deduplicating invoice rows and lookup keys to avoid double counting."""
    return report.build_deduplicated_report(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


REPORT_DEDUPLICATED_SQL = sql.report(
    sql.join_invoice_tiers("(SELECT DISTINCT * FROM invoices)", sql.LOWEST_TIERS)
)


def report_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the left-join report after normalizing case and trimming whitespace in names and statuses."""
    return report.build_normalized_report(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


def _normalize_columns_sql(table: str, *columns: str) -> str:
    trim_chars = "' ' || chr(9) || chr(160)"
    replacements = ", ".join(
        f"nullif({sql.normalize_text(column, trim_chars)}, '') AS {column}"
        for column in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


REPORT_NORMALIZED_KEYS_SQL = sql.report(
    sql.join_invoice_tiers(
        _normalize_columns_sql("invoices", "legal_entity", "counter_party", "status"),
        _normalize_columns_sql("tiers", "counter_party"),
    )
)


def report_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the left-join report after applying overrides to the booked ratings."""
    return report.build_report_with_overrides(
        *read_tables(spark, data_dir, "invoices", "rating_overrides", "tiers")
    )


OVERRIDDEN_INVOICES = """(
    SELECT i.* REPLACE (IF(o.found, o.rating, i.rating) AS rating)
    FROM invoices i
    LEFT JOIN (SELECT entity, party, max(rating) AS rating, true AS found FROM rating_overrides GROUP BY 1, 2) o
      ON i.legal_entity IS NOT DISTINCT FROM o.entity AND i.counter_party IS NOT DISTINCT FROM o.party)"""
REPORT_WITH_OVERRIDES_SQL = sql.report(sql.join_invoice_tiers(OVERRIDDEN_INVOICES))


def report_custom_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report by division, sector, tier and status, joining three lookup tables on shared column names."""
    invoices, *lookups = read_tables(
        spark, data_dir, "invoices", "tiers", "counterparties", "legal_entities"
    )
    dimensions = ["division", "sector", "tier", "status"]
    return report.build_custom_report(
        invoices, lookups, dimensions, [MAX_RATING, MAX_VALUE, SUM_VALUE], "All"
    )


REPORT_CUSTOM_DIMENSIONS_SQL = f"""
    SELECT grouping(e.division, c.sector, j.tier, j.status)::INTEGER AS level_id,
           IF(grouping(e.division) = 1, 'All', e.division) AS division,
           IF(grouping(c.sector) = 1, 'All', c.sector) AS sector,
           IF(grouping(j.tier) = 1, 'All', j.tier::VARCHAR) AS tier,
           IF(grouping(j.status) = 1, 'All', j.status) AS status,
           coalesce(max(rating), 0) AS max_rating, coalesce(max(value), 0) AS max_value,
           coalesce(sum(value), 0)::BIGINT AS sum_value
    FROM {sql.join_invoice_tiers()} j
    LEFT JOIN counterparties c ON j.counter_party IS NOT DISTINCT FROM c.counter_party
    LEFT JOIN legal_entities e ON j.legal_entity IS NOT DISTINCT FROM e.legal_entity
    GROUP BY CUBE (e.division, c.sector, j.tier, j.status)
    HAVING grouping(e.division, c.sector, j.tier, j.status) < 15"""


def report_per_entity_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export one report slice per legal entity, and return the manifest's control totals."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    return export_entity_slices(
        invoices, tiers, folder or create_scratch_folder(spark, "slices")
    ).drop("entity_folder")


REPORT_PER_ENTITY_EXPORT_SQL = f"""
    SELECT legal_entity, count(*) OVER (PARTITION BY legal_entity) AS report_rows, max_rating, sum_arap, sum_accr
    FROM {sql.subtotal_levels(sql.join_invoice_tiers())} WHERE level_id <= 3 QUALIFY level_id = 3"""


def project_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the left-join report's columns to the headers used in its output files."""
    return report_files.with_display_headers(report_left(spark, data_dir))


PROJECT_REPORT_COLUMNS_SQL = f"""
    SELECT legal_entity, counterparty, tier, max_rating AS "max(rating by counterparty)",
           sum_arap AS "sum(value where status=ARAP)", sum_accr AS "sum(value where status=ACCR)"
    FROM ({REPORT_LEFT_SQL})"""


def format_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row of the left-join report as a line of text."""
    return report_files.format_text_lines(report_left(spark, data_dir))


FORMAT_LINES_SQL = f"""
    SELECT concat_ws(', ', coalesce(legal_entity, ''), counterparty, tier, max_rating, sum_arap, sum_accr) AS line
    FROM ({REPORT_LEFT_SQL})"""


def text_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the left-join report as text, and return the lines read back."""
    folder = folder or create_scratch_folder(spark, "text-report")
    report_files.write_text_report(report_left(spark, data_dir), folder)
    return report_files.read_text_lines(spark, folder)


HEADER_LITERALS = """'legal_entity', 'counterparty', 'tier', 'max(rating by counterparty)',
            'sum(value where status=ARAP)', 'sum(value where status=ACCR)'"""
TEXT_SINK_SQL = (
    f"SELECT concat_ws(', ', {HEADER_LITERALS}) AS line UNION ALL {FORMAT_LINES_SQL}"
)


def csv_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the outer-join report as sorted CSV, and return the records read back, numbered and in order."""
    folder = folder or create_scratch_folder(spark, "csv-report")
    report_files.write_csv_report(report_outer(spark, data_dir), folder)
    return report_files.read_csv_lines(spark, folder)


def _csv_field_sql(column: str) -> str:
    quoted = f"""'"' || replace({column}, '"', '""') || '"'"""
    return rf"""IF(regexp_matches({column}, '[,"\r\n]'), {quoted}, coalesce({column}, ''))"""


CSV_SINK_SQL = f"""
    SELECT 1::BIGINT AS line_no, concat_ws(',', {HEADER_LITERALS}) AS line
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY {REPORT_ORDER}, line), line
    FROM (SELECT *, concat_ws(',', {_csv_field_sql("legal_entity")}, {_csv_field_sql("counterparty")},
                              tier, max_rating, sum_arap, sum_accr) AS line
          FROM ({REPORT_OUTER_SQL}))"""
