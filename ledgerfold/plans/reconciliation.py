"""Reconcile the results of the header-based CSV parser and the plain positional parser on the same files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerfold.functions.measures import REPORTED_STATUSES, ROW_COUNT, Measure
from ledgerfold.operators.aggregate import aggregate
from ledgerfold.operators.shape import union_by_name, zero_fill
from ledgerfold.plans.file_reports import VARIANTS, build_report_from_records
from ledgerfold.session import map_concurrently
from ledgerfold.sources.records import by_header, by_position

PARSERS = {"csv": by_header, "plain": by_position}


def compare_reports(records: DataFrame) -> DataFrame:
    """Return the report rows whose occurrence counts differ between the two variants, with both counts."""
    reports = map_concurrently(
        records.sparkSession,
        lambda name: build_report_from_records(records, name),
        VARIANTS,
    )
    tagged = union_by_name(
        [
            report.withColumn("variant", lit(name))
            for name, report in zip(VARIANTS, reports)
        ]
    )
    counts = [
        expr(f"count_if(variant = '{name}') AS {name}_count") for name in VARIANTS
    ]
    return (
        tagged.groupBy(*reports[0].columns)
        .agg(*counts)
        .where("outer_count <> left_count")
    )


def compare_parsers(records: DataFrame) -> DataFrame:
    """Return each parser's row count and ARAP and ACCR totals per invoice file, and whether they match."""
    records = records.where("file_role = 'invoices'")
    for name, parser in PARSERS.items():
        parsed_sql = "IF(skipped IS NULL, struct(status, value), NULL)"
        records = parser(records).selectExpr(
            *records.columns, f"{parsed_sql} AS {name}"
        )

    measures = [
        ROW_COUNT.where(f"{name} IS NOT NULL", f"{name}_rows") for name in PARSERS
    ]
    for status in REPORTED_STATUSES:
        for name in PARSERS:
            value_sum = Measure(f"{name}_{status.lower()}", "sum", f"{name}.value")
            measures.append(
                value_sum.where(f"{name}.status = '{status}'", value_sum.name)
            )
    totals_match = (
        "csv_rows = plain_rows AND csv_arap = plain_arap AND csv_accr = plain_accr"
    )
    return zero_fill(
        aggregate(records, ["file_id", "path"], measures), measures
    ).selectExpr("*", f"{totals_match} AS agrees")
