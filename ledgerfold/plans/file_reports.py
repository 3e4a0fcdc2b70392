"""End-to-end pipeline that reads invoice and tier files and publishes report files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.measures import REPORT_MEASURES, ROW_COUNT
from ledgerfold.operators.aggregate import COPIES_COLUMN, aggregate
from ledgerfold.plans.report import DIMENSIONS, join_tiers, build_report
from ledgerfold.session import map_concurrently
from ledgerfold.sources.files import read_text_files, filter_recognised_records
from ledgerfold.sources.listing import list_files
from ledgerfold.sources.records import accepted, by_header, by_position
from ledgerfold.storage.report_files import write_csv_report, write_text_report
from ledgerfold.storage.scratch import materialize, release

SUMMARY_KEYS = ("file_role", *DIMENSIONS)
SUMMARY_MEASURES = (ROW_COUNT, *REPORT_MEASURES)


@dataclass(frozen=True)
class ReportVariant:
    """The record parser, invoice-to-tier join type and writer for one report variant."""

    read: Callable[[DataFrame], DataFrame]
    join: str
    write: Callable[[DataFrame, str, bool], str]


VARIANTS = {
    "outer": ReportVariant(read=by_header, join="full", write=write_csv_report),
    "left": ReportVariant(read=by_position, join="left", write=write_text_report),
}


@dataclass(frozen=True)
class PublishedReport:
    """A published report's rows and output folder."""

    rows: DataFrame
    path: str


def summarize_records(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate typed invoice and tier records into entity-counterparty totals and tier row counts in one pass."""
    return aggregate(records, [*within, *SUMMARY_KEYS], SUMMARY_MEASURES)


def join_summary(
    summary: DataFrame, how: str = "left", within: Sequence[str] = ()
) -> DataFrame:
    """Join the invoice and tier rows from ``summarize_records`` into measures per entity, counterparty and tier."""
    pair_totals = summary.where("file_role = 'invoices'").drop("file_role", "tier")
    tiers = summary.where("file_role = 'tiers'").selectExpr(
        *within, "counter_party", "tier", f"row_count AS {COPIES_COLUMN}"
    )
    return join_tiers(pair_totals, tiers, SUMMARY_MEASURES, how, within)


def build_report_from_records(records: DataFrame, variant: str) -> DataFrame:
    """Build one variant's unsorted report eagerly, so that an invalid integer fails before any output is written."""
    summary = materialize(
        summarize_records(
            accepted(VARIANTS[variant].read(filter_recognised_records(records)))
        )
    )
    report = materialize(build_report(join_summary(summary, VARIANTS[variant].join)))
    release(summary)
    return report


def run_reports(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    variant: str | None = None,
    terminator: str | None = None,
    single_file: bool = False,
) -> dict[str, PublishedReport]:
    """Publish the "outer" or "left" report under ``output/<variant>``. Any other ``variant`` publishes both.

    ``inputs`` are files, folders or globs in any order, and each file's role is inferred from its header. They
    are read once for both variants. A failed run leaves the previously published report in place.
    """
    files = read_text_files(spark, list_files(spark, inputs, terminator))
    files.require_both_roles()
    names = [variant] if variant in VARIANTS else list(VARIANTS)
    reports = dict(
        zip(
            names,
            map_concurrently(
                spark,
                lambda name: build_report_from_records(files.records, name),
                names,
            ),
        )
    )
    release(*files.steps)

    def publish_variant(name: str) -> PublishedReport:
        return PublishedReport(
            reports[name],
            VARIANTS[name].write(reports[name], f"{output}/{name}", single_file),
        )

    return dict(zip(names, map_concurrently(spark, publish_variant, names)))
