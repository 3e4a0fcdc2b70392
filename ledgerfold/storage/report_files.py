"""Read and write reports as sorted CSV or unordered text lines. Each write replaces the folder's previous report."""

import re
from collections.abc import Sequence
from functools import partial
from posixpath import basename, dirname

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    concat,
    expr,
    lit,
    struct,
    to_csv,
)

from ledgerfold.functions.labels import TOTAL, join_values
from ledgerfold.operators.shape import rename
from ledgerfold.sources.file_io import write_csv_parts
from ledgerfold.storage.commits import SUCCESS_MARKER, publish
from ledgerfold.storage.filesystem import Folder

# Report columns in output order, mapped to their file headers.
DISPLAY_HEADERS = {
    "legal_entity": "legal_entity",
    "counterparty": "counterparty",
    "tier": "tier",
    "max_rating": "max(rating by counterparty)",
    "sum_arap": "sum(value where status=ARAP)",
    "sum_accr": "sum(value where status=ACCR)",
}
TEXT_SEPARATOR = ", "
TEXT_HEADER = TEXT_SEPARATOR.join(DISPLAY_HEADERS.values())
RECORDS_PER_FILE = 250_000

CSV_DIALECT = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes values that start with the comment character. Use a comma, which forces quoting anyway.
    "comment": ",",
}

FILE_WINDOW_SPEC = "PARTITION BY file_no ORDER BY split, place ROWS UNBOUNDED PRECEDING"
# Names may contain line breaks. A CSV record ends at an unquoted line break, and a text record after its measures.
ENDS_CSV_RECORD = f"""sum(octet_length(value) - octet_length(replace(value, '"'))) OVER ({FILE_WINDOW_SPEC}) % 2 = 0"""
ENDS_TEXT_RECORD = (
    rf"value = '{TEXT_HEADER}' OR value RLIKE r'(?:{TEXT_SEPARATOR}-?\d++){{3}}\z'"
)


def with_display_headers(report: DataFrame) -> DataFrame:
    """Select the six report columns in order and rename them to their display headers."""
    return rename(report.select(*DISPLAY_HEADERS), DISPLAY_HEADERS)


def sort_report(
    report: DataFrame, within: Sequence[str] = (), single_task: bool = False
) -> DataFrame:
    """Sort a report by entity (nulls last), counterparty, then numeric tier (total last).

    Ties are broken by comparing the measures as text. ``within`` lists columns to sort by first.
    """
    # Precompute the sort keys, because Spark re-evaluates a sort expression on every comparison.
    keyed_df = report.withColumns(
        {
            "_tier": expr(f"CAST(nullif(tier, '{TOTAL}') AS BIGINT)"),
            "_figures": join_values(["max_rating", "sum_arap", "sum_accr"], ","),
        }
    )
    sort_keys = [
        *within,
        asc_nulls_last("legal_entity"),
        "counterparty",
        asc_nulls_last("_tier"),
        "_figures",
    ]
    sorted_df = (
        keyed_df.repartition(1).sortWithinPartitions(*sort_keys)
        if single_task
        else keyed_df.orderBy(*sort_keys)
    )
    return sorted_df.drop("_tier", "_figures")


def write_csv_report(report: DataFrame, folder: str, single_file: bool = False) -> str:
    """Publish a report as sorted CSV and return the output folder. Rows are sorted across files in file name order.

    Every file starts with the header. ``single_file`` writes ``report.csv`` in one task, so it suits small reports.
    """
    writer = _csv_writer(report, single_task=single_file)
    return _publish_files(
        report.sparkSession, writer, folder, "report.csv" if single_file else None
    )


def write_csv_file(report: DataFrame, path: str) -> None:
    """Publish a small report as a single sorted CSV file at exactly ``path``."""
    spark = report.sparkSession
    path = Folder(spark, path).path
    with publish(spark, dirname(path), only=basename(path)) as staged:
        _save(spark, _csv_writer(report, single_task=True), staged, basename(path))


def write_csv_folders(reports: DataFrame, key: str, staged: str) -> None:
    """Write sorted CSV reports partitioned as ``<key>=<value>`` to the staging folder of a ``publish`` block.

    The sort distributes a large report over many tasks and files. Rows are sorted across files in file name order.
    """
    target = Folder(reports.sparkSession, staged)
    resolved_path = target.create()
    sorted_df = sort_report(reports, within=[key]).select(key, *DISPLAY_HEADERS)
    if not resolved_path.startswith("file:"):
        rename(sorted_df, DISPLAY_HEADERS).write.options(**CSV_DIALECT).partitionBy(
            key
        ).csv(staged, mode="append")
        return
    # On a mounted disk, Spark's writer may spawn three chmod processes per folder and then moves the folders into
    # place sequentially. That costs far more than writing a small report, so the tasks write their files directly.
    record = to_csv(struct(*DISPLAY_HEADERS), CSV_DIALECT)
    lines = sorted_df.select(
        col(key).cast("string"), concat(record, lit("\n")).alias("line")
    )
    write_partition = partial(
        write_csv_parts,
        folder=resolved_path,
        key=key,
        header=",".join(DISPLAY_HEADERS.values()) + "\n",
    )
    lines.mapInArrow(write_partition, "path STRING").write.format("noop").mode(
        "append"
    ).save()
    target.write_text(f"{staged}/{SUCCESS_MARKER}", "")


def write_text_report(report: DataFrame, folder: str, single_file: bool = False) -> str:
    """Publish a report as unquoted lines and return the output folder. The first file starts with the header.

    ``single_file`` writes ``report.txt`` in one task.
    """
    spark = report.sparkSession
    header = spark.range(1, numPartitions=1).select(lit(TEXT_HEADER).alias("line"))
    lines = header.union(format_text_lines(report))
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions(col("line") != TEXT_HEADER)
    writer = lines.write.format("text").option("lineSep", "\n")
    return _publish_files(spark, writer, folder, "report.txt" if single_file else None)


def format_text_lines(report: DataFrame) -> DataFrame:
    """Format each report row as a single text ``line``."""
    return report.select(
        join_values(list(DISPLAY_HEADERS), TEXT_SEPARATOR).alias("line")
    )


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` of a published text report, including the header."""
    return _assemble_records(
        _read_published_lines(spark, folder, "txt", ENDS_TEXT_RECORD)
    ).select("line")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` of a published CSV report in order, with its ``line_no``, keeping only the first header."""
    lines = _read_published_lines(spark, folder, "csv", ENDS_CSV_RECORD)
    # Compute each file's line offset. With one row per file, this is no larger than Spark's own file listing.
    record_counts = lines.groupBy("file_no").agg(F.max("index").alias("size"))
    offsets = record_counts.selectExpr(
        "file_no", "1 + sum(size) OVER (ORDER BY file_no) - size AS start"
    )
    records = (
        _assemble_records(lines)
        .where("index > 0 OR file_no = 0")
        .join(broadcast(offsets), "file_no", "left")
    )
    return records.selectExpr("start + index AS line_no", "line").sortWithinPartitions(
        "line_no"
    )


def _csv_writer(report: DataFrame, single_task: bool) -> DataFrameWriter:
    return (
        with_display_headers(sort_report(report, single_task=single_task))
        .write.format("csv")
        .options(**CSV_DIALECT)
    )


def _publish_files(
    spark: SparkSession, writer: DataFrameWriter, folder: str, single_name: str | None
) -> str:
    with publish(spark, folder) as staged:
        _save(spark, writer, staged, single_name)
    return Folder(spark, folder).path


def _save(
    spark: SparkSession, writer: DataFrameWriter, staged: str, single_name: str | None
) -> None:
    writer.option("maxRecordsPerFile", 0 if single_name else RECORDS_PER_FILE).save(
        staged, mode="append"
    )
    if single_name:
        staging_folder = Folder(spark, staged)
        staging_folder.move(*staging_folder.glob("part-*"), f"{staged}/{single_name}")


def _read_published_lines(
    spark: SparkSession, folder: str, suffix: str, ends_record: str
) -> DataFrame:
    """Read a report's lines into one partition per ``file_no``, each with its record's ``index`` within the file."""
    paths = sorted(
        Folder(spark, folder).glob(f"{{part-*,report}}.{suffix}"),
        key=_part_file_sort_key,
    )
    if not paths:
        raise FileNotFoundError(f"no report has been published in {folder}")
    file_numbers = spark.createDataFrame(
        pa.table({"file_name": list(map(basename, paths)), "number": range(len(paths))})
    )
    position_exprs = [
        "_metadata.file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    ]
    return (
        spark.read.text(paths, lineSep="\n")
        .selectExpr("value", *position_exprs)
        .join(broadcast(file_numbers), "file_name")
        .selectExpr("int(nvl(number, 0)) AS file_no", "split", "place", "value")
        .repartitionById(len(paths), col("file_no"))
        .selectExpr("*", f"int({ends_record}) AS ends")
        .selectExpr("*", f"sum(ends) OVER ({FILE_WINDOW_SPEC}) - ends AS index")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    concat_expr = r"listagg(value, '\n') WITHIN GROUP (ORDER BY split, place) AS line"
    return lines.groupBy("file_no", "index").agg(expr(concat_expr))


def _part_file_sort_key(path: str) -> list[int]:
    """Extract the task number and per-task file counter from a part file's name."""
    return [
        int(number)
        for groups in re.findall(r"/part-(\d+)-[^/]*-c(\d+)\.\w+$", path)
        for number in groups
    ]
