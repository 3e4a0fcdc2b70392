"""Split text files into records annotated with their file's header metadata.

Besides the columns that identify its file, a record has ``record_text``, its position ``record_no``, ``is_header``,
the header's field count ``n_fields``, the ``file_role`` derived from that count, and ``header_index``, the position
of each known column in the header. Parsing needs nothing else, so a large file can be parsed in parallel.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerfold.functions import text
from ledgerfold.functions.sql import quote_text
from ledgerfold.operators.joins import lookup_join
from ledgerfold.operators.shape import union_by_name
from ledgerfold.session import shuffle_partitions
from ledgerfold.sources.file_io import write_files
from ledgerfold.sources.lines import (
    SPLIT_KEYS,
    StoredLines,
    scan_settings,
    small_files,
    store_lines,
    store_quoted_lines,
)
from ledgerfold.sources.listing import TERMINATOR_FILE, Listing, remaining
from ledgerfold.sources.tables import INVOICE_COLUMNS, TIER_COLUMNS
from ledgerfold.storage.filesystem import Folder
from ledgerfold.storage.scratch import materialize

RECORDS_PER_BLOCK = 10_000

# The header's field count determines a file's role, which in turn defines its columns by position.
COLUMNS_BY_ROLE = {"invoices": INVOICE_COLUMNS, "tiers": TIER_COLUMNS}
IGNORED = "ignored"
RECORD_COLUMNS = (*INVOICE_COLUMNS, "tier")

FILE_ID = r"try_cast(regexp_extract(path, r'/(-?\d+)\.[^/]*$') AS BIGINT) AS file_id"
ROLE_WHEN_CLAUSES = " ".join(
    f"WHEN {len(columns)} THEN '{role}'" for role, columns in COLUMNS_BY_ROLE.items()
)
FILE_ROLE = f"CASE n_fields {ROLE_WHEN_CLAUSES} ELSE '{IGNORED}' END AS file_role"


class MissingInputError(ValueError):
    """Raised when the input has no invoice file or no tier file."""


class TextFiles(NamedTuple):
    """File ``records``, their ``splits``, header field counts by path, and materialized ``steps`` to release."""

    records: DataFrame
    splits: DataFrame
    widths: dict[str, int]
    steps: list[DataFrame]

    @property
    def roles(self) -> DataFrame:
        """One row per file, with ``file_id``, ``path``, ``n_fields`` and ``file_role``."""
        paths_df = self.records.sparkSession.createDataFrame(
            pa.table({"path": pa.array(list(self.widths), pa.string())})
        )
        files = paths_df.join(self.splits.where("split <= 0"), "path", "left").fillna(
            1, "n_fields"
        )
        return files.selectExpr(FILE_ID, "path", "n_fields", FILE_ROLE)

    def require_both_roles(self) -> None:
        """Raise ``MissingInputError`` unless there are both invoice files and tier files."""
        for role, columns in COLUMNS_BY_ROLE.items():
            if len(columns) not in self.widths.values():
                raise MissingInputError(
                    f"the input has no {role} file: no header has {len(columns)} fields"
                )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write a table of ``file_id``, ``line_term`` and ``file_text`` as UTF-8 files, in a subfolder per terminator."""
    subfolder_expr = (
        "IF(line_term <> '', 'eol-' || left(sha2(line_term, 256), 32), 'lines')"
    )
    folder_expr = f"{quote_text(Folder(files.sparkSession, folder).create())} || '/' || {subfolder_expr}"
    stack_expr = f"stack(2, '{TERMINATOR_FILE}', nullif(line_term, ''), file_id || '.csv', file_text) AS (name, content)"
    contents = files.selectExpr(f"{folder_expr} AS home", stack_expr).where(
        "content IS NOT NULL"
    )
    output_files = contents.selectExpr(
        "home || '/' || name AS path", "binary(content) AS content"
    )
    output_files.mapInArrow(write_files, "path STRING").write.format("noop").mode(
        "append"
    ).save()


def read_text_files(
    spark: SparkSession, listing: Listing, quoted_breaks: bool = False
) -> TextFiles:
    """Eagerly read the listed files. Each has a ``path`` and, if its name starts with a number, a ``file_id``.

    An empty file has a role but no records. Invalid UTF-8 fails the job only if the affected record is used.
    With ``quoted_breaks``, declared terminators are ignored and records end at unquoted line breaks.
    """
    if quoted_breaks:
        return _join_to_splits(store_quoted_lines(spark, listing))
    small = _read_small_files(spark, listing)
    rest = _join_to_splits(store_lines(spark, remaining(spark, listing, small.widths)))
    records = union_by_name([rest.records, small.records])
    splits = union_by_name([rest.splits, small.splits])
    return TextFiles(
        records, splits, rest.widths | small.widths, rest.steps + small.steps
    )


def _read_small_files(spark: SparkSession, listing: Listing) -> TextFiles:
    """Materialize the records of small files in their final schema, without a join or a shuffle."""
    files = _parse_headers(
        small_files(spark, listing).selectExpr(FILE_ID, "*", "size(pieces) AS n_pieces")
    )
    # The array is never empty. posexplode_outer only stops Spark from splitting the text again to check for that.
    numbered_records = (
        files.selectExpr(
            "* EXCEPT (pieces)", "posexplode_outer(pieces) AS (index, record_text)"
        )
        .where("record_text <> '' OR index + 1 < n_pieces")
        .selectExpr(
            "* EXCEPT (n_pieces, index)",
            "index + 1L AS record_no",
            "record_no = 1 AS is_header",
        )
    )
    with scan_settings(spark, listing):
        records = materialize(numbered_records)
    splits = records.where("is_header").selectExpr("0L AS split", "path", "n_fields")
    # Safe to collect: there is one row per file, so the result is no larger than the file listing.
    return TextFiles(records, splits, dict(splits.drop("split").collect()), [records])


def _join_to_splits(stored_lines: StoredLines) -> TextFiles:
    lines, splits, widths, steps = stored_lines
    records = lookup_join(
        lines, _parse_headers(splits.selectExpr(FILE_ID, "*")), SPLIT_KEYS, "inner"
    ).selectExpr(
        "* EXCEPT (source, split, line, shift, record_text)",
        "IF(is_valid_utf8(record_text), record_text, raise_error(path || ' is not UTF-8 text')) AS record_text",
        "line + shift AS record_no",
        "record_no = 1 AS is_header",
    )
    return TextFiles(records, splits, widths, steps)


def split_file_records(
    files: DataFrame,
    records_per_block: int = RECORDS_PER_BLOCK,
    quoted_breaks: bool = False,
) -> DataFrame:
    """Split ``file_text``, which holds one whole file per row, into records, preserving the file's other columns.

    An empty string after the last terminator is not a record, but every file has a header, even if it is empty.
    Records are repartitioned in blocks so that a large file is not parsed by a single task. Shuffling the text is
    much cheaper than parsing it. See ``read_text_files`` for ``quoted_breaks``.
    """
    quote_aware_split = text.split_outside_quotes(text.strip_bom("file_text"))
    split_df = files.selectExpr(
        "* EXCEPT (line_term, file_text)",
        "'file ' || file_id AS path",
        f"{quote_aware_split if quoted_breaks else text.split_at_terminators('file_text', 'line_term')} AS pieces",
        f"{'pieces[0]' if quoted_breaks else text.first_record('file_text', 'line_term')} AS header",
        f"size({text.split_plain_fields('header')}) AS n_fields",
    )
    record_count = "greatest(1, size(pieces) - IF(element_at(pieces, -1) = '', 1, 0))"
    blocks = (
        split_df.selectExpr(
            "* EXCEPT (pieces)", f"slice(pieces, 1, {record_count}) AS records"
        )
        .withColumn(
            "earlier",
            expr(f"explode(sequence(0L, size(records) - 1, {records_per_block}))"),
        )
        .withColumn(
            "records", expr(f"slice(records, int(earlier) + 1, {records_per_block})")
        )
        .repartition(shuffle_partitions(files.sparkSession), "file_id", "earlier")
    )
    # Blocks are never empty. posexplode_outer only stops Spark from splitting the text twice more to check for that.
    return (
        _parse_headers(blocks)
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (index, record_text)"
        )
        .selectExpr(
            "* EXCEPT (earlier, index)",
            "earlier + index + 1 AS record_no",
            "record_no = 1 AS is_header",
        )
    )


def filter_recognised_records(records: DataFrame) -> DataFrame:
    """Return only the records from invoice files and tier files."""
    return records.where(f"file_role <> '{IGNORED}'")


def _parse_headers(df: DataFrame) -> DataFrame:
    header_fields = text.parse_csv_fields(text.strip_bom("make_valid_utf8(header)"))
    positions = ", ".join(
        f"int(array_position(titles, '{column}')) - 1 AS {column}"
        for column in RECORD_COLUMNS
    )
    parsed_df = df.selectExpr(
        "* EXCEPT (header)", FILE_ROLE, f"{header_fields} AS titles"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (titles)", f"struct({positions}) AS header_index"
    )
