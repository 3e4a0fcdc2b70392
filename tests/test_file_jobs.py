"""Tests for jobs that write files: output content, row order, reruns and failure handling."""

import csv
import io

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerfold import cli
from ledgerfold.plans import file_reports, uploads
from ledgerfold.plans.exports import export_entity_slices
from ledgerfold.plans.file_reports import run_reports
from ledgerfold.queries import reports, streams, totals
from ledgerfold.sources.files import MissingInputError, read_text_files
from ledgerfold.sources.tables import read_table, read_tables
from ledgerfold.storage import report_files
from tests.helpers import (
    row_multiset,
    local_path,
    collect_rows,
    read_part_files,
    physical_plan,
    run_sql,
)

INVOICES = [
    "invoice_id,legal_entity,counter_party,rating,status,value",
    "1,#L,C,3,ARAP,10",
    "2,#L,C,5,ACCR,-4",
]
TIERS = ["counter_party,tier", "C,2"]
REPORT_HEADER = (
    "legal_entity,counterparty,tier,max(rating by counterparty),"
    "sum(value where status=ARAP),sum(value where status=ACCR)"
)
LABELS = [
    "#L,C,2",
    "#L,C,Total",
    "#L,Total,2",
    "#L,Total,Total",
    "Total,C,2",
    "Total,C,Total",
    "Total,Total,2",
]
EXPECTED_CSV_REPORT = (
    REPORT_HEADER + "\n" + "".join(f"{labels},5,10,-4\n" for labels in LABELS)
)


def write_inputs(folder, terminator="\r", **files):
    folder.mkdir(exist_ok=True)
    for name, records in files.items():
        (folder / f"{name}.csv").write_bytes(terminator.join(records).encode())
    return str(folder)


def test_cli_writes_both_reports_as_single_files(spark, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "in", "\r", a=TIERS, b=INVOICES, c=["x,y,z", "1,2,3"]
    )
    paths = [f"{input_dir}/{name}.csv" for name in "abc"]
    cli.main(
        [
            "report",
            *paths,
            paths[1],
            "-o",
            str(tmp_path),
            "--terminator",
            r"\r",
            "--single-file",
            "--variant=?",
        ]
    )
    published = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())

    assert published == {
        variant: f"file:{tmp_path}/{variant}" for variant in ("outer", "left")
    }
    assert (
        tmp_path / "outer" / "report.csv"
    ).read_bytes().decode() == EXPECTED_CSV_REPORT
    header, *lines = (
        (tmp_path / "left" / "report.txt")
        .read_bytes()
        .decode()
        .splitlines(keepends=True)
    )
    assert header + "".join(sorted(lines)) == EXPECTED_CSV_REPORT.replace(",", ", ")


@pytest.mark.parametrize(
    ("written", "declared"), [("\n", None), ("\r\n", None), ("<EOL>", "<EOL>")]
)
def test_single_variant_supports_any_line_terminator(
    spark, tmp_path, written, declared
):
    input_dir = write_inputs(tmp_path / "in", written, a=INVOICES, b=TIERS)
    published = run_reports(
        spark, input_dir, str(tmp_path / "out"), "outer", declared, single_file=True
    )
    assert (
        tmp_path / "out" / "outer" / "report.csv"
    ).read_bytes().decode() == EXPECTED_CSV_REPORT
    assert (
        [path.name for path in (tmp_path / "out").iterdir()]
        == list(published)
        == ["outer"]
    )


@pytest.mark.parametrize(
    ("files", "missing"),
    [({"a": INVOICES}, "tiers"), ({"a": TIERS}, "invoices"), ({}, "invoices")],
)
def test_error_identifies_missing_input(spark, tmp_path, files, missing):
    with pytest.raises(MissingInputError, match=f"no {missing} file"):
        run_reports(
            spark, write_inputs(tmp_path / "in", **files), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_cli_reports_non_utf8_input_and_ignores_unrelated_files(
    spark, tmp_path, capsys
):
    input_dir = write_inputs(tmp_path / "in", a=INVOICES, b=TIERS)
    # Synthetic, deliberately corrupt test data.
    (tmp_path / "in" / "stray.png").write_bytes(b"\x89\xff\r\n\xfe")
    cli.main(["report", input_dir, "-o", str(tmp_path), "--variant", "left"])
    (tmp_path / "in" / "latin.csv").write_bytes(b"counter_party,tier\nM\xfcller,3")
    with pytest.raises(SystemExit):
        cli.main(["report", input_dir, "-o", str(tmp_path), "--variant", "left"])
    assert "latin.csv is not UTF-8" in capsys.readouterr().err


def test_cli_lists_and_publishes_queries(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "The total invoice value per key" in capsys.readouterr().out
    cli.main(["query", "group_sum", small_dir, "-o", str(tmp_path)])
    assert row_multiset(
        spark.read.parquet(capsys.readouterr().out.split()[1])
    ) == row_multiset(totals.group_sum(spark, small_dir))
    with pytest.raises(SystemExit):
        cli.main(["query", "group_mean", small_dir])
    assert "no query 'group_mean'" in capsys.readouterr().err


def test_cli_persists_job_output_and_resumes_from_it(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "report_per_entity_export",
            awkward_dir,
            "-o",
            str(tmp_path / "export"),
        ]
    )
    partition_dirs = list(tmp_path.glob("export/job/slices/entity=*"))
    assert (
        len(partition_dirs)
        == spark.read.parquet(f"{tmp_path}/export/result").count()
        > 1
    )

    batches_by_run = []
    for _ in range(2):
        cli.main(
            ["query", "stream_report_left", awkward_dir, "-o", str(tmp_path / "stream")]
        )
        batches_by_run.append(sorted(tmp_path.glob("stream/job/subtotals/batch-*")))
    assert batches_by_run[0] == batches_by_run[1] != []
    expected = run_sql(awkward_dir, streams.STREAM_REPORT_LEFT_SQL)[1]
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/stream/result")
    ) == row_multiset(expected)


def test_input_files_are_read_once_for_both_reports(spark, tmp_path, monkeypatch):
    def read_and_truncate(*args):
        files = read_text_files(*args)
        write_inputs(tmp_path / "in", a=[], b=[])
        return files

    monkeypatch.setattr(file_reports, "read_text_files", read_and_truncate)
    published = run_reports(
        spark, write_inputs(tmp_path / "in", a=INVOICES, b=TIERS), str(tmp_path / "out")
    )
    assert [report.rows.count() for report in published.values()] == [len(LABELS)] * 2


def test_previous_report_is_overwritten_only_on_success(spark, tmp_path):
    def run_job(*extra_invoices):
        input_dir = write_inputs(
            tmp_path / "in", a=[*INVOICES, *extra_invoices], b=TIERS
        )
        run_reports(spark, input_dir, str(tmp_path / "out"), "outer")

    def read_report():
        return read_part_files(str(tmp_path / "out" / "outer"))

    run_job()
    with pytest.raises(
        SparkRuntimeException, match=r"value is not an integer in .*a\.csv"
    ):
        run_job("3,#L,C,1,ARAP,n/a")
    assert read_report() == [EXPECTED_CSV_REPORT]
    run_job("3,#L,C,1,ARAP,67")
    assert read_report() == [EXPECTED_CSV_REPORT.replace(",10,", ",77,")]


def test_csv_is_globally_sorted_across_tasks_and_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(report_files, "RECORDS_PER_FILE", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    folder = report_files.write_csv_report(
        reports.report_outer(session, awkward_dir), str(tmp_path)
    )
    parts = read_part_files(folder)
    expected = sorted(run_sql(awkward_dir, reports.CSV_SINK_SQL)[1])

    assert (
        len(list(local_path(folder).glob("part-*-c001.csv"))) > 1
    ), "several tasks should write several files"
    assert all(part.startswith(REPORT_HEADER + "\n") for part in parts)
    assert "".join(
        part.removeprefix(REPORT_HEADER + "\n") for part in parts
    ) == "".join(f"{row[1]}\n" for row in expected[1:])
    assert collect_rows(report_files.read_csv_lines(session, str(tmp_path))) == expected


def test_export_is_partitioned_by_legal_entity(spark, awkward_dir, tmp_path):
    invoices_df, tiers_df = read_tables(spark, awkward_dir, "invoices", "tiers")
    manifest = export_entity_slices(invoices_df, tiers_df, str(tmp_path)).collect()

    assert len({entity.entity_folder.lower() for entity in manifest}) == len(manifest)
    assert len(list(tmp_path.glob("slices/entity=*"))) == len(manifest)
    for entity in manifest:
        parts = read_part_files(f"{tmp_path}/slices/entity={entity.entity_folder}")
        rows = [
            row
            for part in parts
            for row in csv.DictReader(io.StringIO(part, newline=""))
        ]
        assert [row["legal_entity"] for row in rows] == [
            entity.legal_entity or ""
        ] * entity.report_rows
        assert [row["counterparty"] for row in rows] == sorted(
            row["counterparty"] for row in rows
        )

    export_entity_slices(
        invoices_df.where("legal_entity = 'Z'"), tiers_df, str(tmp_path)
    )
    assert len(list(tmp_path.glob("slices/entity=*"))) == 1


def test_reading_single_upload_report_uses_partition_pruning(
    spark, awkward_dir, tmp_path
):
    uploads_df = read_table(spark, awkward_dir, "uploads")
    uploads.publish_upload_reports(uploads_df, str(tmp_path))
    all_rows = collect_rows(uploads.read_upload_reports(spark, str(tmp_path)))
    failed_ids = {
        row.upload_id
        for row in uploads.get_upload_status(uploads_df)
        .where("outcome <> 'ok'")
        .collect()
    }
    reported_ids = {row[0] for row in all_rows}
    assert failed_ids and reported_ids and not failed_ids & reported_ids

    for upload_id in (min(reported_ids), max(reported_ids)):
        report_df = uploads.read_upload_reports(spark, str(tmp_path), upload_id)
        assert "PartitionFilters: [isnotnull(shelf" in physical_plan(report_df)
        assert row_multiset(report_df) == row_multiset(
            [row for row in all_rows if row[0] == upload_id]
        )


def test_triage_routes_each_record_to_exactly_one_table(spark, awkward_dir, tmp_path):
    uploads_df = read_table(spark, awkward_dir, "uploads")
    uploads.publish_triage(uploads_df, str(tmp_path))
    tables = [
        uploads.read_triage(spark, str(tmp_path), name)
        for name in ("invoices", "tiers", "quarantine")
    ]
    keys_by_table = [
        collect_rows(table.select("file_id", "record_no")) for table in tables
    ]
    n_records = (
        uploads.get_upload_status(uploads_df)
        .selectExpr("sum(good_records + dropped_records + bad_records)")
        .first()[0]
    )

    assert all(keys_by_table)
    assert sum(map(len, keys_by_table)) == len(set().union(*keys_by_table)) == n_records
    assert tables[1].dtypes[-2:] == [("counter_party", "string"), ("tier", "bigint")]
