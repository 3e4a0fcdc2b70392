"""Tests for arbitrary-schema CSV jobs against the standard library's CSV reader. All file contents are synthetic."""

import csv
import io
import re
from collections import defaultdict
from random import Random

import pytest

from ledgerfold import cli
from ledgerfold.functions import text
from ledgerfold.queries import uploads
from ledgerfold.storage.filesystem import Folder
from ledgerfold.storage.report_files import DISPLAY_HEADERS, write_csv_folders
from tests.helpers import row_multiset, create_df, read_part_files, write_tables

HEADER = "value,legal_entity,counter_party,rating,status,invoice_id"
INVOICES = f'\ufeff{HEADER}\r10.5,L,"C\r\nD",1.5,ARAP,x\n \n2e7,L,"C\r\nD",,ARAP\r\n'
TIERS = '"tier",counter_party\n 2,"C\r\nD",extra\n'
LABELS = [
    'L,"C\r\nD",2',
    'L,"C\r\nD",Total',
    "L,Total,2",
    "L,Total,Total",
    'Total,"C\r\nD",2',
    'Total,"C\r\nD",Total',
]
EXPECTED_LINES = [
    ",".join(DISPLAY_HEADERS.values()),
    *(f"{labels},1.5,20000010.5,0" for labels in [*LABELS, "Total,Total,2"]),
]
EXPECTED_REPORT = "".join(f"{line}\n" for line in EXPECTED_LINES)


def test_writes_reports_for_valid_uploads_and_failure_reasons_for_invalid_ones(
    spark, tmp_path
):
    cases = {
        1: ([TIERS, 'a,"stray', INVOICES], "open_quote"),
        2: ([TIERS, 'a,b,"stray', INVOICES], None),
        3: ([INVOICES], "no_tier_file"),
        4: ([""], "no_invoice_file"),
        5: ([TIERS, HEADER.replace("status", "Status")], "missing_column"),
        6: ([TIERS, f"{HEADER}\n1e999"], "bad_number"),
        7: ([f"{TIERS}2.0,E", HEADER], "bad_number"),
        8: ([HEADER, "counter_party,tier\n,\n"], None),
    }
    files = [
        (upload_id, "||", content)
        for upload_id, (contents, _) in cases.items()
        for content in contents
    ]
    data_dir = write_tables(
        tmp_path, {"uploads": [(file_id, *file) for file_id, file in enumerate(files)]}
    )
    report_df = uploads.report_ordinary_csv(spark, data_dir, f"{tmp_path}/out")

    metrics_df = report_df.select("upload_id", "max_rating", "sum_arap", "sum_accr")
    assert row_multiset(metrics_df) == row_multiset(
        [(2, 1.5, 20000010.5, 0.0), (8, 0.0, 0.0, 0.0)] * 7
    )
    assert sorted(path.name for path in tmp_path.glob("out/reports/*=*")) == [
        "upload_id=2",
        "upload_id=8",
    ]
    assert read_part_files(f"{tmp_path}/out/reports/upload_id=2") == [EXPECTED_REPORT]
    failures_df = spark.read.csv(f"{tmp_path}/out/failures", header=True)
    assert row_multiset(failures_df) == row_multiset(
        [(str(upload_id), reason) for upload_id, (_, reason) in cases.items() if reason]
    )


def test_small_upload_writes_one_file_and_rerun_overwrites_reports(spark, tmp_path):
    output_dir = tmp_path / "out %20put"
    for upload_ids in (range(40), range(38, 42)):
        files = [
            (upload_id, None, content)
            for upload_id in upload_ids
            for content in (INVOICES, TIERS)
        ]
        data_dir = write_tables(
            tmp_path,
            {"uploads": [(file_id, *file) for file_id, file in enumerate(files)]},
        )
        uploads.report_ordinary_csv(spark, data_dir, str(output_dir))
        actual = [
            (path.parent.name, path.read_bytes().decode())
            for path in output_dir.glob("reports/*/*")
        ]
        assert row_multiset(actual) == row_multiset(
            [(f"upload_id={upload_id}", EXPECTED_REPORT) for upload_id in upload_ids]
        )
        assert (output_dir / "reports" / "_SUCCESS").exists()


def test_partitioned_csv_is_identical_on_local_and_remote_filesystems(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    names = [
        None,
        "",
        " a ",
        "#b",
        'c"d',
        '"',
        "e,f",
        "g\r\nh",
        "i\rj",
        "\n",
        "k\\",
        "é\U0001f600",
    ]
    rows = [
        ("large", entity, party, tier, 1, 2, 3)
        for entity in names
        for party in names
        for tier in ("9", "10")
    ]
    rows += [(run, "L", "C", "Total", 1, 2, 3) for run in (None, "", "../a=b%")]
    label_schema = "run STRING, legal_entity STRING, counterparty STRING, tier STRING"
    reports_df = create_df(
        session,
        rows,
        f"{label_schema}, max_rating BIGINT, sum_arap BIGINT, sum_accr BIGINT",
    )

    def write_and_read_back(subdir):
        write_csv_folders(reports_df, "run", f"{tmp_path}/{subdir}")
        partitions = {
            folder.name: read_part_files(str(folder))
            for folder in tmp_path.glob(f"{subdir}/run=*")
        }
        assert len(partitions) == 3 and len(partitions["run=large"]) > 1
        assert {
            part.partition("\n")[0] for parts in partitions.values() for part in parts
        } == {EXPECTED_LINES[0]}
        return {
            name: "".join(part.partition("\n")[2] for part in parts)
            for name, parts in partitions.items()
        }

    local_output = write_and_read_back("mounted")
    original_create = Folder.create
    monkeypatch.setattr(
        Folder,
        "create",
        lambda folder: original_create(folder).replace("file:", "hdfs:"),
    )
    assert write_and_read_back("elsewhere") == local_output


def test_numbers_use_plain_notation_except_at_extreme_magnitudes(spark):
    plain_numbers = [
        "0",
        "-7",
        "0.0001",
        "0.5",
        "-1.25",
        "9999999.5",
        "10000000",
        "10000000.5",
        "9" * 15,
        "1" + "0" * 19,
    ]
    expected = [
        *zip(plain_numbers, plain_numbers),
        ("-0.0", "0"),
        ("1e20", "1.0E20"),
        ("1e-30", "1.0E-30"),
        (None, None),
    ]
    numbers_df = create_df(spark, [row[:1] for row in expected], "figure STRING")
    assert row_multiset(
        numbers_df.selectExpr("figure", text.format_plain_number("double(figure)"))
    ) == row_multiset(expected)


def test_cli_reads_hidden_files_and_writes_to_exact_output_path(
    spark, tmp_path, capsys
):
    (tmp_path / "_invoices").write_bytes(INVOICES.encode())
    (tmp_path / ".tiers").write_bytes(TIERS.encode())
    command = [
        "csv-report",
        "--single-file",
        "-o",
        f"{tmp_path}/out/march.csv",
        f"{tmp_path}/_invoices",
    ]
    cli.main([*command, f"{tmp_path}/.tiers"])
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "no tier file" in capsys.readouterr().err
    assert (tmp_path / "out" / "march.csv").read_bytes().decode() == EXPECTED_REPORT


def reference_tables(files):
    def parse_fields(record):
        # csv.reader rejects line breaks in unquoted fields, so swap them for placeholders while parsing.
        return [
            field.translate({1: 10, 2: 13})
            for field in next(csv.reader([record.translate({10: 1, 13: 2})]))
        ]

    tables = defaultdict(list)
    for _, terminator, content in files:
        header, *records = re.split(
            re.escape(terminator or "") or "\r\n|\r|\n", content.removeprefix("\ufeff")
        )
        header_fields, *rows = map(
            parse_fields,
            [header, *(record for record in records if record.encode().strip())],
        )
        if columns := tuple(sorted(set(header_fields) - {""})):
            tables[columns] += [
                {
                    name: [*row, *[""] * 9][header_fields.index(name)] or None
                    for name in columns
                }
                for row in rows
            ]
    return tables
