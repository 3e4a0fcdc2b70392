"""Tests for reading text files: terminators, split boundaries, headers, quoting and integers. All data is synthetic."""

import csv
import re
from itertools import product
from random import Random

import pytest
from pyspark.errors import PythonException

from ledgerfold.functions import text
from ledgerfold.sources.csv import read_csv
from ledgerfold.sources.files import split_file_records, unpack_files
from ledgerfold.sources.tables import INVOICE_COLUMNS
from tests.helpers import row_multiset, create_df, collect_rows

HEADER = ",".join(INVOICE_COLUMNS)
TERMINATORS = [None, "\r", "\n", "\r\n", "||", "|a|", "<EOL>", "\N{PILCROW SIGN}", ",,"]


def reference_records(content, terminator):
    records = (
        content.split(terminator) if terminator else re.split("\r\n|\r|\n", content)
    )
    return records[:-1] if records[-1] == "" else records


def generate_fuzzed_files(count):
    """Generate random files containing many complete, partial and overlapping terminators."""
    rng = Random(7)
    tokens = [
        "a",
        "b",
        ",",
        "|",
        "|",
        "||",
        "\r",
        "\n",
        "\r\n",
        "<EOL>",
        "<E",
        "\N{PILCROW SIGN}",
        "\U00020bb7",
    ]
    return [
        (
            file_id,
            TERMINATORS[file_id % len(TERMINATORS)],
            "".join(rng.choices(tokens, k=rng.randrange(60))),
        )
        for file_id in range(count)
    ]


def test_unpack_files_is_idempotent_and_never_overwrites(spark, tmp_path):
    for _ in range(2):
        unpack_files(
            create_df(spark, [(1, None, "first")], "input_files"), str(tmp_path)
        )
    with pytest.raises(PythonException, match="exists with other content"):
        unpack_files(
            create_df(spark, [(1, None, "second")], "input_files"), str(tmp_path)
        )
    assert [path.read_text() for path in tmp_path.glob("*/*")] == ["first"]


def assert_records_match_files(files, records_df):
    expected = [
        (file_id, record_no, record, record_no == 1)
        for file_id, terminator, content in files
        for record_no, record in enumerate(
            reference_records(content, terminator), start=1
        )
    ]
    assert row_multiset(
        records_df.select("file_id", "record_no", "record_text", "is_header")
    ) == row_multiset(expected)


@pytest.mark.parametrize("block_records", [1, 3, 1000])
def test_record_splitting_is_independent_of_block_size(spark, block_records):
    files = [file for file in generate_fuzzed_files(64) if file[2]]
    assert_records_match_files(
        files, split_file_records(create_df(spark, files, "input_files"), block_records)
    )


def test_csv_parsing_matches_standard_library(spark):
    fields = [
        "",
        "a",
        " a ",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '""""',
        'a"b',
        ' "a',
        '"a"b',
        '"a\\"',
        '",,"',
    ]
    records = [",".join(combination) for combination in product(fields, repeat=3)] + [
        'x,"never closed, at all'
    ]
    parsed_df = create_df(
        spark, [(record,) for record in records], "record STRING"
    ).selectExpr(text.parse_csv_fields("record"))
    assert [row[0] for row in parsed_df.collect()] == [
        next(csv.reader([record])) for record in records
    ]


def test_long_quoted_field_is_not_truncated(spark):
    record_df = create_df(spark, [('1,"' + 'a,""' * 200_000 + '",2',)], "record STRING")
    assert record_df.selectExpr(text.parse_csv_fields("record")).first()[0] == [
        "1",
        'a,"' * 200_000,
        "2",
    ]


def test_to_integer_parses_only_valid_integers(spark):
    valid_cases = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        " \t7\r\n\v\f": 7,
        "0" * 30: 0,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "",
        "+",
        "7.0",
        "1e3",
        "1_0",
        "7 7",
        "- 7",
        "7L",
        "0x7",
        str(2**63),
        "\x1f7",
        "7\x85",
        "7\xa0",
    ]
    cases = valid_cases | dict.fromkeys(
        [*invalid_inputs, "\N{ARABIC-INDIC DIGIT SEVEN}"]
    )
    parsed_df = create_df(
        spark, [(case,) for case in cases], "field STRING"
    ).selectExpr("field", text.to_integer("field"))
    assert dict(parsed_df.collect()) == cases


@pytest.mark.parametrize("terminator", ["\r", "\n", "\r\n"])
def test_read_csv_infers_types(spark, tmp_path, terminator):
    (tmp_path / "a.csv").write_bytes(
        terminator.join(["id,name,value", '1,"a ""b"", c",10.5', "2,,3"]).encode()
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("value", "double")]
    assert collect_rows(df) == [(1, 'a "b", c', 10.5), (2, None, 3.0)]


def test_read_csv_rejects_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("legal_entity,counter_party\nL,C")
    (tmp_path / "b.csv").write_text("counter_party,legal_entity\nC,L")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()
