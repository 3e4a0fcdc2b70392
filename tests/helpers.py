"""Helpers for building small test tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerfold.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def to_arrow_table(rows, schema):
    """Convert tuples to an Arrow table. ``schema`` is a DDL string or the name of a ledger table."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    values = list(zip(*rows, strict=True)) or [[] for _ in columns]
    return pa.table(
        {
            name: pa.array(column, ARROW_TYPES[sql_type])
            for (name, sql_type), column in zip(columns, values)
        }
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(folder, tables):
    """Write every ledger table to ``folder`` and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(tables.get(name, []), name), f"{folder}/{name}.parquet"
        )
    return str(folder)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def row_multiset(result):
    """Return the rows of a DataFrame or list as a multiset, for order-insensitive comparison."""
    return Counter(result if isinstance(result, list) else collect_rows(result))


def rounded_multiset(rows):
    """Like ``row_multiset``, but round floats to 12 significant digits so results are comparable across engines."""
    return row_multiset(
        [
            tuple(
                f"{value + 0.0:.12g}" if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]
    )


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def read_part_files(uri):
    """Return the contents of each part file in an output directory, sorted by file name."""
    return [
        part.read_bytes().decode() for part in sorted(local_path(uri).glob("part-*"))
    ]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
