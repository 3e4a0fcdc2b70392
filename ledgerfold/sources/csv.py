"""Read arbitrary CSV files with Spark's built-in reader and infer their column types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerfold.functions import text
from ledgerfold.functions.sql import quote_name


def read_csv(
    spark: SparkSession,
    inputs: str | Sequence[str],
    schema: str | None = None,
    multi_line: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read CSV with a header, double-quote quoting and CR, LF or CRLF terminators. Empty fields are null.

    Without a ``schema``, an extra pass infers the types, and integers are widened to BIGINT. A file whose header
    differs from the others fails the job rather than being misread. ``multi_line`` allows line breaks inside
    quotes, but each file is then read by a single task. Short records are padded and long ones truncated, unless
    ``mode`` is "FAILFAST".
    """
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, multiLine=multi_line, mode=mode
    )
    if schema is not None:
        return reader.schema(schema).csv(paths)
    df = reader.option("inferSchema", True).csv(paths)
    int_columns = [name for name, dtype in df.dtypes if dtype == "int"]
    return df.withColumns(
        {name: col(quote_name(name)).cast("bigint") for name in int_columns}
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type, and non-null and null counts for each column of each file."""
    header_fields = text.split_plain_fields(text.strip_bom("record_text"))
    columns = records.where("is_header").selectExpr(
        "file_id", "path", f"posexplode({header_fields}) AS (index, column_name)"
    )
    # Types are ordered from narrowest to widest, so a column's type is the highest-ranked type of any of its values.
    types = "array('empty', 'integer', 'float', 'string')"
    type_rank = f"""CASE WHEN value = '' THEN 0 WHEN NOT {text.is_decimal("value")} THEN 3
                      WHEN {text.to_integer("value")} IS NULL THEN 2 ELSE 1 END"""
    column_stats = (
        records.where(f"NOT is_header AND NOT {text.is_blank('record_text')}")
        .selectExpr(
            "path", "n_fields", f"{text.parse_csv_fields('record_text')} AS fields"
        )
        .selectExpr("path", "fields", "explode(sequence(0, n_fields - 1)) AS index")
        .selectExpr("path", "index", "coalesce(get(fields, index), '') AS value")
        .groupBy("path", "index")
        .agg(
            expr(f"max({type_rank}) AS needed"),
            expr("count_if(value <> '') AS filled"),
            expr("count(*) AS seen"),
        )
    )
    return columns.join(
        column_stats.hint("merge"), ["path", "index"], "left"
    ).selectExpr(
        "file_id",
        "path",
        "index + 1 AS column_no",
        "column_name",
        f"{types}[coalesce(needed, 0)] AS inferred_type",
        "coalesce(filled, 0) AS value_count",
        "coalesce(seen - filled, 0) AS null_count",
    )
