"""Header-based table discovery and join profiling for a folder of CSV files.

Files with the same set of column names form one table. The number of tables is unbounded, so all are processed
together: each row stores its ``values`` as an array, ordered by its table's sorted column ``names``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, explode, lit, sort_array

from ledgerfold.functions import text
from ledgerfold.operators.joins import equi_join, lookup_join
from ledgerfold.storage.commits import publish
from ledgerfold.storage.scratch import materialize, release

CATALOG_SCHEMA = "table_id STRING, names ARRAY<STRING>"
ROW_SCHEMA = "values ARRAY<STRING>, table_id STRING"


class FoundTables(NamedTuple):
    """Discovered tables: a ``catalog`` with one row per table, and the combined ``rows`` of all tables."""

    catalog: DataFrame
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "FoundTables":
        """Read the tables published by ``load_tables``."""
        catalog = spark.read.schema(CATALOG_SCHEMA).parquet(f"{folder}/catalog")
        return cls(catalog, spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/rows"))

    def table(self, *column_names: str) -> DataFrame:
        """Return the table with exactly these columns, reading only its partition."""
        entry = self.catalog.where(col("names") == lit(sorted(column_names))).first()
        if entry is None:
            raise ValueError(f"no file has just the columns {', '.join(column_names)}")
        columns = [
            col("values")[entry.names.index(name)].alias(name) for name in column_names
        ]
        return self.rows.where(col("table_id") == entry.table_id).select(*columns)


def load_tables(records: DataFrame, folder: str) -> FoundTables:
    """Publish the CSV rows partitioned by table, skipping blank records and files with no named columns."""
    file_schemas = materialize(
        records.where("is_header")
        .selectExpr("path", f"{text.parse_csv_fields('record_text')} AS titles")
        .selectExpr(
            "*", "sort_array(array_distinct(array_remove(titles, ''))) AS names"
        )
        .where("size(names) > 0")
        .selectExpr(
            "path",
            "names",
            "left(sha2(to_json(names), 256), 32) AS table_id",
            "transform(names, name -> int(array_position(titles, name)) - 1) AS places",
        )
    )
    data_records = records.where(
        f"NOT is_header AND NOT {text.is_blank('record_text')}"
    )
    parsed = data_records.selectExpr(
        "path", f"{text.parse_csv_fields('record_text')} AS fields"
    )
    values_sql = "transform(places, place -> nullif(get(fields, place), '')) AS values"
    rows = lookup_join(
        parsed, file_schemas.drop("names"), ["path"], "inner"
    ).selectExpr(values_sql, "table_id")
    with publish(records.sparkSession, folder) as path:
        rows.write.partitionBy("table_id").parquet(f"{path}/rows")
        file_schemas.select("table_id", "names").distinct().write.parquet(
            f"{path}/catalog"
        )
    release(file_schemas)
    return FoundTables.read(records.sparkSession, folder)


def profile_joins(tables: FoundTables) -> DataFrame:
    """Count the matched rows and left join output rows for each ordered pair of tables that share columns.

    Join cardinality is computed by multiplying per-key row counts, without running the joins. A table that
    shares no columns gets one row with a null ``right_table``.
    """
    table_pairs = _build_table_pairs(tables.catalog)
    key_positions_sql = (
        "transform(shared, name -> array_position(names, name) - 1) AS places"
    )
    projections = materialize(
        table_pairs.selectExpr("table_id", "shared", key_positions_sql).distinct()
    )
    with_positions = lookup_join(tables.rows, projections, ["table_id"])
    join_key = F.expr("transform(places, place -> values[int(place)]) AS key")
    key_counts = materialize(
        with_positions.groupBy("table_id", "shared", join_key).agg(
            count("*").alias("own")
        )
    )

    left_counts = lookup_join(
        key_counts,
        table_pairs.select("table_id", "shared", "other_id"),
        ["table_id", "shared"],
    )
    right_counts = key_counts.toDF("other_id", "shared", "key", "matches")
    joined = equi_join(
        left_counts, right_counts.hint("merge"), ["other_id", "shared", "key"]
    )
    metrics = {
        "left_rows": "own",
        "matched_rows": "nvl2(matches, own, 0)",
        "joined_rows": "own * nvl(matches, 1)",
    }
    totals = joined.groupBy("table_id", "other_id").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items())
    )
    return equi_join(table_pairs, totals, ["table_id", "other_id"]).selectExpr(
        "array_join(names, ',') AS left_table",
        "array_join(other_names, ',') AS right_table",
        "array_join(shared, ',') AS join_columns",
        *(f"nvl({name}, 0) AS {name}" for name in metrics),
    )


def _build_table_pairs(catalog: DataFrame) -> DataFrame:
    table_columns = catalog.withColumn("name", explode("names"))
    column_matches = lookup_join(
        table_columns.drop("names"),
        table_columns.toDF("other_id", "other_names", "name"),
        ["name"],
    )
    related_tables = (
        column_matches.where("table_id <> other_id").drop("name").distinct()
    )
    table_pairs = equi_join(catalog, related_tables, ["table_id"])
    return materialize(
        table_pairs.withColumn(
            "shared", sort_array(array_intersect("names", "other_names"))
        )
    )
