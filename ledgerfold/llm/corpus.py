"""Helpers for reading corpus tables and joining operator results back to their input rows."""

from collections.abc import Iterator, Sequence
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from ledgerfold.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
    - ``labels``: ``quality`` and ``toxic``, each 0 or 1, for a subset of ``doc_id`` values.
    - ``benchmark``: ``item_id`` and ``text`` of the test items that must be excluded from training.
    - ``pages``: ``page_id``, ``url`` and ``html``.
    """
    return spark.read.parquet(table_path(data_dir, name))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def text_version() -> Column:
    """Return a content hash that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(text_bytes())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``version`` and binary ``text``, to avoid conflicts with other input columns."""
    return docs.select(
        col("doc_id").cast("long"),
        text_version().alias("version"),
        text_bytes().alias("text"),
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Expand a struct's fields into the columns ``names``, replacing existing columns with those names.

    The struct is evaluated once per row, even if a downstream filter references its fields.
    """
    rename_map = dict(zip(_unused_column_names(df), names))
    return (
        df.select("*", inline(array(struct_col)).alias(*rename_map))
        .drop(*names)
        .withColumnsRenamed(rename_map)
    )


def join_results_as_struct(
    df: DataFrame,
    results_df: DataFrame,
    key: str = "doc_id",
    version: Column | None = None,
) -> tuple[DataFrame, str]:
    """Left-join ``results_df`` as a struct column, null if unmatched. Return the DataFrame and that column's name.

    ``results_df`` must have at most one row per ``key`` and ``version``, which defaults to ``text_version()``.
    It is the build side of a shuffle hash join, so texts are never sorted, and are shuffled only if used downstream.
    """
    struct_name, version_name = islice(_unused_column_names(df), 2)
    struct_col = col(struct_name)
    structs_df = results_df.select(struct("*").alias(struct_name)).hint("shuffle_hash")
    versioned_df = df.withColumn(
        version_name, text_version() if version is None else version
    )
    join_condition = col(key).eqNullSafe(struct_col[key]) & (
        col(version_name) == struct_col["version"]
    )
    return (
        versioned_df.join(structs_df, join_condition, "left").drop(version_name),
        struct_name,
    )


def _unused_column_names(df: DataFrame) -> Iterator[str]:
    existing_names = set(df.columns)
    return (name for index in count() if (name := f"_{index}") not in existing_names)
