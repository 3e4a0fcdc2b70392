"""Operators that format results for output: renaming, labelling, null filling and unions."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerfold.functions.labels import TOTAL
from ledgerfold.functions.measures import Measure
from ledgerfold.functions.sql import quote_name, quote_text
from ledgerfold.operators.aggregate import LEVEL_COLUMN, level_bits


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, overwriting any existing column that has one of the new names."""
    if missing_columns := mapping.keys() - set(df.columns):
        raise ValueError(f"no column {', '.join(sorted(missing_columns))} to rename")
    if len(set(mapping.values())) != len(mapping):
        raise ValueError("two columns cannot take the same name")
    retained_columns = [
        column
        for column in df.columns
        if column in mapping or column not in mapping.values()
    ]
    return df.selectExpr(
        *(
            f"{quote_name(c)} AS {quote_name(mapping.get(c, c))}"
            for c in retained_columns
        )
    )


def flatten(df: DataFrame, struct_column: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.selectExpr(
        *(
            quote_name(column) + (".*" if column == struct_column else "")
            for column in df.columns
        )
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_dimensions(
    df: DataFrame, dimensions: Sequence[str], label: str = TOTAL
) -> DataFrame:
    """Add a subtotal level's missing dimensions, filled with ``label``, and put all dimension columns first."""
    dimension_exprs = [
        quote_name(d) if d in df.columns else f"{quote_text(label)} AS {quote_name(d)}"
        for d in dimensions
    ]
    return df.selectExpr(
        *dimension_exprs, *(quote_name(c) for c in df.columns if c not in dimensions)
    )


def label_totals(
    totals: DataFrame, dimensions: Sequence[str], label: str = TOTAL
) -> DataFrame:
    """Cast the dimensions of a ``compute_subtotals`` result to strings, using ``label`` where they are rolled up."""
    label_exprs = {
        dimension: expr(
            f"IF({LEVEL_COLUMN} & {bit} = 0, CAST({quote_name(dimension)} AS STRING), {quote_text(label)})"
        )
        for dimension, bit in level_bits(dimensions).items()
    }
    return totals.withColumns(label_exprs)


def zero_fill(totals: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Show 0 for the measures that had nothing to aggregate."""
    return totals.fillna(0, [quote_name(measure.name) for measure in measures])


def zero_fill_all(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Fill numeric nulls with 0 and string nulls with "0", except in the ``keep`` columns."""
    columns = [quote_name(column) for column in df.columns if column not in keep]
    return df.fillna(0, columns).fillna("0", columns)
