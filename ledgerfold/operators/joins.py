"""Null-safe equi-joins.

``on`` is either a list of column names that both sides share, or ``{"left": [...], "right": [...]}``.
A column present on both sides appears once in the result. Matched rows take the right side's value, even if it
is null; unmatched left rows keep their own.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from ledgerfold.functions.sql import quote_name
from ledgerfold.operators.skew import (
    fits_broadcast,
    fits_hash_join,
    find_hot_key_salts,
    row_salt,
)
from ledgerfold.storage.scratch import materialize

JoinKeys = Sequence[str] | Mapping[str, Sequence[str]]

JOIN_TYPES = ("left", "full", "inner", "semi", "anti")
FILTERING_JOINS = ("semi", "anti")
SALT_COLUMNS = ("_left_slice", "_right_slice")


def equi_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join two DataFrames with few rows per key, such as aggregates. Spark chooses the join strategy."""
    key_pairs = list(zip(*_resolve_join_keys(left, right, on, how)))
    right_aliases = {column: quote_name(f"_right.{column}") for column in right.columns}
    aliased_right = right.selectExpr(
        *(f"{quote_name(c)} AS {alias}" for c, alias in right_aliases.items()),
        "true AS _matched",
    )
    condition = " AND ".join(
        f"{quote_name(left_key)} <=> {right_aliases[right_key]}"
        for left_key, right_key in key_pairs
    )
    joined = left.join(aliased_right, F.expr(condition), how)
    if how in FILTERING_JOINS:
        return joined

    output_exprs = {column: quote_name(column) for column in left.columns}
    for column, alias in right_aliases.items():
        if column not in output_exprs:
            output_exprs[column] = alias
        elif how == "full" or (column, column) not in key_pairs:
            output_exprs[column] = f"IF(_matched, {alias}, {output_exprs[column]})"
    return joined.selectExpr(
        *(f"{expr} AS {quote_name(column)}" for column, expr in output_exprs.items())
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    store_rows: bool = False,
    prefer_hash: bool = False,
) -> DataFrame:
    """Join like ``equi_join``, handling key skew on either side.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys are salted
    across several tasks. Detecting hot keys requires a scan of the key columns; set ``store_rows`` to
    materialize ``df`` before that scan if it is expensive to recompute.

    ``prefer_hash`` is intended for two materialized tables. It measures the lookup and, if each of its partitions
    fits in memory, uses a shuffle hash join to avoid sorting ``df``.
    """
    left_keys, lookup_keys = _resolve_join_keys(df, lookup, on, how)
    if how == "full":
        # Spark cannot broadcast a full join or split its skewed partitions, so union a left join and an anti join.
        unmatched_lookup = lookup_join(
            lookup, df, {"left": lookup_keys, "right": left_keys}, "anti"
        )
        left_joined = lookup_join(df, lookup, on, "left", store_rows, prefer_hash)
        return left_joined.unionByName(unmatched_lookup, allowMissingColumns=True)
    if how in FILTERING_JOINS:
        lookup = materialize(_select_columns(lookup, lookup_keys).distinct())
    if fits_broadcast(lookup):
        return equi_join(df, broadcast(lookup), on, how)

    if store_rows:
        df = materialize(df)
    hot_keys = find_hot_key_salts(
        _select_columns(df, left_keys), _select_columns(lookup, lookup_keys)
    )
    # Without the hint, Spark would broadcast a large lookup that compresses well.
    hint = "shuffle_hash" if prefer_hash and fits_hash_join(df, lookup) else "merge"
    if hot_keys is None:
        return equi_join(df, lookup.hint(hint), on, how)
    return _salted_join(df, lookup, left_keys, lookup_keys, hot_keys, how, hint)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    hot_keys: DataFrame,
    how: str,
    hint: str,
) -> DataFrame:
    """Salt the hot keys on both sides and join each pair of left and right salt buckets exactly once."""
    left = _salt_and_replicate(left, left_keys, hot_keys, own="_left", other="_right")
    right = _salt_and_replicate(
        right, right_keys, hot_keys, own="_right", other="_left"
    )
    on = {"left": [*left_keys, *SALT_COLUMNS], "right": [*right_keys, *SALT_COLUMNS]}
    joined = equi_join(
        left, right.withColumn("_copied", lit(False)).hint(hint), on, how
    )
    # A match resets _copied. A left row is replicated only if its key exists on the right, so a replica joined to an
    # empty salt bucket must be dropped rather than returned as unmatched.
    return joined.where("NOT _copied").drop("_copied", *SALT_COLUMNS)


def _salt_and_replicate(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it for every salt bucket of the other side."""
    # Safe to broadcast: there are at most a few hot keys per shuffle partition, regardless of data size.
    salt_counts = broadcast(hot_keys.toDF(*keys, "_left_slices", "_right_slices"))
    return equi_join(df, salt_counts, keys).selectExpr(
        *map(quote_name, df.columns),
        f"IF({own}_slices > 1, {row_salt(df.columns, f'{own}_slices')}, 0) AS {own}_slice",
        f"explode(sequence(0L, coalesce({other}_slices, 1) - 1)) AS {other}_slice",
        f"coalesce({other}_slices > 1, false) AS _copied",
    )


def _select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*map(quote_name, columns))


def _resolve_join_keys(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str
) -> tuple[list[str], list[str]]:
    """Validate the join arguments and return the left and right join keys."""
    if how not in JOIN_TYPES:
        raise ValueError(
            f"unsupported join type {how!r}; use one of {', '.join(JOIN_TYPES)}"
        )
    keys_by_side = on if isinstance(on, Mapping) else {"left": on, "right": on}
    if set(keys_by_side) != {"left", "right"}:
        raise ValueError(
            "join keys must name both sides, as {'left': [...], 'right': [...]}"
        )
    for side, df in (("left", left), ("right", right)):
        if isinstance(keys_by_side[side], str) or not keys_by_side[side]:
            raise ValueError(
                f"the {side} join keys must be a non-empty list of column names"
            )
        if missing_columns := set(keys_by_side[side]) - set(df.columns):
            raise ValueError(
                f"the {side} side has no column {', '.join(sorted(missing_columns))}"
            )
    if len(keys_by_side["left"]) != len(keys_by_side["right"]):
        raise ValueError("both sides need the same number of join keys")
    return list(keys_by_side["left"]), list(keys_by_side["right"])
