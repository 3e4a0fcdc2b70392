"""String expressions that combine multiple columns into group keys and formatted lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, greatest, lit, size, split

from ledgerfold.functions.sql import quote_name, quote_text

# Label shown for a rolled-up dimension, and the delimiter between the parts of a group key.
TOTAL = "Total"
KEY_SEPARATOR = "-"


def join_values(columns: Sequence[str], separator: str) -> Column:
    """Concatenate columns with a separator. Nulls become empty strings, so field positions are preserved."""
    values_sql = ", ".join(
        f"coalesce(CAST({quote_name(column)} AS STRING), '')" for column in columns
    )
    return expr(f"concat_ws({quote_text(separator)}, {values_sql})")


def encode_key(columns: Sequence[str]) -> Column:
    """Build a group label such as ``North-Acme-3``. For display only: labels of distinct groups can collide."""
    return join_values(columns, KEY_SEPARATOR)


def decode_key(key: str, names: Sequence[str]) -> list[Column]:
    """Split a group label into the columns ``names``, plus ``pieces_lost``, the number of extra trailing parts."""
    parts = split(key, KEY_SEPARATOR, -1)
    columns = [get(parts, index).alias(name) for index, name in enumerate(names)]
    return [*columns, greatest(size(parts) - len(names), lit(0)).alias("pieces_lost")]
