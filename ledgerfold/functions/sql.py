"""Quoting helpers for identifiers and literals in Spark SQL expressions."""

from collections.abc import Iterable


def quote_name(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bigint_array(values: Iterable[int]) -> str:
    """Format integers as a SQL ``ARRAY<BIGINT>`` literal."""
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"
