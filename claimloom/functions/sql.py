"""Helpers for embedding literals and identifiers in Spark SQL expression strings."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | date) -> str:
    """Format a string or date as a SQL literal, escaped for safe use in an expression."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain spaces or be a reserved word."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(quoted(name) for name in names)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods like ``agg`` that do not accept strings."""
    return [expr(expression) for expression in expressions]
