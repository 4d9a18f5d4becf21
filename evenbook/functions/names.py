"""Quoting and escaping for Spark SQL identifiers and string literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str | Column) -> Column:
    """Reference a column by exact name (dots are not field access). Return a ``Column`` as is."""
    return F.col(quote(name)) if isinstance(name, str) else name
