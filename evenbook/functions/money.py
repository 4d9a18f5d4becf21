"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenbook.functions.names import column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def total(amount: str | Column, condition: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by ``condition``. Return 0 if there are none."""
    amount = column(amount) if condition is None else F.when(condition, column(amount))
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def to_cents(amount: str | Column) -> Column:
    """Convert an amount to integer cents. Any ``decimal(18,2)`` fits without overflow."""
    return (column(amount) * 100).cast("long")


def from_cents(cents: str | Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (column(cents).cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)
