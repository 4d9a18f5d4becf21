"""Card number predicates and conversions. Input is not trimmed: a single space is a value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenbook.functions.names import column


def is_present(card: str | Column) -> Column:
    """True unless the card is null or empty. Never null, so it is safe to negate."""
    card = column(card)
    return card.isNotNull() & (card != "")


def is_full(card: str | Column) -> Column:
    """True for exactly 16 ASCII digits."""
    return column(card).rlike(r"\A[0-9]{16}\z")


def is_masked(card: str | Column) -> Column:
    """True for six digits, six asterisks and four digits."""
    return column(card).rlike(r"\A[0-9]{6}\*{6}[0-9]{4}\z")


def mask_card(card: str | Column) -> Column:
    """Mask the middle six digits of a full card number."""
    return F.overlay(column(card), F.lit("******"), 7)


def normalize_card(card: str | Column) -> Column:
    """Keep only ASCII digits and strip leading zeros to remove formatting differences."""
    return F.ltrim(F.regexp_replace(column(card), "[^0-9]+", ""), F.lit("0"))


def to_number(card: str | Column) -> Column:
    """Cast a full card number to a long, halving its shuffle size. Other strings become null."""
    return F.when(is_full(card), column(card).try_cast("long"))


def from_number(number: str | Column) -> Column:
    """Convert the result of :func:`to_number` back to a 16-digit string."""
    return F.lpad(column(number).cast("string"), 16, "0")
