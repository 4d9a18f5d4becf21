"""The default accounting week for the single-call queries, used when no dates are given."""

from datetime import date

FIRST_DATE = date(2024, 2, 26)
LAST_DATE = date(2024, 3, 3)
