"""The matching rules, and the order in which they are applied."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from evenbook.sources.ledgers import LEFT, RIGHT, THIRD

LEFT_RIGHT = (LEFT, RIGHT)
RIGHT_THIRD = (RIGHT, THIRD)
LEDGER_PAIRS = (LEFT_RIGHT, RIGHT_THIRD)
KEY_COLUMNS = ("card", "reissued", "guarantor")


@dataclass(frozen=True)
class Pass:
    """Matches each origin row to every destination row of equal amount whose card equals its key.

    Attributes:
        number: identifies the pass in results.
        stage: the name of the pass in trace tables.
        origin: the ledger whose ``key`` column is compared.
        destination: the ledger whose ``card`` column is compared, and which supplies the pair's date.
        key: ``card``, ``reissued`` or ``guarantor``.
        same_date: whether the dates must also be equal.
        blank_pairs: whether an empty key matches an empty card.
        enabled: a disabled pass matches nothing.
    """

    number: int
    stage: str
    origin: str
    destination: str
    key: str
    same_date: bool
    blank_pairs: bool = False
    enabled: bool = True

    def __post_init__(self):
        if self.key not in KEY_COLUMNS:
            raise ValueError(f"Pass {self.number}: key must be one of {KEY_COLUMNS}")
        if self.ledgers not in LEDGER_PAIRS:
            raise ValueError(
                f"Pass {self.number}: ledgers must be one of {LEDGER_PAIRS}"
            )

    @property
    def ledgers(self) -> tuple[str, ...]:
        """The two ledgers in match table order, regardless of which is the origin."""
        return tuple(sorted((self.origin, self.destination)))

    @property
    def dated(self) -> list[str]:
        """A list with the date column if it is part of the match key, otherwise an empty list."""
        return ["business_date"] if self.same_date else []

    @property
    def card_sql(self) -> str:
        """SQL for the card that a row of the unioned ledgers is matched on; null if ineligible."""
        card_expr = (
            f"CASE ledger WHEN '{self.origin}' THEN {self.key} "
            f"WHEN '{self.destination}' THEN card END"
        )
        conditions = [f"{name} IS NOT NULL" for name in ("card", "amount", *self.dated)]
        if not self.blank_pairs:
            conditions.append(f"{card_expr} <> ''")
        return f"IF({' AND '.join(conditions)}, {card_expr}, NULL)"

    @property
    def link_sql(self) -> str:
        """SQL for the join key of card and date (if compared). Rows match on this key and amount."""
        date_expr = "business_date" if self.same_date else "CAST(NULL AS date)"
        return f"struct({self.card_sql} AS card, {date_expr} AS business_date)"

    def without_date(self) -> "Pass":
        """Return a normalized copy, equal for passes that differ only in name and date matching."""
        return replace(self, number=0, stage="", same_date=False, enabled=True)


# The stage names are those found in existing trace tables.
STANDARD_PASSES = (
    Pass(1, "TFV_INICIAL", LEFT, RIGHT, "card", same_date=True, blank_pairs=True),
    Pass(2, "TFV_TARJETA_REEXPEDIDA_CE", RIGHT, LEFT, "reissued", same_date=True),
    Pass(3, "TFV_TARJETA_AMPARADA", RIGHT, LEFT, "guarantor", same_date=True),
    Pass(4, "TFV_TARJETA_AMPARADA_EC", LEFT, RIGHT, "guarantor", same_date=True),
    Pass(5, "TV_INICIAL", LEFT, RIGHT, "card", same_date=False, blank_pairs=True),
    Pass(6, "TV_TARJETA_REEXPEDIDA", RIGHT, LEFT, "reissued", same_date=False),
    Pass(7, "TV_TARJETA_AMPARADA", RIGHT, LEFT, "guarantor", same_date=False),
    Pass(8, "TV_TARJETA_AMPARADA_EC", LEFT, RIGHT, "guarantor", same_date=False),
    Pass(9, "TFV_CDAV_MOV", RIGHT, THIRD, "card", same_date=True),
)
EXACT_PASS = STANDARD_PASSES[0]
THIRD_PASS = STANDARD_PASSES[-1]
LEFT_RIGHT_PASSES = tuple(
    rule for rule in STANDARD_PASSES if rule.ledgers == LEFT_RIGHT
)


def get_standard_passes(*numbers: int) -> tuple[Pass, ...]:
    """Return the standard passes with these numbers, in the order given."""
    by_number = {rule.number: rule for rule in STANDARD_PASSES}
    return tuple(by_number[number] for number in numbers)


def with_enable_flags(
    passes: Sequence[Pass], flags: Mapping[int, str]
) -> tuple[Pass, ...]:
    """Apply job file flags by pass number. A pass is enabled only if its flag is ``"true"``."""
    return tuple(
        replace(rule, enabled=flags.get(rule.number) == "true") for rule in passes
    )


def enabled(passes: Sequence[Pass]) -> list[Pass]:
    """Return the enabled passes. Raises ``ValueError`` on duplicate pass numbers."""
    if len({rule.number for rule in passes}) < len(passes):
        raise ValueError("Every pass needs a number of its own")
    return [rule for rule in passes if rule.enabled]


def get_active_ledgers(passes: Sequence[Pass]) -> list[str]:
    """Return the ledgers used by the enabled passes."""
    ledgers = sorted({ledger for rule in enabled(passes) for ledger in rule.ledgers})
    if not ledgers:
        raise ValueError("No pass is enabled")
    return ledgers


def case_by_pass_sql(passes: Sequence[Pass], build_sql: Callable[[Pass], str]) -> str:
    """Build a SQL CASE that selects each row's expression by its ``pass_no``."""
    cases = " ".join(f"WHEN {rule.number} THEN {build_sql(rule)}" for rule in passes)
    return f"CASE pass_no {cases} END"
