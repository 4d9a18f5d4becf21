"""Configurable table and column names for a deployment's match and pool tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from evenbook.reconcile.passes import LEDGER_PAIRS
from evenbook.sources.database import trace_table_name
from evenbook.sources.ledgers import ALL_LEDGERS


@dataclass(frozen=True)
class TableSpec:
    """A table name, with ``columns`` mapping canonical to stored names where they differ."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def trace(self) -> "TableSpec":
        return TableSpec(trace_table_name(self.table), self.columns)

    def to_stored(self, df: DataFrame) -> DataFrame:
        return _rename_columns(df, self.columns)

    def to_canonical(self, df: DataFrame) -> DataFrame:
        return _rename_columns(
            df,
            {stored.lower(): canonical for canonical, stored in self.columns.items()},
        )


@dataclass(frozen=True)
class Layout:
    """Overrides for tables with non-standard names. The tables may already exist and contain rows.

    ``matches`` is keyed by ledger pair, such as ``left_right``, and ``pools`` by ledger.
    """

    matches: Mapping[str, TableSpec] = field(default_factory=dict)
    pools: Mapping[str, TableSpec] = field(default_factory=dict)

    def __post_init__(self):
        valid_key_sets = {*map("_".join, LEDGER_PAIRS)}, {*ALL_LEDGERS}
        for overrides, valid_keys in zip(
            (self.matches, self.pools), valid_key_sets, strict=True
        ):
            if not overrides.keys() <= valid_keys:
                raise ValueError(
                    f"{sorted(overrides.keys() - valid_keys)} is none of {sorted(valid_keys)}"
                )

    def match(self, ledgers: Sequence[str]) -> TableSpec:
        """Return the spec of the match table for two ledgers."""
        pair_name = "_".join(ledgers)
        return self.matches.get(pair_name, TableSpec(f"match_{pair_name}"))

    def pool(self, ledger: str) -> TableSpec:
        """Return the spec of the table that holds a ledger's open rows."""
        return self.pools.get(ledger, TableSpec(f"open_pool_{ledger}"))


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return (
        df.toDF(*[mapping.get(name.lower(), name) for name in df.columns])
        if mapping
        else df
    )
