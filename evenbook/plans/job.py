"""Data model for config-driven jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

from evenbook.operators.relational import Condition, join_prefixed, merge

Reader = Callable[[str], DataFrame]


class OutputMethod(Enum):
    """How an output is saved: as a temporary view, a table overwrite or a table append."""

    MEMORY = "kept under its name until the stage ends"
    REPLACE = "takes the place of a stored table's rows"
    APPEND = "added to a stored table and its trace"


@dataclass(frozen=True)
class Input:
    """A source ``table`` or ``sql`` query, filtered and registered as the temporary view ``name``."""

    name: str
    table: str | None = None
    sql: str | None = None
    filters: Sequence[Condition] = ()

    def __post_init__(self):
        if (self.table is None) == (self.sql is None):
            raise ValueError(
                f"Input {self.name} needs either a source table or SQL text"
            )


@dataclass(frozen=True)
class Output:
    """A destination for a step's result, with its output method and row filters."""

    table: str
    method: OutputMethod = OutputMethod.MEMORY
    filters: Sequence[Condition] = ()


@dataclass(frozen=True)
class Join:
    """A join of two tables that prefixes each column with its table name."""

    first: str
    second: str
    on: Sequence[tuple[str, str]]
    how: str = "full"

    def apply(self, reader: Reader) -> DataFrame:
        """Read and join the two tables."""
        tables = (self.first, self.second)
        return join_prefixed(*map(reader, tables), tables, self.on, self.how)


@dataclass(frozen=True)
class Merge:
    """A union of source tables, each mapped to the same target columns."""

    columns: Sequence[str]
    sources: Sequence[tuple[str, Mapping[str, str | None]]]

    def apply(self, reader: Reader) -> DataFrame:
        """Read the source tables, apply their column mappings and union the results."""
        return merge(
            self.columns, [(reader(table), mapping) for table, mapping in self.sources]
        )


@dataclass(frozen=True)
class Step:
    """A join or merge operation, with the inputs it loads and the outputs it writes."""

    name: str
    operation: Join | Merge
    inputs: Sequence[Input] = ()
    outputs: Sequence[Output] = ()


@dataclass(frozen=True)
class Stage:
    """Steps that share temporary views. Appends record the stage name in the trace table."""

    name: str
    steps: Sequence[Step]
    inputs: Sequence[Input] = ()


@dataclass(frozen=True)
class Job:
    """Stages that run in order and exchange data through persistent tables in one database."""

    name: str
    database: str
    stages: Sequence[Stage]
