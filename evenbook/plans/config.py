"""Load and validate a job from its configuration folder.

``conf.json`` lists stages, and each stage lists steps. Both can be defined inline or ``import``
their body from another file in the folder. Any string may contain ``${name}`` placeholders, which
resolve against step, stage and job variables, in that order of precedence. The whole job is parsed
and validated before execution starts.
"""

import json
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from evenbook.plans.job import (
    Input,
    Job,
    Join,
    Merge,
    OutputMethod,
    Output,
    Stage,
    Step,
)

JOB_FILE = "conf.json"
DATE_VARIABLE = "argument_date"

_PLACEHOLDER = re.compile(r"\$\{([^}]+)\}")
_TABLE_NAME = re.compile(r"[\w.]+")
# SQL join keywords without the optional OUTER and JOIN. CROSS with a condition is an inner join.
_JOIN_TYPES = {
    "": "inner",
    "INNER": "inner",
    "CROSS": "inner",
    "LEFT": "left",
    "RIGHT": "right",
    "FULL": "full",
    "LEFT SEMI": "semi",
    "LEFT ANTI": "anti",
}
_STORED_METHODS = {"REPLACE": OutputMethod.REPLACE, "APPEND": OutputMethod.APPEND}

Variables = Mapping[str, str]


class ConfigError(ValueError):
    """Raised when a job configuration is unreadable, incomplete or invalid."""


def load_job(
    folder: str | Path, process_date: str, overrides: Variables | None = None
) -> Job:
    """Load a job from a folder, skipping disabled stages. ``overrides`` replace job variables."""
    folder = Path(folder)
    config = _read(folder / JOB_FILE)
    declared_vars = {**config.pop("process_vars", {}), **(overrides or {})}
    variables = _resolve_variables(declared_vars, {DATE_VARIABLE: process_date})
    stages = [
        _load_stage(folder, entry, variables)
        for entry in config.pop("stages", [])
        if _substitute_variables(entry.get("enable"), variables) == "true"
    ]
    config = _substitute_variables(config, variables)
    name = config.get("process_name", folder.name)
    job = Job(name, _get_required(config, "hive_database"), stages)
    undefined_vars = sorted(set(_PLACEHOLDER.findall(repr(job))))
    if undefined_vars:
        raise ConfigError(
            f"Job {name} uses variables that are not set: {undefined_vars}"
        )
    return job


def _load_stage(folder: Path, entry: dict, parent_vars: Variables) -> Stage:
    name = _substitute_variables(_get_required(entry, "stage_name"), parent_vars)
    body, variables = _open(folder, entry, parent_vars)
    try:
        steps = [
            _load_step(folder, step, variables) for step in _get_required(body, "steps")
        ]
        inputs = [
            _parse_input(source)
            for source in _substitute_variables(body.get("inputs", []), variables)
        ]
        return Stage(name, steps, inputs)
    except ValueError as exc:
        raise ConfigError(f"Stage {name}: {exc}") from exc


def _load_step(folder: Path, entry: dict, parent_vars: Variables) -> Step:
    name = _substitute_variables(_get_required(entry, "step_name"), parent_vars)
    body = _substitute_variables(*_open(folder, entry, parent_vars))
    try:
        operation = _get_choice(
            {"join": _parse_join, "merge": _parse_merge}, body, "type"
        )(body)
        inputs = [_parse_input(source) for source in body.get("inputs", [])]
        outputs = [_parse_output(output) for output in _get_required(body, "outputs")]
        return Step(name, operation, inputs, outputs)
    except ValueError as exc:
        raise ConfigError(f"step {name}: {exc}") from exc


def _parse_join(body: dict) -> Join:
    keywords = _get_required(body, "join_type").upper().split()
    join_type = " ".join(word for word in keywords if word not in ("OUTER", "JOIN"))
    return Join(
        _get_required(body, "source_table"),
        _get_required(body, "destination_table"),
        [
            (_get_required(on, "source"), _get_required(on, "destination"))
            for on in _get_required(body, "join")
        ],
        _get_choice(_JOIN_TYPES, {"join_type": join_type}, "join_type"),
    )


def _parse_merge(body: dict) -> Merge:
    columns = _get_required(body, "destination_columns")
    sources = [
        (_get_required(source, "table"), _get_required(source, "columns"))
        for source in _get_required(body, "source_tables")
    ]
    for table, mapping in sources:
        if set(columns) - set(mapping):
            raise ConfigError(
                f"{table} maps nothing to {sorted(set(columns) - set(mapping))}"
            )
    return Merge(columns, sources)


def _parse_input(entry: dict) -> Input:
    """Parse an input. Its ``source`` can be a table name or any valid ``FROM`` expression."""
    table, sql = entry.get("source"), entry.get("sql")
    if table and sql is None and not _TABLE_NAME.fullmatch(table):
        table, sql = None, f"SELECT * FROM {table}"
    return Input(_get_required(entry, "destination"), table, sql, _parse_filters(entry))


def _parse_output(entry: dict) -> Output:
    persist = entry.get("persist") == "TRUE"
    method = (
        _get_choice(_STORED_METHODS, entry, "persist_method")
        if persist
        else OutputMethod.MEMORY
    )
    return Output(_get_required(entry, "table"), method, _parse_filters(entry))


def _parse_filters(entry: dict) -> list[str]:
    return [_get_required(item, "expression") for item in entry.get("filters", [])]


def _open(folder: Path, entry: dict, parent_vars: Variables) -> tuple[dict, Variables]:
    """Return a stage or step body, with placeholders unresolved, and the variables in scope."""
    variables = _resolve_variables(entry.get("template_vars", {}), parent_vars)
    body = (
        _read(folder / _substitute_variables(entry["import"], variables))
        if "import" in entry
        else entry
    )
    return body, variables


def _resolve_variables(declared_vars: Variables, parent_vars: Variables) -> Variables:
    """Merge declared variables over the parent's, resolving references to either scope."""
    local_vars = _substitute_variables(dict(declared_vars), parent_vars)
    # Each iteration resolves at least one more variable, unless the remaining references are circular.
    for _ in declared_vars:
        local_vars = _substitute_variables(
            local_vars,
            {
                name: value
                for name, value in local_vars.items()
                if "${" not in str(value)
            },
        )
    return {**parent_vars, **local_vars}


def _substitute_variables(node: Any, variables: Variables) -> Any:
    """Recursively substitute variables in a JSON value, leaving unknown placeholders unchanged."""
    if isinstance(node, str):
        return _PLACEHOLDER.sub(
            lambda match: str(variables.get(match[1], match[0])), node
        )
    if isinstance(node, list):
        return [_substitute_variables(item, variables) for item in node]
    if isinstance(node, dict):
        return {
            _substitute_variables(key, variables): _substitute_variables(
                value, variables
            )
            for key, value in node.items()
        }
    return node


def _get_required(entry: dict, key: str) -> Any:
    if not entry.get(key):
        raise ConfigError(f"{key!r} is missing or empty")
    return entry[key]


def _get_choice(options: Mapping[str, Any], entry: dict, key: str) -> Any:
    if entry.get(key) not in options:
        raise ConfigError(f"{key} {entry.get(key)!r} is none of {list(options)}")
    return options[entry[key]]


def _read(path: Path) -> dict:
    try:
        return json.loads(path.read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise ConfigError(f"Cannot read {path}: {exc}") from exc
