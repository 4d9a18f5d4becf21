"""Tests for the CLI, run in-process with the test SparkSession."""

import json
import logging
import re
from dataclasses import asdict

import pytest

from evenbook.cli import main
from evenbook.period import FIRST_DATE
from evenbook.plans.queries import BUNDLED_JOBS
from evenbook.sources.ledgers import LEFT, STANDARD_LEDGERS, STANDARD_POOLS
from tests.support import collect_row_counts


@pytest.fixture
def daily(database, small_dir) -> list[str]:
    return [
        "daily",
        "--database",
        database.name,
        "--attach",
        small_dir,
        "-d",
        str(FIRST_DATE),
    ]


def test_daily_runs_selected_passes_and_prints_counts(daily, database, capsys):
    assert main([*daily, "--inherit-pools", "--passes", "1", "5"]) == 0
    assert "origin_paired" in capsys.readouterr().out
    assert set(
        collect_row_counts(database.read("match_left_right_trace"), "pass_no")
    ) == {(1,), (5,)}


def test_cutoff_run_supports_top_up_and_rollback_with_custom_tables(
    daily, database, tmp_path
):
    (tmp_path / "tables.json").write_text(
        '{"matches": {"left_right": {"table": "found"}}}'
    )
    options = ["--tables", str(tmp_path / "tables.json"), "--passes", "1", "5"]
    assert main([*daily, *options, "--cutoff", "00:00"]) == 0
    assert main(["top-up", "--database", database.name, *options]) == 0
    assert len(collect_row_counts(database.read("found"), "run_id")) == 2
    assert main(["roll-back", *daily[1:], *options]) == 0
    assert database.read("found").isEmpty()


@pytest.mark.parametrize(
    ("listed", "message"),
    [
        (
            {LEFT: asdict(STANDARD_POOLS[LEFT]) | {"table": "ledger_left"}},
            "(card) is missing",
        ),
        ({LEFT: {"table": "ledger_left"}}, "business_date"),
        ({"fourth": asdict(STANDARD_LEDGERS[LEFT])}, "the ledgers are called"),
    ],
)
def test_invalid_ledger_config_exits_with_error_message(
    daily, tmp_path, capsys, listed, message
):
    (tmp_path / "ledgers.json").write_text(json.dumps(listed))
    assert main([*daily, "--ledgers", str(tmp_path / "ledgers.json")]) == 1
    assert message in capsys.readouterr().err


def test_job_accepts_config_dir_date_and_variables(database, small_dir, caplog):
    caplog.set_level(logging.DEBUG, "evenbook")
    job_args = [
        "job",
        "-v",
        "-c",
        str(BUNDLED_JOBS / "alternative_cards"),
        "-d",
        str(FIRST_DATE),
    ]
    assert (
        main([*job_args, "--set", f"database={database.name}", "--attach", small_dir])
        == 0
    )
    assert set(collect_row_counts(database.read("found_trace"), "stage")) == {
        ("own",),
        ("reissued",),
    }
    assert re.search(r"keyed: reissued <> '' keeps \d+ of \d+ rows", caplog.text)


def test_query_writes_output_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    query_args = [
        "query",
        "filter_chain_audit",
        small_dir,
        "--output",
        str(tmp_path / "audit"),
    ]
    assert (main(query_args), main(query_args)) == (0, 1)
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 4


def test_list_prints_queries_with_descriptions(capsys):
    assert (main(["list"]), main(["query", "read_pools", "anywhere"])) == (0, 1)
    assert (
        "pool_aging                   Both pools by age band."
        in capsys.readouterr().out
    )
