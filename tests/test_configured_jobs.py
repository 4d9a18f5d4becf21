"""Tests for loading JSON job configs and running their steps."""

import json

import pytest

from evenbook.operators import relational
from evenbook.plans.config import ConfigError, load_job
from evenbook.plans.job import Input, OutputMethod, Output
from evenbook.plans.runner import run_job_from_folder
from evenbook.plans.workspace import Workspace
from tests.support import collect_row_counts, create_df


def make_copy_step(source="a", target="b", **overrides) -> dict:
    return {
        "step_name": "copy",
        "type": "merge",
        "destination_columns": ["id"],
        "source_tables": [{"table": source, "columns": {"id": "id"}}],
        "outputs": [{"table": target}],
    } | overrides


def make_join_step(source_table="a", destination_table="b", **overrides) -> dict:
    return {
        "step_name": "join",
        "type": "join",
        "join_type": "FULL OUTER JOIN",
        "source_table": source_table,
        "destination_table": destination_table,
        "join": [{"source": "id", "destination": "id"}],
        "outputs": [{"table": "joined"}],
    } | overrides


def stage(name, *steps, **overrides) -> dict:
    return {"stage_name": name, "enable": "true", "steps": list(steps)} | overrides


def stored(table, persist_method, *filters) -> dict:
    conditions = [{"expression": expression} for expression in filters]
    return {
        "table": table,
        "persist": "TRUE",
        "persist_method": persist_method,
        "filters": conditions,
    }


@pytest.fixture
def write_job(tmp_path):
    def write_config(*stages, database="books", variables=None, **templates):
        job_config = {
            "hive_database": database,
            "process_vars": variables or {},
            "stages": stages,
        }
        for name, content in {"conf": job_config, **templates}.items():
            (tmp_path / f"{name}.json").write_text(json.dumps(content))
        return tmp_path

    return write_config


@pytest.fixture
def ids(spark):
    return lambda *values: create_df(spark, "id int", [(value,) for value in values])


def test_variable_precedence_is_step_then_stage_then_job(write_job):
    def make_import_step(**variables):
        return {"step_name": "copy", "import": "step.json", "template_vars": variables}

    job_dir = write_job(
        stage("plain", make_import_step()),
        stage(
            "own",
            make_import_step(),
            make_import_step(x="step_${x}"),
            template_vars={"x": "stage"},
        ),
        variables={"x": "job_${argument_date}"},
        step=make_copy_step(target="${x}"),
    )

    def get_output_tables(job):
        return [
            step.outputs[0].table
            for job_stage in job.stages
            for step in job_stage.steps
        ]

    assert get_output_tables(load_job(job_dir, "monday")) == [
        "job_monday",
        "stage",
        "step_stage",
    ]
    assert (
        get_output_tables(load_job(job_dir, "monday", {"x": 'a "quoted" \\'}))[0]
        == 'a "quoted" \\'
    )


def test_only_lowercase_true_enables_stage(write_job):
    flags = ["true", "false", "TRUE", None, "${switch}"]
    stages = [
        stage(f"s{index}", make_copy_step(), enable=flag)
        for index, flag in enumerate(flags)
    ]
    job = load_job(write_job(*stages, variables={"switch": "true"}), "")
    assert [job_stage.name for job_stage in job.stages] == ["s0", "s4"]


def test_input_source_accepts_subquery(write_job):
    inputs = [{"source": "(SELECT 1 AS id) one", "destination": "a"}]
    job = load_job(write_job(stage("one", make_copy_step(), inputs=inputs)), "")
    assert job.stages[0].inputs[0].sql == "SELECT * FROM (SELECT 1 AS id) one"


def test_unused_variable_can_be_unset(write_job):
    output = {"table": "b", "persist": "FALSE", "persist_method": "${method}"}
    job = load_job(write_job(stage("one", make_copy_step(outputs=[output]))), "")
    assert job.stages[0].steps[0].outputs[0].method is OutputMethod.MEMORY


@pytest.mark.parametrize(
    ("keywords", "how"),
    [
        ("JOIN", "inner"),
        ("left outer join", "left"),
        ("RIGHT JOIN", "right"),
        ("FULL", "full"),
    ],
)
def test_parses_join_type_from_sql_keywords(write_job, keywords, how):
    job = load_job(write_job(stage("one", make_join_step(join_type=keywords))), "")
    assert job.stages[0].steps[0].operation.how == how


@pytest.mark.parametrize(
    ("step", "message"),
    [
        (make_copy_step(type="sort"), "Stage one: step copy: type 'sort'"),
        (make_copy_step(target="${nowhere}"), "not set.*nowhere"),
        (make_copy_step(destination_columns=["id", "card"]), "maps nothing to.*card"),
        (make_copy_step(outputs=[stored("b", "UPSERT")]), "persist_method 'UPSERT'"),
        (make_copy_step(inputs=[{"destination": "a"}]), "either a source table or SQL"),
        (make_join_step(join=[]), "'join' is missing"),
        (make_join_step(join_type="NATURAL JOIN"), "join_type 'NATURAL'"),
        ({"step_name": "lost", "import": "absent.json"}, "Cannot read.*absent.json"),
    ],
)
def test_invalid_config_raises_at_load_time(write_job, step, message):
    with pytest.raises(ConfigError, match=message):
        load_job(write_job(stage("one", step)), "")


def test_steps_share_in_memory_tables_within_stage_and_persisted_tables_across_stages(
    spark, database, write_job, ids
):
    database.append("pool", ids(1, 2, 3, None))
    database.append("arrived", ids(2, 3, 4))
    filtered_input = {
        "source": "POOL",
        "destination": "keyed",
        "filters": [{"expression": "id > 1"}],
    }
    excluded_input = {
        "sql": "SELECT * FROM pool WHERE id IS NULL OR id = 1",
        "destination": "aside",
    }
    join_outputs = [
        stored("work", "REPLACE", "keyed_id IS NULL"),
        stored("found", "APPEND", "keyed_id IS NOT NULL"),
    ]
    merge_sources = [
        {"table": "ASIDE", "columns": {"id": "id"}},
        {"table": "work", "columns": {"id": "arrived_id"}},
    ]
    job_dir = write_job(
        stage(
            "first",
            make_join_step(
                "keyed", "arrived", inputs=[filtered_input], outputs=join_outputs
            ),
            make_copy_step(
                source_tables=merge_sources, outputs=[stored("pool", "REPLACE")]
            ),
            inputs=[excluded_input],
        ),
        stage(
            "second",
            make_join_step("pool", "arrived", outputs=[stored("work", "REPLACE")]),
        ),
        database=database.name,
    )
    counts = run_job_from_folder(spark, job_dir, "")
    assert counts == {"first": {"aside": 2, "keyed": 2}, "second": {}}
    assert collect_row_counts(database.read("pool")) == {(1,): 1, (None,): 1, (4,): 1}
    assert collect_row_counts(database.read("found_trace")) == {
        (2, 2, "first"): 1,
        (3, 3, "first"): 1,
    }
    assert database.read("work").columns == ["pool_id", "arrived_id"]
    assert not spark.catalog.tableExists("keyed")


def test_in_memory_and_persisted_tables_cannot_share_a_name(database, ids):
    database.append("pool", ids(1))
    with Workspace(database, "one") as workspace:
        with pytest.raises(ValueError, match="would hide"):
            workspace.keep("POOL", ids(2))
        workspace.keep("fresh", ids(2))
        with pytest.raises(ValueError, match="would be hidden"):
            workspace.route(ids(3), [Output("FRESH", OutputMethod.REPLACE)])


def test_in_memory_table_is_unaffected_by_source_changes(database, ids):
    database.append("pool", ids(1))
    with Workspace(database, "one") as workspace:
        workspace.load(Input("before", "pool"))
        workspace.route(ids(2), [Output("pool", OutputMethod.APPEND)])
        workspace.route(
            ids(3),
            [Output("pool", OutputMethod.REPLACE), Output("pool", OutputMethod.APPEND)],
        )
        assert collect_row_counts(workspace.sql("SELECT * FROM before")) == {(1,): 1}
        assert collect_row_counts(workspace.read("pool")) == {(3,): 2}


def test_handles_dots_and_backticks_in_column_names(spark):
    df = create_df(spark, "`a.b` int, `c``d` string", [(1, "x")])
    joined_df = relational.join_prefixed(df, df, ("l", "r"), [("a.b", "a.b")])
    assert joined_df.columns == ["l_a.b", "l_c`d", "r_a.b", "r_c`d"]
    merged_df = relational.merge(
        ["n", "text"], [(joined_df, {"n": "r_a.b", "text": None})]
    )
    assert collect_row_counts(merged_df) == {(1, None): 1}


def test_audit_applies_filters_sequentially(ids):
    audit_df = relational.audit_filters(
        ids(0, 1, 5, None), ["id <> 0", "5 / id > 1", "false"]
    )
    assert collect_row_counts(audit_df) == {(1, 4, 2): 1, (2, 2, 1): 1, (3, 1, 0): 1}
