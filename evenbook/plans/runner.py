"""Run config-driven jobs."""

import logging
from pathlib import Path

from pyspark.sql import SparkSession

from evenbook.plans.config import Variables, load_job
from evenbook.plans.job import Job, Join, Stage
from evenbook.plans.workspace import Workspace
from evenbook.session.scratch import temporary_steps
from evenbook.sources.database import Database

RowCounts = dict[str, dict[str, int]]

logger = logging.getLogger(__name__)


def run_job_from_folder(
    spark: SparkSession,
    folder: str | Path,
    process_date: str,
    overrides: Variables | None = None,
    file_format: str = "parquet",
) -> RowCounts:
    """Load a job from its configuration folder and run it for a date. See :func:`run_job`."""
    return run_job(spark, load_job(folder, process_date, overrides), file_format)


def run_job(spark: SparkSession, job: Job, file_format: str = "parquet") -> RowCounts:
    """Run a job's stages in order and return the row count of each temporary view, by stage.

    New tables use ``file_format``; existing tables keep their format.
    """
    database = Database(spark, job.database, file_format)
    counts: RowCounts = {}
    for stage in job.stages:
        counts[stage.name] = _run_stage(database, stage)
        database.discard_superseded()
        logger.info(
            "%s / %s: rows in memory %s", job.name, stage.name, counts[stage.name]
        )
    return counts


def _run_stage(database: Database, stage: Stage) -> dict[str, int]:
    with temporary_steps(database.spark), Workspace(database, stage.name) as workspace:
        for source in stage.inputs:
            workspace.load(source)
        for step in stage.steps:
            logger.info("%s: step %s", stage.name, step.name)
            for source in step.inputs:
                workspace.load(source)
            result_df = step.operation.apply(workspace.read)
            workspace.route(
                result_df, step.outputs, costly=isinstance(step.operation, Join)
            )
        return workspace.row_counts()
