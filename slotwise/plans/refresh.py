"""Run the four pipeline jobs in order, with resume support, for today or a backfill range."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotwise.config import Config, date_range
from slotwise.models.trees import is_model_saved
from slotwise.operators.joins import union_all
from slotwise.plans.curate import curate, sum_uploads
from slotwise.plans.daily import (
    RESULT_TABLES,
    RUN_SUMMARY,
    RUN_SUMMARY_SCHEMA,
    plan_day,
)
from slotwise.plans.reporting import logger
from slotwise.plans.training import (
    CAPACITY_HOLDOUT,
    CAPACITY_MODEL,
    COMPLETION_MODEL,
    COMPLETION_PREDICTIONS,
    train_capacity,
    train_completion,
)
from slotwise.session import run_concurrently
from slotwise.sources.files import join_path, read_json_file, write_note
from slotwise.sources.raw import get_source_fingerprint
from slotwise.sources.schemas import CURATED_SCHEMAS
from slotwise.sources.scratch import scratch_scope
from slotwise.sources.tables import TableFolder


@dataclass(frozen=True)
class _Job:
    """A pipeline job with its input paths, output folder, and expected tables and model."""

    run: Callable[..., object]
    inputs: Sequence[str]
    output: TableFolder
    tables: Iterable[str]
    model: str | None = None

    def is_whole(self) -> bool:
        folder = self.output
        has_model = not self.model or is_model_saved(
            folder.spark, join_path(folder.path, self.model)
        )
        return has_model and all(map(folder.has, self.tables))


def refresh(
    spark: SparkSession,
    source: str,
    workspace: str,
    config: Config,
    table_format: str = "parquet",
    resume: bool = True,
    uploads: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Run curation, both training jobs and the daily plan, and return a one-row run summary.

    Jobs exchange data through the ``curated``, ``models`` and ``results`` folders in ``workspace``.
    A job is marked complete only after its last write. A rerun with the same settings and unchanged
    source files resumes from the first job that is incomplete or has missing outputs. Otherwise, or
    with ``resume=False``, all jobs run again. See :func:`curate` for ``uploads``.
    """
    curated = TableFolder(spark, join_path(workspace, "curated"), table_format)
    models = TableFolder(spark, join_path(workspace, "models"))
    results = TableFolder(spark, join_path(workspace, "results"), table_format)
    jobs = _build_jobs(source, uploads, curated, models, results)

    progress_path = join_path(workspace, "progress.json")
    fingerprint = get_source_fingerprint(spark, source)
    run_key = {
        "source": source,
        "version": fingerprint,
        "format": table_format,
        "config": repr(config),
    }
    progress = read_json_file(spark, progress_path)
    recorded_jobs = (
        progress["finished"]
        if resume and progress and progress["run"] == run_key
        else []
    )
    if fingerprint is None and len(recorded_jobs) == len(jobs):
        # Changes to a source without files cannot be detected, so only resume interrupted runs.
        recorded_jobs = []
    completed_jobs = list(
        takewhile(lambda name: name in recorded_jobs and jobs[name].is_whole(), jobs)
    )
    write_note(spark, progress_path, {"run": run_key, "finished": completed_jobs})

    for name, job in jobs.items():
        if name in completed_jobs:
            logger.info("%s is already finished for %s", name, config.today)
            continue
        logger.info("running %s for %s", name, config.today)
        job.run(spark, *job.inputs, job.output.path, config, table_format)
        completed_jobs.append(name)
        write_note(spark, progress_path, {"run": run_key, "finished": completed_jobs})
    return results.read(RUN_SUMMARY, RUN_SUMMARY_SCHEMA)


def backfill(
    spark: SparkSession,
    source: str,
    workspace: str,
    config: Config,
    first_day: date | None = None,
    table_format: str = "parquet",
    days_at_once: int = 3,
) -> DataFrame:
    """Refresh every day from ``first_day`` to today, and return one summary row per ``as_of`` day.

    ``first_day`` defaults to the first upload date. Each run uses only the uploads and advertiser
    snapshots available as of its date; the other catalog tables are not versioned. The log is
    scanned once for all dates. Each date's tables, models and results are stored in a folder named
    after that date, so an interrupted backfill resumes like a single refresh.
    """
    first_day = first_day or config.first_upload
    days = date_range(first_day, config.today)
    if not days:
        raise ValueError(f"the first day, {first_day}, is after today, {config.today}")

    def refresh_day(day: date, uploads: Sequence[DataFrame]) -> DataFrame:
        as_of_config = replace(config, today=day, last_advertiser_snapshot=day)
        day_workspace = join_path(workspace, day.isoformat())
        summary = refresh(
            spark, source, day_workspace, as_of_config, table_format, uploads=uploads
        )
        return summary.select(lit(day).alias("as_of"), "*")

    with scratch_scope(spark, "backfill"):
        upload_rollups = sum_uploads(spark, source, config)
        tasks = [partial(refresh_day, day, upload_rollups) for day in days]
        return union_all(run_concurrently(spark, *tasks, at_once=days_at_once))


def _build_jobs(
    source: str,
    uploads: Sequence[DataFrame] | None,
    curated: TableFolder,
    models: TableFolder,
    results: TableFolder,
) -> dict[str, _Job]:
    return {
        "curate": _Job(
            partial(curate, uploads=uploads), [source], curated, CURATED_SCHEMAS
        ),
        "train_capacity": _Job(
            train_capacity, [curated.path], models, [CAPACITY_HOLDOUT], CAPACITY_MODEL
        ),
        "train_completion": _Job(
            train_completion,
            [curated.path],
            models,
            [COMPLETION_PREDICTIONS],
            COMPLETION_MODEL,
        ),
        "plan_day": _Job(plan_day, [curated.path, models.path], results, RESULT_TABLES),
    }
