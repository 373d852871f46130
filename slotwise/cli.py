"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from slotwise.config import Config, date_range, apply_override
from slotwise.plans import incremental
from slotwise.plans.curate import curate, summarize_tables, export_csv
from slotwise.plans.daily import forecast_days, plan_day
from slotwise.plans.refresh import backfill, refresh
from slotwise.plans.reporting import log_report, logger
from slotwise.plans.review import review_plan
from slotwise.plans.training import (
    train_capacity,
    train_completion,
    train_final_completion,
)
from slotwise.queries.catalog import distinct_campaigns
from slotwise.queries.index import get_all_queries
from slotwise.session import build_session
from slotwise.sources.raw import read_log
from slotwise.sources.scratch import materialize
from slotwise.sources.tables import FORMATS, TableFolder
from slotwise.streaming import ingest, rollups
from slotwise.streaming.source import LogStream

Options = argparse.Namespace

_PATH_HELP = {
    "source": "folder of the raw NAME.parquet tables, or database:NAME",
    "curated": "folder of the curated tables",
    "models": "folder of both models and their reports",
    "results": "folder of the daily plan's tables",
    "workspace": "folder for the curated tables, models and results",
    "landing": "folder in which Parquet files of the log arrive, or database:NAME",
    "destination": "folder to write to",
}
_STREAMS = {
    "ingest": ingest.start_ingest,
    "delivery": rollups.start_campaign_delivery,
    "fleet": rollups.start_fleet_daily,
    "zone-rates": rollups.start_zone_rates,
    "pacing": rollups.start_campaign_pacing,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    config = Config(today=options.today, carrier=options.carrier)
    for override in options.set:
        try:
            config = apply_override(config, override)
        except ValueError as error:
            parser.error(f"--set {override}: {error}")
    if options.command == "stream" and options.job == "pacing" and not options.catalog:
        parser.error("the pacing stream needs --catalog")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    if config.today > config.last_event_date:
        logger.warning(
            "events after last_event_date, %s, are dropped", config.last_event_date
        )
    try:
        options.run(build_session(options.master), options, config)
    except (FileNotFoundError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "slotwise", description="Ad delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *path_args: str, formats: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_HELP[path_arg]
            )
        subparser.add_argument(
            "--today", required=True, type=date.fromisoformat, help="as YYYY-MM-DD"
        )
        subparser.add_argument(
            "--carrier", required=True, help="ICAO code, exactly as it is logged"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a field of Config, such as thresholds.over_pacing=1.2",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if formats:
            subparser.add_argument(
                "--format", choices=FORMATS, default="parquet", help="of the tables"
            )
        return subparser

    add_command("curate", _curate, "source", "curated")
    add_command("train-capacity", _train_capacity, "curated", "models")
    add_command("train-completion", _train_completion, "curated", "models")
    add_command("fit-completion", _fit_completion, "curated", "models").add_argument(
        "--trees",
        type=int,
        help="exactly this many; by default completion_model.max_trees",
    )
    add_command("plan", _plan, "curated", "models", "results")
    add_command("outlook", _outlook, "curated", "models", "results").add_argument(
        "--days",
        nargs="+",
        default=(),
        type=date.fromisoformat,
        help="by default tomorrow",
    )
    add_command("review", _review, "source", "results", "destination").add_argument(
        "--target-day",
        required=True,
        type=date.fromisoformat,
        help="the day that was planned",
    )
    add_command("refresh", _refresh, "source", "workspace").add_argument(
        "--start-over",
        action="store_true",
        help="also rerun the jobs that have finished",
    )
    add_command("backfill", _backfill, "source", "workspace").add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="the earliest to plan; by default first_upload",
    )
    add_command("export-csv", _export_csv, "curated", "destination", formats=False)
    add_command("merge-uploads", _merge_uploads, "source", "destination", formats=False)
    add_command("restate-zones", _restate_zones, "source", "destination", formats=False)
    stream_parser = add_command(
        "stream", _stream, "landing", "destination", formats=False
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--catalog", help="where the pacing stream finds the raw catalog tables"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that a batch takes"
    )
    stream_parser.add_argument(
        "--interval", help="keep running at this pace, such as '5 minutes'"
    )
    add_command("query", _query, "source", "destination").add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def _curate(spark: SparkSession, options: Options, config: Config) -> None:
    """Build the six curated tables from the raw log and catalog."""
    tables = curate(spark, options.source, options.curated, config, options.format)
    log_report("curated tables", summarize_tables(tables))


def _train_capacity(spark: SparkSession, options: Options, config: Config) -> None:
    """Train the model that predicts impressions per flight for each zone."""
    train_capacity(spark, options.curated, options.models, config, options.format)


def _train_completion(spark: SparkSession, options: Options, config: Config) -> None:
    """Train the model that predicts each campaign's final delivery."""
    train_completion(spark, options.curated, options.models, config, options.format)


def _fit_completion(spark: SparkSession, options: Options, config: Config) -> None:
    """Fit the completion model with a fixed number of trees and no holdout set."""
    paths = options.curated, options.models
    train_final_completion(spark, *paths, config, options.format, options.trees)


def _outlook(spark: SparkSession, options: Options, config: Config) -> None:
    """Forecast every zone's impressions on the chosen days."""
    paths = options.curated, options.models, options.results
    forecast_days(spark, *paths, config, options.format, options.days)


def _plan(spark: SparkSession, options: Options, config: Config) -> None:
    """Run today's forecasting, scoring, allocation and monitoring."""
    plan_day(
        spark, options.curated, options.models, options.results, config, options.format
    )


def _review(spark: SparkSession, options: Options, config: Config) -> None:
    """Compare a saved plan with actual delivery on its target day, using uploads through today."""
    log_df = read_log(spark, options.source)
    paths = (options.results, options.destination)
    review_plan(
        spark, log_df, *paths, config, options.target_day, config.today, options.format
    )


def _refresh(spark: SparkSession, options: Options, config: Config) -> None:
    """Curate, train and plan in order, resuming after the last finished job."""
    resume = not options.start_over
    refresh(spark, options.source, options.workspace, config, options.format, resume)


def _backfill(spark: SparkSession, options: Options, config: Config) -> None:
    """Backfill each past day using only the uploads available as of that day."""
    backfill(
        spark,
        options.source,
        options.workspace,
        config,
        options.first_day,
        options.format,
    )


def _export_csv(spark: SparkSession, options: Options, config: Config) -> None:
    """Export the curated tables to CSV and verify that they can be read back."""
    export_csv(spark, options.curated, options.destination)


def _merge_uploads(spark: SparkSession, options: Options, config: Config) -> None:
    """Incrementally merge new uploads into the delivery table."""
    upload_dates = date_range(config.first_upload, config.today)
    incremental.merge_uploads(
        read_log(spark, options.source), options.destination, upload_dates, config
    )


def _restate_zones(spark: SparkSession, options: Options, config: Config) -> None:
    """Restate the zone history for dates affected by late-arriving events."""
    log_df = read_log(spark, options.source)
    restated_df = incremental.restate_zone_daily(log_df, options.destination, config)
    changes_df = restated_df.where("change != 'unchanged'")
    TableFolder(spark, options.destination).write("zone_daily_changes", changes_df)


def _stream(spark: SparkSession, options: Options, config: Config) -> None:
    """Run a streaming job that updates a table as log files arrive."""
    start_query = _STREAMS[options.job]
    if options.job == "pacing":
        campaigns_df = distinct_campaigns(spark, options.catalog, config)
        start_query = partial(
            start_query, campaigns=materialize(campaigns_df, "campaigns")
        )
    stream = LogStream(
        spark, options.landing, options.files_per_batch, options.interval
    )
    start_query(stream, options.destination, config).awaitTermination()


def _query(spark: SparkSession, options: Options, config: Config) -> None:
    """Run a named query on the raw tables and write the result to a table of the same name."""
    result_df = get_all_queries()[options.name](spark, options.source, config)
    TableFolder(spark, options.destination, options.format).write(
        options.name, result_df
    )
