"""Curation job: builds the six tables used by downstream jobs from the raw log and catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from slotwise.config import Config
from slotwise.functions.numeric import fill_null
from slotwise.operators import audits, catalog, fleet, labels, rollups
from slotwise.operators.joins import union_all
from slotwise.operators.rollups import BY_DELIVERY, BY_FLIGHT
from slotwise.plans.reporting import logger, publish_reports
from slotwise.session import run_concurrently
from slotwise.sources.raw import read_log, read_sources
from slotwise.sources.schemas import CURATED_SCHEMAS, column_names
from slotwise.sources.scratch import leaves_no_scratch, materialize
from slotwise.sources.tables import TableFolder

_GRAINS = (BY_DELIVERY, BY_FLIGHT)
_IMPRESSION_COLUMNS = (
    "total_impression_cnt",
    "served_impressions",
    "total_impressions",
    "total_served_impressions",
)


@leaves_no_scratch
def curate(
    spark: SparkSession,
    source: str,
    curated: str,
    config: Config,
    table_format: str = "parquet",
    uploads: Sequence[DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the six tables in the ``curated`` folder and return the written tables.

    The log is scanned once, or skipped if ``uploads`` from :func:`sum_uploads` is provided. Also
    writes the deduplicated booking tables and ``campaign_exclusions``, a report of the campaigns
    excluded by each scope rule.
    """
    raw_tables = read_sources(spark, source)
    folder = TableFolder(spark, curated, table_format)

    def aggregate_log() -> list[DataFrame]:
        if uploads is None:
            return rollups.roll_up_log(raw_tables["ad_events"], config, _GRAINS)
        return [
            rollups.roll_up_as_of(*pair, config.today)
            for pair in zip(uploads, _GRAINS, strict=True)
        ]

    def write_catalog() -> tuple[DataFrame, DataFrame]:
        placements = materialize(
            catalog.build_campaign_placements(raw_tables, config), "placements"
        )
        exclusions = audits.campaign_exclusions(placements, config)
        cleaned = folder.write(
            "campaigns_cleaned", catalog.campaigns_cleaned(placements, config)
        )
        bookings, _ = run_concurrently(
            spark,
            partial(folder.write_all, catalog.build_booking_tables(cleaned)),
            partial(publish_reports, folder, {"campaign_exclusions": exclusions}),
        )
        return cleaned, bookings["campaign_plans"]

    (delivery, flights), (cleaned, campaigns) = run_concurrently(
        spark, aggregate_log, write_catalog
    )
    fleet_daily = rollups.fleet_daily(rollups.filter_valid_dates(flights))
    campaign_totals = labels.merge_renamed_campaigns(
        rollups.aggregate_campaign_totals(delivery)
    )
    tables = {
        "zone_daily": rollups.zone_daily(rollups.filter_valid_dates(delivery)),
        "campaign_delivery": rollups.lower_revenue_type(
            rollups.filter_valid_dates(delivery)
        ),
        "fleet_daily": fleet_daily,
        "fleet_metrics": fleet.fleet_metrics(fleet_daily, config.thresholds),
        "completed_labeled": labels.label_completed_campaigns(
            campaign_totals, campaigns, config.today
        ),
    }
    written_tables = {"campaigns_cleaned": cleaned, **folder.write_all(tables)}
    if written_tables["fleet_daily"].isEmpty():
        logger.warning(
            "carrier %r has no events within the configured dates", config.carrier
        )
    return written_tables


def sum_uploads(spark: SparkSession, source: str, config: Config) -> list[DataFrame]:
    """Aggregate the log by upload day in one scan.

    The result lets :func:`curate` run as of any date up to today.
    """
    grains = [rollups.with_upload_day(grain) for grain in _GRAINS]
    return rollups.roll_up_log(read_log(spark, source), config, grains)


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row, campaign and impression counts and date range, where applicable."""
    return union_all(_summarize_table(name, df) for name, df in tables.items())


def export_csv(
    spark: SparkSession, curated: str, destination: str
) -> dict[str, DataFrame]:
    """Export the curated tables to CSV with headers, then read them back with their schemas.

    Raises ``ValueError`` if an exported table has an unexpected header or row count.
    """
    parquet_folder = TableFolder(spark, curated)
    csv_folder = TableFolder(spark, destination, "csv")

    def export_table(name: str, schema: str) -> DataFrame:
        source_df = parquet_folder.read(name, schema)
        csv_folder.write(name, source_df)
        return read_validated_csv(csv_folder, name, source_df.count())

    tasks = (
        partial(export_table, name, schema) for name, schema in CURATED_SCHEMAS.items()
    )
    return dict(zip(CURATED_SCHEMAS, run_concurrently(spark, *tasks), strict=True))


def read_validated_csv(folder: TableFolder, name: str, expected_rows: int) -> DataFrame:
    """Read a curated table from CSV, validating its header and row count."""
    schema = CURATED_SCHEMAS[name]
    header = folder.read(name).columns
    if header != column_names(schema):
        raise ValueError(f"{name} has the header {header}, not {column_names(schema)}")
    df = folder.read(name, schema)
    if (row_count := df.count()) != expected_rows:
        raise ValueError(f"{name} has {row_count} rows, not {expected_rows}")
    return df


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    columns, null_col = df.columns, lit(None)
    campaign_count = (
        count_distinct("campaign_id") if "campaign_id" in columns else null_col
    )
    event_date = col("event_date") if "event_date" in columns else null_col.cast("date")
    impression_columns = [column for column in _IMPRESSION_COLUMNS if column in columns]
    impressions = (
        fill_null(F.sum(impression_columns[0]), 0) if impression_columns else null_col
    )
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        campaign_count.cast("bigint").alias("campaigns"),
        impressions.cast("bigint").alias("impressions"),
        F.min(event_date).alias("first_date"),
        F.max(event_date).alias("last_date"),
    )
