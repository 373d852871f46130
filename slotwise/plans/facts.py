"""Input tables for training and planning, and the feature tables derived from them.

Inputs are loaded from the curated tables, or built from the raw tables with one scan of the log.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotwise.config import Config
from slotwise.operators import (
    capacity_features,
    catalog,
    completion_features,
    demand,
    evaluation,
    rollups,
    supply,
    zone_history,
)
from slotwise.operators.labels import (
    filter_finished_campaigns,
    label_completed_campaigns,
)
from slotwise.operators.rollups import BY_CAMPAIGN, BY_PLACEMENT, BY_ZONE, Grain
from slotwise.session import run_concurrently
from slotwise.sources.raw import read_log, read_sources
from slotwise.sources.schemas import BOOKING_SCHEMAS, CURATED_SCHEMAS
from slotwise.sources.scratch import materialize, new_scratch_tables
from slotwise.sources.tables import TableFolder


@dataclass(frozen=True)
class Traffic:
    """Aggregates derived from the event log.

    ``sums`` holds daily impressions at one or more grains, coarsest first. Callers reading the raw
    log specify the grains they need, since coarser grains are much cheaper to store and read.
    """

    config: Config
    sums: Mapping[Grain, DataFrame]
    fleet_daily: DataFrame

    @classmethod
    def from_raw(
        cls, spark: SparkSession, source: str, config: Config, *grains: Grain
    ) -> Traffic:
        """Aggregate impressions at the given grains and count aircraft in one scan of the log."""
        rollup_dfs = rollups.roll_up_log(
            read_log(spark, source),
            config,
            [*grains, rollups.BY_FLIGHT],
            ["served_impressions"],
        )
        # Using a literal lets Spark drop the carrier from downstream shuffle keys.
        carrier = {"icao_airline": lit(config.carrier)}
        *sums, flights = (
            df.withColumns(carrier) if "icao_airline" in df.columns else df
            for df in rollup_dfs
        )
        fleet_daily = rollups.compute_fleet_size(rollups.filter_valid_dates(flights))
        return cls(config, dict(zip(grains, sums, strict=True)), fleet_daily)

    def delivery(self, grain: Grain) -> DataFrame:
        """Return impressions with valid event dates, at the given grain or a finer one."""
        return rollups.filter_valid_dates(self.sums[self._coarsest_with(grain)])

    @cached_property
    def zone_daily(self) -> DataFrame:
        """Daily impressions per zone, with campaign counts if the grain includes campaigns."""
        return rollups.zone_daily(self.delivery(BY_ZONE), self._coarsest_with(BY_ZONE))

    @cached_property
    def lifetime(self) -> DataFrame:
        """Lifetime impressions per campaign, including events with invalid dates.

        Covers at least all finished campaigns.
        """
        df = self.sums[self._coarsest_with(BY_CAMPAIGN)]
        return rollups.served_per_campaign(df, "total_served_impressions")

    @cached_property
    def rates(self) -> DataFrame:
        """Impressions per flight for each zone and day."""
        return zone_history.zone_rates(self.zone_daily, self.fleet_daily)

    @cached_property
    def campaign_daily(self) -> DataFrame:
        """Daily impressions per campaign."""
        return rollups.campaign_daily(self.delivery(BY_CAMPAIGN))

    @cached_property
    def history(self) -> DataFrame:
        """Training rows per zone and day, with their history features."""
        return capacity_features.build_history_features(
            self.rates, self.config.min_training_days
        )

    def split_history(self) -> DataFrame:
        """Return :attr:`history` rows with their moving average and a time-based split."""
        df = self.history.select(
            *evaluation.ZONE_DAY_KEY,
            "total_impression_cnt",
            "rolling_mean_7d",
            "target",
        )
        return capacity_features.with_time_split(
            materialize(df, "history"), self.config.train_share
        )

    def baseline_holdout(self) -> DataFrame:
        """Return the moving-average baseline forecasts for the holdout dates."""
        return evaluation.baseline_holdout(self.split_history())

    def baseline_capacity(self) -> DataFrame:
        """Forecast tomorrow's capacity using the moving-average baseline."""
        return supply.baseline_capacity(
            self.rates, self.fleet_daily, self.config.tomorrow
        )

    def require_campaign_counts(self) -> None:
        """Raise ``ValueError`` if :attr:`zone_daily` lacks per-zone campaign counts."""
        if self._coarsest_with(BY_ZONE) == BY_ZONE:
            raise ValueError(
                "the log was summed by zone, which hides each zone's campaigns"
            )

    def _coarsest_with(self, keys: Grain) -> Grain:
        for grain in self.sums:
            if set(keys) <= set(grain):
                return grain
        raise ValueError(f"the log was not summed by {', '.join(keys)}")


@dataclass(frozen=True)
class CuratedTraffic(Traffic):
    """Traffic backed by tables precomputed by the curation job."""

    tables: Mapping[str, DataFrame]

    @cached_property
    def zone_daily(self) -> DataFrame:
        return self.tables["zone_daily"]

    @cached_property
    def lifetime(self) -> DataFrame:
        return self.tables["completed_labeled"].select(
            "campaign_id", "total_served_impressions"
        )


def read_bookings(
    spark: SparkSession, source: str, config: Config
) -> tuple[DataFrame, DataFrame]:
    """Read distinct campaigns and booked (campaign, zone name) pairs from the raw catalog."""
    raw_tables = read_sources(spark, source)
    placements = materialize(
        catalog.get_booked_zone_names(raw_tables, config), "placements"
    )
    return (
        materialize(
            catalog.get_booked_campaigns(raw_tables, placements, config), "campaigns"
        ),
        placements.dropna(),
    )


@dataclass(frozen=True)
class Facts:
    """Traffic aggregates and booking tables.

    ``campaigns`` has one row per campaign; ``placements`` has one per booked campaign and zone name.
    """

    traffic: Traffic
    campaigns: DataFrame
    placements: DataFrame

    @classmethod
    def from_raw(
        cls, spark: SparkSession, source: str, config: Config, *grains: Grain
    ) -> Facts:
        """Concurrently read the bookings and aggregate the log to the given grains."""
        traffic, (campaigns, placements) = run_concurrently(
            spark,
            partial(Traffic.from_raw, spark, source, config, *grains),
            partial(read_bookings, spark, source, config),
        )
        return cls(traffic, campaigns, placements)

    @classmethod
    def from_curated(cls, curated: TableFolder, config: Config) -> Facts:
        """Load the tables written by the curation job."""
        tables = {
            name: curated.read(name, schema) for name, schema in CURATED_SCHEMAS.items()
        }
        if all(map(curated.has, BOOKING_SCHEMAS)):
            plans, placements = (
                curated.read(*spec) for spec in BOOKING_SCHEMAS.items()
            )
        else:
            # Curated data produced by other tools lacks the two booking tables.
            bookings = catalog.build_booking_tables(tables["campaigns_cleaned"])
            plans, placements = (
                new_scratch_tables(curated.spark, "booked").write_all(bookings).values()
            )
        campaigns = catalog.with_campaign_rates_and_status(plans, config.today)
        placements = placements.dropna()
        sums = {rollups.BY_DELIVERY: tables["campaign_delivery"]}
        traffic = CuratedTraffic(config, sums, tables["fleet_daily"], tables)
        return cls(traffic, campaigns, placements)

    @property
    def config(self) -> Config:
        """The run configuration."""
        return self.traffic.config

    def daily_demand(self) -> DataFrame:
        """Compute each campaign's outstanding demand for every logged day on which it runs."""
        traffic = self.traffic
        return demand.daily_demand(
            self.campaigns, traffic.campaign_daily, traffic.fleet_daily, self.config
        )

    def zone_demand(self) -> DataFrame:
        """Compute demand per zone for every logged day."""
        return demand.zone_demand(self.daily_demand(), self.placements)

    def capacity_features(self) -> DataFrame:
        """Build the capacity model's training table."""
        self.traffic.require_campaign_counts()
        return capacity_features.build_training_features(
            self.traffic.history, self.zone_demand()
        )

    def split_capacity_features(self) -> DataFrame:
        """Materialize the capacity model's training table and add a time-based split."""
        features = materialize(self.capacity_features(), "capacity-features")
        return capacity_features.with_time_split(features, self.config.train_share)

    def serving_features(self, days: Sequence[date] = ()) -> DataFrame:
        """Build the capacity model's serving features for ``days`` (default: tomorrow)."""
        self.traffic.require_campaign_counts()
        days = days or [self.config.tomorrow]
        outstanding = demand.compute_outstanding_demand(
            self.campaigns, self.traffic.delivery(BY_CAMPAIGN), days
        )
        return capacity_features.serving_features(
            self.traffic.rates, demand.zone_demand(outstanding, self.placements), days
        )

    @cached_property
    def finished_daily(self) -> DataFrame:
        """Daily impressions per finished campaign, materialized for reuse by the snapshots."""
        finished_ids = filter_finished_campaigns(
            self.campaigns, self.config.today
        ).select("campaign_id")
        daily_delivery = self.traffic.campaign_daily.join(
            finished_ids, "campaign_id", "left_semi"
        )
        return materialize(daily_delivery, "finished-days")

    def snapshots(self) -> DataFrame:
        """Build snapshots of each finished campaign at 10% intervals of its duration."""
        completed = label_completed_campaigns(
            self.traffic.lifetime, self.campaigns, self.config.today
        )
        return completion_features.lifecycle_snapshots(
            completed, self.campaigns, self.finished_daily
        )

    def snapshots_per_flight(self) -> DataFrame:
        """Return the snapshots with impressions per flight added."""
        return completion_features.with_snapshot_per_flight_rate(
            self.snapshots(), self.finished_daily, self.traffic.fleet_daily
        )

    @cached_property
    def stored_snapshots(self) -> DataFrame:
        """:meth:`snapshots_per_flight`, materialized for reuse when computing zone performance."""
        return materialize(self.snapshots_per_flight(), "snapshots")

    def baseline_completion_features(self) -> DataFrame:
        """Build :meth:`completion_features` using the moving-average baseline.

        The baseline holdout and the snapshots are computed concurrently.
        """
        spark = self.campaigns.sparkSession
        holdout, _ = run_concurrently(
            spark, self.traffic.baseline_holdout, lambda: self.stored_snapshots
        )
        return self.completion_features(holdout)

    def completion_features(self, holdout: DataFrame) -> DataFrame:
        """Build the completion model's training table, with zone performance from ``holdout``."""
        delivery = self.traffic.delivery(BY_PLACEMENT)
        return completion_features.training_features(
            completion_features.with_snapshot_zpr(
                self.stored_snapshots, delivery, holdout
            )
        )
