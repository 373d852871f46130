"""Planning tables derived from capacity: supply, priorities, allocation edges and monitoring.

The planner takes a capacity table rather than a model, so it works with both model forecasts and
the moving-average baseline.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from slotwise.operators import (
    allocation,
    completion_features,
    monitoring,
    pacing,
    priority,
    supply,
)
from slotwise.operators.rollups import BY_CAMPAIGN, BY_DELIVERY, BY_ZONE
from slotwise.plans.facts import Facts
from slotwise.sources.scratch import materialize


class Planner:
    """Builds one day's planning tables. ``capacity`` needs ``zone_name`` and ``daily_capacity``."""

    def __init__(self, facts: Facts, capacity: DataFrame) -> None:
        self.facts = facts
        self.config = facts.config
        outlook = supply.build_zone_outlook(
            facts.traffic.delivery(BY_ZONE), capacity, self.config.today
        )
        self._booked = supply.build_placement_outlook(
            facts.placements, materialize(outlook, "outlook")
        )

    @classmethod
    def without_model(cls, facts: Facts) -> Planner:
        """Create a planner that uses the moving-average baseline capacity."""
        return cls(facts, facts.traffic.baseline_capacity())

    @cached_property
    def supply(self) -> DataFrame:
        """Every campaign with the capacity and performance of its zones."""
        return supply.with_campaign_supply(self.facts.campaigns, self._booked)

    def first_scores(self) -> DataFrame:
        """Compute priority scores without pacing. These are used as allocation weights."""
        return priority.compute_priority_scores(
            self.facts.campaigns, self.supply, self.config.scoring
        )

    def second_scores(self, pacing_df: DataFrame | None = None) -> DataFrame:
        """Compute pacing-adjusted priority scores; pass ``pacing_df`` if already computed."""
        campaigns = self.facts.campaigns
        pacing_df = self._paced(campaigns) if pacing_df is None else pacing_df
        return priority.compute_priority_scores(
            campaigns, self.supply, self.config.scoring, pacing_df
        )

    def edges(self) -> DataFrame:
        """Build the campaign-zone edges of the day's allocation problem."""
        return allocation.allocation_edges(self._booked, self.first_scores())

    def monitored(self) -> DataFrame:
        """Return monitored campaigns with unrounded pacing, catch-up and severity metrics."""
        catch_up_df = monitoring.with_catch_up(
            self._paced(self.supply), self.config.today
        )
        return monitoring.with_severity(catch_up_df, self.config.thresholds)

    def live_features(self, monitored: DataFrame) -> DataFrame:
        """Build the completion model's serving features for the :meth:`monitored` campaigns."""
        traffic = self.facts.traffic
        per_flight_rates = completion_features.compute_campaign_per_flight_rate(
            traffic.delivery(BY_DELIVERY), traffic.fleet_daily, self.config.today
        )
        return completion_features.live_features(monitored, per_flight_rates)

    def _paced(self, campaigns: DataFrame) -> DataFrame:
        delivery = self.facts.traffic.delivery(BY_CAMPAIGN)
        return pacing.campaign_pacing(campaigns, delivery, self.config)
