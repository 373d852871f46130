"""Run configuration: the run date, carrier and business rules.

The package never reads the system clock, so a run is fully determined by its input tables and
``Config``.
"""

from __future__ import annotations

from dataclasses import dataclass, is_dataclass, replace
from datetime import date, timedelta
from typing import TypeVar

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that map ratios to statuses, bands and alerts."""

    under_pacing: float = 0.9
    over_pacing: float = 1.1
    critical_index: float = 0.5
    warning_index: float = 0.8
    watch_index: float = 1.0
    medium_confidence_pct: float = 70.0
    high_confidence_pct: float = 95.0
    conflict_pct: float = 90.0
    trend_down: float = 0.95
    trend_up: float = 1.05
    fleet_alert: float = 0.85
    fleet_warning: float = 0.95


@dataclass(frozen=True)
class Scoring:
    """Priority score weights. Revenue and goal types not listed here have a weight of 1."""

    points_per_component: float = 20.0
    points_per_plan_covered: float = 10.0
    paid_weight: float = 3.0
    partner_weight: float = 2.0
    consideration_weight: float = 1.2


@dataclass(frozen=True)
class Pricing:
    """Convergence and parallelism settings for the allocation's price iteration.

    The iteration converges once the relative gap between the upper bound and the objective value is
    within ``target_gap``, and raises an error if ``max_sweeps`` passes over the bookings are not
    enough. ``edges_per_task`` controls the task count and affects results only by rounding error.
    """

    target_gap: float = 0.02
    max_sweeps: int = 2000
    edges_per_task: int = 100_000

    def __post_init__(self) -> None:
        if self.target_gap <= 0 or min(self.max_sweeps, self.edges_per_task) < 1:
            raise ValueError(
                "target_gap, max_sweeps and edges_per_task must be positive"
            )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a gradient-boosted tree model.

    Training stops early after ``patience`` consecutive trees fail to improve the validation loss.
    """

    loss: str
    max_trees: int
    depth: int
    min_leaf_rows: int
    patience: int
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.max_trees, self.patience) < 1:
            raise ValueError("max_trees and patience must be positive")


@dataclass(frozen=True)
class Config:
    """Configuration for one carrier and run date. All date bounds are inclusive."""

    today: date
    carrier: str

    # Uploads are read from this date through today.
    first_upload: date = date(2025, 1, 1)
    # Events dated outside this range come from an incorrect aircraft clock. The range also bounds
    # every daily table and every date window partitioned by zone or campaign.
    first_event_date: date = date(2025, 1, 1)
    last_event_date: date = date(2026, 12, 31)
    # An advertiser counts as real if any snapshot in this range marks it so. The end is optional.
    first_advertiser_snapshot: date = date(2025, 1, 1)
    last_advertiser_snapshot: date | None = None
    # Campaigns ending earlier are historical; those ending later are placeholders with no target.
    earliest_campaign_end: date = date(2024, 1, 1)
    latest_campaign_end: date = date(2027, 1, 1)

    min_training_days: int = 30
    train_share: float = 0.8
    folds: int = 5

    thresholds: Thresholds = Thresholds()
    scoring: Scoring = Scoring()
    pricing: Pricing = Pricing()
    capacity_model: Boosting = Boosting(
        loss="squared", max_trees=500, depth=6, min_leaf_rows=5, patience=30
    )
    completion_model: Boosting = Boosting(
        loss="absolute", max_trees=300, depth=4, min_leaf_rows=3, patience=20
    )

    def __post_init__(self) -> None:
        if self.first_event_date > self.last_event_date:
            raise ValueError("first_event_date must not be after last_event_date")
        if not 0 < self.train_share < 1:
            raise ValueError("train_share must lie strictly between 0 and 1")
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")

    @property
    def tomorrow(self) -> date:
        """The target date of the capacity forecast."""
        return self.today + timedelta(days=1)

    @property
    def event_dates(self) -> list[date]:
        """All valid event dates."""
        return date_range(self.first_event_date, self.last_event_date)


def apply_override(settings: Settings, override: str) -> Settings:
    """Return a copy of ``settings`` with an override such as ``thresholds.over_pacing=1.2``."""
    field_path, _, raw_value = override.partition("=")
    field_name, _, nested_path = field_path.partition(".")
    if field_name not in vars(settings):
        raise ValueError(f"{field_name!r} is not one of {', '.join(vars(settings))}")
    current_value = getattr(settings, field_name)
    if is_dataclass(current_value):
        new_value = apply_override(current_value, f"{nested_path}={raw_value}")
    elif nested_path:
        raise ValueError(f"{field_name!r} has no fields")
    elif current_value is None or isinstance(current_value, date):
        new_value = date.fromisoformat(raw_value)
    else:
        new_value = type(current_value)(raw_value)
    return replace(settings, **{field_name: new_value})


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
