"""Formatting of operator-facing alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, printf

from slotwise.functions.categories import look_up
from slotwise.functions.numeric import as_column, round_half_even, round_to_long

# Alert message templates.
ROOT_CAUSE_TEMPLATE = "Pacing at %.2f, zones at %.2f"
FLEET_MESSAGES = {
    "ALERT": "FLEET ALERT: Impressions dropped %d%% vs average",
    "WARNING": "FLEET WARNING: Impressions down %d%% vs average",
}


def format_root_cause(
    pacing_ratio: Column | str, zone_performance: Column | str
) -> Column:
    """Format both performance index factors, rounding first since the formatter rounds half up."""
    return format_string(
        ROOT_CAUSE_TEMPLATE,
        round_half_even(pacing_ratio, 2),
        round_half_even(zone_performance, 2),
    )


def format_fleet_message(level: Column | str, trend: Column | str) -> Column:
    """Format the traffic drop message, returning null for levels that have no template."""
    drop_pct = round_to_long((1 - as_column(trend)) * 100)
    return printf(look_up(level, FLEET_MESSAGES, None), drop_pct)
