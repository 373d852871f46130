"""Ad and zone classification, and categorical feature encoding for the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    regexp_extract,
    trim,
    try_element_at,
    when,
)

from slotwise.functions.numeric import as_column

# Maps screen keywords in zone names to categories, in priority order.
SCREEN_CATEGORIES = {
    "home": "home",
    "tv": "tv",
    "movie": "movies",
    "fb": "fb",
    "boarding": "boarding",
    "seatback": "seatback",
    "map": "map",
    "music": "music",
    "games": "games",
    "shopping": "shopping",
    "welcome": "welcome",
}
OTHER_CATEGORY = "other"
CATEGORY_INDICATORS = {
    f"cat_{category}": category
    for category in sorted([*SCREEN_CATEGORIES.values(), OTHER_CATEGORY])
}

# Feature encodings for goal and revenue types; all other values are encoded as 0.
GOAL_CODES = {"consideration": 1}
REVENUE_CODES = {"paid": 2, "partner": 1}


def look_up(
    key: Column | str, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up ``key`` in a small literal map, returning ``default`` for null or unknown keys."""
    key = as_column(key)
    cases = (when(key == name, value) for name, value in mapping.items())
    return coalesce(*cases, lit(default))


def is_video(campaign_type: Column | str) -> Column:
    """Check if the trimmed campaign type from the log is video, ignoring case. Never null."""
    return lower(trim(campaign_type)).eqNullSafe("video")


def is_clickable(video_flag: Column | str, goal_type: Column | str) -> Column:
    """Check if an ad is clickable, meaning non-video with a consideration goal. Never null."""
    return ~as_column(video_flag) & as_column(goal_type).eqNullSafe("consideration")


def leftmost_zone_category(zone_name: Column | str) -> Column:
    """Categorize a zone name by its leftmost screen keyword: ``TV_Home`` maps to ``tv``."""
    keyword = regexp_extract(lower(zone_name), "|".join(SCREEN_CATEGORIES), 0)
    return coalesce(try_element_at(_screen_map(), keyword), lit(OTHER_CATEGORY))


def highest_priority_zone_category(zone_name: Column | str) -> Column:
    """Categorize a zone name by its highest-priority keyword: ``TV_Home`` maps to ``home``."""
    name = lower(zone_name)
    cases = (
        when(name.contains(keyword), category)
        for keyword, category in SCREEN_CATEGORIES.items()
    )
    return coalesce(*cases, lit(OTHER_CATEGORY))


def category_indicators(category: Column | str) -> dict[str, Column]:
    """One-hot encode the zone category as one 0/1 column per category."""
    category = as_column(category)
    return {
        name: category.eqNullSafe(value).cast("int")
        for name, value in CATEGORY_INDICATORS.items()
    }


def encode_goal_type(goal_type: Column | str) -> Column:
    """Encode a cleaned goal type as a numeric feature."""
    return look_up(goal_type, GOAL_CODES, 0)


def encode_revenue_type(revenue_type: Column | str) -> Column:
    """Encode a cleaned revenue type as a numeric feature."""
    return look_up(revenue_type, REVENUE_CODES, 0)


def _screen_map() -> Column:
    return create_map(
        *(lit(text) for entry in SCREEN_CATEGORIES.items() for text in entry)
    )
