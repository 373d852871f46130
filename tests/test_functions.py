"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import lit

from slotwise.functions import categories, dates, messages, numeric
from tests.building import make_df


def evaluate(spark, schema, rows, *columns):
    result = make_df(spark, schema, rows).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in result]


def test_event_date_requires_valid_yyyymmdd_prefix(spark):
    # The malformed timestamps are synthetic test data.
    cases = {
        "20250410120000": date(2025, 4, 10),
        "20250410": date(2025, 4, 10),
        "20240229 anything": date(2024, 2, 29),
        "00010101": date(1, 1, 1),
        "20250229120000": None,
        "20251340120000": None,
        "00000101": None,
        "2025041": None,
        "2025041T": None,
        " 20250410": None,
        "2025-04-10": None,
        "２０２５０４１０": None,
        "": None,
        None: None,
    }
    parsed = evaluate(
        spark, "t string", [[text] for text in cases], dates.event_date("t")
    )
    assert parsed == list(cases.values())


def test_days_between_preserves_null_and_applies_lower_bound(spark):
    start, end = date(2025, 1, 1), date(2025, 1, 10)
    rows = [(start, end), (start, start), (end, start), (None, start)]
    days = evaluate(
        spark, "a date, b date", rows, dates.days_between("a", "b", at_least=1)
    )
    assert days == [9, 1, 1, None]


def test_week_starts_on_monday(spark):
    rows = [
        [date(2025, 5, 2)],
        [date(2025, 5, 3)],
        [date(2025, 6, 1)],
        [date(2025, 6, 2)],
    ]
    features = evaluate(spark, "d date", rows, *dates.calendar_features("d").values())
    assert features == [(4, 0, 5), (5, 1, 5), (6, 1, 6), (0, 0, 6)]


def test_video_match_ignores_case_and_spaces_but_goal_match_is_exact(spark):
    rows = [
        (" Video ", "consideration"),
        (None, "consideration"),
        ("banner", "Consideration"),
    ]
    is_video = categories.is_video("kind")
    flags = evaluate(
        spark,
        "kind string, goal string",
        rows,
        is_video,
        categories.is_clickable(is_video, "goal"),
    )
    assert flags == [(True, False), (False, True), (False, False)]


def test_zone_category_uses_leftmost_match_for_training_and_highest_priority_for_serving(
    spark,
):
    cases = {
        "TV_Home": ("tv", "home"),
        "Movie_1": ("movies", "movies"),
        "Welcome_Bitmap": ("welcome", "map"),
        "xyz": ("other", "other"),
        None: ("other", "other"),
    }
    category_cols = categories.leftmost_zone_category(
        "name"
    ), categories.highest_priority_zone_category("name")
    names = [[name] for name in cases]
    assert evaluate(spark, "name string", names, *category_cols) == list(cases.values())


def test_at_most_one_category_indicator_is_set(spark):
    indicators = categories.category_indicators("c")
    rows = [["tv"], ["unheard of"], [None]]
    result = evaluate(
        spark, "c string", rows, indicators["cat_tv"], sum(indicators.values())
    )
    assert result == [(1, 1), (0, 0), (0, 0)]


def test_unknown_and_null_types_are_encoded_as_zero(spark):
    rows = [
        ("consideration", "paid"),
        ("awareness", "partner"),
        (None, "house"),
        ("", None),
    ]
    encoded_cols = categories.encode_goal_type("goal"), categories.encode_revenue_type(
        "revenue"
    )
    result = evaluate(spark, "goal string, revenue string", rows, *encoded_cols)
    assert result == [(1, 2), (0, 1), (0, 0), (0, 0)]


def test_rounds_half_to_even(spark):
    rows = [[0.125], [0.375], [1.005], [-0.125], [None]]
    rounded = evaluate(spark, "x double", rows, numeric.round_half_even("x", 2))
    assert rounded == [0.12, 0.38, 1.0, -0.12, None]
    rows = [[0.5], [1.5], [2.5], [1e300]]
    assert evaluate(spark, "x double", rows, numeric.round_to_long("x")) == [
        0,
        2,
        2,
        None,
    ]


def test_safe_divide_returns_default_unless_divisor_is_positive(spark):
    rows = [[4], [0], [-1], [None]]
    assert evaluate(spark, "d int", rows, numeric.safe_divide(lit(1), "d", 7.0)) == [
        0.25,
        7,
        7,
        7,
    ]


def test_clip_preserves_null(spark):
    rows = [[-1.0], [2.0], [9.0], [None]]
    assert evaluate(spark, "x double", rows, numeric.clip("x", 0.0, 5.0)) == [
        0.0,
        2.0,
        5.0,
        None,
    ]


def test_root_cause_rounds_before_formatting(spark):
    rows = [(0.4004, 0.5147), (0.125, 1234.5)]
    assert evaluate(
        spark, "p double, z double", rows, messages.format_root_cause("p", "z")
    ) == [
        "Pacing at 0.40, zones at 0.51",
        "Pacing at 0.12, zones at 1234.50",
    ]
