"""Tests for fill-in-the-middle: parity with a reference implementation and lossless round trips."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from slotwise.llm.infilling import (
    LINE_UNIT_PATTERN,
    Infilling,
    fill_in_middle,
    restore_text,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sha256,
    with_conflicting_columns,
)

LINE_INFILLING = Infilling(
    100, 30, 7, LINE_UNIT_PATTERN, "<|pre|>", "<|suf|>", "⟦middle⟧"
)


def reference_infilling_example(
    doc_id: int | None, text: str, config: Infilling
) -> tuple:
    units = re.findall(config.unit, text)
    digest = sha256(f"{config.seed}:{doc_id}")
    cut_draw_a, cut_draw_b, rate_draw, form_draw = (
        int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)
    )
    has_sentinel = any(sentinel in text for sentinel in config.marks)
    if doc_id is None or not text or has_sentinel or rate_draw % 100 >= config.rate_pct:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in (cut_draw_a, cut_draw_b))
    parts = ["".join(span) for span in (units[:start], units[end:], units[start:end])]
    prefix, suffix, middle = (
        sentinel + part for sentinel, part in zip(config.marks, parts, strict=True)
    )
    is_spm = form_draw % 100 < config.spm_pct
    form, context = ("spm", suffix + prefix) if is_spm else ("psm", prefix + suffix)
    return doc_id, len(units), form, len(parts[0]), len(parts[2]), context + middle


@pytest.mark.parametrize(
    "infilling", [Infilling(), LINE_INFILLING], ids=["words", "lines"]
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    sentinel_cases = [
        "a <P> b",
        "x<M>",
        "<S",
        "< P> <S <<M M> >",
        "a\n\nb\r\n <|pre| \n",
    ]
    cases = [*EDGE_CASE_TEXTS, *sentinel_cases, prose(0, 40).replace("a ", "a\n")] * 30
    long_texts = [prose(1, 200_000).replace(" ", "\n") + "\n😀" + " " * 100_000] * 4
    rows = [
        *enumerate(cases + long_texts, start=-200),
        *[(2**63 - 1, "a b c"), (None, "a b")] * 2,
    ]
    examples_df = fill_in_middle(
        with_conflicting_columns(documents(spark, rows)), infilling
    )
    actual = examples_df.select(
        "*", restore_text(col("text"), col("form"), infilling)
    ).collect()
    assert_same_rows(
        actual,
        [
            (*reference_infilling_example(doc_id, text or "", infilling), text or "")
            for doc_id, text in rows
        ],
    )
    assert min(Counter(row.form for row in actual).values()) > 20
    assert any(row.n > 200_000 and row.form != "plain" for row in actual)
    assert any(row.middle_chars == 0 for row in actual)


def test_plan_has_single_udf_call_and_no_shuffle(spark):
    examples_df = fill_in_middle(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    restored_df = examples_df.select("*", restore_text(col("text"), col("form")))
    plan = restored_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("over_batch(") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_examples(spark):
    assert fill_in_middle(documents(spark, [])).isEmpty()


def test_rejects_unit_pattern_that_does_not_cover_text(spark):
    with pytest.raises(PythonException, match="does not cover"):
        fill_in_middle(documents(spark, [(1, "a b")]), Infilling(unit=r"\w")).collect()


@pytest.mark.parametrize(
    "settings",
    [
        {"rate_pct": 101},
        {"spm_pct": -1},
        {"unit": r"\w*"},
        {"prefix_mark": ""},
        {"prefix_mark": "<S>"},
        {"prefix_mark": "S"},
        {"prefix_mark": ">x"},
        {"middle_mark": "|M|"},
    ],
    ids=str,
)
def test_rejects_invalid_or_irreversible_settings(settings):
    with pytest.raises(ValueError):
        Infilling(**settings)
