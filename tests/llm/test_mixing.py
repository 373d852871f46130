"""Tests that data mixing targets match reference water-filling and samples match their targets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from slotwise.llm.mixing import cycling_weights, fixed_weights, plan_mix, water_fill
from tests.building import index_by_key, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

# Sorted by code point, which differs from UTF-16 order for the last two names.
SOURCES = ["", "B", "a", "hot", "é", "～", "😀", None]
WEIGHTS = dict(zip(SOURCES, [5, 2, 1] * 3))


def reference_targets(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    targets, uncapped, remaining = {}, set(sizes), budget * sum(sizes.values())
    while True:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not capped:
            return {name: float(target) for name, target in (targets | shares).items()}
        targets, uncapped, remaining = (
            targets | capped,
            uncapped - set(capped),
            remaining - sum(capped.values()),
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 2500 + ["a"] * 3100 + rng.choices(SOURCES, k=2000)
    random_rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), "en", source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-1 - i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *random_rows,
        *random_rows[-30:],
        *edge_case_rows,
        (None, "no id", "en", "B"),
        (-99, "w " * 9000, "en", "a"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        with_conflicting_columns(documents(spark, rows)),
        cycling_weights((5, 2, 1)),
        1.5,
    )


def test_sampled_source_sizes_approximate_water_filling_targets(mix, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    shares = mix.shares().collect()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes, WEIGHTS, Fraction(3, 2), 2)
    assert 0 < sum(targets[name] == 2 * sizes[name] for name in SOURCES) < len(SOURCES)

    assert Counter(row[:2] for row in shares) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in shares:
        assert row[2:4] == (sizes[row.source], pytest.approx(targets[row.source]))
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.002)


def test_mix_repeats_each_row_by_its_copy_count(mix):
    expected = Counter()
    for row in mix.shares().collect():
        expected[row.doc_id] += row.copies
    mixed_df = mix.documents()
    assert mixed_df.dtypes == mix.docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_sample_depends_on_seed_but_not_partitioning(spark, sql_settings, mix, rows):
    def collect_shares(seed: int) -> Counter:
        docs_df = documents(spark, rows[::-1], partitions=7)
        return Counter(
            plan_mix(docs_df, fixed_weights(WEIGHTS), 1.5, seed=seed).shares().collect()
        )

    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        Counter(mix.shares().collect())
        == collect_shares(seed=0)
        != collect_shares(seed=1)
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(0, [0, 0, 0]), (0.5, [20, 200, 385]), (9, [20, 200, 2000])],
    ids=["nothing", "caps in turn", "beyond all caps"],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, budget, expected):
    source_rows = [
        ("a", 10, 8.0),
        ("b", 100, 1.0),
        ("c", 1000, 1.0),
        ("d", 100, 0.0),
        ("e", 0, 5.0),
    ]
    sources_df = make_df(
        spark, "source string, source_size bigint, weight double", source_rows
    )
    targets = index_by_key(water_fill(sources_df, budget, max_epochs=2), "source")
    assert [targets[name].target for name in "abcde"] == pytest.approx(
        [*expected, 0, 0]
    )


@pytest.mark.parametrize(
    "wordless", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_produces_empty_mix(spark, wordless):
    mix = plan_mix(documents(spark, wordless), cycling_weights((5, 2, 1)), 1.5)
    assert [row[1:5] for row in mix.shares().collect()] == [(0, 0, 0, 0)] * len(
        wordless
    )
    assert mix.documents().collect() == []
