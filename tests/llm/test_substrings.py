"""Test substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from slotwise.llm.substrings import remove_repeated_spans, deduplicate_substrings
from tests.building import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    results = Counter()
    for doc_id, text in rows:
        candidates = enumerate(get_ngrams(text) if doc_id is not None else [])
        removed_positions = {
            i + offset
            for i, ngram in candidates
            if min_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        remaining_words = tuple(
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        )
        results[
            doc_id,
            len(split_words(text)),
            len(removed_positions),
            tuple(sorted(removed_positions)),
            remaining_words,
        ] += 1
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, partitions: int
) -> None:
    def to_result_tuple(row) -> tuple:
        assert all(
            a.start + a.length < b.start for a, b in zip(row.repeats, row.repeats[1:])
        )
        removed_positions = tuple(
            span.start + offset for span in row.repeats for offset in range(span.length)
        )
        return (
            row.doc_id,
            row.n_words,
            row.n_removed,
            removed_positions,
            tuple(split_words(row.text)),
        )

    docs = with_conflicting_columns(documents(spark, rows, partitions))
    assert Counter(
        map(to_result_tuple, remove_repeated_spans(docs, window).collect())
    ) == brute_force(rows, window)


@pytest.mark.parametrize("partitions", [1, 9])
def test_detects_repeated_spans_at_every_alignment(spark, partitions):
    rows = []
    for shift in range(27):
        for length in (49, 50, 51, 130):
            passage = prose((shift, length), length)
            for prefix_length in (shift, (7 * shift) % 31):
                text = f"{prose(len(rows), prefix_length)} {passage} {prose(-len(rows), shift % 3)}"
                rows.append((len(rows), text))
    assert_matches_brute_force(spark, rows, 50, partitions)


@pytest.mark.parametrize("window", [1, 2, 9, 10])
def test_matches_brute_force_with_two_word_vocabulary(spark, sql_settings, window):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng = random.Random(window)
    rows = [
        (
            rng.choice([None, *range(-40, 40)]),
            " ".join(rng.choices("ab", k=rng.randrange(30))),
        )
        for _ in range(90)
    ]
    assert_matches_brute_force(spark, rows + rows[:10], window, partitions=5)


def test_detects_repeated_span_when_earlier_document_shares_only_anchor(spark):
    passage = prose("passage", 60).split()
    rows = [
        (1, " ".join([*passage[:49], prose(1, 40)])),
        (2, " ".join([*passage[25:], prose(2, 40)])),
        *((doc_id, " ".join(passage)) for doc_id in (3, 4)),
    ]
    results = index_by_key(remove_repeated_spans(documents(spark, rows, 4)), "doc_id")
    assert [results[doc_id].n_removed for doc_id in (1, 2, 3, 4)] == [0, 0, 0, 60]


def test_handles_frequent_spans_long_texts_and_edge_cases(spark):
    common_passage = prose("common", 60)
    long_text = prose("long", 350_000)
    rows = [
        (i, f"{prose(i, i % 40)}\n{common_passage}\t{prose(-i, i % 7)}")
        for i in range(400)
    ]
    rows += [
        (500, long_text),
        (501, f"{prose(0, 9)} {long_text[-900:]}"),
        (502, "spam " * 300),
    ]
    rows += [(503, "spam " * 70), (504, f"{prose(504, 55)} x {prose(504, 55)}")]
    rows += [
        (boundary_id, common_passage)
        for boundary_id in (-(2**63), 1 - 2**63, 2**63 - 1)
    ]
    assert_matches_brute_force(
        spark, [*rows, *enumerate(EDGE_CASE_TEXTS * 2, start=600)], 50, 4
    )


def test_dedup_preserves_remaining_text_and_schema(spark):
    passage = prose("passage", 50)
    rows = [
        (1, f" {passage}\n"),
        (2, f"é\n\n{passage} b\tc "),
        (3, f"a {passage}"),
        (4, passage),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (5, None), (6, " ")]))
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in index_by_key(deduplicated_df, "doc_id").items()
    } == {
        1: (rows[0][1], len(passage) + 2),
        2: ("é\n\nb\tc ", 7),
        3: ("a", 1),
        5: (None, 0),
        6: (" ", 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
