"""Test quality rules against a Python reference and both quality models on held-out documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import reduce
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from slotwise.llm import labelled
from slotwise.llm.arrays import from_binary
from slotwise.llm.labelled import sample_labelled_documents
from slotwise.llm.ngrams import FEATURES, HashedNgrams
from slotwise.llm.quality_classifier import (
    TrainingConfig,
    fit_classifier,
    score_quality,
)
from slotwise.llm.quality_rules import (
    QualityModel,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)
from tests.building import index_by_key, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    to_string_array,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
ZERO_WEIGHT_MODEL = QualityModel(np.zeros(FEATURES, np.float32), 0.0)


def make_labeled_example(doc_id: int) -> tuple[str, int]:
    """Return a text and its class label: 0 for symbols, 1 for good prose, 2 for repeated words."""
    n_words = 25 + doc_id % 90
    if doc_id % 5 == 0:
        return junk(doc_id, n_words), 0
    if doc_id % 5 == 1:
        return (
            " ".join(
                f"{word} {word} {word}" for word in prose(doc_id, n_words).split()
            ),
            2,
        )
    return prose(doc_id, n_words), 1


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(doc_id, make_labeled_example(doc_id)[0]) for doc_id in range(600)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        (doc_id, int(make_labeled_example(doc_id)[1] == 1)) for doc_id in range(400)
    ]
    return make_df(
        spark, LABELS_SCHEMA, [*rows, *rows[:9], (None, 0), (401, None), (9999, 0)]
    )


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(windows)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def combine_hashes(hashes: list[int]) -> int:
    return reduce(lambda acc, x: (acc * 0x9E3779B97F4A7C15 + x) % 2**64, hashes)


def splitmix64(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def plain_shares(text: str | None) -> dict[int, float]:
    """Compute the relative frequency of each hashed feature in a text, one word at a time."""
    words, ngram_hashes, counts = split_words(text), [], Counter([0])
    word_hashes = [
        int.from_bytes(xxhash.xxh3_128_digest(word.encode())[:8], "little")
        for word in words
    ]
    for word in words:
        char_hashes = [splitmix64(ord(char)) for char in f" {word} "]
        for width in (2, 3, 4):
            ngram_hashes += [
                combine_hashes(char_hashes[i : i + width])
                for i in range(len(char_hashes) - width + 1)
            ]
    for first, second in pairwise(word_hashes):
        if first == second:
            counts[1] += 1
        else:
            ngram_hashes.append(splitmix64(combine_hashes([first, second])))
    counts.update(max(hash_value >> 46, 2) for hash_value in word_hashes + ngram_hashes)
    return {feature: count / counts.total() for feature, count in counts.items()}


def test_features_and_scores_match_per_document_reference(spark, corpus, labels):
    cases = [
        *EDGE_CASE_TEXTS,
        "a a b a a",
        *(make_labeled_example(doc_id)[0] for doc_id in range(600, 610)),
    ]
    docs = documents(spark, enumerate(cases))
    id_labels_df = docs.selectExpr("doc_id", "doc_id AS label")
    examples = {
        example.label: example
        for example in sample_labelled_documents(docs, id_labels_df, len(cases), 0)
    }
    model = fit_quality_model(corpus, labels)
    classifier = fit_classifier(corpus, labels)
    assessed = index_by_key(assess_quality(docs, model), "doc_id")
    scored = index_by_key(score_quality(docs, classifier), "doc_id")
    for doc_id, frequencies in enumerate(map(plain_shares, cases)):
        assert dict(zip(*examples[doc_id][:2], strict=True)) == pytest.approx(
            frequencies
        )
        log_odds = model.bias + model.weights[list(frequencies)] @ np.array(
            list(frequencies.values())
        )
        assert assessed[doc_id].probability == pytest.approx(
            1 / (1 + math.exp(-log_odds))
        )
        vector = sum(
            frequency * classifier.vectors[feature]
            for feature, frequency in frequencies.items()
        )
        bad_score, good_score = np.exp(vector @ classifier.output + classifier.bias)
        assert scored[doc_id].score == pytest.approx(
            good_score / (good_score + bad_score), abs=1e-5
        )


def test_streams_features_exceeding_driver_max_result_size(spark, monkeypatch):
    docs = documents(
        spark, [(i, (prose if i % 2 else junk)(i, 8000)) for i in range(60)]
    )
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    monkeypatch.setattr(labelled, "BATCH_BYTES", 1 << 20)
    assert (
        sum(
            2 * example.shares.nbytes
            for example in sample_labelled_documents(docs, labels_df, 60, 0)
        )
        > 4 << 20
    )
    model_with_cache = fit_quality_model(docs, labels_df, epochs=2)

    monkeypatch.setattr(labelled, "_KEPT_BATCHES", 0)
    spark_conf = spark.sparkContext._jsc.sc().conf()
    spark_conf.set("spark.driver.maxResultSize", "2m")
    try:
        model = fit_quality_model(docs, labels_df, epochs=2)
        classifier = fit_classifier(docs, labels_df, TrainingConfig(epochs=2))
    finally:
        spark_conf.remove("spark.driver.maxResultSize")
    assert np.array_equal(model.weights, model_with_cache.weights)
    assert all(
        row.predicted == row.doc_id % 2
        for row in score_quality(docs, classifier).collect()
    )


def test_quality_metrics_match_reference(spark):
    repeated_text = prose("twice", 15)
    cases = [
        *EDGE_CASE_TEXTS,
        prose(1, 19),
        prose(1, 20),
        prose(1, 20),
        f"{repeated_text} {prose(2, 70)} {repeated_text}",
        f"{repeated_text} {prose(2, 69)} {repeated_text}",
        "a " * 8,
        "a " * 9,
        "x\nx\n \n \nx\r\n\nx \nx",
        junk(3, 40) + " <a|b> *",
        f"{prose(4, 400_000)} {repeated_text} {repeated_text}",
    ]
    rows = index_by_key(
        assess_quality(documents(spark, enumerate(cases)), ZERO_WEIGHT_MODEL), "doc_id"
    )
    assert [rows[doc_id][1:7] for doc_id in range(len(cases))] == list(
        map(plain_measures, cases)
    )
    assert all(row.kept != row.base_failed for row in rows.values())


def test_quality_rules_are_accurate_on_held_out_documents(corpus, labels):
    rows = index_by_key(
        assess_quality(corpus, fit_quality_model(corpus, labels)), "doc_id"
    )
    correct = [
        rows[doc_id].kept == (make_labeled_example(doc_id)[1] == 1)
        for doc_id in range(400, 600)
    ]
    assert np.mean(correct) >= 0.99


def test_text_in_unseen_script_is_not_rejected(spark, corpus, labels):
    cyrillic_docs = documents(spark, [(1, prose(0, 300, "да но ли ст ру ка".split()))])
    assert assess_quality(cyrillic_docs, fit_quality_model(corpus, labels)).first().kept
    assert (
        score_quality(cyrillic_docs, fit_classifier(corpus, labels)).first().predicted
        == 1
    )


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng, num_docs = random.Random(0), 2400
    true_probs = [0.85 if doc_id % 2 else 0.2 for doc_id in range(num_docs)]
    docs = documents(
        spark, [(i, (prose if i % 2 else junk)(i, 150)) for i in range(num_docs)]
    )
    noisy_labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(rng.random() < true_probs[i])) for i in range(2000)],
    )
    rows = index_by_key(
        assess_quality(docs, fit_quality_model(docs, noisy_labels_df)), "doc_id"
    )
    for label in (0, 1):
        predicted = [
            rows[doc_id].probability for doc_id in range(2000 + label, num_docs, 2)
        ]
        assert np.mean(predicted) == pytest.approx(true_probs[label], abs=0.08)


def test_classifier_is_accurate_on_held_out_documents(corpus, labels):
    rows = index_by_key(score_quality(corpus, fit_classifier(corpus, labels)), "doc_id")
    correct = [
        rows[doc_id].predicted == (make_labeled_example(doc_id)[1] == 1)
        for doc_id in range(400, 600)
    ]
    assert np.mean(correct) >= 0.99


def test_classifier_distinguishes_three_classes(spark, corpus):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*((i, make_labeled_example(i)[1]) for i in range(400)), (400, 7), (401, -1)],
    )
    classifier = fit_classifier(corpus, labels_df, TrainingConfig(classes=3))
    predictions_df = corpus.where("doc_id >= 400").select(
        "doc_id", classifier.probabilities("text")
    )
    outcomes = [
        (np.argmax(probs) == make_labeled_example(doc_id)[1], sum(probs))
        for doc_id, probs in predictions_df.collect()
    ]
    assert np.mean(outcomes, axis=0) == pytest.approx([1, 1], abs=0.01)


def test_sample_is_bounded_and_independent_of_partitioning(corpus, labels):
    sample, repartitioned_sample = (
        sample_labelled_documents(df, labels, 50, 0)
        for df in (corpus, corpus.repartition(7))
    )
    assert len(sample) == 50
    assert [doc.features.tolist() for doc in sample] == [
        doc.features.tolist() for doc in repartitioned_sample
    ]


def test_unmatched_labels_do_not_reduce_sample_size(spark, corpus):
    superset_labels_df = spark.range(50_000).selectExpr(
        "id AS doc_id", "id % 2 AS label"
    )
    assert len(sample_labelled_documents(corpus, superset_labels_df, 200, 0)) == 200


def test_training_and_scoring_use_same_features():
    weights = np.random.default_rng(0).standard_normal((FEATURES, 2))
    batch = to_string_array(
        *filter(None, EDGE_CASE_TEXTS), "", "a a b a a", prose(0, 50)
    )
    ngrams = HashedNgrams(batch)
    bags = ngrams.bags()
    averages = ngrams.averages(weights)
    for row in range(len(batch)):
        features, _ = from_binary(bags.field("features")[row : row + 1], np.int32)
        frequencies, _ = from_binary(bags.field("shares")[row : row + 1], np.float32)
        assert averages[row] == pytest.approx(frequencies @ weights[features])
        assert averages[row] == pytest.approx(
            HashedNgrams(batch[row : row + 1]).averages(weights)[0]
        )


def test_scoring_does_not_truncate_long_texts(spark, corpus, labels):
    prefix = prose("start", 3000)
    docs = documents(spark, [(1, prefix), (2, f"{prefix} {junk('end', 60_000)}")])
    scored = index_by_key(score_quality(docs, fit_classifier(corpus, labels)), "doc_id")
    assert (scored[1].predicted, scored[2].predicted) == (1, 0)


@pytest.mark.parametrize(
    "known", [[], [(1, 1)], [(1, 1), (2, 0)]], ids=["none", "one", "two"]
)
def test_handles_edge_case_rows_and_few_labels(spark, known):
    good_text = prose(0, 30)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, junk(0, 30)),
        *enumerate(EDGE_CASE_TEXTS, start=3),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels_df = make_df(spark, LABELS_SCHEMA, known)
    model = fit_quality_model(docs, labels_df)
    classifier = fit_classifier(docs, labels_df)

    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(
        row.doc_id for row in filtered_df.collect() if row.text == good_text
    ) == {1: 2, None: 1}
    scores = score_quality(docs, classifier).collect()
    assert len(scores) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert known or {row.score for row in scores} == {0.5}


def test_empty_input_returns_no_rows(spark, labels):
    docs = documents(spark, [])
    assert assess_quality(docs, fit_quality_model(docs, labels)).collect() == []
    assert score_quality(docs, fit_classifier(docs, labels)).collect() == []
