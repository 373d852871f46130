"""Tests for hyperdimensional language profiles: reference parity and held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from slotwise.llm.arrays import mix64
from slotwise.llm.language import bundle_profiles, fit_prototypes, identify_languages
from tests.building import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    to_string_array,
    with_conflicting_columns,
)

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": "sta tre kli mon pru".split(),
    "bb": "ats ert ilk nom urp".split(),
    "cc": "да но ли ст ру".split(),
    "dd": list("山川日月火水木金"),
}
LANGUAGES = list(SYLLABLES)


def sample(number: int) -> tuple[int, str, str]:
    lang = LANGUAGES[number % len(LANGUAGES)]
    return number, prose(number, 4 + number % 40, SYLLABLES[lang]), lang


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [(-1, None, "ee"), (-2, "123", "ee"), (-3, "unlabelled", None)]
    return documents(spark, [*map(sample, range(1200)), *edge_case_rows], partitions=2)


@pytest.fixture(scope="module")
def prototypes(training):
    return fit_prototypes(with_conflicting_columns(training))


def encode_character(character: str) -> np.ndarray:
    bits = np.unpackbits(mix64(ord(character) * 4 + np.arange(4)).view(np.uint8))
    return 1 - 2 * bits.astype(int)


def build_trigram_profile(normalized_text: str) -> np.ndarray:
    trigram_counts = Counter(
        normalized_text[start : start + 3] for start in range(len(normalized_text) - 2)
    )
    return sum(
        count.bit_length()
        * np.roll(encode_character(a), 128)
        * np.roll(encode_character(b), 64)
        * encode_character(c)
        for (a, b, c), count in trigram_counts.items()
    )


def test_profile_is_sum_of_bound_and_rotated_character_vectors():
    long_text = prose(0, 400)
    actual = bundle_profiles(
        to_string_array("Abab, ABAB 12 é", long_text, "x"), np.array([0, 1, 0]), 256
    )
    expected = [
        build_trigram_profile(" abab abab é ") + build_trigram_profile(" x "),
        build_trigram_profile(f" {long_text} "),
    ]
    assert np.array_equal(actual, expected)


def test_predictions_and_scores_match_per_document_reference(spark):
    def build_normalized_profile(texts: list[str]) -> np.ndarray:
        profile = sum(
            build_trigram_profile(re.sub(r"[\W\d_]+", " ", f" {text.lower()} "))
            for text in texts
        )
        return profile / np.linalg.norm(profile)

    training_rows = [sample(doc_id) for doc_id in range(40)]
    mixed_rows = [
        (n, f"{sample(n)[1].title()}, 12 {sample(3 * n + 1)[1]}!")
        for n in range(50, 70)
    ]
    reference_prototypes = {
        lang: build_normalized_profile(
            [text for _, text, label in training_rows if label == lang]
        )
        for lang in LANGUAGES
    }
    prototypes = fit_prototypes(documents(spark, training_rows), dimensions=256)
    predictions = index_by_key(
        identify_languages(documents(spark, mixed_rows), prototypes), "doc_id"
    )
    for doc_id, text in mixed_rows:
        score, lang = max(
            (build_normalized_profile([text]) @ vector, lang)
            for lang, vector in reference_prototypes.items()
        )
        assert predictions[doc_id][1:] == (lang, pytest.approx(score))


def test_identifies_languages_of_held_out_texts(spark, prototypes):
    held_out = [sample(doc_id) for doc_id in range(2000, 2400)]
    unlabelled_df = documents(
        spark, [(doc_id, text.upper()) for doc_id, text, _ in held_out]
    )
    predictions = index_by_key(identify_languages(unlabelled_df, prototypes), "doc_id")
    assert (
        np.mean([predictions[doc_id].lang_pred == lang for doc_id, _, lang in held_out])
        >= 0.99
    )
    assert all(0 < row.score <= 1 for row in predictions.values())


def test_prototypes_ignore_partitioning_and_rows_without_labels_or_letters(
    training, prototypes
):
    assert prototypes.languages == tuple(LANGUAGES)
    assert np.array_equal(
        fit_prototypes(training.repartition(7)).vectors, prototypes.vectors
    )


def test_long_text_is_not_truncated(spark, prototypes):
    text = "1 " * 1_500_000 + sample(2)[1]
    assert (
        identify_languages(documents(spark, [(1, text)]), prototypes).first().lang_pred
        == "cc"
    )


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), prototypes
    ).collect()
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(row.score == 0 for row in predictions if row.lang_pred == "und")


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    predictions = identify_languages(docs_df, fit_prototypes(docs_df)).collect()
    assert [row.lang_pred for row in predictions] == ["yy", "yy"]


def test_untrained_model_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    empty_prototypes = fit_prototypes(empty_df)
    assert identify_languages(empty_df, empty_prototypes).collect() == []
    assert identify_languages(documents(spark, [sample(1)]), empty_prototypes).first()[
        1:
    ] == ("und", 0)


def test_rejects_too_many_languages(training):
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_prototypes(training, max_languages=3)
    assert len(fit_prototypes(training, max_languages=4).languages) == 4
