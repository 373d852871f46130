"""Filter documents with fixed thresholds on length, repetition and a learned quality probability.

The probability comes from a logistic regression on hashed word and character n-grams, calibrated
with Platt scaling (Platt, 1999) on held-out labelled documents. The intercept is fixed at the prior
log-odds of a good label, so a text is never rejected just for having unseen features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from slotwise.llm.arrays import find, mix64, rolling_hashes, sorted_distinct, to_struct
from slotwise.llm.labelled import LabelledSample, sample_labelled_documents
from slotwise.llm.ngrams import FEATURES, HashedNgrams
from slotwise.llm.tasks import over_texts
from slotwise.llm.words import WORD_PATTERN, TokenizedTexts
from slotwise.sources.scratch import scratch_scope

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_CALIBRATION_FRACTION = 0.25
_MAX_CALIBRATION_FACTOR = 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_pct: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A calibrated model whose log-odds of good quality are ``bias`` plus the mean n-gram weight."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text would be labelled good."""
        return _sigmoid(
            HashedNgrams(texts).averages(self.weights[:, None])[:, 0] + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    epochs: int = 8,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a random sample of at most ``max_rows`` labels, where 1 means good.

    See :func:`sample_labelled_documents` for the inputs. Unless both classes are present, the model
    predicts a constant: the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    with scratch_scope(docs.sparkSession, "quality-rules"):
        return _fit_calibrated_model(
            sample_labelled_documents(docs, labels, max_rows, seed), epochs, seed
        )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and filter result.

    ``word_chars`` counts the characters in words and ``n_symbols`` those that match
    ``SYMBOL_PATTERN``. ``n_dup_lines`` counts lines that contain a word and duplicate an earlier
    line. ``n_repeat_words`` counts the words in any 8-word window that occurs more than once in the
    text. ``base_failed`` flags texts that are too short or repetitive; the others are ``kept`` if
    ``probability`` meets its threshold.

    Rows are evaluated independently and without truncation, including duplicates and rows with a
    null id. A null or empty text has zero counts and fails. Thresholds are inclusive. Empty input
    returns no rows. Other columns are not read.
    """
    metrics_df = docs.select("doc_id", _metrics_column(model).alias("measured"))
    metrics = col("measured")
    return metrics_df.select(
        "doc_id",
        *(metrics[name].alias(name) for name in _METRIC_COLUMNS),
        _fails_base_rules(metrics, thresholds).alias("base_failed"),
        _passes_quality_filter(metrics, thresholds).alias("kept"),
        metrics["probability"].alias("probability"),
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns and without a shuffle."""
    return docs.where(_passes_quality_filter(_metrics_column(model), thresholds))


def _metrics_column(model: QualityModel) -> Column:
    schema = ", ".join(
        [*(f"{name} bigint" for name in _METRIC_COLUMNS), "probability double"]
    )
    return over_texts(partial(_compute_metrics, model), schema, "text")


def _fails_base_rules(metrics: Column, thresholds: QualityThresholds) -> Column:
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    return (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_pct * n_words
    )


def _passes_quality_filter(metrics: Column, thresholds: QualityThresholds) -> Column:
    return ~_fails_base_rules(metrics, thresholds) & (
        metrics["probability"] >= thresholds.min_probability
    )


def _compute_metrics(model: QualityModel, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    return to_struct(
        n_words=words.counts,
        word_chars=words.sum_by_text(word_lengths[words.codes]),
        n_symbols=words.sum_by_text(symbol_counts[words.codes]),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
        probability=model.probabilities(texts),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    line_codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    deduped_text_indices = sorted_distinct(text_indices << 32 | line_codes) >> 32
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = rolling_hashes(
        mix64(words.owners << 32 | words.codes), REPEAT_WINDOW, starts
    )
    sorted_hashes = np.sort(window_hashes)
    is_repeated, _ = find(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], window_hashes
    )
    return words.sum_by_text(words.covered(starts[is_repeated], REPEAT_WINDOW))


def _fit_calibrated_model(
    sample: LabelledSample, epochs: int, seed: int
) -> QualityModel:
    is_positive = sample.labels == 1
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    bias = math.log((len(positives) + 1) / (len(negatives) + 1))
    if not len(positives) or not len(negatives):
        return QualityModel(np.zeros(FEATURES, np.float32), bias)

    train_mask, holdout_mask = np.zeros((2, len(sample)), bool)
    for indices in (positives, negatives):
        n_holdout = int(len(indices) * _CALIBRATION_FRACTION)
        # If a class is too small for a holdout split, calibrate on its training examples.
        train_mask[indices[n_holdout:]] = holdout_mask[indices[: n_holdout or None]] = (
            True
        )
    weights = _fit_logistic_regression(sample, train_mask, bias, epochs, seed)
    scores = np.array(
        [weights[example.features] @ example.shares for example in sample]
    )
    factor = _calibrate(scores[holdout_mask], is_positive[holdout_mask], bias)
    return QualityModel((weights * factor).astype(np.float32), bias)


def _fit_logistic_regression(
    sample: LabelledSample, train_mask: np.ndarray, bias: float, epochs: int, seed: int
) -> np.ndarray:
    """Fit weights by stochastic gradient descent on the log loss, with linear learning rate decay.

    Each update is divided by the example's squared norm, so long and short texts count equally.
    """
    weights = np.zeros(FEATURES)
    examples = sample.epochs(epochs, np.random.default_rng(seed), train_mask)
    lr_schedule = np.linspace(1, 0, epochs * train_mask.sum(), endpoint=False)
    for (features, freqs, label), lr in zip(examples, lr_schedule, strict=True):
        step = lr * ((label == 1) - _sigmoid(weights[features] @ freqs + bias))
        weights[features] += step / (freqs @ freqs) * freqs
    return weights


def _calibrate(scores: np.ndarray, is_positive: np.ndarray, bias: float) -> float:
    """Find the score scaling factor that minimizes log loss, by bisection on its derivative.

    Platt's smoothed targets keep the factor finite even if the classes are perfectly separable.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    low, high = 0.0, _MAX_CALIBRATION_FACTOR
    while high - low > 1e-6:
        factor = (low + high) / 2
        is_too_large = scores @ (_sigmoid(factor * scores + bias) - targets) > 0
        low, high = (low, factor) if is_too_large else (factor, high)
    return low


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
