"""A text classifier based on supervised subword embeddings (Joulin et al., 2017).

Each hashed word and character n-gram has a learned embedding. A document is represented by the mean
of its embeddings, which a softmax layer maps to class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from slotwise.llm.arrays import to_lists
from slotwise.llm.labelled import LabelledSample, sample_labelled_documents
from slotwise.llm.ngrams import FEATURES, HashedNgrams
from slotwise.llm.tasks import over_texts
from slotwise.sources.scratch import scratch_scope

# The output layer uses a lower learning rate because, unlike an embedding, every example updates it.
_OUTPUT_LR_SCALE = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the random sample of labelled rows."""

    classes: int = 2
    dimensions: int = 8
    max_rows: int = 4000
    epochs: int = 4
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model with an embedding per feature, and output weights and a bias per class."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: Column | str) -> Column:
        """Return an array column of class probabilities, computed from the full text."""
        # Averaging commutes with the output layer, so tasks need one logit per feature and class.
        classify = partial(
            _predict_probabilities, self.vectors @ self.output + self.bias
        )
        return over_texts(classify, "array<double>", text)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train the embeddings and the output layer jointly with stochastic gradient descent.

    See :func:`sample_labelled_documents` for the inputs. Labels outside ``range(classes)`` are
    ignored. With no labels, the model predicts a uniform distribution for every text.
    """
    valid_labels = labels.where(col("label").between(0, config.classes - 1))
    with scratch_scope(docs.sparkSession, "classifier"):
        return _fit_sgd(
            sample_labelled_documents(docs, valid_labels, config.max_rows, config.seed),
            config,
        )


def score_quality(docs: DataFrame, classifier: SubwordClassifier) -> DataFrame:
    """Return each ``doc_id`` with its probability of label 1 (``score``) and ``predicted`` label.

    Rows are scored independently and without truncation, including duplicates and rows with a null
    id. A null or empty text is scored on the end-of-text feature alone. A score of exactly 0.5
    predicts 1. Empty input returns no rows. Other columns are not read.
    """
    scored_df = docs.select(
        "doc_id", classifier.probabilities("text")[1].alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _fit_sgd(sample: LabelledSample, config: TrainingConfig) -> SubwordClassifier:
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((FEATURES, config.dimensions), np.float32)
    output = rng.standard_normal((config.dimensions, config.classes), np.float32)
    output /= np.linalg.norm(output, axis=0)
    # Fix the bias at the class priors, so a text with only unseen features falls back to them.
    bias = np.log1p(
        np.bincount(sample.labels, minlength=config.classes), dtype=np.float32
    )

    num_steps = config.epochs * len(sample)
    lr_schedule = np.linspace(
        config.learning_rate, 0, num_steps, endpoint=False, dtype=np.float32
    )
    examples = sample.epochs(config.epochs, rng)
    for (features, freqs, label), lr in zip(examples, lr_schedule, strict=True):
        feature_vectors = vectors.take(features, axis=0)
        doc_vector = freqs @ feature_vectors
        step = -lr * _softmax(doc_vector @ output + bias)
        step[label] += lr
        # Divide by the squared norm so the mean embedding moves equally for long and short texts.
        vectors[features] = feature_vectors + np.outer(
            freqs / (freqs @ freqs), output @ step
        )
        output += (
            _OUTPUT_LR_SCALE
            * np.outer(doc_vector, step)
            / (1 + doc_vector @ doc_vector)
        )
    return SubwordClassifier(vectors, output, bias)


def _predict_probabilities(table: np.ndarray, texts: pa.Array) -> pa.Array:
    probabilities = _softmax(HashedNgrams(texts).averages(table))
    return to_lists(probabilities.ravel(), np.full(len(texts), table.shape[1]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
