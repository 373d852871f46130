"""Labelled training sample for the quality models, streamed from shared storage.

``max_rows`` limits the number of documents but not their length. Features are therefore
materialized, and the training process only fetches and caches a bounded number of bytes at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, row_number, xxhash64

from slotwise.llm.arrays import from_binary, offsets_of, run_starts
from slotwise.llm.ngrams import HashedNgrams
from slotwise.llm.tasks import over_texts, materialize_wide_rows

# Approximate size of each fetched feature batch. A few batches are cached across epochs and the
# rest are refetched; caching does not affect the trained model.
BATCH_BYTES = 16 << 20
_KEPT_BATCHES = 6

_ROWS_PER_TASK = 500


class Example(NamedTuple):
    """A training example: distinct feature indices, their relative frequencies, and a label."""

    features: np.ndarray
    shares: np.ndarray
    label: int


class LabelledSample:
    """Materialized examples, indexed from 0 in sample order. ``labels`` holds their labels."""

    def __init__(self, examples_df: DataFrame) -> None:
        index = examples_df.select("place", "label", "bytes").toArrow().sort_by("place")
        self.labels: np.ndarray = index["label"].to_numpy()
        starts = run_starts(offsets_of(index["bytes"].to_numpy())[:-1] // BATCH_BYTES)
        self._batches = [
            range(*bounds) for bounds in pairwise([*starts.tolist(), len(index)])
        ]
        self._stored = examples_df
        self._kept: dict[range, dict[int, Example]] = {}

    def __len__(self) -> int:
        return len(self.labels)

    def __iter__(self) -> Iterator[Example]:
        for batch in self._batches:
            yield from map(self._fetch(batch).get, batch)

    def epochs(
        self, num_epochs: int, rng: np.random.Generator, mask: np.ndarray | None = None
    ) -> Iterator[Example]:
        """Yield ``num_epochs`` reshuffled passes over the examples, filtered by ``mask`` if set."""
        for _ in range(num_epochs):
            for batch_index in rng.permutation(len(self._batches)):
                indices = rng.permutation(batch := self._batches[batch_index])
                indices = indices if mask is None else indices[mask[indices]]
                yield from map(self._fetch(batch).get, indices.tolist())

    def _fetch(self, batch: range) -> dict[int, Example]:
        if batch in self._kept:
            return self._kept[batch]
        batch_df = self._stored.where(col("place").between(batch[0], batch[-1]))
        examples = {}
        for chunk in (
            batch_df.select("place", "features", "shares").toArrow().to_batches()
        ):
            features, lengths = from_binary(chunk["features"], np.int32)
            frequencies, _ = from_binary(chunk["shares"], np.float32)
            bounds = pairwise(offsets_of(lengths))
            for index, (start, end) in zip(
                chunk["place"].to_pylist(), bounds, strict=True
            ):
                label = int(self.labels[index])
                examples[index] = Example(
                    features[start:end], frequencies[start:end], label
                )
        if len(self._kept) < _KEPT_BATCHES:
            self._kept[batch] = examples
        return examples


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> LabelledSample:
    """Sample up to ``max_rows`` labelled documents in seeded random order and featurize them.

    ``labels`` has ``doc_id`` and an integer ``label``. Null and unmatched labels are dropped before
    sampling, so the sample is empty if either input is. Duplicate ids yield one example with the
    minimum label. Features are extracted from the full text and take at most 2 MB regardless of
    its length. A null or empty text has a single feature.
    """
    sort_keys = xxhash64(lit(seed), "doc_id"), "doc_id"
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn("place", row_number().over(Window.orderBy(*sort_keys)) - 1)
    )
    num_partitions = max(math.ceil(max_rows / _ROWS_PER_TASK), 1)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("place", "label")
        .agg(F.max("text").alias("text"))
        .repartitionById(num_partitions, (col("place") / _ROWS_PER_TASK).cast("int"))
        .sortWithinPartitions("place")
    )
    bag = over_texts(_extract_features, "features binary, shares binary", "text")
    features_df = texts.select("place", "label", bag.alias("bag")).select(
        "place", "label", "bag.*"
    )
    examples_df = features_df.withColumn("bytes", length("features") + length("shares"))
    return LabelledSample(materialize_wide_rows(examples_df, "examples"))


def _extract_features(texts: pa.Array) -> pa.Array:
    return HashedNgrams(texts).bags()
