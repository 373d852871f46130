"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram is encoded by binding its letter vectors:
rotating each by its position and multiplying them element-wise. Trigram vectors are bundled
(summed) into a document profile, and profiles are bundled into one prototype per language. The
predicted language is the one whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from slotwise.llm.arrays import mix64, run_starts, to_struct
from slotwise.llm.tasks import Batches, map_batches, over_texts, text_chunks
from slotwise.llm.words import to_code_points
from slotwise.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
# Any Unicode letter fits in 18 bits, so a trigram and a text index (< 512) pack into one int64.
_GRAM_LETTERS, _LETTER_BITS, _TEXT_BITS = 3, 18, 9
# Texts and trigrams per matrix product: small enough to stay dense and fit in the CPU cache.
_TEXTS_AT_ONCE, _GRAMS_AT_ONCE = 24, 128
# A task flushes its partial sums once it has accumulated more than this many languages.
_LANGUAGES_PER_BATCH = 1000


@dataclass(frozen=True)
class Prototypes:
    """Alphabetically sorted languages, each with a unit-length prototype row in ``vectors``."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_prototypes(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = MAX_LANGUAGES
) -> Prototypes:
    """Fit one prototype per ``lang`` from the full ``text`` of its documents.

    Rows with a null language or no letters are ignored, and rows are not deduplicated. All sums
    are integer-valued, so the result does not depend on partitioning.

    The model is shipped to every task and takes ``8 * dimensions`` bytes per language. Raises
    ValueError if there are more than ``max_languages`` languages, e.g. when ``lang`` contains free
    text. Increase the limit to allow more.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    labelled_docs = docs.select(col("lang").cast("string"), "text").dropna()
    bundle_fn = partial(_bundle_languages, dimensions)
    partial_sums = map_batches(
        labelled_docs, bundle_fn, "lang string, bundle array<bigint>"
    )
    totals = materialize(
        partial_sums.select("lang", posexplode("bundle").alias("place", "total"))
        .groupBy("lang", "place")
        .agg(F.sum("total").alias("total")),
        "prototypes",
    )
    if totals.count() > max_languages * dimensions:
        raise ValueError(f"the documents name more than {max_languages} languages")
    table = totals.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    vectors = table["total"].to_numpy().astype(np.float64).reshape(-1, dimensions)
    return Prototypes(
        tuple(table["lang"].unique().to_pylist()), _normalize_rows(vectors)
    )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return each ``doc_id`` with its language (``lang_pred``) and cosine similarity (``score``).

    Prediction uses the full text and no other column. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Negative similarities are
    clipped to 0, and ties go to the first language. Duplicate rows and rows with a null id are
    scored normally. Empty input returns no rows.
    """
    prediction = over_texts(
        partial(_predict_language, prototypes), "lang_pred string, score double", "text"
    )
    return docs.select("doc_id", prediction.alias("nearest")).select(
        "doc_id", "nearest.*"
    )


def bundle_profiles(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the profiles of up to 512 texts by group. ``group_ids`` gives each text's output row.

    Trigrams are weighted by ``1 + floor(log2(count))`` within each text, so a few repeated words
    cannot dominate the profile.
    """
    keys, counts = np.unique(_trigram_keys(texts), return_counts=True)
    trigrams = keys >> _TEXT_BITS
    rows = group_ids[keys & ((1 << _TEXT_BITS) - 1)]
    _, weights = np.frexp(counts)
    offsets = np.append(run_starts(trigrams), len(trigrams))
    columns = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) % _GRAMS_AT_ONCE
    unique_trigrams = trigrams[offsets[:-1]]
    num_groups = group_ids.max() + 1

    negative_weights = np.zeros((num_groups, dimensions))
    for start in range(0, len(unique_trigrams), _GRAMS_AT_ONCE):
        signs = bind_trigrams(
            unique_trigrams[start : start + _GRAMS_AT_ONCE], dimensions
        )
        entries = slice(offsets[start], offsets[start + len(signs)])
        indices = rows[entries] * len(signs) + columns[entries]
        matrix = np.bincount(indices, weights[entries], num_groups * len(signs)).astype(
            np.float32
        )
        negative_weights += matrix.reshape(num_groups, -1) @ signs.astype(np.float32)
    return np.bincount(rows, weights, num_groups)[:, None] - 2 * negative_weights


def bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a vector of sign bits (1 for negative, 0 for positive).

    Letter vectors are hashed from code points, which covers every script without a lookup table.
    Sign multiplication is implemented as XOR, and each rotation shifts by 64 positions.
    """
    lanes = dimensions // 64
    positions = np.arange(_GRAM_LETTERS)[:, None, None]
    letters = (trigrams[:, None] >> (positions * _LETTER_BITS)) & (
        (1 << _LETTER_BITS) - 1
    )
    rotated = mix64(letters * lanes + (np.arange(lanes) - positions) % lanes)
    return np.unpackbits(np.bitwise_xor.reduce(rotated).view(np.uint8), axis=1)


def _trigram_keys(texts: pa.Array) -> np.ndarray:
    """Pack each trigram with its text index. Folds case and collapses non-letters to one space."""
    fold_table = _case_folding_table()
    code_points = to_code_points("".join(f" {text} " for text in texts.to_pylist()))
    letters = fold_table[np.minimum(code_points, len(fold_table) - 1)]
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int16), pc.utf8_length(texts).to_numpy() + 2
    )
    keep_mask = letters != _SPACE
    keep_mask[1:] |= (letters[:-1] != _SPACE) | (text_ids[1:] != text_ids[:-1])
    keep_mask[0] = True
    letters = letters[keep_mask].astype(np.int64)
    text_ids = text_ids[keep_mask]
    trigrams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    return (trigrams << _TEXT_BITS | text_ids[2:])[text_ids[:-2] == text_ids[2:]]


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    characters = map(chr, range(1 << _LETTER_BITS))
    folded = (
        ch.lower()[0] if unicodedata.category(ch)[0] in "LM" else " "
        for ch in characters
    )
    return to_code_points("".join(folded))


def _bundle_languages(dimensions: int, batches: Batches) -> Batches:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for chunk in text_chunks(batches):
        chunk = chunk.filter(pc.match_substring_regex(chunk["text"], _LETTER_PATTERN))
        for start in range(0, len(chunk), 1 << _TEXT_BITS):
            rows = chunk.slice(start, 1 << _TEXT_BITS)
            languages = rows["lang"].dictionary_encode()
            sums = bundle_profiles(
                rows["text"], languages.indices.to_numpy(), dimensions
            )
            for language, total in zip(
                languages.dictionary.to_pylist(), sums, strict=True
            ):
                totals[language] += total.astype(np.int64)
        if len(totals) > _LANGUAGES_PER_BATCH:
            yield _to_record_batch(totals)
            totals.clear()
    if totals:
        yield _to_record_batch(totals)


def _to_record_batch(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"lang": list(totals), "bundle": list(totals.values())})


def _predict_language(prototypes: Prototypes, texts: pa.Array) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    rows_to_score = np.flatnonzero(has_letter & bool(prototypes.languages))
    for start in range(0, len(rows_to_score), _TEXTS_AT_ONCE):
        rows = rows_to_score[start : start + _TEXTS_AT_ONCE]
        profiles = bundle_profiles(
            texts.take(rows), np.arange(len(rows)), prototypes.vectors.shape[1]
        )
        similarities = np.einsum(
            "td,ld->tl", _normalize_rows(profiles), prototypes.vectors
        )
        predictions[rows] = np.array(prototypes.languages, object)[
            similarities.argmax(axis=1)
        ]
        scores[rows] = similarities.max(axis=1).clip(0, 1)
    return to_struct(lang_pred=pa.array(predictions, pa.string()), score=scores)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize integer-valued rows, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
