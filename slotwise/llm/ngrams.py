"""Hashed word and character n-gram features of full texts, used by both quality models."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotwise.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    offsets_of,
    to_binary,
    to_struct,
)
from slotwise.llm.words import TokenizedTexts, to_code_points

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
CHARACTER_WIDTHS = (2, 3, 4)

# Reserved feature indices. The first occurs once per text, so its relative frequency encodes text
# length and every text has a feature. The second covers any repeated-word bigram, even unseen ones.
_END_OF_TEXT, _SAME_WORD_AGAIN = 0, 1


class HashedNgrams:
    """Hashed word unigrams, word bigrams and within-word character n-grams for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = TokenizedTexts(texts)
        self._spelling_codes, self._spelling_features = _spelling_features(words)
        starts = words.window_starts(2)
        hashes = words.hashes()
        self._pair_owners = words.owners[starts]
        self._pair_features = _to_feature_indices(
            mix64(hashes[starts] * GOLDEN_RATIO_64 + hashes[starts + 1])
        )
        self._pair_features[words.codes[starts] == words.codes[starts + 1]] = (
            _SAME_WORD_AGAIN
        )

    def averages(self, embeddings: np.ndarray) -> np.ndarray:
        """Mean-pool ``embeddings``, which has one row per feature, over each text's features."""
        totals = np.stack([self._sums(column) for column in embeddings.T], axis=1)
        return totals / self._sums(np.ones(FEATURES))[:, None]

    def bags(self) -> pa.Array:
        """Return each text's distinct ``features`` and their relative frequencies (``shares``).

        The fields are binary-encoded int32 and float32 arrays, respectively.
        """
        words = self._words
        feature_counts = np.bincount(
            self._spelling_codes, minlength=len(words.vocabulary)
        )
        features_by_word = pa.LargeListArray.from_arrays(
            offsets_of(feature_counts),
            self._spelling_features[np.argsort(self._spelling_codes)],
        )
        word_bounds = pairwise(offsets_of(words.counts))
        bigram_bounds = pairwise(offsets_of(np.maximum(words.counts - 1, 0)))
        bags = []
        for word_span, bigram_span in zip(word_bounds, bigram_bounds, strict=True):
            subwords = (
                features_by_word.take(words.codes[slice(*word_span)])
                .flatten()
                .to_numpy()
            )
            bigrams = self._pair_features[slice(*bigram_span)]
            bags.append(
                np.unique(np.r_[_END_OF_TEXT, subwords, bigrams], return_counts=True)
            )
        features = np.concatenate([indices for indices, _ in bags]).astype(np.int32)
        freqs = np.concatenate([counts / counts.sum() for _, counts in bags]).astype(
            np.float32
        )
        lengths = np.array([len(indices) for indices, _ in bags])
        return to_struct(
            features=to_binary(features, lengths), shares=to_binary(freqs, lengths)
        )

    def _sums(self, values: np.ndarray) -> np.ndarray:
        words = self._words
        num_texts = len(self._words.counts)
        word_sums = np.bincount(self._spelling_codes, values[self._spelling_features])
        return (
            values[_END_OF_TEXT]
            + np.bincount(words.owners, word_sums[words.codes], num_texts)
            + np.bincount(self._pair_owners, values[self._pair_features], num_texts)
        )


def _spelling_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of vocabulary ids and feature indices.

    A word's features are the word itself and the character n-grams of its space-padded form.
    """
    chars = to_code_points(
        f" {'  '.join(words.vocabulary.to_numpy(zero_copy_only=False))} "
    )
    vocab_ids = np.arange(len(words.vocabulary))
    char_word_ids = np.repeat(
        vocab_ids, pc.utf8_length(words.vocabulary).to_numpy() + 2
    )
    word_ids = [vocab_ids]
    features = [_to_feature_indices(words.vocabulary_hashes[0])]
    ngrams = chars = mix64(chars[: len(char_word_ids)])
    for width in range(2, max(CHARACTER_WIDTHS) + 1):
        ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + chars[width - 1 :]
        if width in CHARACTER_WIDTHS:
            within_word = char_word_ids[: len(ngrams)] == char_word_ids[width - 1 :]
            word_ids.append(char_word_ids[: len(ngrams)][within_word])
            features.append(_to_feature_indices(ngrams[within_word]))
    return np.concatenate(word_ids), np.concatenate(features)


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    top_bits = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.intp)
    return np.maximum(top_bits, _SAME_WORD_AGAIN + 1)
