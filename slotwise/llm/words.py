"""Vectorized whitespace tokenization for a chunk of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from slotwise.llm.arrays import from_binary, offsets_of

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


class TokenizedTexts:
    """The words of a chunk of texts, flattened in order and dictionary-encoded.

    The encoding lets values that depend only on the word be computed once per vocabulary entry.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy().astype(np.intp)
        self.owners: np.ndarray = (
            pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """Two independent 64-bit hashes per distinct word, with shape ``(2, len(vocabulary))``."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, word_bytes))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T

    def hashes(self, family: int = 0) -> np.ndarray:
        """Return each word's hash from one of two independent families, stable across chunks."""
        return self.vocabulary_hashes[family][self.codes]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each ``window_size``-word window that fits within one text."""
        end_text_indices = self.owners[window_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def places_in_text(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert chunk-level word indices to zero-based positions within their own texts."""
        return word_indices - offsets_of(self.counts)[self.owners[word_indices]]

    def covered(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return a mask of the words covered by the windows at ``starts``, which must be unique."""
        deltas = np.zeros(len(self.codes) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + window_size] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)


def get_word_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's byte offset within its text, and each text's word count."""
    data, sizes = from_binary(texts, np.uint8)
    text_offsets = offsets_of(sizes)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_space = np.concatenate([[True], is_space])
    after_space[text_offsets] = True
    word_starts = np.flatnonzero(after_space[:-1] & ~is_space)
    word_counts = np.diff(np.searchsorted(word_starts, text_offsets))
    return word_starts - np.repeat(text_offsets[:-1], word_counts), word_counts


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
