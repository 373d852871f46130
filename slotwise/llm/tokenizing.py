"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotwise.llm.arrays import from_binary, offsets_of, segment_sum, to_binary
from slotwise.llm.words import TokenizedTexts

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 100

# Normalizer and pre-tokenizer config of a lowercasing word tokenizer, as it appears in its file.
# Its tokens never depend on context outside their own word, so token ids can be cached per word.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>")

# Latin and Cyrillic letters that the normalizer above only lowercases, each to a single character.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x180), *range(0x400, 0x460)])
    if letter.isalpha() and len(letter.lower()) == 1
)
# A byte-level vocabulary maps each byte to its Latin-1 character, except non-printable bytes, which
# get consecutive code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)}


@dataclass(frozen=True)
class Encoding:
    """A serialized tokenizer definition, shipped to tasks, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Encoding:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        return cls(tokenizer_path(name, folder).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text counts, with ``end_id`` after each text.

        No other special tokens are added, and no truncation or padding is applied.
        """
        ids, counts = _get_encoder(self.definition)(texts)
        terminated_ids = np.insert(ids, np.cumsum(counts), self.end_id)
        return terminated_ids.astype(ID_TYPE, copy=False), counts + 1


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the file ``name`` in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return Path(folder, name)


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder, cached per Python worker so that later tasks reuse its token caches."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_wordwise = all(
        config[step] == _WORDWISE_TOKENIZER_CONFIG[step]
        for step in _WORDWISE_TOKENIZER_CONFIG
    )
    only_special_tokens = all(
        _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
        for token in config["added_tokens"]
    )
    if is_wordwise and only_special_tokens:
        stem_ids = TokenCache(partial(_merge_letters, tokenizer.model.tokenize))
        return partial(
            _encode_words, stem_ids, TokenCache(partial(_encode_text, tokenizer))
        )
    return partial(_encode_texts, tokenizer)


class TokenCache(dict):
    """Bounded cache mapping short strings to their token ids."""

    def __init__(self, encode_fn: Callable[[str], bytes]) -> None:
        super().__init__()
        self._encode = encode_fn

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def look_up(self, words: pa.Array) -> pa.Array:
        if len(self) > _MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(len(self) // 4):
                self.popitem()
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(
            encoded.indices
        )

    def encode_parts(
        self, texts: pa.Array, can_split: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as independent segments. Return the flattened token ids and per-text counts.

        ``can_split`` takes the texts' bytes and returns, for every byte but the first, whether a
        segment can start there. It may look ahead one byte, so its result for the last byte of each
        text is ignored.
        """
        data, sizes = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        text_bounds = offsets_of(sizes)
        is_boundary[1:-1] = can_split(data)
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        segments = to_binary(data, np.diff(bounds)).view(pa.string())
        ids, counts = from_binary(self.look_up(segments), np.uint32)
        return ids, segment_sum(counts, np.diff(np.searchsorted(bounds, text_bounds)))


def _encode_words(
    stem_ids: TokenCache, other_ids: TokenCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word once. Most are plain letters with optional trailing punctuation.

    The tokenizer always splits between the two, so all variants of a word reuse its stem's ids.
    """
    words = TokenizedTexts(texts)
    stems = pc.ascii_rtrim(words.vocabulary, string.punctuation)
    suffixes = pc.utf8_ltrim(words.vocabulary, PLAIN_LETTERS)
    combined_lengths = pc.add(pc.binary_length(stems), pc.binary_length(suffixes))
    is_plain = pc.equal(combined_lengths, pc.binary_length(words.vocabulary))
    ids_by_word = pc.binary_join_element_wise(
        stem_ids.look_up(pc.utf8_lower(pc.if_else(is_plain, stems, ""))),
        other_ids.look_up(pc.if_else(is_plain, suffixes, words.vocabulary)),
        b"",
    )
    ids, counts = from_binary(ids_by_word.take(words.codes), np.uint32)
    return ids, words.sum_by_text(counts)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [_encode_text(tokenizer, text) for text in texts.to_pylist()]
    return from_binary(pa.array(encoded, pa.binary()), np.uint32)


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _merge_letters(merge: Callable[[str], list], stem: str) -> bytes:
    """Encode a plain lowercase stem, skipping unneeded preprocessing that costs more than merging."""
    byte_level_stem = (
        stem
        if stem.isascii()
        else stem.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
    )
    return array("I", [token.id for token in merge(byte_level_stem)]).tobytes()
