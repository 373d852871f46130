"""Wrapper for a byte-level ``tokenizers`` tokenizer, with a token ID to bytes lookup."""

from __future__ import annotations

import json
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotwise.llm.tokenizing import (
    BYTE_TO_UNICODE,
    PLAIN_LETTERS,
    TokenCache,
    tokenizer_path,
)

_UNICODE_TO_BYTE = {char: byte for byte, char in BYTE_TO_UNICODE.items()}
# Serialized config of the standard pre-tokenizer (words, numbers, punctuation and whitespace).
_STANDARD_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SPACE = _byte_class(string.whitespace.encode())
_IS_PUNCTUATION = _byte_class(string.punctuation.encode())
_IS_ALPHANUMERIC = _byte_class((string.ascii_letters + string.digits).encode())
# In UTF-8, every Unicode whitespace character starts with one of these bytes.
_IS_SPACE_LEAD_BYTE = _byte_class(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


@dataclass(frozen=True)
class ByteLevelModel:
    """A tokenizer's JSON ``definition`` and the prefix (``lead``) prepended to every input text."""

    definition: str
    lead: str = ""

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, lead: str = ""
    ) -> ByteLevelModel:
        """Load tokenizer ``name`` from ``directory``, which defaults to ``TOKENIZER_DIR``."""
        return cls(tokenizer_path(name, directory).read_text(encoding="utf-8"), lead)

    @property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token, indexed by token ID."""
        return _get_lookup_tables(self.definition).token_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text counts. Special tokens are encoded as plain text."""
        tables = _get_lookup_tables(self.definition)
        prefixed = pc.binary_join_element_wise(self.lead, texts, "")
        return tables.remembered.encode_parts(prefixed, _safe_split_mask)


class _LookupTables:
    """Tokenizer state and lookup tables, built once per Python worker."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        is_standard = (
            _STANDARD_PRE_TOKENIZER.items() <= (config["pre_tokenizer"] or {}).items()
        )
        only_special = all(token["special"] for token in config["added_tokens"])
        if config["normalizer"] or not is_standard or not only_special:
            raise ValueError(
                "only a byte-level tokenizer with the standard split is supported"
            )
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self._merge = tokenizer.model.tokenize
        self.remembered = TokenCache(self._encode_part)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = [
            token.translate(_UNICODE_TO_BYTE).encode("latin-1", "ignore")
            for token in tokens
        ]
        self.token_bytes = pa.array(token_bytes, pa.binary())

    def _encode_part(self, segment: str) -> bytes:
        """Encode a segment. Plain words skip pre-tokenization, which costs more than BPE merges."""
        if segment.removeprefix(" ").strip(PLAIN_LETTERS):
            return array(
                "I", self._tokenizer.encode(segment, add_special_tokens=False).ids
            ).tobytes()
        byte_chars = segment.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
        return array("I", [token.id for token in self._merge(byte_chars)]).tobytes()


_get_lookup_tables = lru_cache(maxsize=2)(_LookupTables)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:]`` of bytes that start a pre-token regardless of context.

    The standard pre-tokenizer always splits before the last whitespace character of a run, and
    between an alphanumeric character and following punctuation.
    """
    split_mask = _IS_ALPHANUMERIC[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    split_mask[:-1] |= _IS_SPACE[data[1:-1]] & ~_IS_SPACE_LEAD_BYTE[data[2:]]
    return split_mask
