"""Encode and decode full texts with SentencePiece BPE models.

Texts are split at boundaries that no piece can span. Each distinct segment is encoded once by a
:class:`PrefixTable`, and tasks keep a bounded cache of encoded segments. No shuffle is needed.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotwise.llm.arrays import from_binary, offsets_of, sorted_distinct, to_lists
from slotwise.llm.piece_files import BYTE, CONTROL, NORMAL, UNKNOWN, PieceFile
from slotwise.llm.prefix_table import PrefixTable
from slotwise.llm.tasks import (
    Batches,
    map_batches,
    over_batches,
    text_chunks,
    text_or_empty,
)
from slotwise.llm.tokenizing import TokenCache, tokenizer_path

# The marker that represents a space in SentencePiece piece strings.
SPACE_MARK = "▁"

# surrogateescape decodes invalid UTF-8 bytes to these code points; map each one to U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, stored as raw file bytes that are serialized to the executors."""

    content: bytes

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> PieceModel:
        """Load a model, by default from ``TOKENIZER_DIR``. Raise ``ValueError`` if unsupported."""
        content = tokenizer_path(name, directory).read_bytes()
        PieceFile.parse(content)
        return cls(content)

    @property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return _get_lookup_tables(self.content).token_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without BOS or EOS, and each text's token count."""
        tables = _get_lookup_tables(self.content)
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if tables.file.adds_space:
            prefix = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefix, texts, "")
        return tables.remembered.encode_parts(texts, tables.may_cut)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        tables = _get_lookup_tables(self.content)
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = offsets_of(counts)
        if ((ids < 0) | (ids >= len(tables.kinds))).any():
            raise ValueError(
                f"an id is null or not among the model's {len(tables.kinds)}"
            )
        # Bytes separated by a control token must not combine into one character.
        is_control = tables.kinds[ids] == CONTROL
        splits = sorted_distinct(np.concatenate([offsets, np.flatnonzero(is_control)]))
        segments = pc.binary_join(
            to_lists(tables.token_bytes.take(ids), np.diff(splits)), b""
        )
        text_segments = to_lists(
            _decode_utf8(segments), np.diff(np.searchsorted(splits, offsets))
        )
        texts = pc.binary_join(text_segments, "")
        if not tables.file.adds_space or is_control.all():
            return texts
        non_control = np.flatnonzero(~is_control)
        first_ids = ids[
            non_control.take(np.searchsorted(non_control, offsets[:-1]), mode="clip")
        ]
        has_dummy_prefix = pc.and_(
            pc.starts_with(texts, " "), tables.kinds[first_ids] == NORMAL
        )
        return pc.if_else(
            has_dummy_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )


def encode_documents(
    docs: DataFrame, model: PieceModel, decode: bool = False
) -> DataFrame:
    """Return each ``doc_id`` with the SentencePiece ``ids`` of its ``text``, without sampling.

    Rows are encoded independently, without truncation and in linear time, including duplicates and
    rows with a null id. A null or empty text has no ids. Merges with equal scores apply leftmost
    first, and out-of-vocabulary characters fall back to byte tokens. Empty input returns no rows.
    Other columns are not read.

    ``decode`` adds the ``text`` column of :func:`decode_documents` in the same pass, which avoids a
    second Python worker per task.
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_id bigint, ids array<int>" + (", text string" if decode else "")
    return map_batches(texts_df, partial(_encode_batches, model, decode), schema)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's SentencePiece ``ids`` into ``text``, preserving the other columns.

    Null or empty ``ids`` decode to an empty string. Control tokens are dropped, and each invalid
    UTF-8 byte becomes U+FFFD. An out-of-vocabulary id raises an error. An encode/decode round trip
    is lossless, except that U+2581 becomes a space. Empty input returns no rows.
    """
    return encoded_df.withColumn("text", over_batches(model.decode, "string", "ids"))


class _LookupTables:
    """Lookup tables for a model, built once per Python worker."""

    def __init__(self, content: bytes) -> None:
        self.file = file = PieceFile.parse(content)
        self.kinds = np.array(file.kinds, np.uint8)
        self.remembered = TokenCache(self._encode_part)
        self._ids = {}
        self._byte_ids = {}
        token_bytes = []
        for token_id, (raw_piece, kind) in enumerate(
            zip(file.spellings, file.kinds, strict=True)
        ):
            if kind == NORMAL:
                self._ids[piece := raw_piece.replace(SPACE_MARK, " ")] = token_id
                token_bytes.append(piece.encode())
            elif kind == BYTE:
                self._byte_ids[byte := int(raw_piece[1:-1], 16)] = token_id
                token_bytes.append(bytes([byte]))
            else:
                token_bytes.append(file.unknown_text if kind == UNKNOWN else b"")
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self._alphabet = frozenset("".join(self._ids))
        if not self._alphabet <= self._ids.keys():
            raise ValueError("every character of a piece must be a piece itself")

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return whether each byte after the first is guaranteed to start a token."""
        return self._separable[data[:-1], data[1:]]

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that occur in no piece and whose second byte starts a character."""
        data, sizes = from_binary(pa.array(self._ids.keys(), pa.string()), np.uint8)
        inner_indices = np.delete(np.arange(len(data)), offsets_of(sizes)[:-1])
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = separable[
            data[inner_indices - 1], data[inner_indices]
        ] = False
        return separable

    @cached_property
    def _prefix_table(self) -> PrefixTable:
        return PrefixTable(
            {
                piece: -self.file.scores[token_id]
                for piece, token_id in self._ids.items()
            }
        )

    def _encode_part(self, segment: str) -> bytes:
        if self._alphabet.issuperset(segment):
            return array(
                "I", map(self._ids.get, self._prefix_table.split(segment))
            ).tobytes()
        runs = groupby(segment, self._alphabet.__contains__)
        return b"".join(
            (self._encode_part if in_alphabet else self._encode_bytes)("".join(run))
            for in_alphabet, run in runs
        )

    def _encode_bytes(self, run: str) -> bytes:
        return array("I", map(self._byte_ids.get, run.encode())).tobytes()


_get_lookup_tables = lru_cache(maxsize=2)(_LookupTables)


def _encode_batches(model: PieceModel, decode: bool, batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        ids, counts = model.encode(chunk["text"])
        id_lists = to_lists(ids.view(np.int32), counts)
        encoded = pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})
        yield (
            encoded.append_column("text", model.decode(id_lists)) if decode else encoded
        )


def _decode_utf8(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in segments.to_pylist()
        )
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
            pa.string(),
        )
