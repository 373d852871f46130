"""Test prefix-table encoding against a reference BPE merge and the SentencePiece library."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from slotwise.llm import queries
from slotwise.llm.prefix_table import PrefixTable
from slotwise.llm.sentence_pieces import PieceModel, decode_documents, encode_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    prose,
    sha256,
    to_string_array,
    with_conflicting_columns,
)

# Each serialized protobuf field overrides one setting when appended to a model file.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_SPACES = b"\x1a\x02\x20\x01"
UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_file(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.content)


@pytest.fixture(
    scope="module", params=[b"", NO_DUMMY_PREFIX], ids=["with space", "without"]
)
def both(request, model) -> tuple[PieceModel, SentencePieceProcessor]:
    model_proto = model.content + request.param
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    ids, counts = model.encode(to_string_array(*texts))
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts))[:-1]]


def reference_bpe_merge(text: str, ranks: dict[str, int]) -> list[str]:
    tokens = list(text)
    while ranks.keys() & (pairs := [left + right for left, right in pairwise(tokens)]):
        _, merge_index = min(
            (ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks
        )
        tokens[merge_index : merge_index + 2] = [pairs[merge_index]]
    return tokens


def test_prefix_table_matches_reference_bpe_with_tied_and_unordered_ranks():
    rng = random.Random(0)
    for _ in range(400):
        pieces = {"a", "b"} | {
            "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)
        }
        ranks = {piece: rng.randrange(6) for piece in sorted(pieces)}
        table = PrefixTable(ranks)
        for text in ("".join(rng.choices("ab", k=length)) for length in range(25)):
            assert table.split(text) == reference_bpe_merge(text, ranks)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(" ▁a"), max_size=4))
def test_encode_matches_sentencepiece_for_arbitrary_texts(both, texts):
    model, library = both
    assert encode_texts(model, texts) == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_for_repeated_spaces_and_full_vocabulary(
    model, library
):
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    random.Random(1).shuffle(pieces)
    texts = [
        "".join(pieces),
        *(f"a{' ' * count}{suffix}" for count in range(70) for suffix in "x\n1"),
    ]
    assert encode_texts(model, texts) == [library.encode(text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_decode_matches_sentencepiece_for_arbitrary_ids(both, data):
    model, library = both
    # Unknown and control tokens, bytes of a space and two multibyte characters, and space pieces.
    edge_case_ids = [
        0,
        1,
        2,
        *(3 + byte for byte in " 漢▁".encode()),
        259,
        library.piece_to_id("▁"),
    ]
    id_strategy = (
        st.sampled_from(edge_case_ids)
        | st.integers(0, 258)
        | st.integers(0, len(library) - 1)
    )
    sequences = data.draw(st.lists(st.lists(id_strategy, max_size=8), max_size=4))
    decoded = model.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


@pytest.mark.parametrize("ids", [[32000], [-1], [5, None]])
def test_decode_rejects_out_of_vocabulary_ids(model, ids):
    with pytest.raises(ValueError, match="not among"):
        model.decode(pa.array([ids], pa.list_(pa.int32())))


def test_rejects_unsupported_or_corrupt_models(model, tmp_path):
    # Two deliberately corrupted model files, created for this test.
    corrupt_protos = model.content[:999], b"{}"
    for model_proto in (
        model.content + UNIGRAM,
        model.content + REMOVE_EXTRA_SPACES,
        *corrupt_protos,
    ):
        (tmp_path / "other.model").write_bytes(model_proto)
        with pytest.raises(ValueError, match="not supported|not a whole"):
            PieceModel.from_file("other.model", str(tmp_path))


def test_round_trip_handles_edge_cases_duplicate_ids_and_long_texts(
    spark, model, library
):
    long_texts = [prose(0, 300_000), "the" * 100_000, " " * 50_000, "漢" * 100_000]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts, "a▁b"]),
        (3, "one"),
        (None, "no id"),
    ]
    single_pass_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), model, decode=True
    )
    assert_same_rows(
        decode_documents(
            single_pass_df.withColumnRenamed("text", "at_once"), model
        ).collect(),
        [
            (doc_id, library.encode(text or ""), *[(text or "").replace("▁", " ")] * 2)
            for doc_id, text in rows
        ],
    )


def test_decode_preserves_other_columns_and_handles_null_ids(spark, model):
    df = spark.sql("SELECT 'old' AS text, CAST(NULL AS array<int>) AS ids, 1 AS `a.b`")
    assert decode_documents(df, model).collect() == [("", None, 1)]
    assert decode_documents(
        encode_documents(documents(spark, []), model), model
    ).isEmpty()


def test_query_matches_sentencepiece_on_sample_table(spark, medium_source, library):
    docs = queries.read_table(spark, medium_source, "documents").collect()
    ids_by_doc = {row.doc_id: library.encode(row.text or "") for row in docs}
    assert_same_rows(
        queries.sentencepiece_round_trip(spark, medium_source).collect(),
        [
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(library.decode(ids)),
            )
            for doc_id, ids in ids_by_doc.items()
        ],
    )
