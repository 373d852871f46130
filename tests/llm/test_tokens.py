"""Tests for token ID parity with the reference tokenizer and lossless encoding and file round trips."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from slotwise.llm import simple8b, tokenizing
from slotwise.llm.task_files import create_file
from slotwise.llm.token_files import TokenFile, read_token_files, write_token_files
from slotwise.llm.tokenizing import ID_TYPE, Encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    to_string_array,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def encoding() -> Encoding:
    return Encoding.from_file("word_bpe_49k.json", EOS_TOKEN_ID)


def reference_token_ids(
    encoding: Encoding, samples: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoding.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in samples
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 500)
    rng = random.Random(0)
    encoding = Encoding.from_file(name, EOS_TOKEN_ID)
    fragments = [
        *"aBsStJΣİé.,;!?'-7  \n\t\x0b\x1c\x85 ̌́",
        "'re",
        "<|endoftext|>",
        "The",
    ]
    samples = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)
    ]
    samples += [text or "" for text in EDGE_CASE_TEXTS]
    samples += [
        f"{char} a{char} {char}{char}. A{char}b!" for char in map(chr, range(0x500))
    ]
    ids, counts = encoding.encode(to_string_array(*samples))
    ids_per_sample = [
        sample_ids.tolist() for sample_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]
    assert ids_per_sample == reference_token_ids(encoding, samples)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8))
def test_simple8b_round_trips_arbitrary_ids(runs):
    rng = np.random.default_rng(0)
    chunks = [rng.integers(0, 1 << bits, count, np.uint32) for bits, count in runs]
    ids = np.concatenate([np.zeros(0, np.uint32), *chunks])
    assert np.array_equal(simple8b.decode(simple8b.encode(ids)), ids)


def test_simple8b_round_trips_ids_at_escape_boundaries():
    boundaries = [simple8b.FIRST_ESCAPED, 1 << 15, 1 << 16, (1 << 32) - 2]
    ids = np.array(
        [boundary + delta for boundary in boundaries for delta in (-1, 0, 1)] * 200,
        np.uint32,
    )
    assert np.array_equal(simple8b.decode(simple8b.encode(ids)), ids)


@pytest.mark.parametrize("selector", range(13))
def test_each_selector_packs_one_word(selector):
    count = int(simple8b.COUNTS[selector])
    width = int(simple8b.WIDTHS[selector])
    value = (1 << width) // 2
    (word,) = simple8b.encode(np.full(count, value)).words.tolist()
    assert word == selector << 60 | sum(value << slot * width for slot in range(count))


def test_escaping_preserves_four_ids_per_word():
    ids = np.tile([20_000, 20_000, 20_000, 49_000], 1024)
    assert len(simple8b.encode(ids).words) < 0.275 * len(ids)


def test_token_files_round_trip_documents_in_order(
    spark, sql_settings, encoding, tmp_path
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(100 + n, prose(n, n * 7)) for n in range(120)] + [
        (2**62, prose(0, 300_000))
    ]
    output_dir = str(tmp_path / "odd name %20")
    docs_df = with_conflicting_columns(documents(spark, rows))
    manifest = write_token_files(docs_df, output_dir, encoding).collect()

    expected = reference_token_ids(encoding, [text for _, text in rows])
    actual_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in actual_rows] == expected
    assert [row.start + row.n_tokens for row in actual_rows] == list(
        accumulate(map(len, expected))
    )
    assert len(manifest) > 1
    assert sum(entry.bytes for entry in manifest) < 2.2 * sum(
        entry.tokens for entry in manifest
    )


def test_files_are_split_by_target_size_regardless_of_shuffle_partitions(
    spark, sql_settings, encoding, tmp_path
):
    # All rows with ID 7 are shuffled to one task, which must split them across several files.
    rows = [(7, text) for text in sorted(prose(n, 4000) for n in range(250))]
    rows += [(10 + n, prose(n, 30)) for n in range(20)]
    docs_df = documents(spark, rows)
    expected = reference_token_ids(encoding, [text for _, text in rows])
    sql_settings({"spark.sql.shuffle.partitions": "1"})
    default_manifest = write_token_files(
        docs_df, str(tmp_path / "whole"), encoding
    ).collect()
    split_manifest = write_token_files(
        docs_df, str(tmp_path / "parts"), encoding, file_bytes=1000
    ).collect()
    assert len(split_manifest) >= len(default_manifest) + 3
    assert (
        max(entry.bytes for entry in split_manifest)
        < max(entry.bytes for entry in default_manifest) / 3
    )
    assert {entry.file: entry.bytes for entry in split_manifest} == {
        path.name: path.stat().st_size for path in (tmp_path / "parts").glob("*.s8b")
    }
    actual_rows = read_token_files(spark, str(tmp_path / "parts")).collect()
    actual_rows.sort(key=lambda row: row.start)
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in actual_rows] == expected
    assert [row.start + row.n_tokens for row in actual_rows] == list(
        accumulate(map(len, expected))
    )


def test_parallel_read_of_one_file_returns_each_document_once(
    spark, encoding, tmp_path
):
    # Some splits fall entirely within the long document, so no document starts in them.
    rows = [(1, prose(n, 3000 if n == 5 else n)) for n in range(60)]
    (entry,) = write_token_files(
        documents(spark, rows), str(tmp_path), encoding
    ).collect()
    partitioned_df = read_token_files(
        spark, str(tmp_path), ids_per_task=entry.tokens // 7
    )
    assert partitioned_df.select(spark_partition_id()).distinct().count() > 1
    assert sorted(partitioned_df.collect()) == sorted(
        read_token_files(spark, str(tmp_path)).collect()
    )

    token_file = TokenFile(pa.BufferReader((tmp_path / entry.file).read_bytes()))
    for split_offset in (
        0,
        *token_file.doc_offsets[1:4],
        *(token_file.doc_offsets[1:4] + 1),
        entry.tokens,
    ):
        batches = [
            *token_file.documents(0, split_offset),
            *token_file.documents(split_offset, entry.tokens),
        ]
        start_offsets = pa.Table.from_batches(batches)["start"].to_pylist()
        assert start_offsets == token_file.doc_offsets[:-1].tolist()


def test_file_and_split_sizes_must_be_positive(spark, encoding, tmp_path):
    with pytest.raises(ValueError, match="file_bytes"):
        write_token_files(documents(spark, []), str(tmp_path), encoding, file_bytes=0)
    with pytest.raises(ValueError, match="ids_per_task"):
        read_token_files(spark, str(tmp_path), ids_per_task=0)


def test_token_file_supports_range_reads_and_rejects_truncated_input(
    spark, encoding, tmp_path
):
    text = prose(0, 3000)
    (entry,) = write_token_files(
        documents(spark, [(1, text)]), str(tmp_path), encoding
    ).collect()
    content, (ids,) = (tmp_path / entry.file).read_bytes(), reference_token_ids(
        encoding, [text]
    )
    token_file = TokenFile(pa.BufferReader(content))
    for start, end in [(0, 1), (5, 5), (1023, 1025), (1024, 2048), (3000, len(ids))]:
        assert token_file.read(start, end).tolist() == ids[start:end]
    for truncated in (content[:-1], content[8:], b""):
        with pytest.raises(ValueError, match="token file"):
            TokenFile(pa.BufferReader(truncated))


def test_empty_input_writes_no_token_files_and_existing_output_is_rejected(
    spark, encoding, tmp_path
):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), encoding).collect() == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), encoding)


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(InterruptedError), create_file(str(tmp_path), "part") as stream:
        stream.write(b"ha")
        raise InterruptedError
    assert not list(tmp_path.glob("part*"))
    for _ in range(2):
        with create_file(str(tmp_path), "part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("part*")] == [b"whole"]
