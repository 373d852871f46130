"""The queries and the pipeline on sample tables: against SQL, labels and each stage's input."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from slotwise.llm import queries, sql
from slotwise.llm.tokenizing import tokenizer_path
from slotwise.sources.scratch import materialize
from tests.building import index_by_key, run_named_actions
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

TABLES = ("documents", "labels", "embeddings", "pages")
EXPECTED_SCHEMAS = {
    queries.quality_rules: """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean,
        probability double""",
    queries.jaccard_join: "doc_id bigint, class_id bigint, n_links bigint, kept boolean",
    queries.packing: """doc_id bigint, start bigint, length bigint, ids_crc32 bigint,
        doc_tokens bigint, sequence_id bigint, offset bigint""",
    queries.embedding_dedup: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.source_mix: """doc_id bigint, size bigint, source_size bigint, target double,
        taken bigint, source string, copies bigint""",
    queries.quality_classifier: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.warc_round_trip: """page_id bigint, payload_bytes bigint, payload_digest string,
        record_type string, refers_to bigint""",
    queries.substring_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.sentencepiece_round_trip: """doc_id bigint, n_tokens bigint, ids_sha256 string,
        decoded_sha256 string""",
    queries.infilling: """doc_id bigint, n bigint, form string, prefix_chars bigint,
        middle_chars bigint, output_sha256 string, restored_sha256 string""",
    queries.token_alignment: """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint,
        n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string""",
}


def run_all(spark, source: str) -> dict:
    def stored(query):
        return materialize(query(spark, source), query.__name__)

    return run_named_actions(
        spark,
        {it: partial(stored, it) for it in [corpus_pipeline.run, *EXPECTED_SCHEMAS]},
    )


def copy_source(spark, source: str, folder: Path, **changes) -> str:
    for name in TABLES:
        table = queries.read_table(spark, source, name)
        table.transform(changes.get(name, lambda it: it)).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def fold(number: int, folds: int) -> int:
    return zlib.crc32(str(number).encode()) % folds


@pytest.fixture(scope="module")
def results(spark, medium_source) -> dict:
    return run_all(spark, medium_source)


@pytest.fixture(scope="module")
def docs(spark, medium_source) -> dict:
    return index_by_key(queries.read_table(spark, medium_source, "documents"), "doc_id")


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_each_query_has_its_columns(results, query):
    assert results[query].dtypes == [
        tuple(field.split()) for field in EXPECTED_SCHEMAS[query].split(",")
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, sql.TEXT_METRICS),
        (queries.jaccard_join, sql.SHINGLE_CLUSTERS),
        (queries.warc_round_trip, sql.ARCHIVED_PAGES),
        (queries.substring_dedup, sql.WITHOUT_REPEATED_PASSAGES),
        (queries.infilling, sql.INFILLED_TEXTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_a_query_matches_its_sql(results, medium_source, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_source}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        assert_same_rows(
            results[query].select(expected.columns).collect(), expected.fetchall()
        )


def test_models_are_accurate_on_held_out_documents(spark, medium_source, results, docs):
    languages = index_by_key(results[queries.language_id].where("held_out"), "doc_id")
    assert set(languages) == {number for number in docs if fold(number, 5) == 0}
    assert (
        np.mean([row.lang_pred == docs[n].lang for n, row in languages.items()]) > 0.95
    )

    labels = index_by_key(queries.read_table(spark, medium_source, "labels"), "doc_id")
    scores = index_by_key(
        results[queries.quality_classifier].where("held_out"), "doc_id"
    )
    assert set(scores) == {number for number in docs if fold(number, 3) == 1}
    assert (
        np.mean(
            [scores[n].predicted == labels[n].quality for n in scores if n in labels]
        )
        > 0.97
    )


def test_held_out_labels_change_no_prediction(
    spark, medium_source, results, docs, tmp_path
):
    def falsified(column: str, value: object, remainder: int, folds: int):
        held_out = col("doc_id").isin([n for n in docs if fold(n, folds) == remainder])
        changed = when(held_out, value).otherwise(col(column))
        return lambda rows: rows.withColumn(column, changed)

    changes = {
        "documents": falsified("lang", "xx", 0, 5),
        "labels": falsified("quality", 0, 1, 3),
    }
    source = copy_source(spark, medium_source, tmp_path, **changes)
    for query in (queries.language_id, queries.quality_classifier):
        assert_same_rows(query(spark, source).collect(), results[query].collect())


def test_files_and_sequences_hold_the_same_number_of_tokens(results):
    packed = results[queries.packing].groupBy("doc_id").sum("length").collect()
    assert_same_rows(
        packed, results[queries.token_files].select("doc_id", "n_tokens").collect()
    )


def test_checksums_are_those_of_the_tokenizers_own_ids(results, docs):
    tokenizer = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    encode = partial(tokenizer.encode, add_special_tokens=False)
    ids = {number: encode(row.text or "").ids for number, row in docs.items()}

    def checksum(numbers: list[int]) -> int:
        return zlib.crc32(np.array(numbers, "<u4").tobytes())

    start = 0
    for number, row in sorted(
        index_by_key(results[queries.token_files], "doc_id").items()
    ):
        assert row[1:] == (start, len(ids[number]) + 1, checksum([*ids[number], 1]))
        start += row.n_tokens
    for piece in results[queries.packing].collect():
        own = [*ids[piece.doc_id], 2][piece.start : piece.start + piece.length]
        assert (piece.length, piece.ids_crc32) == (len(own), checksum(own))


def test_the_pipeline_packs_only_documents_that_the_rules_keep(results):
    pieces = results[corpus_pipeline.run].collect()
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    packed = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    good = index_by_key(results[queries.quality_rules].where("kept"), "doc_id")
    assert set(packed) <= set(good) and len(packed) > len(good) / 2
    assert set(packed.values()) == {1, 2}


def test_the_command_stores_every_token_in_a_sequence(
    spark, medium_source, results, tmp_path
):
    corpus_pipeline.main(
        ["--source", medium_source, "--destination", f"{tmp_path}/sequences"]
    )
    stored = spark.read.parquet(f"{tmp_path}/sequences").select(
        "sequence_id", "n_tokens"
    )
    expected = results[corpus_pipeline.run].groupBy("sequence_id").sum("length")
    assert_same_rows(stored.collect(), expected.collect())


def test_each_stage_acts_on_planted_cases_and_passes_odd_rows(
    spark, medium_source, results, docs
):
    sound = results[queries.quality_rules].where(
        "kept AND n_words > 300 AND n_repeat_words = 0"
    )
    alone = results[queries.substring_dedup].where("n_removed = 0")
    chosen = sorted(
        set(index_by_key(sound, "doc_id")) & set(index_by_key(alone, "doc_id"))
    )[:4]
    first, second, third, fourth = (docs[number].text for number in chosen)
    words = split_words(f"{first} {second} {third} {fourth}")
    very_long = " ".join(random.Random(0).choices(words, k=200_000))
    rows = [
        *[
            (6, very_long),
            (7, f"{very_long} more"),
            (8, " ".join(very_long.split()[:90_000])),
        ],
        *[
            (1, first),
            (1, first),
            (2, first),
            (3, f"{first} more"),
            (4, second, None, None),
        ],
        (5, f"{third}\n{' '.join(split_words(second)[40:110])}"),
        (None, fourth),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    tables = [with_conflicting_columns(documents(spark, rows))]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], medium_source), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])

    _, good, distinct, cut, mixed, packed = (table.collect() for table in tables)
    assert Counter(row.doc_id for row in good) == Counter(
        [1, 1, 2, 3, 4, 5, 6, 7, 8, None]
    )
    assert Counter(row.doc_id for row in distinct) == Counter([1, 4, 5, 6, 8, None])
    left = {1: first, 4: second, 5: third, 6: very_long, None: fourth}
    assert dict(row[:2] for row in cut) == left
    assert len(mixed) > len(cut) and set(mixed) <= set(cut)
    starts = Counter(row.doc_id for row in packed if row.start == 0)
    assert starts == Counter(row.doc_id for row in mixed)


def test_empty_tables_give_empty_results(spark, medium_source, tmp_path):
    emptied = dict.fromkeys(TABLES, lambda table: table.limit(0))
    results = run_all(spark, copy_source(spark, medium_source, tmp_path, **emptied))
    assert all(result.isEmpty() for result in results.values())
