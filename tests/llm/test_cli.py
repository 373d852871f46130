"""End-to-end tests for every CLI command. All texts and pages are synthetic."""

from __future__ import annotations

import shlex
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotwise.llm.cli import main
from slotwise.llm.queries import BYTE_LEVEL_FILE, PIECE_MODEL_FILE, TOKENIZER_FILE
from slotwise.llm.tokenizing import tokenizer_path
from tests.building import make_arrow_table, run_named_actions
from tests.llm.corpus import junk, prose

HIGH_QUALITY_DOCS = [(doc_id, prose(doc_id, 80), "aa", "books") for doc_id in range(20)]
LOW_QUALITY_DOCS = [(doc_id, junk(doc_id, 80), "aa", "web") for doc_id in range(20, 40)]
DUPLICATE_DOC = (40, HIGH_QUALITY_DOCS[0][1], "aa", "web")
FOREIGN_LANGUAGE_DOC = (41, prose(0, 80, "да но ли ст ру ка".split()), "bb", "web")
PAGES = [(1, "u", "<p>same"), (2, "v", "<p>same"), (3, "w", "<p>other")]

# Commands within a sequence must run in order. Each writes to a folder named after the command.
COMMAND_SEQUENCES = [
    ["train-rules --labels {0}/labels", "apply-rules --model {0}/train-rules"],
    [
        "train-classifier --labels {0}/labels",
        "apply-classifier --model {0}/train-classifier",
    ],
    ["train-languages", "apply-languages --model {0}/train-languages"],
    ["dedup-documents"],
    ["dedup-embeddings --source {0}/embeddings --threshold 0.6"],
    ["mix --weights '{{\"web\": 0}}' --budget 9 --max-epochs 3"],
    [
        "archive --source {0}/pages --captured 2025-05-01",
        "unarchive --source {0}/archive",
    ],
    ["dedup-passages"],
    ["pack --tokenizer {1} --end-id 2 --capacity 100"],
    ["tokenize --tokenizer {1} --end-id 2"],
    [
        "encode-pieces --pieces {2}",
        "decode-pieces --pieces {2} --source {0}/encode-pieces",
    ],
    ["infill --rate-pct 100 --spm-pct 0"],
    ["align --pieces {2} --tokenizer {3}", "map-tokens --source {0}/align"],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("commands")
    docs_schema = "doc_id bigint, text string, lang string, source string"
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(30)]
    pq.write_table(
        make_arrow_table(
            docs_schema,
            [
                *HIGH_QUALITY_DOCS,
                *LOW_QUALITY_DOCS,
                DUPLICATE_DOC,
                FOREIGN_LANGUAGE_DOC,
            ],
        ),
        path / "docs",
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels), path / "labels"
    )
    pq.write_table(
        make_arrow_table("page_id bigint, url string, html string", PAGES),
        path / "pages",
    )
    embeddings_sql = "VALUES (1, array(1d, 0)), (2, array(2d, 1)), (3, array(-1d, 0)) t(vec_id, embedding)"
    spark.sql(embeddings_sql).write.parquet(f"{path}/embeddings")
    tokenizer_paths = map(
        tokenizer_path, (TOKENIZER_FILE, PIECE_MODEL_FILE, BYTE_LEVEL_FILE)
    )
    quoted_paths = [shlex.quote(str(p)) for p in (path, *tokenizer_paths)]

    def run_commands(commands: list[str]) -> None:
        for command in commands:
            name, *options = shlex.split(command.format(*quoted_paths))
            main(
                [
                    name,
                    "--source",
                    f"{path}/docs",
                    "--destination",
                    f"{path}/{name}",
                    *options,
                ]
            )

    run_named_actions(
        spark,
        {
            commands[0]: partial(run_commands, commands)
            for commands in COMMAND_SEQUENCES
        },
    )
    return path


def read_sorted_rows(table_path: Path, *columns: str) -> list[tuple]:
    return sorted(
        zip(*pq.read_table(table_path, columns=list(columns)).to_pydict().values())
    )


def test_apply_commands_classify_documents_with_saved_models(folder):
    high_quality_ids = [*range(20), 40, 41]
    assert read_sorted_rows(folder / "apply-rules", "doc_id") == [
        (doc_id,) for doc_id in high_quality_ids
    ]
    predicted = read_sorted_rows(folder / "apply-classifier", "doc_id", "predicted")
    assert predicted == [(doc_id, doc_id in high_quality_ids) for doc_id in range(42)]
    languages = read_sorted_rows(folder / "apply-languages", "doc_id", "lang_pred")
    assert languages == read_sorted_rows(folder / "docs", "doc_id", "lang")


def test_dedup_commands_remove_or_cluster_duplicates(folder):
    distinct_docs = [
        row[:2] for row in [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, FOREIGN_LANGUAGE_DOC]
    ]
    assert (
        read_sorted_rows(folder / "dedup-documents", "doc_id", "text") == distinct_docs
    )
    assert (
        read_sorted_rows(folder / "dedup-passages", "doc_id", "text") == distinct_docs
    )
    assert read_sorted_rows(folder / "dedup-embeddings", "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_mix_respects_options(folder):
    assert Counter(read_sorted_rows(folder / "mix", "doc_id", "text")) == {
        row[:2]: 3 for row in HIGH_QUALITY_DOCS
    }


def test_pack_and_tokenize_produce_same_token_count(folder):
    sequences = read_sorted_rows(folder / "pack", "n_tokens", "ids")
    manifest_rows = read_sorted_rows(folder / "tokenize/manifest", "tokens")
    assert (
        sum(tokens for tokens, _ in sequences)
        == sum(tokens for (tokens,) in manifest_rows)
        > 0
    )
    assert max(len(ids) for _, ids in sequences) == 4 * 100


def test_encode_decode_pieces_round_trip(folder):
    originals = read_sorted_rows(folder / "docs", "doc_id", "text")
    assert read_sorted_rows(folder / "decode-pieces", "doc_id", "text") == originals


def test_infill_respects_options(folder):
    examples = read_sorted_rows(folder / "infill", "form", "text")
    assert Counter((form, text[:3]) for form, text in examples) == {("psm", "<P>"): 42}


def test_every_aligned_token_id_has_best_match(folder):
    pairs = read_sorted_rows(folder / "map-tokens", "a_id", "is_best")
    assert (
        {token_id for token_id, is_best in pairs if is_best}
        == dict(pairs).keys()
        != set()
    )


def test_archive_unarchive_round_trip(folder):
    restored = read_sorted_rows(folder / "unarchive", "page_id", "url", "payload")
    assert restored == [(page_id, url, html.encode()) for page_id, url, html in PAGES]


def test_rejects_existing_destination(folder, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "dedup-documents",
                "--source",
                f"{folder}/docs",
                "--destination",
                str(folder),
            ]
        )
    assert "already exists" in capsys.readouterr().err
