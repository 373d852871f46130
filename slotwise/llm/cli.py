"""CLI for running a single operator and writing its full output to a new directory.

Each command is a function that takes the Spark session. Its other parameters become CLI options.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slotwise.llm.alignment import align_documents, count_pairs
from slotwise.llm.byte_level import ByteLevelModel
from slotwise.llm.embedding_dedup import cluster_embeddings
from slotwise.llm.infilling import Infilling, fill_in_middle
from slotwise.llm.jaccard import Shingling, drop_near_duplicates
from slotwise.llm.language import (
    MAX_LANGUAGES,
    Prototypes,
    fit_prototypes,
    identify_languages,
)
from slotwise.llm.mixing import fixed_weights, plan_mix
from slotwise.llm.model_files import load_model, save_model
from slotwise.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from slotwise.llm.quality_classifier import (
    SubwordClassifier,
    fit_classifier,
    score_quality,
)
from slotwise.llm.quality_rules import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
)
from slotwise.llm.sentence_pieces import PieceModel, decode_documents, encode_documents
from slotwise.llm.substrings import WINDOW_WORDS, deduplicate_substrings
from slotwise.llm.tasks import write_wide_rows
from slotwise.llm.token_files import FILE_BYTES, write_token_files
from slotwise.llm.tokenizing import Encoding
from slotwise.llm.warc import read_archives, resolve_revisits, write_archives
from slotwise.session import build_session
from slotwise.sources.files import exists
from slotwise.sources.scratch import materialize, scratch_scope

_OPTIONS = {
    "source": (str, "Parquet table to read, or the folder of archives to unpack"),
    "destination": (str, "folder to create"),
    "labels": (str, "Parquet table of doc_id and quality, where 1 is good"),
    "model": (str, "folder that the matching train command wrote"),
    "max_languages": (int, "most languages that the model may hold"),
    "threshold": (float, "least similarity of near copies"),
    "window": (int, "least number of words in a repeated passage"),
    "weights": (
        json.loads,
        'such as {"books": 3}; a source that is not named weighs 1',
    ),
    "budget": (float, "words of the mix, as a multiple of all words"),
    "max_epochs": (float, "most times that a source is read"),
    "tokenizer": (Path, "tokenizer file of the tokenizers library"),
    "pieces": (Path, "SentencePiece model file"),
    "rate_pct": (int, "percent of the texts to rearrange"),
    "spm_pct": (int, "percent of those that begin with their suffix"),
    "seed": (int, "changes every draw"),
    "end_id": (int, "id that follows each document"),
    "file_bytes": (int, "size at which a token file is closed"),
    "capacity": (int, "tokens in a sequence"),
    "captured": (datetime.fromisoformat, "when the pages were fetched"),
}


def train_rules(
    spark: SparkSession, source: str, labels: str, destination: str
) -> None:
    """Fit and save the rule-based quality model."""
    model = fit_quality_model(spark.read.parquet(source), _read_labels(spark, labels))
    save_model(spark, model, destination)


def apply_rules(spark: SparkSession, source: str, model: str, destination: str) -> None:
    """Keep the documents that pass the quality rules."""
    quality_model = load_model(spark, QualityModel, model)
    filter_by_quality(spark.read.parquet(source), quality_model).write.parquet(
        destination
    )


def train_classifier(
    spark: SparkSession, source: str, labels: str, destination: str
) -> None:
    """Fit and save the quality classifier."""
    model = fit_classifier(spark.read.parquet(source), _read_labels(spark, labels))
    save_model(spark, model, destination)


def apply_classifier(
    spark: SparkSession, source: str, model: str, destination: str
) -> None:
    """Score the quality of every document."""
    classifier = load_model(spark, SubwordClassifier, model)
    score_quality(spark.read.parquet(source), classifier).write.parquet(destination)


def train_languages(
    spark: SparkSession,
    source: str,
    destination: str,
    max_languages: int = MAX_LANGUAGES,
) -> None:
    """Fit and save a prototype for each language in the lang column."""
    prototypes = fit_prototypes(spark.read.parquet(source), max_languages=max_languages)
    save_model(spark, prototypes, destination)


def apply_languages(
    spark: SparkSession, source: str, model: str, destination: str
) -> None:
    """Identify the language of every document."""
    prototypes = load_model(spark, Prototypes, model)
    identify_languages(spark.read.parquet(source), prototypes).write.parquet(
        destination
    )


def dedup_documents(
    spark: SparkSession,
    source: str,
    destination: str,
    threshold: float = Shingling.threshold,
) -> None:
    """Remove exact and near-duplicate documents, keeping one per cluster."""
    config = Shingling(threshold=threshold)
    drop_near_duplicates(spark.read.parquet(source), config).write.parquet(destination)


def dedup_embeddings(
    spark: SparkSession, source: str, destination: str, threshold: float = 0.9
) -> None:
    """Cluster embeddings by cosine similarity and flag one to keep per cluster."""
    cluster_embeddings(spark.read.parquet(source), threshold).write.parquet(destination)


def dedup_passages(
    spark: SparkSession, source: str, destination: str, window: int = WINDOW_WORDS
) -> None:
    """Remove passages that already appear in an earlier document."""
    deduplicate_substrings(spark.read.parquet(source), window).write.parquet(
        destination
    )


def mix(
    spark: SparkSession,
    source: str,
    destination: str,
    weights: dict[str, float],
    budget: float = 1.0,
    max_epochs: float = 2.0,
) -> None:
    """Upsample or downsample documents to match the target weight of each source."""
    weight_fn = fixed_weights(weights, default=1)
    mix_plan = plan_mix(spark.read.parquet(source), weight_fn, budget, max_epochs)
    mix_plan.documents().write.parquet(destination)


def pack(
    spark: SparkSession,
    source: str,
    destination: str,
    tokenizer: Path,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> None:
    """Tokenize documents into padded training sequences."""
    chunks = pack_documents(
        spark.read.parquet(source), _load_encoding(tokenizer, end_id), capacity
    )
    assemble_sequences(chunks, capacity=capacity).write.parquet(destination)


def tokenize(
    spark: SparkSession,
    source: str,
    destination: str,
    tokenizer: Path,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write the token IDs of all documents as binary files."""
    encoding = _load_encoding(tokenizer, end_id)
    write_token_files(spark.read.parquet(source), destination, encoding, file_bytes)


def encode_pieces(
    spark: SparkSession, source: str, destination: str, pieces: Path
) -> None:
    """Encode every document as SentencePiece token IDs."""
    write_wide_rows(
        encode_documents(spark.read.parquet(source), _load_piece_model(pieces)),
        destination,
    )


def decode_pieces(
    spark: SparkSession, source: str, destination: str, pieces: Path
) -> None:
    """Decode stored SentencePiece token IDs back to text."""
    decoded = decode_documents(spark.read.parquet(source), _load_piece_model(pieces))
    decoded.drop("ids").write.parquet(destination)


def infill(
    spark: SparkSession,
    source: str,
    destination: str,
    rate_pct: int = Infilling.rate_pct,
    spm_pct: int = Infilling.spm_pct,
    seed: int = Infilling.seed,
) -> None:
    """Apply the fill-in-the-middle transform to a sample of the documents."""
    config = Infilling(rate_pct, spm_pct, seed)
    fill_in_middle(spark.read.parquet(source), config).write.parquet(destination)


def align(
    spark: SparkSession, source: str, destination: str, tokenizer: Path, pieces: Path
) -> None:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    byte_level = ByteLevelModel.from_file(
        tokenizer.name, str(tokenizer.parent), lead=" "
    )
    aligned = align_documents(
        spark.read.parquet(source), byte_level, _load_piece_model(pieces)
    )
    write_wide_rows(aligned, destination)


def map_tokens(spark: SparkSession, source: str, destination: str) -> None:
    """Count token ID pairs in stored alignments and flag the best matches for each ID."""
    count_pairs(spark.read.parquet(source)).write.parquet(destination)


def archive(
    spark: SparkSession, source: str, destination: str, captured: datetime
) -> None:
    """Write pages as WARC archives."""
    write_archives(spark.read.parquet(source), destination, captured)


def unarchive(spark: SparkSession, source: str, destination: str) -> None:
    """Verify WARC archives and extract every page with its full payload."""
    records = materialize(read_archives(spark, source), "records")
    resolve_revisits(records).write.parquet(destination)


_COMMANDS = (
    train_rules,
    apply_rules,
    train_classifier,
    apply_classifier,
    train_languages,
    apply_languages,
    dedup_documents,
    dedup_embeddings,
    dedup_passages,
    mix,
    pack,
    tokenize,
    encode_pieces,
    decode_pieces,
    infill,
    align,
    map_tokens,
    archive,
    unarchive,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and clean up its scratch tables."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("run")
    spark = build_session(options.pop("master"))
    if exists(spark, options["destination"]):
        parser.error(f"{options['destination']} already exists")
    with scratch_scope(spark, command.__name__):
        command(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "slotwise.llm", description="Prepare training text on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        subparser.add_argument(
            "--master", help="Spark master, unless the Spark settings name one"
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            arg_type, help_text = _OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                required=required,
                default=parameter.default,
                help=(
                    help_text
                    if required
                    else f"{help_text} (default: {parameter.default})"
                ),
            )
    return parser


def _read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).selectExpr("doc_id", "quality AS label")


def _load_encoding(tokenizer: Path, end_id: int) -> Encoding:
    return Encoding.from_file(tokenizer.name, end_id, str(tokenizer.parent))


def _load_piece_model(path: Path) -> PieceModel:
    return PieceModel.from_file(path.name, str(path.parent))
