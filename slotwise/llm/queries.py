"""Queries that run each operator with production settings on a full table in a source directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``NAME.parquet``.
The results are reports, with digests in place of the operators' texts, token ids and payloads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    crc32,
    regexp_replace,
    sha2,
    size,
    substring_index,
    trim,
)

from slotwise.llm.alignment import (
    align_documents,
    count_pairs,
    hash_groups,
    score_links,
)
from slotwise.llm.byte_level import ByteLevelModel
from slotwise.llm.embedding_dedup import cluster_embeddings
from slotwise.llm.infilling import fill_in_middle, restore_text
from slotwise.llm.jaccard import cluster_by_jaccard
from slotwise.llm.language import fit_prototypes, identify_languages
from slotwise.llm.mixing import MixPlan, cycling_weights, plan_mix
from slotwise.llm.packing import split_into_pieces, estimate_num_groups, pack_pieces
from slotwise.llm.quality_classifier import fit_classifier, score_quality
from slotwise.llm.quality_rules import QualityModel, assess_quality, fit_quality_model
from slotwise.llm.sentence_pieces import PieceModel, encode_documents
from slotwise.llm.substrings import remove_repeated_spans
from slotwise.llm.tasks import materialize_wide_rows, text_or_empty
from slotwise.llm.token_files import read_token_files, write_token_files
from slotwise.llm.tokenizing import Encoding
from slotwise.llm.warc import read_archives, write_archives
from slotwise.llm.words import WHITESPACE_PATTERN
from slotwise.sources.raw import table_path
from slotwise.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
FILE_END_ID = 1
PACKING_END_ID = 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Use a fixed capture time: pages have no fetch timestamp, and these queries never read the clock.
CAPTURE_TIME = datetime(2025, 5, 1)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    return assess_quality(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity >= 0.8 on 5-word shingles."""
    return cluster_by_jaccard(read_table(spark, source, "documents"))


def packing(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    docs = read_table(spark, source, "documents")
    pieces_df = split_into_pieces(docs, load_packing_encoding()).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "draw",
    )
    return pack_pieces(pieces_df, estimate_num_groups(docs))


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's connected component and links at cosine similarity >= 0.9."""
    return cluster_embeddings(read_table(spark, source, "embeddings"))


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on the four fifths that are not ``held_out``."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions_df = identify_languages(docs, fit_prototypes(docs.where(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write token files, read them back, and return each document's position and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoding = Encoding.from_file(TOKENIZER_FILE, FILE_END_ID)
    write_token_files(read_table(spark, source, "documents"), output_dir, encoding)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, source, "documents")).shares()


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, training on the two thirds that are not ``held_out``."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(1, of=3)
    classifier = fit_classifier(
        docs, _read_quality_labels(spark, source).where(~is_held_out)
    )
    scored_df = score_quality(docs, classifier)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write pages to WARC archives, read them back, and return each page's record."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, source, "pages"), output_dir, CAPTURE_TIME)
    records_df = read_archives(spark, output_dir).where("record_type != 'warcinfo'")
    digest_value = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records_df.select(
        "page_id", "payload_bytes", digest_value, "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents, and return word counts and text digests."""
    normalized_text = trim(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "))
    return remove_repeated_spans(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, source, "documents")
    model = PieceModel.from_file(PIECE_MODEL_FILE)
    return encode_documents(docs, model, decode=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def infilling(spark: SparkSession, source: str) -> DataFrame:
    """Return fill-in-the-middle formats, split points, and digests of output and restored texts."""
    examples_df = fill_in_middle(read_table(spark, source, "documents"))
    texts = {
        "output_sha256": "text",
        "restored_sha256": restore_text(F.col("text"), F.col("form")),
    }
    return examples_df.withColumns(
        {name: sha2(col, 256) for name, col in texts.items()}
    ).drop("text")


def token_alignment(spark: SparkSession, source: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score links by frequency."""
    byte_model = ByteLevelModel.from_file(BYTE_LEVEL_FILE, lead=" ")
    piece_model = PieceModel.from_file(PIECE_MODEL_FILE)
    aligned_df = align_documents(
        read_table(spark, source, "documents"), byte_model, piece_model
    )
    aligned_df = materialize_wide_rows(aligned_df, "aligned")
    counts_df = materialize(count_pairs(aligned_df), "pairs")
    return score_links(
        aligned_df.withColumn("groups_sha256", hash_groups()), counts_df
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from the source directory, with all its columns."""
    return spark.read.parquet(table_path(source, name))


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Fit the quality rules' model on the labelled documents in the source directory."""
    return fit_quality_model(
        read_table(spark, source, "documents"), _read_quality_labels(spark, source)
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan the training mix for ``docs`` with production settings."""
    return plan_mix(docs, cycling_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)


def load_packing_encoding() -> Encoding:
    """Load the production tokenizer with the end token id used for training sequences."""
    return Encoding.from_file(TOKENIZER_FILE, PACKING_END_ID)


def _read_quality_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id`` as a string. A null id is in no fold."""
    return (crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
