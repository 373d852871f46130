"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory. All stages
except the last preserve their input columns. See each stage's underlying operator for how it
handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from slotwise.llm.jaccard import drop_near_duplicates
from slotwise.llm.packing import assemble_sequences, pack_documents
from slotwise.llm.quality_rules import filter_by_quality
from slotwise.llm.queries import (
    load_packing_encoding,
    train_quality_model,
    read_table,
    plan_training_mix,
)
from slotwise.llm.substrings import deduplicate_substrings
from slotwise.plans.reporting import logger
from slotwise.session import build_session
from slotwise.sources.files import exists, join_path, read_json_file, write_note
from slotwise.sources.raw import compute_files_fingerprint
from slotwise.sources.scratch import new_scratch_path, scratch_scope, new_scratch_tables
from slotwise.sources.tables import TableFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using a model trained on the source labels."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50+ words from all but the first document containing them."""
    return deduplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled rows keep their id."""
    return plan_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its token ids."""
    return pack_documents(docs, load_packing_encoding()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_of_each),
    ("substring_dedup", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    A stage's scratch tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    tables = new_scratch_tables(spark, "stages")
    for name, stage in STAGES:
        with scratch_scope(spark, name):
            docs = tables.write(name, stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, source: str, workspace: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``workspace`` and skip completed stages.

    Any change to the document or label files invalidates the checkpoints. Each stage attempt writes
    a uniquely named table, so nothing is overwritten; ``progress.json`` lists the valid tables.
    """
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    tables = TableFolder(spark, workspace)
    progress_path = join_path(workspace, "progress.json")
    fingerprint = compute_files_fingerprint(spark, [docs, labels])
    progress = read_json_file(spark, progress_path)
    checkpoints = (
        progress["tables"] if progress and progress["version"] == fingerprint else []
    )
    if completed := list(takewhile(tables.has, checkpoints)):
        docs = tables.read(completed[-1])
    for name, stage in STAGES[len(completed) :]:
        completed.append(f"{name}-{uuid.uuid4().hex}")
        with scratch_scope(spark, name):
            docs = tables.write(completed[-1], stage(spark, docs, source))
        write_note(spark, progress_path, {"version": fingerprint, "tables": completed})
        logger.info("%s left %d rows", name, docs.count())
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, and store its padded sequences as a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="folder of the documents and labels"
    )
    parser.add_argument("--destination", required=True, help="folder to create")
    parser.add_argument(
        "--workspace", help="folder that keeps each stage, to resume after a stop"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(arguments)
    spark = build_session(options.master)
    if exists(spark, options.destination):
        parser.error(f"{options.destination} already exists")
    with scratch_scope(spark, "corpus"):
        packed_df = run_with_checkpoints(
            spark,
            options.source,
            options.workspace or new_scratch_path(spark, "stages"),
        )
        assemble_sequences(packed_df).write.parquet(options.destination)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    main()
