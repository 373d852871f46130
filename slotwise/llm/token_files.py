"""Read and write binary files of token ids, sorted by ascending document id.

Each file contains the following sections, stored as little-endian 64-bit integers:

1. the Simple-8b words of all blocks;
2. the word offset of each block plus the end offset, then the same offsets in tokens;
3. the document ids, their null flags, and the token count of each document;
4. the word, block and document counts, followed by ``MAGIC``.

The ``manifest`` table in the same folder lists the files. It is written last, so a missing manifest
indicates an incomplete write.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, sequence

from slotwise.llm import simple8b
from slotwise.llm.arrays import offsets_of, run_starts, to_binary
from slotwise.llm.task_files import (
    create_file,
    qualify_path,
    repartition_by_file,
    open_file,
    prepare_output_folder,
    task_file_name,
)
from slotwise.llm.tasks import Batches, map_batches, text_chunks, text_or_empty
from slotwise.llm.tokenizing import ID_TYPE, Encoding
from slotwise.sources.files import join_path
from slotwise.sources.tables import TableFolder

MAGIC = b"S8BTOK01"
SUFFIX = ".s8b"

FILE_BYTES = 64 << 20
IDS_PER_TASK = 1 << 24

# Encoded ids are about half the size of their source text, so this ratio nearly fills one file.
_TEXT_PER_FILE_BYTE = 1.5

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, documents bigint, tokens bigint, bytes bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TRAILER_BYTES = 3 * 8 + len(MAGIC)
_IDS_PER_BATCH = 1 << 19


class TokenFile:
    """Random-access token file reader that decodes only the blocks in the requested range."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        size = stream.size()
        if (
            size < _TRAILER_BYTES
            or stream.read_at(len(MAGIC), size - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a whole token file")
        num_words, num_blocks, num_docs = self._integers(
            size - _TRAILER_BYTES, 3
        ).tolist()
        if (
            8 * (num_words + 2 * (num_blocks + 1) + 3 * num_docs) + _TRAILER_BYTES
            != size
        ):
            raise ValueError("the token file does not have the size that it states")
        offsets = self._integers(8 * num_words, 2 * (num_blocks + 1))
        self._word_offsets, self._id_offsets = offsets.reshape(2, -1)
        doc_index = self._integers(8 * num_words + offsets.nbytes, 3 * num_docs)
        doc_ids, is_null, counts = doc_index.reshape(3, -1)
        self.doc_ids: pa.Array = pa.array(doc_ids, mask=is_null.astype(bool))
        self.doc_offsets: np.ndarray = offsets_of(counts)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``."""
        first = np.searchsorted(self._id_offsets, start, side="right") - 1
        last = np.searchsorted(self._id_offsets, end)
        word_offsets = self._word_offsets[first : last + 1]
        id_offsets = self._id_offsets[first : last + 1]
        encoded = self._integers(
            8 * word_offsets[0], word_offsets[-1] - word_offsets[0]
        ).astype(np.uint64)
        decoded = simple8b.decode(
            simple8b.Blocks(encoded, np.diff(word_offsets), np.diff(id_offsets))
        )
        return decoded[start - id_offsets[0] : end - id_offsets[0]]

    def documents(self, start: int, end: int) -> Batches:
        """Yield batches of complete documents whose starting token offset is in ``[start, end)``."""
        doc_starts = self.doc_offsets[:-1]
        low, high = np.searchsorted(doc_starts, [start, end]).tolist()
        batch_starts = (
            low + run_starts(doc_starts[low:high] // _IDS_PER_BATCH)
            if low < high
            else []
        )
        for first, last in pairwise([*batch_starts, high]):
            bounds = self.doc_offsets[first : last + 1]
            ids = self.read(bounds[0], bounds[-1]).astype(ID_TYPE, copy=False)
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[first:last],
                    "start": bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary(ids, np.diff(bounds)),
                }
            )

    def _integers(self, byte_offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at(8 * int(count), int(byte_offset)), "<i8"
        )


def write_token_files(
    docs: DataFrame, folder: str, encoding: Encoding, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Tokenize full texts, write them to a new or empty ``folder``, and return the manifest.

    Documents are range-partitioned and sorted by id. The partition count scales with the text size,
    with at least one per core. Each task rolls over to a new file on reaching ``file_bytes``,
    checked after each megabyte of text. Documents are never split, so a very long one can push a
    file over that size.

    Null and empty texts are encoded as just the end-of-document id. Null ids sort first, and rows
    with duplicate ids are all written, ordered by text. Empty input produces no token files. Other
    columns are not read.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    spark = docs.sparkSession
    folder = prepare_output_folder(spark, folder)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    (text_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    min_partitions = math.ceil(
        (text_bytes or 0) / (_TEXT_PER_FILE_BYTE * max(file_bytes, FILE_BYTES))
    )
    partitioned_df = texts.repartitionByRange(
        max(min_partitions, spark.sparkContext.defaultParallelism), "doc_id"
    )
    write_fn = partial(_write_files, folder, encoding, file_bytes)
    manifest_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "text"),
        write_fn,
        _MANIFEST_SCHEMA,
    )
    return TableFolder(spark, folder).write(_MANIFEST, manifest_df)


def read_token_files(
    spark: SparkSession, folder: str, ids_per_task: int = IDS_PER_TASK
) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Files are split into spans of ``ids_per_task`` tokens. Each task returns the documents that start
    in its span and decodes only their blocks. The span size does not affect the result.
    """
    if ids_per_task < 1:
        raise ValueError("ids_per_task must be positive")
    manifest_df = TableFolder(spark, folder).read(_MANIFEST, _MANIFEST_SCHEMA)
    tokens = col("tokens")
    files_df = manifest_df.withColumn(
        "before", F.sum(tokens).over(Window.orderBy("file")) - tokens
    )
    span_starts = explode(sequence(lit(0), tokens - 1, lit(ids_per_task)))
    spans_df = files_df.select("file", "before", span_starts.alias("first"))
    spans_df = spans_df.withColumn("start", col("before") + col("first"))
    read_fn = partial(_read_spans, qualify_path(spark, folder), ids_per_task)
    return map_batches(
        repartition_by_file(spans_df, "start"), read_fn, _DOCUMENT_SCHEMA
    )


def _write_files(
    folder: str, encoding: Encoding, file_bytes: int, batches: Batches
) -> Batches:
    chunks = text_chunks(batches)
    for file_index, first_chunk in enumerate(chunks):
        name = task_file_name(f"-{file_index:06d}{SUFFIX}")
        with create_file(folder, name) as stream:
            num_docs, num_tokens = _fill(
                stream, encoding, file_bytes, chain([first_chunk], chunks)
            )
            manifest_entry = {"file": name, "documents": num_docs, "tokens": num_tokens}
            manifest_entry["bytes"] = stream.tell()
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _fill(
    stream: pa.NativeFile, encoding: Encoding, file_bytes: int, chunks: Batches
) -> tuple[int, int]:
    """Write chunks to one file until it is full. Return its document and token counts."""
    block_metadata = []
    doc_metadata = []
    footer_bytes = 0
    for chunk in chunks:
        ids, counts = encoding.encode(chunk["text"])
        encoded = simple8b.encode(ids)
        stream.write(encoded.words.astype("<u8").tobytes())
        block_metadata.append(np.stack([encoded.word_counts, encoded.id_counts]))
        is_null = chunk["doc_id"].is_null().to_numpy(zero_copy_only=False)
        doc_metadata.append(
            np.stack([chunk["doc_id"].fill_null(0).to_numpy(), is_null, counts])
        )
        footer_bytes += 8 * (block_metadata[-1].size + doc_metadata[-1].size)
        if stream.tell() + footer_bytes >= file_bytes:
            break
    word_offsets, id_offsets = map(offsets_of, np.hstack(block_metadata))
    doc_index = np.hstack(doc_metadata)
    totals = [word_offsets[-1], len(word_offsets) - 1, doc_index.shape[1]]
    footer = np.concatenate([word_offsets, id_offsets, doc_index.ravel(), totals])
    stream.write(footer.astype("<i8").tobytes() + MAGIC)
    return doc_index.shape[1], int(id_offsets[-1])


def _read_spans(folder: str, ids_per_task: int, batches: Batches) -> Batches:
    for span in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(join_path(folder, span["file"])) as stream:
            for doc_batch in TokenFile(stream).documents(
                span["first"], span["first"] + ids_per_task
            ):
                yield doc_batch.set_column(
                    1, "start", pc.add(doc_batch["start"], span["before"])
                )
