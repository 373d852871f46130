"""Read and write web pages as WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from slotwise.llm.task_files import (
    create_file,
    repartition_by_file,
    open_file,
    prepare_output_folder,
    task_file_name,
)
from slotwise.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    text_chunks,
    text_or_empty,
)
from slotwise.llm.warc_format import (
    CorruptRecordError,
    Record,
    compress_record,
    read_records,
    sha1_digest,
)
from slotwise.operators.joins import splittable_join
from slotwise.sources.tables import TableFolder

SUFFIX = ".warc.gz"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "captured": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MANIFEST_SCHEMA = "file string, pages bigint, bytes bigint"
_ROW_BYTES = 1000


def write_archives(
    pages_df: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one WARC record per page to ``folder``, which must be empty or not yet exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and its duplicates become revisit records. Each task writes one archive. Once
    all are complete, they are listed in the ``manifest`` table, which is returned. A naive
    ``captured_at`` is treated as UTC.

    Only ``page_id``, ``url`` and ``html`` are read. Null HTML becomes an empty payload, a null or
    empty URL becomes ``about:blank``, and invalid URL characters are percent-encoded. Duplicate
    rows produce identical records. A page with a null id is always a response. Large pages are
    never split or truncated. Empty input produces no archives.
    """
    spark = pages_df.sparkSession
    folder = prepare_output_folder(spark, folder)
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("text"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        hashed_df.where(
            col("page_id").isNotNull() & (length("text") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(F.min(struct("page_id", "url")).alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    records_df = splittable_join(hashed_df, originals_df, "content", "left").selectExpr(
        "page_id", "url", "text", "IF(page_id > first.page_id, first, NULL) AS original"
    )
    captured_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    write_partition = partial(
        _write_archive, folder, f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"
    )
    manifest_df = map_batches(records_df, write_partition, _MANIFEST_SCHEMA)
    return TableFolder(spark, folder).write("manifest", manifest_df)


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Recursively read all ``*.warc.gz`` files in ``folder`` into rows of ``RECORD_SCHEMA``.

    Each archive is read sequentially by one task, and all declared digests are verified. Revisit
    records have a null ``payload`` but carry the original payload's digest and length. ``page_id``
    and ``refers_to`` are null unless :func:`write_archives` wrote the record.

    Corrupt records raise an error. If ``strict`` is false, the error is reported in the ``damage``
    column instead: on the record's own row for a digest mismatch, or on a final row if the rest of
    the file is unreadable.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup="true"
    )
    paths_df = repartition_by_file(files_df.select("path"), "path")
    schema = from_arrow_schema(RECORD_SCHEMA).toDDL()
    return map_batches(paths_df, partial(_read_archives, strict), schema)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return the responses and revisits from :func:`read_archives` with payloads filled in.

    A revisit with no matching response keeps a null payload. Duplicate records are preserved but
    do not fan out the join. The input is scanned several times, so pass a materialized table.
    """
    join_key = "refers_to_record"
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = records_df.where("record_type = 'revisit'").drop("payload")
    payloads_df = (
        responses_df.select(col("record_id").alias(join_key), "payload")
        .join(revisits_df.select(join_key).distinct(), join_key, "left_semi")
        .groupBy(join_key)
        .agg(F.max("payload").alias("payload"))
    )
    return responses_df.unionByName(
        splittable_join(revisits_df, payloads_df, join_key, "left")
    )


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name, num_pages = task_file_name(SUFFIX), 0
    with create_file(folder, file_name) as stream:
        stream.write(_build_warcinfo_record(folder, file_name, date))
        for chunk in text_chunks(chain([first_batch], batches)):
            stream.write(
                b"".join(_build_page_record(page, date) for page in chunk.to_pylist())
            )
            num_pages += len(chunk)
        file_size = stream.tell()
    yield pa.record_batch(
        {"file": [file_name], "pages": [num_pages], "bytes": [file_size]}
    )


def _build_warcinfo_record(folder: str, file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return compress_record(
        fields, b"software: slotwise\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict[str, Any], date: str) -> bytes:
    payload, original = page["text"], page["original"]
    digest = sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not original:
        return compress_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return compress_record(fields | revisit_fields, http_header)


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic ID so a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _read_archives(strict: bool, batches: Batches) -> Batches:
    paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(_read_archive(path, strict) for path in paths):
        rows.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_archive(path: str, strict: bool) -> Iterator[dict[str, Any]]:
    def handle_corrupt_record(error: CorruptRecordError) -> str:
        if strict:
            raise CorruptRecordError(f"{path}: {error}") from error
        return str(error)

    with open_file(path) as stream:
        records = read_records(stream)
        while True:
            row = {"file": path}
            try:
                if (record := next(records, None)) is None:
                    return
                row |= _record_to_row(record)
                record.verify()
            except CorruptRecordError as error:
                row["damage"] = handle_corrupt_record(error)
            yield row


def _record_to_row(record: Record) -> dict[str, Any]:
    fields, (headers, payload) = record.fields, record.split_block()
    is_revisit = fields.get("warc-type") == "revisit"
    return {
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "captured": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_int(headers.get("content-length")) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
