"""Tests for lossless WARC round trips and corruption handling. All pages and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PythonException

from slotwise.llm.warc import read_archives, resolve_revisits, write_archives
from slotwise.llm.warc_format import (
    CorruptRecordError,
    compress_record,
    read_records,
    sha1_digest,
)
from slotwise.sources.scratch import materialize
from tests.building import index_by_key, make_df
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2025, 5, 1, 14, tzinfo=timezone(timedelta(hours=2)))

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
ROWS = [
    (-1, "https://example.org/a b\r\nWARC-Type: forged/é", WARC_LIKE_PAYLOAD),
    (2, None, None),
    (3, "", ""),
    (4, "https://example.org/long", "<p>" * 1_000_000),
    (5, "https://example.org/noise", random.Random(0).randbytes(90_000).hex()),
    (None, "https://example.org/no-id", "<b>same</b>"),
    *(
        (page_id, f"https://example.org/{page_id}", "<b>same</b>")
        for page_id in range(10, 200)
    ),
]


def make_gzip_member(block: bytes, *fields: str) -> bytes:
    """Build a gzipped WARC record as a third-party tool might write it."""
    header = "\r\n".join(["WARC/1.0", "warc-type: resource", *fields]).encode()
    return gzip.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n")


def read_page_records(spark, archive_dir) -> list:
    return (
        read_archives(spark, str(archive_dir))
        .where("record_type != 'warcinfo'")
        .collect()
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "odd name"
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, ROWS)).repartition(
        3
    )
    write_archives(pages_df, str(path), CAPTURE_TIME)
    return path


def test_all_payloads_round_trip(spark, folder):
    records = index_by_key(read_page_records(spark, folder), "page_id")
    by_record_id = index_by_key(records.values(), "record_id")
    assert len(records) == len(ROWS)
    for page_id, _, html in ROWS:
        record = records[page_id]
        payload = (html or "").encode()
        assert (
            by_record_id[record.refers_to_record or record.record_id].payload == payload
        )
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            sha1_digest(payload),
        )
    revisits = {
        page_id: row.refers_to
        for page_id, row in records.items()
        if row.record_type == "revisit"
    }
    assert revisits == {3: 2, **dict.fromkeys(range(11, 200), 10)}
    assert (
        records[-1].url == "https://example.org/a%20b%0D%0AWARC-Type:%20forged/%C3%A9"
    )
    assert (records[2].url, records[2].captured) == (
        "about:blank",
        "2025-05-01T12:00:00Z",
    )


def test_revisits_resolve_payload_when_response_exists(spark, sql_settings, folder):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records_df = materialize(read_archives(spark, str(folder)), "records")
    incomplete_df = records_df.where("NOT page_id <=> 2").union(
        records_df.where("page_id = 10")
    )
    payloads = {
        page_id: (html or "").encode() for page_id, _, html in ROWS if page_id != 2
    }
    assert Counter(
        resolve_revisits(incomplete_df).select("page_id", "payload").collect()
    ) == Counter([*(payloads | {3: None}).items(), (10, payloads[10])])


def test_each_record_is_a_gzip_member_at_its_offset(spark, folder):
    records = (
        read_archives(spark, str(folder))
        .select("file", "offset", "record_id")
        .collect()
    )
    for path in folder.glob("*.warc.gz"):
        file_index = sorted(
            (row.offset, row.record_id)
            for row in records
            if row.file.endswith(path.name)
        )
        content = path.read_bytes()
        for (start, record_id), (end, _) in zip(
            file_index, [*file_index[1:], (len(content), None)]
        ):
            record = gzip.decompress(content[start:end])
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: {record_id}".encode() in record


def test_small_payloads_and_duplicate_rows_are_written_as_responses(spark, tmp_path):
    rows = [
        (1, "u", "abc"),
        (2, "u", "abc"),
        (3, "u", "éé"),
        (3, "u", "éé"),
        (4, "u", "éé"),
    ]
    write_archives(
        make_df(spark, PAGES_SCHEMA, rows),
        str(tmp_path),
        CAPTURE_TIME,
        min_revisit_bytes=4,
    )
    assert Counter(
        (row.page_id, row.refers_to) for row in read_page_records(spark, tmp_path)
    ) == Counter([(1, None), (2, None), (3, None), (3, None), (4, 3)])


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(
            make_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURE_TIME
        ).collect()
        == []
    )
    assert read_page_records(spark, tmp_path) == []


def test_read_records_handles_short_reads():
    class SingleByteStream(io.BytesIO):
        def read(self, size: int = -1) -> bytes:
            return super().read(1)

    digest_header = f"WARC-Block-Digest: SHA-256:{hashlib.sha256(b'abc').hexdigest()}"
    third_party_record = make_gzip_member(
        b"abc", "Note: two", "\tlines", digest_header, "content-length: 3"
    )
    first, second = read_records(
        SingleByteStream(third_party_record + compress_record({}, b""))
    )
    first.verify()
    assert (first.block, first.fields["note"]) == (b"abc", "two lines")
    assert (second.block, second.offset) == (b"", len(third_party_record))


VALID_RECORD = make_gzip_member(b"abc", "Content-Length: 3")
BAD_DIGEST_RECORD = make_gzip_member(
    b"abc", "Content-Length: 3", f"WARC-Block-Digest: {sha1_digest(b'abd')}"
)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (VALID_RECORD[:-3], "the file ends"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"plain text", "incorrect header check"),
        (gzip.compress(b"WARC/1.1"), "no end of the header"),
        (make_gzip_member(b"abc"), "no content length"),
        (make_gzip_member(b"abc", "Content-Length: 2"), "wrong content length"),
        (make_gzip_member(b"abc", "Content-Length: 4"), "wrong content length"),
        (BAD_DIGEST_RECORD, "warc-block-digest"),
        (
            make_gzip_member(b"", "Content-Length: 0", "WARC-Payload-Digest: sha1:A"),
            "warc-payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corruption_error_reports_record_offset(content, complaint):
    with pytest.raises(
        CorruptRecordError, match=f"{complaint}.* at byte {len(VALID_RECORD)}"
    ):
        for record in read_records(io.BytesIO(VALID_RECORD + content)):
            record.verify()


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    (tmp_path / "damaged.warc.gz").write_bytes(
        BAD_DIGEST_RECORD + VALID_RECORD + VALID_RECORD[:20]
    )
    with pytest.raises(PythonException, match="damaged.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()
    rows = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [(row.payload, row.damage is None) for row in rows] == [
        (b"abc", False),
        (b"abc", True),
        (None, False),
    ]
