"""Tests for WARC I/O: lossless round trips and split reads from arbitrary byte offsets."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from gramloom.llm import queries
from gramloom.llm.warc import read_warc, write_warc
from gramloom.llm.warc_records import (
    ArchiveReader,
    CorruptArchiveError,
    encode_page_record,
)
from gramloom.sources.tables import create_literal_table
from tests.llm import support

SCHEMA = "page_id bigint, url string, html string"
DATE = "2024-03-01T00:00:00Z"

PAGES = [
    (1, "http://a.test/", "<p>same</p>"),
    (7, "http://b.test/é", "<p>same</p>"),
    (7, "http://b.test/é", "<p>same</p>"),
    (None, "http://c.test/", "<p>same</p>"),
    (2, None, None),
    (3, "http://d.test/\r\nWARC-Type: forged", ""),
    (4, "", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08 \U0001f600\r\n\r\n"),
    (5, "http://e.test/", " ".join(support.generate_words(0, 100_000))),
    (None, None, "alone"),
]


def generate_gzip_members(count: int) -> list[bytes]:
    rng = random.Random(count)
    return [
        encode_page_record(n, "u", rng.randbytes(n * 37 % 900), None, DATE)
        for n in range(count)
    ]


def read_record_offsets(content: bytes, split_bytes: int) -> list[int]:
    reader = ArchiveReader(pa.BufferReader(content), "test")
    splits = [
        (start, min(start + split_bytes, len(content)))
        for start in range(0, len(content), split_bytes)
    ]
    return [
        record.offset
        for byte_range in splits
        for record in reader.records_starting_in(*byte_range)
    ]


def compute_expected_offsets(members: list[bytes]) -> list[int]:
    return [sum(map(len, members[:index])) for index in range(len(members))]


@pytest.mark.parametrize("split", [1, 2, 333, 10**6])
def test_each_record_belongs_to_exactly_one_split(split):
    members = generate_gzip_members(12)
    assert read_record_offsets(b"".join(members), split) == compute_expected_offsets(
        members
    )


def test_nested_archive_in_payload_is_not_parsed_as_records():
    inner_archive = b"".join(generate_gzip_members(300))
    outer_member = gzip.compress(
        gzip.decompress(encode_page_record(0, "u", inner_archive, None, DATE)),
        compresslevel=0,
    )
    assert inner_archive[:5000] in outer_member
    members = [
        *generate_gzip_members(3),
        outer_member,
        *generate_gzip_members(2),
        outer_member,
    ]
    assert read_record_offsets(b"".join(members), 20_000) == compute_expected_offsets(
        members
    )


@pytest.mark.parametrize("split", [500, 30_000, 10**6])
@pytest.mark.parametrize("place", [1, 100_000, -3])
def test_detects_corruption_regardless_of_split_size(split, place):
    # Deliberately corrupt the archive by deleting one byte.
    content = bytearray(b"".join(generate_gzip_members(300)))
    del content[place]
    with pytest.raises(CorruptArchiveError):
        read_record_offsets(bytes(content), split)


def test_pages_round_trip_with_small_splits(spark, tmp_path):
    output_dir = tmp_path / "web archive"
    pages_df = support.add_conflicting_columns(
        create_literal_table(spark, PAGES, SCHEMA), "payload", "content"
    )
    assert write_warc(pages_df, str(output_dir), min_revisit_bytes=1) == len(PAGES)
    records = read_warc(spark, str(output_dir), split_bytes=5000).collect()
    responses = {
        r.headers["warc-record-id"]: r for r in records if r.record_type == "response"
    }
    restored = Counter(
        (
            r.headers.get("page-id"),
            responses.get(r.headers.get("warc-refers-to"), r).payload,
        )
        for r in records
    )
    assert restored == Counter(
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    )
    revisits = [r for r in records if r.record_type == "revisit"]
    assert {r.url: r.payload for r in revisits} == {
        "http://a.test/": b"",
        "http://c.test/": b"",
    }
    assert "http://d.test/%0D%0AWARC-Type:%20forged" in {r.url for r in records}
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: re") == len(PAGES)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_report_has_full_payload_size_and_digest_for_every_page(
    spark, tmp_path, as_if_large
):
    create_literal_table(spark, PAGES, SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for (page_id, _, html), original_id in zip(
        PAGES, [7, None, None, 7, 3, None, None, None, None]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    report_df = queries.warc_round_trip(spark, str(tmp_path))
    assert Counter(map(tuple, report_df.collect())) == Counter(expected)
