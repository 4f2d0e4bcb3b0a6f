import gzip
import io
import json
import zipfile
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm import corpora
from tests.llm.corpora import collect_multiset, generate_prose, sha256
from tickloom.llm import jobs, reference_sql, warc
from tickloom.llm.web_archives import (
    list_archives,
    locate_records,
    read_records,
    with_revisited_payloads,
    write_archives,
)
from tickloom.llm.zip_directory import STORED, ArchiveError, data_offset, read_directory

# Synthetic payload that mimics a boundary between two WARC records.
DECOY = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06" + "x" * 100

PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in corpora.edge_case_rows()
    ),
    *((n, f"https://example.org/copy/{n}", DECOY) for n in range(10, 40)),
    *((50 + n, None, "é" * 50) for n in range(2)),
    *(
        (60 + n, "https://example.org/a b\r\nWARC-Type: revisit", "x" * 99)
        for n in range(2)
    ),
]


def pages_table(rows) -> pa.Table:
    column_types = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "payload": pa.int32(),
    }
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def read_archive_folder(spark, archive_dir):
    return read_records(locate_records(list_archives(spark, str(archive_dir))))


def stored_members(zip_bytes: bytes) -> dict[str, bytes]:
    reader = pa.BufferReader(zip_bytes)
    members = (member for member in read_directory(reader) if member.method == STORED)
    return {
        m.name: reader.read_at(m.stored_bytes, data_offset(reader, m)) for m in members
    }


def test_sample_matches_reference_sql(spark, sample):
    expected = corpora.run_sql(sample, "pages", reference_sql.ARCHIVE_RECORDS)
    assert collect_multiset(jobs.archive_round_trip(spark, sample)) == expected


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_synthetic_pages_match_reference_sql(spark, tmp_path, rows):
    corpus = corpora.write(tmp_path, pages=pages_table(rows))
    expected = corpora.run_sql(corpus, "pages", reference_sql.ARCHIVE_RECORDS)
    assert collect_multiset(jobs.archive_round_trip(spark, corpus)) == expected


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    write_archives(spark.createDataFrame(pages_table(PAGES)), str(tmp_path))
    result_df = with_revisited_payloads(read_archive_folder(spark, tmp_path)).select(
        "page_id", "payload"
    )
    assert collect_multiset(result_df) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )


def test_archives_are_valid_zips_and_failed_task_output_is_ignored(spark, tmp_path):
    rows = [(n, f"https://example.org/{n}", generate_prose(n, 50)) for n in range(10)]
    archive_dir = tmp_path / "with blank"
    pages_df = spark.createDataFrame(pages_table(rows)).coalesce(1)
    write_archives(pages_df, str(archive_dir), records_per_archive=4)
    archives = list(archive_dir.glob("*.wacz"))
    assert [zipfile.ZipFile(archive).testzip() for archive in archives] == [None] * 3

    (archive_dir / "pages-lost.wacz").write_bytes(archives[0].read_bytes()[:500])
    locations_df = locate_records(list_archives(spark, str(archive_dir)))
    filtered_df = read_records(locations_df.filter(col("url").endswith("/7")))
    assert [(row["page_id"], row["payload"]) for row in filtered_df.collect()] == [
        (7, rows[7][2].encode())
    ]


def write_external_archive(path, compression):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    index_entries = (
        {"filename": "x.warc", "offset": str(offset), "length": len(record)}
        for offset in (0, len(record))
    )
    index = b"".join(
        gzip.compress(f"org,x)/ 2024 {json.dumps(entry)}\n".encode())
        for entry in index_entries
    )
    with zipfile.ZipFile(path, "w") as zip_file:
        zip_file.writestr("indexes/index.cdx.gz", index)
        zip_file.writestr("archive/x.warc", 2 * record, compression)


def test_reads_external_archives(spark, tmp_path):
    write_external_archive(tmp_path / "other one.wacz", zipfile.ZIP_STORED)
    result_df = read_archive_folder(spark, tmp_path).select(
        "record_type", "payload_digest"
    )
    assert collect_multiset(result_df) == {("resource", sha256("hello")): 2}


def test_deflated_member_error_includes_archive_name(spark, tmp_path):
    write_external_archive(tmp_path / "other.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(
        PythonException, match="other.wacz: x.warc is not a stored member"
    ):
        read_archive_folder(spark, tmp_path).collect()


@pytest.mark.parametrize("zip64_from", [10, zipfile.ZIP64_LIMIT])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + bytes(30)])
def test_members_are_found_in_classic_and_zip64_directories(
    monkeypatch, zip64_from, comment
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {"first": b"1" * 40, "empty": b"", "zweiß": b"2" * 300}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, content in members.items():
            zip_file.writestr(name, content)
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 10)
    assert stored_members(buffer.getvalue()) == members


def test_reads_directory_exceeding_16_bit_entry_limit():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for index in range(65_540):
            zip_file.writestr(str(index), b"")
    assert sum(1 for _ in read_directory(pa.BufferReader(buffer.getvalue()))) == 65_540


@pytest.mark.parametrize(
    "content", [b"", b"PK", b"not a zip file at all, just some text"]
)
def test_rejects_non_zip_files(content):
    with pytest.raises(ArchiveError):
        stored_members(content)


def test_rejects_corrupt_records():
    record = warc.Record(
        1, "https://example.org/", "response", b"hello", 5, sha256("hello"), None
    )
    record_bytes = gzip.decompress(
        warc.encode_record(record, datetime.now(timezone.utc))
    )
    assert warc.decode_record(record_bytes) == record
    # These records are intentionally corrupted.
    for corrupt_bytes in (
        record_bytes.replace(b"hello", b"jello"),
        record_bytes[:-7],
        record_bytes[1:],
    ):
        with pytest.raises(ArchiveError):
            warc.decode_record(corrupt_bytes)
