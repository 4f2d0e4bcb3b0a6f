"""Web archives packaged as ZIP files (WACZ): uncompressed WARC members plus a CDXJ index.

Archives are never extracted. `locate_records` reads only central directories and indexes, so its
output can be filtered (e.g. by URL) before `read_records` fetches the matching byte ranges. Tasks
open files through Arrow, which supports local and mounted filesystems, HDFS, S3 and GCS.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, lit, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm import warc
from tickloom.llm.groups import find_later_duplicates, get_shuffle_partitions
from tickloom.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    Member,
    data_offset,
    read_directory,
)
from tickloom.operators.joins import broadcast_if_small, semi_join
from tickloom.sources.storage import exists, materialize, release_materialized

# Roll over to a new archive after this many records to bound each task's in-memory index.
RECORDS_PER_ARCHIVE = 100_000

# Records that start in the same chunk of an archive go to one task. Those at most
# `MAX_GAP_BYTES` apart are coalesced into a single range read.
READ_CHUNK_BYTES = 2 << 20
MAX_GAP_BYTES = 64 << 10

_MANIFEST = "_manifest"
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_LOCATIONS_PER_BATCH = 10_000

_LOCATIONS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to archives in `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` keeps its
    payload and the other pages become revisit records. Rows that tie for the smallest id and rows
    with a null id are all stored in full. Null html becomes an empty payload and a null URL becomes
    `about:blank`. Spaces and control characters in URLs are percent-encoded. Other columns are
    ignored.

    Each task attempt writes uniquely named files, and Spark commits the names from successful
    attempts as a manifest, so orphaned files from a lost executor are never read.
    """
    captured_at = datetime.now(timezone.utc)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc.Record(**row) for batch in batches for row in batch.to_pylist())
        for first_record in records:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            archive_records = chain(
                [first_record], islice(records, records_per_archive - 1)
            )
            _write_archive(f"{output_dir}/{name}", archive_records, captured_at)
            yield pa.record_batch({"name": [name]})

    manifest = _as_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    )
    manifest.write.parquet(f"{output_dir}/{_MANIFEST}/names")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `archive` paths in the manifest of `folder`, falling back to all `.wacz` files."""
    if exists(spark, f"{folder}/{_MANIFEST}"):
        manifest = spark.read.schema("name string").parquet(
            f"{folder}/{_MANIFEST}/names"
        )
        return manifest.select(concat(lit(f"{folder}/"), "name").alias("archive"))
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("path").alias("archive"))


def locate_records(archives: DataFrame) -> DataFrame:
    """Return the `url`, ZIP byte `offset` and `length` of every indexed record in each `archive`.

    Indexes are streamed and may be uncompressed, deflated or gzipped. The job fails with the
    archive's name if an archive is corrupt, has no index or has deflated WARC members.
    """

    def read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["archive"].to_pylist())
        locations = chain.from_iterable(map(_read_locations, paths))
        while rows := list(islice(locations, _LOCATIONS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _LOCATIONS_SCHEMA)

    partitioned = _deal(archives.select("archive").dropna(), "archive")
    return partitioned.mapInArrow(read_indexes, from_arrow_schema(_LOCATIONS_SCHEMA))


def read_records(locations: DataFrame) -> DataFrame:
    """Read the records at `locations`, splitting large archives across tasks.

    Columns are `page_id`, `url`, `record_type`, `payload`, `payload_bytes`, `payload_digest`
    (hexadecimal SHA-256) and `refers_to`. A revisit has a null payload, the size and digest of the
    original payload, and the `page_id` of the original response in `refers_to`.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for archive, archive_rows in groupby(rows, itemgetter("archive")):
            with _open(archive) as file:
                for read_group in _coalesce_reads(archive_rows):
                    records = [
                        record._asdict() for record in _fetch_records(file, read_group)
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    chunk_id = floor(col("offset") / READ_CHUNK_BYTES).alias("stretch")
    partitioned = _deal(
        locations.select("archive", chunk_id, "offset", "length"), "archive", "stretch"
    )
    sorted_locations = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def with_revisited_payloads(records: DataFrame) -> DataFrame:
    """Fill revisit payloads in `read_records` output from its responses with the same digest."""
    join_key = "payload_digest"
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = materialize(records.where(is_revisit))
    non_revisits = records.where(~is_revisit)
    originals = semi_join(
        non_revisits, revisits.select(join_key).distinct()
    ).dropDuplicates([join_key])
    # Materialize this side so AQE can split partitions skewed by a frequently revisited payload.
    payloads = materialize(originals.select(join_key, "payload"))
    return non_revisits.unionByName(
        revisits.drop("payload").join(payloads, join_key, "left")
    )


def _as_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    join_keys = ["page_id", "payload_digest"]
    digests = materialize(
        captures.where(col("payload_bytes") >= min_revisit_bytes).select(join_keys)
    )
    revisits = materialize(
        find_later_duplicates(digests, "payload_digest", "page_id").distinct()
    )
    release_materialized(digests)

    is_response = col("first_holder").isNull()
    record_columns = {
        "record_type": when(is_response, "response").otherwise("revisit"),
        "payload": when(is_response, col("payload")),
        "refers_to": col("first_holder"),
    }
    joined = captures.join(broadcast_if_small(revisits), join_keys, "left")
    return joined.withColumns(record_columns).select(*warc.Record._fields)


def _write_archive(
    uri: str, records: Iterable[warc.Record], captured_at: datetime
) -> None:
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(path) as file, zipfile.ZipFile(
        file, "w"
    ) as zip_file:
        index_lines, size, digest = [], 0, hashlib.sha256()
        with zip_file.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for record in records:
                encoded = warc.encode_record(record, captured_at)
                location = posixpath.basename(_WARC_MEMBER), size, len(encoded)
                index_lines.append(
                    warc.format_index_line(record, captured_at, *location)
                )
                size += member.write(encoded)
                digest.update(encoded)
        index_data = "".join(sorted(index_lines)).encode()
        zip_file.writestr(_INDEX_MEMBER, index_data, zipfile.ZIP_DEFLATED, 1)
        members = [
            (_WARC_MEMBER, digest, size),
            (_INDEX_MEMBER, hashlib.sha256(index_data), len(index_data)),
        ]
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{checksum.hexdigest()}",
                "bytes": length,
            }
            for name, checksum, length in members
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(descriptor))


def _read_locations(archive: str) -> Iterator[dict]:
    try:
        with _open(archive) as file:
            members = list(read_directory(file))
            warc_members = {
                member.name.removeprefix("archive/"): (
                    member,
                    data_offset(file, member),
                )
                for member in members
                if member.name.startswith("archive/") and member.method == STORED
            }
            for entry in _read_index_entries(file, members):
                if entry["filename"] not in warc_members:
                    raise ArchiveError(f"{entry['filename']} is not a stored member")
                member, start = warc_members[entry["filename"]]
                offset, length = int(entry["offset"]), int(entry["length"])
                if not 0 <= offset < offset + length <= member.stored_bytes:
                    raise ArchiveError(f"the index points outside {entry['filename']}")
                yield dict(
                    archive=archive,
                    url=entry.get("url"),
                    offset=start + offset,
                    length=length,
                )
    except (ValueError, KeyError, zlib.error) as error:
        raise ArchiveError(f"{archive}: {error}") from error


def _read_index_entries(file: pa.NativeFile, members: list[Member]) -> Iterator[dict]:
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ArchiveError("no index")
    for index in indexes:
        start = data_offset(file, index)
        end = start + index.stored_bytes
        offsets = range(start, end, READ_CHUNK_BYTES)
        chunks = (
            file.read_at(min(READ_CHUNK_BYTES, end - offset), offset)
            for offset in offsets
        )
        if index.method == DEFLATED:
            chunks = _inflate(chunks, -zlib.MAX_WBITS)
        if index.name.endswith(".gz"):
            chunks = _inflate(chunks, zlib.MAX_WBITS | 16)
        partial_line = b""
        for chunk in chain(chunks, [b"\n"]):
            *lines, partial_line = (partial_line + chunk).split(b"\n")
            entries = (
                line
                for line in lines
                if line.strip() and not line.startswith(b"!meta 0 ")
            )
            yield from (json.loads(line.split(b" ", 2)[-1]) for line in entries)


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise ArchiveError("the index is cut off")


def _coalesce_reads(locations: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby locations into one range read each. The input must be sorted by offset."""
    group = []
    for location in locations:
        if group and (
            location["stretch"] != group[-1]["stretch"]
            or location["offset"]
            > group[-1]["offset"] + group[-1]["length"] + MAX_GAP_BYTES
        ):
            yield group
            group = []
        group.append(location)
    yield group


def _fetch_records(file: pa.NativeFile, locations: list[dict]) -> Iterator[warc.Record]:
    start = locations[0]["offset"]
    data = file.read_at(
        max(row["offset"] + row["length"] for row in locations) - start, start
    )
    for row in locations:
        pos = row["offset"] - start
        try:
            yield warc.decode_record(data[pos : pos + row["length"]])
        except (ValueError, OSError, EOFError, zlib.error) as error:
            raise ArchiveError(
                f"{row['archive']} at byte {row['offset']}: {error}"
            ) from error


def _deal(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small but costly partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def _open(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path, handling Spark's unescaped local paths and `s3a`."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
