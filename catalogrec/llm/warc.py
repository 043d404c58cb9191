"""Indexed WARC archives, written in parallel and read using coalesced byte ranges.

A folder contains ``archives/*.warc.gz`` and an ``index`` table with each record's location, URL and
digest. Readers select index rows with ordinary filters and joins, and only those records are
fetched. The folder can be any path or URI that ``pyarrow.fs`` can open from every executor.

Crawler archives can be read the same way once ``index_archives`` has indexed them.

Each task attempt writes its own files, and Spark commits the index rows of only one attempt. The
index therefore stays complete after an executor failure and never references orphaned files.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema

from catalogrec.llm import warc_records as records
from catalogrec.llm.arrays import ROWS_PER_BATCH, iter_rows
from catalogrec.operators.joins import broadcast_if_small, lookup_join
from catalogrec.schemas import BINARY, LONG, STRING, build_schema
from catalogrec.session import task_count
from catalogrec.sources.tables import read_table, table_path
from catalogrec.storage import files
from catalogrec.storage.scratch import materialize_with_count

RESPONSE, REVISIT = "response", "revisit"
HEADER_TYPES = {
    "page_id": LONG,
    "url": STRING,
    "record_id": STRING,
    "record_type": STRING,
    "refers_to_record": STRING,
    "payload_digest": STRING,
}
INDEX_SCHEMA = build_schema(**HEADER_TYPES, archive=STRING, offset=LONG, length=LONG)
RECORDS_SCHEMA = build_schema(**HEADER_TYPES, payload=BINARY)

# Whitespace and control characters, which would break a header line.
UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
SHA1_DIGEST_PATTERN = re.compile(r"sha1:([A-Z2-7]{32})")
# Exceptions that reading a malformed record can raise.
READ_ERRORS = (ValueError, KeyError, OSError, EOFError, zlib.error)


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplicate payloads of at least ``min_revisit_bytes``; roll files over at ``file_bytes``."""

    min_revisit_bytes: int = 0
    file_bytes: int = 1 << 30
    captured_at: datetime = field(default_factory=partial(datetime.now, UTC))


@dataclass(frozen=True)
class ReadCoalescingSettings:
    """Records at most ``max_gap`` bytes apart are fetched in one read of up to ``max_read``."""

    max_gap: int = 1 << 16
    max_read: int = 4 << 20


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings | None = None
) -> DataFrame:
    """Archive the ``page_id``, ``url`` and ``html`` of each row in a new folder; return the index.

    Among pages with the same payload, the first by id (nulls last) and then URL is written as a
    response, and the rest as revisits of it. Null HTML and URLs are treated as empty, and
    whitespace in URLs is percent-encoded. Duplicate rows produce identical records. Pages are
    never truncated. Extra columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    settings = settings or ArchiveSettings()
    payload = coalesce("html", lit("")).cast(BINARY)
    page = struct(
        col("page_id").isNull().alias("unnamed"),
        col("page_id").cast(LONG).alias("id"),
        make_valid_utf8(coalesce("url", lit(""))).alias("url"),
    )
    captures = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    duplicates = (
        captures.where(F.length("payload") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    with_originals = lookup_join(
        captures,
        broadcast_if_small(*materialize_with_count(duplicates)),
        "digest",
        "left",
    )
    writer = partial(_write, _get_archive_uri(spark, folder), settings)
    with_originals.mapInArrow(writer, INDEX_SCHEMA).write.parquet(
        table_path(folder, "index")
    )
    return read_index(spark, folder)


def index_archives(
    spark: SparkSession, folder: str, record_bytes: int = 1 << 28
) -> DataFrame:
    """Index the responses and revisits in the ``archives`` of a folder that has no index yet.

    Finding record boundaries requires a sequential scan, so each file is streamed by one task.
    If a response has no Base32 SHA-1 digest, one is computed from its payload. Other missing
    headers, such as the page id, are null. Duplicate records each get a row; empty files get none.
    A corrupt record, or one larger than ``record_bytes``, fails the job and reports its location.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    paths = reader.load(files.join_path(folder, "archives"))
    archive_names = paths.select(substring_index("path", "/", -1).alias("archive"))
    scanner = partial(_scan, _get_archive_uri(spark, folder), record_bytes)
    archive_names.mapInArrow(scanner, INDEX_SCHEMA).write.parquet(
        table_path(folder, "index")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record, with its headers, ``archive``, ``offset`` and ``length``."""
    return read_table(spark, folder, "index", INDEX_SCHEMA)


def read_records(
    selection: DataFrame,
    folder: str,
    reads: ReadCoalescingSettings = ReadCoalescingSettings(),
) -> DataFrame:
    """Fetch the record for each selected index row, including duplicates.

    All columns are read from the archive itself. A response's ``payload`` is verified against its
    digest; a revisit's is null. Rows with a null archive, offset or length are skipped.
    """
    locations = selection.select("archive", "offset", "length").dropna()
    partitioned = locations.repartitionByRange(
        task_count(locations.sparkSession), "archive", "offset"
    )
    reader = partial(
        _read_record_batches, _get_archive_uri(locations.sparkSession, folder), reads
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        reader, RECORDS_SCHEMA
    )


def include_revisit_targets(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Return the selected index rows plus the responses they refer to, deduplicated."""
    target_ids = (
        selection.select(col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    originals = index.join(target_ids, "record_id", "left_semi")
    return selection.select(*INDEX_SCHEMA.names).unionByName(originals).distinct()


def coalesce_ranges(
    locations: Iterable[dict], reads: ReadCoalescingSettings
) -> Iterator[list[dict]]:
    """Group an archive's sorted byte ranges so that each group can be fetched in one read."""
    group: list[dict] = []
    for location in locations:
        if group and (
            location["offset"] - _end_offset(group[-1]) > reads.max_gap
            or _end_offset(location) - group[0]["offset"] > reads.max_read
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _get_archive_uri(spark: SparkSession, folder: str) -> str:
    """Return the archive directory URI, replacing Hadoop's ``s3a`` scheme with Arrow's ``s3``."""
    return re.sub(
        "^s3a:", "s3:", files.qualify_path(spark, files.join_path(folder, "archives"))
    )


def _write(
    folder: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _iter_index_batches(_write_captures(folder, settings, iter_rows(batches)))


def _iter_index_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), to_arrow_schema(INDEX_SCHEMA))


def _write_captures(
    folder: str, settings: ArchiveSettings, captures: Iterator[dict]
) -> Iterator[dict]:
    """Write captures to new files, rolling over by size, and yield their index entries."""
    filesystem, path = arrow_fs.FileSystem.from_uri(folder)
    date = settings.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    for first_capture in captures:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{filename}", None, buffer_size=1 << 20
        ) as archive:
            offset = archive.write(_build_warcinfo_record(filename, date))
            for capture in chain([first_capture], captures):
                fields, block = _build_capture_record(capture, date)
                length = archive.write(records.encode_record(fields, block))
                headers = _parse_headers(
                    {key.lower(): value for key, value in fields.items()}
                )
                yield headers | {
                    "archive": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= settings.file_bytes:
                    break


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return records.encode_record(fields, b"format: WARC File Format 1.1\r\n")


def _build_capture_record(capture: dict, date: str) -> tuple[dict[str, str], bytes]:
    page = capture["page"]
    original = capture["original"]
    payload = capture["payload"]
    digest = records.encode_base32(capture["digest"])
    http_headers = records.build_http_headers(len(payload))
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _derive_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": records.HTTP_RESPONSE_CONTENT_TYPE,
    }
    if page["id"] is not None:
        fields["Page-ID"] = str(page["id"])
    if original in (None, page):
        return fields, http_headers + payload
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": records.REVISIT_PROFILE,
        "WARC-Refers-To": _derive_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_headers


def _derive_record_id(page: dict, digest: str, date: str) -> str:
    """Derive a deterministic id so a revisit can reference a response written by another task."""
    name = f"{page['url']} {page['id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return UNSAFE_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), page["url"])


def _parse_headers(fields: dict[str, str]) -> dict:
    digest_match = SHA1_DIGEST_PATTERN.fullmatch(fields.get("warc-payload-digest", ""))
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest_match[1] if digest_match else None,
    }


def _scan(
    folder: str, record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        yield from _iter_index_batches(
            _index_archive(folder, row["archive"], record_bytes)
        )


def _index_archive(folder: str, filename: str, record_bytes: int) -> Iterator[dict]:
    """Yield the index entries for an existing archive."""
    (filesystem, path), offset = arrow_fs.FileSystem.from_uri(folder), 0
    with filesystem.open_input_stream(
        f"{path}/{filename}", None, buffer_size=4 << 20
    ) as archive:
        try:
            for record, length in records.scan_records(archive, record_bytes):
                if record.fields["warc-type"] in (RESPONSE, REVISIT):
                    yield _validate_record(record) | {
                        "archive": filename,
                        "offset": offset,
                        "length": length,
                    }
                offset += length
        except READ_ERRORS as error:
            raise records.CorruptRecordError(
                f"{filename} at byte {offset}: {error}"
            ) from error


def _read_record_batches(
    folder: str, reads: ReadCoalescingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = arrow_fs.FileSystem.from_uri(folder)
    for filename, locations in groupby(iter_rows(batches), itemgetter("archive")):
        with filesystem.open_input_file(f"{path}/{filename}") as archive:
            for group in coalesce_ranges(locations, reads):
                start = group[0]["offset"]
                buffer = archive.read_at(_end_offset(group[-1]) - start, start)
                members = [
                    buffer[loc["offset"] - start : _end_offset(loc) - start]
                    for loc in group
                ]
                rows = list(map(_parse_indexed_record, group, members))
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(RECORDS_SCHEMA))


def _parse_indexed_record(place: dict, member: bytes) -> dict:
    try:
        record = records.decode_record(member)
        headers = _validate_record(record)
    except READ_ERRORS as error:
        location = f"{place['archive']} at byte {place['offset']}"
        raise records.CorruptRecordError(f"{location}: {error}") from error
    return headers | {
        "payload": record.payload if headers["record_type"] == RESPONSE else None
    }


def _validate_record(record: records.Record) -> dict:
    """Return a record's headers, verifying or filling in the payload digest for responses."""
    headers = _parse_headers(record.fields)
    if headers["record_type"] != RESPONSE:
        return headers
    digest = records.sha1_base32(record.payload)
    if headers["payload_digest"] not in (None, digest):
        raise records.CorruptRecordError("the payload does not match its digest")
    return headers | {"payload_digest": digest}


def _end_offset(place: dict) -> int:
    return place["offset"] + place["length"]
