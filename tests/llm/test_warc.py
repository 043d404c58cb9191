import base64
import gzip
import hashlib
import shutil
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col

from catalogrec.llm import warc
from catalogrec.llm.warc import ArchiveSettings, ReadCoalescingSettings
from catalogrec.operators import joins
from tests.llm.support import (
    collect_by_id,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

# Synthetic pages: one mimics WARC record framing, and one URL attempts header injection.
TEXT_WITH_WARC_HEADER = "<p>é🎵</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = generate_random_text(700_000, seed=1)


def pages(spark, rows):
    return create_df(spark, rows, "page_id long, url string, html string")


def create_numbered_pages_df(spark, count):
    return pages(
        spark, [(i, f"http://example.org/{i}", f"page {i}") for i in range(count)]
    )


def make_warc_record(record_type, number, block, *extra_headers):
    """Build a synthetic gzipped WARC record as a crawler would write it, without a page ID."""
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:{record_type}:{number}>",
        f"WARC-Target-URI: http://example.org/{number}",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return gzip.compress("\r\n".join([*lines, "", block, "", ""]).encode())


def write_crawl_archives(folder, **archives):
    (folder / "archives").mkdir(parents=True)
    for name, content in archives.items():
        (folder / "archives" / f"{name}.warc.gz").write_bytes(content)
    return str(folder)


def test_edge_case_pages_round_trip(spark, tmp_path):
    cases = [
        (
            (1, "http://a/", TEXT_WITH_WARC_HEADER),
            (1, "http://a/", "response", TEXT_WITH_WARC_HEADER.encode()),
        ),
        (
            (1, "http://a/", TEXT_WITH_WARC_HEADER),
            (1, "http://a/", "response", TEXT_WITH_WARC_HEADER.encode()),
        ),
        ((1, "http://b/", TEXT_WITH_WARC_HEADER), (1, "http://b/", "revisit", None)),
        (
            (None, "http://0/", TEXT_WITH_WARC_HEADER),
            (None, "http://0/", "revisit", None),
        ),
        ((2, None, None), (2, "", "response", b"")),
        (
            (3, "http://é/\r\nPage-ID: 9", ""),
            (3, "http://é/%0D%0APage-ID:%209", "revisit", None),
        ),
        (
            (4, "http://long/", LONG_TEXT),
            (4, "http://long/", "response", LONG_TEXT.encode()),
        ),
    ]
    rows, expected = zip(*cases)
    folder = str(tmp_path / "odd näme")
    pages_df = add_conflicting_columns(
        pages(spark, rows), "page", "payload", "digest", "original", "offset"
    )
    index = warc.write_archives(pages_df, folder)
    records = warc.read_records(index, folder)
    assert_same_rows(
        records.select("page_id", "url", "record_type", "payload"), expected
    )
    assert_same_rows(
        records.select(*warc.HEADER_TYPES), index.select(*warc.HEADER_TYPES).collect()
    )


def test_index_references_valid_warc_records_in_size_limited_files(spark, tmp_path):
    settings = ArchiveSettings(
        file_bytes=2000, captured_at=datetime(2021, 6, 1, tzinfo=UTC)
    )
    index = warc.write_archives(
        create_numbered_pages_df(spark, 30).coalesce(1), str(tmp_path), settings
    )
    archives = {
        path.name: path.read_bytes() for path in (tmp_path / "archives").iterdir()
    }
    assert len(archives) > 3 and max(map(len, archives.values())) < 2500
    warcinfo_prefix = b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    assert all(
        gzip.decompress(content).startswith(warcinfo_prefix)
        for content in archives.values()
    )
    assert index.count() == 30
    for entry in index.collect():
        record = gzip.decompress(
            archives[entry.archive][entry.offset :][: entry.length]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ") for line in header.decode().split("\r\n")[1:])
        payload = f"page {entry.page_id}".encode()
        assert body.startswith(b"HTTP/1.1 200 OK") and body.endswith(
            payload + b"\r\n\r\n"
        )
        assert (
            entry.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{entry.payload_digest}"
        assert fields["Content-Length"] == str(len(body) - 4)
        assert fields["WARC-Date"] == "2021-06-01T00:00:00Z"
        assert fields["WARC-Target-URI"] == entry.url


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_only_duplicates_meeting_min_size_become_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (page_id, f"http://{page_id}/", "12345" if page_id % 2 else "1234")
        for page_id in range(40, 0, -1)
    ]
    index = warc.write_archives(
        pages(spark, rows), str(tmp_path), ArchiveSettings(min_revisit_bytes=5)
    )
    first_record_id = collect_by_id(index, "record_id")[1]
    expected = {
        page_id: first_record_id if page_id % 2 and page_id > 1 else None
        for page_id, *_ in rows
    }
    assert collect_by_id(index, "refers_to_record") == expected
    selection = warc.include_revisit_targets(
        index.filter(col("page_id").isin(6, 7, 9)), index
    )
    payloads = collect_by_id(warc.read_records(selection, str(tmp_path)), "payload")
    assert payloads == {1: b"12345", 6: b"1234", 7: None, 9: None}


def test_coalesces_ranges_within_max_gap_and_max_read_size():
    spans = [
        (0, 10),
        (0, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (51, 40),
        (91, 1),
        (92, 500),
    ]
    entries = [{"offset": offset, "length": length} for offset, length in spans]
    groups = warc.coalesce_ranges(
        entries, ReadCoalescingSettings(max_gap=5, max_read=50)
    )
    offsets = [[entry["offset"] for entry in group] for group in groups]
    assert offsets == [[0, 0, 10, 25], [41, 51], [91], [92]]


def test_corrupt_record_raises_only_when_read_and_orphan_files_are_ignored(
    spark, tmp_path
):
    folder = str(tmp_path)
    index = warc.write_archives(create_numbered_pages_df(spark, 5).coalesce(1), folder)
    entry = index.filter("page_id = 2").first()
    # Simulate corruption: flip one byte and add a partial file from a failed task.
    archive = tmp_path / "archives" / entry.archive
    content = bytearray(archive.read_bytes())
    content[entry.offset + entry.length // 2] ^= 0xFF
    archive.write_bytes(content)
    (tmp_path / "archives" / "stray.warc.gz").write_bytes(content[:300])
    valid_records = warc.read_records(
        warc.read_index(spark, folder).filter("page_id != 2"), folder
    )
    assert sorted(collect_by_id(valid_records, "payload")) == [0, 1, 3, 4]
    with pytest.raises(PythonException, match=f"at byte {entry.offset}"):
        warc.read_records(index, folder).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(create_numbered_pages_df(spark, 1), folder)


def test_rebuilt_index_matches_written_index(spark, tmp_path):
    rows = [
        *[(1, "http://a/", TEXT_WITH_WARC_HEADER)] * 2,
        (2, "http://b/", TEXT_WITH_WARC_HEADER),
        (None, None, None),
    ]
    written_index = warc.write_archives(
        pages(spark, [*rows, (3, "http://c/", LONG_TEXT)]), str(tmp_path)
    )
    copy_folder = tmp_path / "odd cöpy"
    shutil.copytree(tmp_path / "archives", copy_folder / "archives")
    assert_same_rows(
        warc.index_archives(spark, str(copy_folder)), written_index.collect()
    )


def test_indexes_and_reads_crawler_response_and_revisit_records(spark, tmp_path):
    http_header = "HTTP/1.1 200 OK\r\n\r\n"
    members = [
        make_warc_record("request", 1, "GET /1 HTTP/1.1"),
        make_warc_record("response", 1, http_header + "one"),
        make_warc_record(
            "response", 2, http_header + "two", "WARC-Payload-Digest: sha256:00"
        ),
        make_warc_record("revisit", 3, http_header, "WARC-Refers-To: <urn:response:1>"),
    ]
    folder = write_crawl_archives(tmp_path / "some", crawl=b"".join(members), empty=b"")
    index = warc.index_archives(spark, folder)
    assert collect_by_id(
        index.select("record_id", "payload_digest"), "payload_digest"
    ) == {
        "<urn:response:1>": base64.b32encode(hashlib.sha1(b"one").digest()).decode(),
        "<urn:response:2>": base64.b32encode(hashlib.sha1(b"two").digest()).decode(),
        "<urn:revisit:3>": None,
    }
    records = warc.read_records(
        warc.include_revisit_targets(index.filter("url LIKE '%/3'"), index), folder
    )
    assert_same_rows(
        records.select("page_id", "payload"), [(None, b"one"), (None, None)]
    )
    assert warc.index_archives(spark, write_crawl_archives(tmp_path / "none")).isEmpty()


def test_truncated_or_oversized_record_raises_with_byte_offset(spark, tmp_path):
    first = make_warc_record("response", 1, "short")
    second = make_warc_record("response", 2, "long" * 500)
    # Simulate a truncated archive by dropping its last bytes.
    with pytest.raises(
        PythonException, match=f"at byte {len(first)}: the archive ends"
    ):
        warc.index_archives(
            spark, write_crawl_archives(tmp_path / "cut", crawl=first + second[:-3])
        )
    with pytest.raises(PythonException, match=f"at byte {len(first)}: a gzip member"):
        warc.index_archives(
            spark, write_crawl_archives(tmp_path / "large", crawl=first + second), 1000
        )
