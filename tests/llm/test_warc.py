import base64
import hashlib
import io
import random
import shutil
import struct

import pytest
import zstandard

from lapledger.llm.warc import read_warc, write_warc
from lapledger.llm.warc_format import (
    ArchiveWriter,
    Record,
    read_archive,
    train_dictionary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import at, collect_sorted_rows, sort_rows

SCHEMA = "page_id long, url string, html string"


def generate_pages(n_pages):
    """Generate synthetic pages that share a long HTML header."""
    rng = random.Random(1)
    header = f"<html><nav>{generate_text(rng, 200)}</nav>"
    return [
        (n, f"https://example.org/{n}", f"{header}<p>{generate_text(rng, 20)}")
        for n in range(n_pages)
    ]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    out = tmp_path / "a folder é%"
    edge_case_payloads = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text(random.Random(2), 600_000),
    ]
    rows = [
        (n, None, html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, *edge_case_payloads] * 2)
    ]
    rows += [rows[3], rows[-3], (None, "", "one")]
    write_warc(with_conflicting_columns(table(spark, rows[::-1], SCHEMA)), out)

    expected, first_id_by_payload = [], {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = (
            page_id
            if page_id is None
            else first_id_by_payload.setdefault(payload, page_id)
        )
        record_fields = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record_fields))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(read_warc(spark, out), *columns) == sort_rows(expected)


def test_record_frame_decompresses_independently_with_embedded_dictionary(spark, out):
    pages = generate_pages(900)
    files = collect_sorted_rows(
        write_warc(table(spark, pages, SCHEMA), out, at(), max_file_bytes=100_000)
    )
    assert len(files) > 1 and sum(n_records for _, n_records, _ in files) == 900
    size_without_dictionary = sum(
        len(zstandard.compress(html.encode())) for *_, html in pages
    )
    assert sum(n_bytes for *_, n_bytes in files) < 0.6 * size_without_dictionary

    [(filename, offset)] = collect_sorted_rows(
        read_warc(spark, out).where("page_id = 77"), "file", "offset"
    )
    data = (out / filename).read_bytes()
    magic, length = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(data[8 : 8 + length])
    )
    record = decompressor.decompressobj().decompress(data[offset:]).decode()
    assert record.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert "WARC-Date: 2024-09-01T10:00:00Z\r\n" in record
    assert "WARC-Target-URI: https://example.org/77\r\n" in record
    assert record.endswith(f"\r\n\r\n{pages[77][2]}\r\n\r\n")


def test_revisit_references_response_and_small_payloads_are_not_deduplicated(
    spark, out
):
    # The last URL simulates a CRLF header injection attempt.
    rows = [
        (1, "a", "long"),
        (2, "b", "long"),
        (3, "c", "ab"),
        (4, "d e\r\nWARC-Type: x", "ab"),
    ]
    write_warc(table(spark, rows, SCHEMA), out, min_revisit_bytes=3)
    records = (
        r for file in out.glob("*.warc.zst") for _, r in read_archive(file.read_bytes())
    )
    original, revisit, _, injected = sorted(
        (r.headers for r in records), key=lambda h: h["Page-ID"]
    )
    assert (
        revisit["WARC-Refers-To"]
        == original["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (injected["WARC-Type"], injected["WARC-Target-URI"]) == (
        "response",
        "d%20e%0D%0AWARC-Type:%20x",
    )


def test_ignores_orphan_file_from_failed_task_attempt(spark, out):
    [(filename, *_)] = collect_sorted_rows(
        write_warc(table(spark, generate_pages(1), SCHEMA), out)
    )
    shutil.copy(out / filename, out / "part-00000-lost-000.warc.zst")
    assert read_warc(spark, out).count() == 1


def test_empty_input_writes_no_archives(spark, out):
    assert write_warc(table(spark, [], SCHEMA), out).isEmpty()
    assert read_warc(spark, out).isEmpty()


def test_truncated_archive_raises_error():
    record = Record({"WARC-Type": "resource"}, b"block")
    stream = io.BytesIO()
    ArchiveWriter(stream, train_dictionary([record.to_bytes()], 2000), 3).add(
        record.to_bytes()
    )
    assert [parsed for _, parsed in read_archive(stream.getvalue())] == [record]
    with pytest.raises(ValueError, match="ends inside"):
        list(read_archive(stream.getvalue()[:-1]))
