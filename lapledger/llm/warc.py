"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads."""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, sha2, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lapledger.llm.batches import SLICE_BYTES, flat_map, iter_slices
from lapledger.llm.warc_format import (
    ArchiveWriter,
    Record,
    read_archive,
    train_dictionary,
)
from lapledger.operators.joins import broadcast_if_small, join_on
from lapledger.sources.files import SharedPath
from lapledger.sources.publish import publish

SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_TRAINING_BYTES = 2 << 20
_MANIFEST_PATH = "_manifest/files"
_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = """page_id long, url string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, payload binary, file string, offset long"""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 32 << 20,
    dictionary_bytes: int = 100 << 10,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html``; return ``file, n_records, n_bytes``.

    The payload is the full UTF-8 HTML, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ID gets a response record and the rest get
    revisit records that refer to it. Duplicate rows are all written, and a row with a null ID is
    always a response. Null URLs are omitted from the headers, and spaces and control characters in
    URLs are percent-encoded. Other columns are ignored. Empty input produces no archives.

    Each archive's dictionary is trained on its first records. File names are unique per task
    attempt and listed in a manifest that Spark commits, so orphaned files from a lost executor are
    never read. ``output_dir`` must be on a filesystem that pyarrow can write to. Existing output
    is replaced only after the write completes.
    """
    spark = pages.sparkSession
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def write_to_staging(staging_dir: str) -> None:
        uri = SharedPath(spark, staging_dir).uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = _serialize_records(batches, warc_date)
            fs, root = FileSystem.from_uri(uri)
            prefix = f"part-{TaskContext.get().partitionId():05}-{uuid4().hex[:12]}"
            for file_index in count():
                if not (
                    samples := _take_bytes(
                        records, min(_TRAINING_BYTES, max_file_bytes)
                    )
                ):
                    return
                name = f"{prefix}-{file_index:03}{SUFFIX}"
                n_records = 0
                fs.create_dir(root)
                with fs.open_output_stream(
                    f"{root}/{name}", None, SLICE_BYTES
                ) as stream:
                    writer = ArchiveWriter(
                        stream,
                        train_dictionary(samples, dictionary_bytes),
                        compression_level,
                    )
                    for n_records, record in enumerate(chain(samples, records), 1):
                        writer.add(record)
                        if (
                            n_records >= len(samples)
                            and stream.tell() >= max_file_bytes
                        ):
                            break
                    entry = {
                        "file": [name],
                        "n_records": [n_records],
                        "n_bytes": [stream.tell()],
                    }
                yield pa.record_batch(entry)

        records_df = _with_originals(pages, min_revisit_bytes)
        records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{staging_dir}/{_MANIFEST_PATH}"
        )

    publish(SharedPath(spark, output_dir), write_to_staging)
    return _read_manifest(spark, output_dir)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records from a directory of archives written by ``write_warc``.

    The columns are ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload,
    file, offset``. Size and digest describe the full payload, even for revisit records, whose
    ``payload`` is null. The read fails if a payload does not match its digest.
    """
    row_type = to_arrow_type(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_archives(names: pa.Array, contents: pa.Array) -> Iterator[pa.StructArray]:
        for name, content in zip(names.to_pylist(), contents):
            rows, n_bytes = [], 0
            for offset, record in read_archive(content.as_buffer()):
                rows.append((*_record_to_row(record), name, offset))
                n_bytes += len(record.block)
                if n_bytes >= SLICE_BYTES:
                    yield pa.array(rows, row_type)
                    rows, n_bytes = [], 0
            yield pa.array(rows, row_type)

    files = spark.read.load(str(input_dir), "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    files = files.select(col("_metadata.file_name").alias("file"), "content")
    committed = files.join(
        broadcast_if_small(_read_manifest(spark, input_dir)), "file", "semi"
    )
    return flat_map(committed, parse_archives, _RECORD_SCHEMA)


def _read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{archive_dir}/{_MANIFEST_PATH}"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload`` and, for revisits, the ``original`` page's ID and URL."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    with_digest = pages.withColumn("digest", sha2("payload", 256))
    originals = (
        with_digest.where(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(F.min(struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    original = expr("if(page_id > original.page_id, original, NULL)").alias("original")
    return join_on(with_digest, originals, ["digest"], "left").select(
        *pages.columns, original
    )


def _take_bytes(records: Iterator[bytes], n_bytes: int) -> list[bytes]:
    batch = []
    while n_bytes > 0 and (record := next(records, None)):
        batch.append(record)
        n_bytes -= len(record)
    return batch


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id} {digest} {url}')}>"


def _serialize_records(
    batches: Iterator[pa.RecordBatch], warc_date: str
) -> Iterator[bytes]:
    chunks = (
        chunk
        for batch in batches
        for chunk in iter_slices(batch.to_struct_array(), SLICE_BYTES)
    )
    rows = (
        row
        for chunk in chunks
        for row in zip(*(column.to_pylist() for column in chunk))
    )
    for page_id, url, payload, original in rows:
        digest = _digest(payload)
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _record_id(page_id, url, digest),
            "WARC-Date": warc_date,
            "WARC-Target-URI": _escape_uri(url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
        }
        if original:
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(
                    original["page_id"], original["url"], digest
                ),
                "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
                "WARC-Refers-To-Date": warc_date,
                "Refers-To-Page-ID": original["page_id"],
            }
        http_header = f"{_HTTP_HEADER_TEMPLATE.format(len(payload))}\r\n\r\n".encode()
        non_null_headers = {
            name: value for name, value in headers.items() if value is not None
        }
        yield Record(
            non_null_headers, http_header + (b"" if original else payload)
        ).to_bytes()


def _record_to_row(record: Record) -> tuple:
    """Convert a record to the ``read_warc`` columns from ``page_id`` through ``payload``."""
    headers = record.headers
    http_header, _, payload = record.block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    n_bytes = len(payload)
    if headers["WARC-Type"] == "revisit":
        payload = None
        n_bytes = int(re.search(rb"Content-Length: (\d+)", http_header)[1])
    elif _digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = headers.get("WARC-Target-URI")
    return page_id, url, headers["WARC-Type"], refers_to, n_bytes, digest, payload
