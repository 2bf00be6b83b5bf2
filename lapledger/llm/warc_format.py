"""Serialization of WARC 1.1 records and ``.warc.zst`` archives.

An archive starts with a skippable frame that holds a Zstandard dictionary. Each record follows in
its own frame, which allows random access by offset. The shared dictionary lets even small records
compress well.
"""

import struct
from collections.abc import Iterator, Mapping, Sequence
from math import ceil
from typing import BinaryIO, NamedTuple

import zstandard

# The magic number of the skippable frame that the format reserves for the dictionary.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"

_BLANK_LINE = b"\r\n\r\n"
_SAMPLE_BYTES = 16 << 10
_MIN_SAMPLES = 16
_READ_BYTES = 16 << 10


class Record(NamedTuple):
    headers: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.headers, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    raw_header, _, body = data.partition(_BLANK_LINE)
    version, *lines = raw_header.decode().split("\r\n")
    headers = {
        name: value.strip(" ")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.pop("Content-Length", -1))
    if not version.startswith("WARC/") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("this is not a complete WARC record")
    return Record(headers, body[:length])


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary on the records.

    The size limit is the smaller of ``max_bytes`` and 5% of the sampled bytes, but at least 1 KiB.
    """
    samples = [record[:_SAMPLE_BYTES] for record in records]
    size = max(min(max_bytes, sum(map(len, samples)) // 20), 1024)
    # Training fails with too few samples, so repeat them for very small archives.
    samples *= ceil(_MIN_SAMPLES / len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, f=18, split_point=1.0
    ).as_bytes()


class ArchiveWriter:
    """Writes the dictionary frame to a stream, then one compressed frame per added record."""

    def __init__(self, stream: BinaryIO, dictionary: bytes, compression_level: int):
        self._stream = stream
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True
        )
        stream.write(
            struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(dictionary))
            + dictionary
        )

    def add(self, record: bytes) -> None:
        self._stream.write(self._compressor.compress(record))


def read_archive(data: bytes | memoryview) -> Iterator[tuple[int, Record]]:
    """Yield ``(frame offset, record)`` pairs. Raise an error if the archive is corrupt."""
    data = memoryview(data)
    offset = 0
    dictionary = None
    header_size = struct.calcsize(_FRAME_HEADER_FORMAT)
    if len(data) >= header_size:
        magic, length = struct.unpack_from(_FRAME_HEADER_FORMAT, data)
        if magic == _DICTIONARY_FRAME_MAGIC:
            offset = header_size + length
            dictionary = zstandard.ZstdCompressionDict(bytes(data[header_size:offset]))
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while offset < len(data):
        frame = decompressor.decompressobj()
        parts = []
        frame_offset = offset
        while not frame.eof:
            chunk = data[offset : offset + _READ_BYTES]
            if not chunk:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(chunk))
            offset += len(chunk)
        offset -= len(frame.unused_data)
        yield frame_offset, parse_record(b"".join(parts))
