"""Serialize and parse WARC records: header fields, a blank line and a content block."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

Fields = dict[str, str]
# Header fields and a lazy block reader, which is only valid until the next record is read.
Record = tuple[Fields, Callable[[], bytes]]

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with an 8-byte extra field, "ML", holding the length of the rest of the member.
# Other readers ignore the field. Ours uses it to skip a record without decompressing its block.
_SIZED_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0ML\x08\0"
_SIZE_BYTES = 8
_DECOMPRESS_CHUNK_SIZE = 512


def encode_record(fields: Fields, block: bytes, compression_level: int | None) -> bytes:
    """Serialize a record as its own gzip member; uncompressed if ``compression_level`` is None."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC field holds a line break")
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, BLANK_LINE, block, BLANK_LINE])
    if compression_level is None:
        return record
    trailer = struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    member_body = zlib.compress(record, compression_level, -zlib.MAX_WBITS) + trailer
    return (
        _SIZED_HEADER + len(member_body).to_bytes(_SIZE_BYTES, "little") + member_body
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, with lowercased field names.

    Blocks are decoded lazily, except in gzip files from other writers, where they must be
    decompressed to locate the next record. Raises an error if the archive is corrupt.
    """
    while (header := file.read(len(_SIZED_HEADER))) == _SIZED_HEADER:
        size = _read_exactly(file, _SIZE_BYTES)
        yield _open_member(
            header + size + _read_exactly(file, int.from_bytes(size, "little"))
        )
    file.seek(-len(header), io.SEEK_CUR)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else file
    )
    while fields := _read_fields(stream):
        length = int(fields["content-length"])
        block_end = stream.tell() + length
        yield fields, lambda length=length: _read_exactly(stream, length)
        stream.seek(block_end)
        if stream.readline() not in (b"\r\n", b"\n"):
            raise ValueError("a WARC record does not end where its length says")


def _open_member(member: bytes) -> Record:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(member, _DECOMPRESS_CHUNK_SIZE)
    while BLANK_LINE not in buffer and decompressor.unconsumed_tail:
        buffer += decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    stream = io.BytesIO(buffer)
    fields = _read_fields(stream)

    def read_block() -> bytes:
        remaining = stream.read() + decompressor.decompress(
            decompressor.unconsumed_tail
        )
        return _read_exactly(io.BytesIO(remaining), int(fields["content-length"]))

    return fields, read_block


def _read_fields(stream: BinaryIO) -> Fields:
    """Parse the next record's header fields (empty at EOF), joining repeated fields with commas."""
    version = next((line for line in iter(stream.readline, b"") if line.strip()), None)
    if version is None:
        return {}
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a WARC record begins with {version[:20]!r}")
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdigit():
        raise ValueError("a WARC record has no valid Content-Length")
    return fields


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("a WARC record is cut off")
    return data
