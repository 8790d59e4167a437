"""Record parser for a single gzipped WARC file. Runs on executors; see ``sources.wat``."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 23
_STORED_STEP = 1 << 13
_UNPACKED_STEP = 1 << 22

_VERSION_LINE = b"WARC/1.0\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(re.escape(_VERSION_LINE) + rb"(?:[^:\r\n]++:[^\r\n]*+\r\n)*+\r\n")
_CONTENT_LENGTH = re.compile(rb"\n(?i:Content-Length):[ \t]*0*([0-9]{1,18})[ \t]*\r")


class CorruptFileError(Exception):
    """Raised for a corrupt file. The only argument is ``empty``, ``bad_gzip`` or ``bad_record``."""


class RecordBlock(NamedTuple):
    """Headers and bodies of consecutive WARC records."""

    headers: list[bytes]
    bodies: list[bytearray]


def iter_record_blocks(stream: BinaryIO) -> Iterator[RecordBlock]:
    """Yield records from the start of an open file, in blocks of a few megabytes.

    Raises ``CorruptFileError`` on corrupt data, possibly after some blocks have been yielded.
    """
    chunks = _iter_decompressed_chunks(stream)
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        block = _consume_records(buffer)
        if block is None:
            # Drain the stream: a later gzip error would be the root cause and takes precedence.
            for _ in chunks:
                pass
            break
        yield block
    if buffer:
        raise CorruptFileError("bad_record")


def _consume_records(buffer: bytearray) -> RecordBlock | None:
    """Consume complete records from the start of ``buffer``. Return None on malformed data."""
    block, start = RecordBlock([], []), 0
    while header := _HEADER.match(buffer, start):
        length_match = _CONTENT_LENGTH.search(buffer, start, header.end())
        if not length_match:
            return None
        end = header.end() + int(length_match[1])
        if end + len(_BLANK_LINE) > len(buffer):
            break
        if not buffer.startswith(_BLANK_LINE, end):
            return None
        block.headers.append(header[0])
        block.bodies.append(buffer[header.end() : end])
        start = end + len(_BLANK_LINE)
    del buffer[:start]
    has_header_prefix = _VERSION_LINE.startswith(buffer[: len(_VERSION_LINE)])
    return (
        block if header or (has_header_prefix and _BLANK_LINE not in buffer) else None
    )


def _iter_compressed_chunks(stream: BinaryIO) -> Iterator[memoryview]:
    """Read the file in large chunks and yield them in small slices.

    Large reads are efficient on remote storage; small slices suit single-record gzip members.
    """
    stream.seek(0)
    while chunk := memoryview(stream.read(_READ_CHUNK_BYTES)):
        yield from (
            chunk[i : i + _STORED_STEP] for i in range(0, len(chunk), _STORED_STEP)
        )


def _iter_decompressed_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress all gzip members, rejecting truncated members and trailing data."""
    buffer, decompressor = bytearray(), None
    for chunk in _iter_compressed_chunks(stream):
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_FORMAT)
            try:
                buffer += decompressor.decompress(chunk)
            except zlib.error:
                raise CorruptFileError("bad_gzip") from None
            chunk = decompressor.unused_data
        if len(buffer) >= _UNPACKED_STEP:
            yield bytes(buffer)
            buffer.clear()
    if decompressor is None or not decompressor.eof:
        raise CorruptFileError("bad_gzip" if decompressor else "empty")
    yield bytes(buffer)
