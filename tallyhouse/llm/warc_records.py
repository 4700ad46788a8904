"""Parse and serialize WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record.

A member can store its length in the gzip extra field ``sl``. Records written here include it, so a reader can skip one
after decompressing little more than its header. In other gzip files, skipped blocks are decompressed and discarded.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with only an extra field, "sl", whose 8 bytes hold the member's compressed and uncompressed sizes.
_SIZED_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_UINT32_PAIR_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + struct.calcsize(_UINT32_PAIR_FORMAT)
_HEADER_READ_BYTES = 512
_BLOCK_READ_BYTES = 2**16
_MAX_LINE_BYTES = 2**24
# Characters that would break a header line or be stripped when it is parsed.
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x1f\x7f]|^ | $")


class WarcFormatError(ValueError):
    """Raised when a file is corrupt, truncated or not a WARC archive."""


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters in the others."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [
        f"{quote(name)}: {_UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in fields.items()
        if value is not None
    ]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + _RECORD_END


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a standard gzip member with its length stored in the header."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    )
    return (
        _SIZED_MEMBER_PREFIX
        + struct.pack(
            _UINT32_PAIR_FORMAT, _MEMBER_HEADER_BYTES + len(body), len(record)
        )
        + body
    )


class _PlainReader:
    def __init__(self, file: BinaryIO):
        self.read = file.read
        self.readline = file.readline
        self._file = file

    def skip(self, count: int) -> None:
        self._file.seek(count - 1, io.SEEK_CUR)
        if not self._file.read(1):
            raise WarcFormatError("The file ends inside a record.")


class _GzipReader:
    """A reader that lazily decompresses consecutive gzip members."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._ready = bytearray()
        self._inflater = None
        self._member_end = self._still_packed = None

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._file.seek(start)
        self._member_end = self._still_packed = None
        if (
            header.startswith(_SIZED_MEMBER_PREFIX)
            and len(header) == _MEMBER_HEADER_BYTES
        ):
            size, self._still_packed = struct.unpack_from(
                _UINT32_PAIR_FORMAT, header, len(_SIZED_MEMBER_PREFIX)
            )
            self._member_end = start + size
        self._inflater = (
            zlib.decompressobj(wbits=zlib.MAX_WBITS + 16) if header else None
        )
        return bool(header)

    def _inflate(self, count: int) -> bool:
        """Decompress up to ``count`` more bytes into the buffer. Return False at end of file."""
        if self._inflater is None and not self._open_member():
            return False
        inflater = self._inflater
        compressed = self._file.read(min(count + _HEADER_READ_BYTES, _BLOCK_READ_BYTES))
        try:
            content = inflater.decompress(compressed, count)
        except zlib.error as error:
            raise WarcFormatError(f"A gzip member is damaged: {error}") from error
        if not (compressed or content or inflater.eof):
            raise WarcFormatError("The file ends inside a gzip member.")
        self._file.seek(
            -len(inflater.unused_data if inflater.eof else inflater.unconsumed_tail),
            io.SEEK_CUR,
        )
        self._ready += content
        if self._still_packed is not None:
            self._still_packed -= len(content)
        if inflater.eof:
            self._inflater = None
        return True

    def _take(self, count: int) -> bytes:
        chunk = bytes(self._ready[:count])
        del self._ready[:count]
        return chunk

    def read(self, count: int) -> bytes:
        # Read ahead slightly to reach the end of the member, where its checksum is verified.
        while len(self._ready) < count and self._inflate(
            count - len(self._ready) + _HEADER_READ_BYTES
        ):
            pass
        return self._take(count)

    def readline(self, limit: int) -> bytes:
        while (
            b"\n" not in self._ready
            and len(self._ready) < limit
            and self._inflate(len(self._ready) + _HEADER_READ_BYTES)
        ):
            pass
        return self._take(self._ready.find(b"\n", 0, limit) + 1 or limit)

    def skip(self, count: int) -> None:
        while count := count - len(self._take(count)):
            if self._inflater is not None and self._still_packed == count:
                _PlainReader(self._file).skip(self._member_end - self._file.tell())
                self._inflater = None
                return
            if not self._inflate(min(count, _BLOCK_READ_BYTES)):
                raise WarcFormatError("The file ends inside a record.")


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse header fields up to the first blank line, keyed by lowercase name. Repeated fields are joined by commas."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").strip(" \t\r\n")
        if not text:
            break
        if name and line.startswith((b" ", b"\t")):
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.lstrip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class Record:
    """A WARC record with parsed headers. Its block is readable only until the next record is requested."""

    def __init__(self, content: _PlainReader | _GzipReader):
        self._content = content
        self.headers = _parse_headers(
            iter(lambda: content.readline(_MAX_LINE_BYTES), b"")
        )
        if not self.headers.get("content-length", "").isdecimal():
            raise WarcFormatError("A record has no valid Content-Length.")
        self.length = self._unread = int(self.headers["content-length"])

    def _readline(self) -> bytes:
        line = self._content.readline(min(self._unread, _MAX_LINE_BYTES))
        self._unread -= len(line)
        return line

    def read_http_header(self) -> tuple[int | None, dict[str, str]]:
        """Read the HTTP status and headers, or return ``(None, {})`` if the block is not an HTTP message."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, {}
        status_match = re.match(rb"HTTP/\S+ +(\d{3})", self._readline())
        return status_match and int(status_match[1]), _parse_headers(
            iter(self._readline, b"")
        )

    def read_rest(self) -> bytes:
        """Read the rest of the block. After the HTTP header, this is the raw payload as transferred."""
        remaining = self._content.read(self._unread)
        if len(remaining) < self._unread:
            raise WarcFormatError("The file ends inside a record.")
        self._unread = 0
        return remaining

    def skip_rest(self) -> None:
        self._content.skip(self._unread + len(_RECORD_END))


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, plain or gzipped, skipping any block bytes the caller leaves unread."""
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    reader = _GzipReader(file) if is_gzip else _PlainReader(file)
    while line := reader.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            record = Record(reader)
            yield record
            record.skip_rest()
        elif line.strip():
            raise WarcFormatError(f"Expected a record, but found {line[:40]!r}.")
