"""Encode, decode and locate WARC 1.1 records (ISO 28500), uncompressed or gzipped per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31
_CHUNK_BYTES = 8192


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) if compress else record


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the payload without HTTP headers."""
    record = zlib.decompress(data, _GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    header, _, rest = record.partition(_HEADER_TERMINATOR)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    block = rest[: -len(_HEADER_TERMINATOR)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block


def _parse_record_size(prefix: bytes) -> int | None:
    """Return the record size from the complete header in ``prefix``, or ``None`` if invalid."""
    header_size = prefix.find(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR)
    length_match = _VERSION.match(prefix) and _CONTENT_LENGTH.search(
        prefix, 0, header_size
    )
    return (
        header_size + int(length_match[1]) + len(_HEADER_TERMINATOR)
        if length_match
        else None
    )


class Split:
    """A byte range of a WARC file, buffered in memory. Records may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._bytes = file.read_at(stop - start + 8 * _CHUNK_BYTES, start)

    def read(self, start: int, stop: int) -> bytes:
        """Read the bytes between two file offsets, clamped to the file size."""
        start = min(start, self._size)
        stop = min(stop, self._size)
        if self._start <= start and stop <= self._start + len(self._bytes):
            return self._bytes[start - self._start : stop - self._start]
        return self._file.read_at(stop - start, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record that starts in this split."""
        is_compressed = self.read(0, len(GZIP_MAGIC)) == GZIP_MAGIC
        magic = GZIP_MAGIC if is_compressed else PLAIN_MAGIC
        find_end = self._member_end if is_compressed else self._plain_end
        pos = -1
        limit = self._stop - self._start + len(magic) - 1
        while (pos := self._bytes.find(magic, pos + 1, limit)) >= 0:
            if end := find_end(self._start + pos):
                yield self._start + pos, end

    def _plain_end(self, offset: int) -> int | None:
        prefix = self.read(offset, offset + _CHUNK_BYTES)
        while (
            _VERSION.match(prefix)
            and _HEADER_TERMINATOR not in prefix
            and offset + len(prefix) < self._size
        ):
            prefix = self.read(offset, offset + 2 * len(prefix))
        size = _parse_record_size(prefix)
        if (
            size
            and self.read(offset + size - len(_HEADER_TERMINATOR), offset + size)
            == _HEADER_TERMINATOR
        ):
            return offset + size
        return None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        size = 0
        while not decompressor.eof:
            chunk = self.read(offset, offset + _CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk:
                return None
            if _HEADER_TERMINATOR not in prefix:
                prefix += decompressed
            offset = offset + len(chunk)
            size = size + len(decompressed)
        return (
            offset - len(decompressor.unused_data)
            if _parse_record_size(prefix) == size
            else None
        )
