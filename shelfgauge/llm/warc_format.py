"""Read and write WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import re
import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"

# Gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_MEMBER_START = GZIP_MAGIC + b"\x08\x04" + bytes(5) + b"\xff"
_SKIP_FIELD = struct.pack("<H2sH", 12, b"sl", 8)
_SIZES_STRUCT = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + len(_SKIP_FIELD) + _SIZES_STRUCT.size

_HEADER_STEP = 1024
_BLOCK_STEP = 1 << 20
_READ_STEP = 1 << 14
_MAX_HEADER_BYTES = 64 << 20
_UNSAFE_VALUE_PATTERN = re.compile(r"[\x00-\x1f\x7f]|^ | \Z")
_FIELD_NAME_PATTERN = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def serialize_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record.

    Control characters and leading or trailing spaces in header values are percent-encoded.
    """
    lines = ["WARC/1.1"]
    for name, value in fields:
        if not _FIELD_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a header name: {name!r}")
        lines.append(
            f"{name}: {_UNSAFE_VALUE_PATTERN.sub(lambda m: f'%{ord(m[0]):02X}', value)}"
        )
    lines.append(f"Content-Length: {len(block)}")
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that readers can skip without decompressing."""
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = _SIZES_STRUCT.pack(
        _MEMBER_HEADER_BYTES + len(deflated) + _SIZES_STRUCT.size, len(record)
    )
    trailer = _SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    return b"".join([_MEMBER_START, _SKIP_FIELD, sizes, deflated, trailer])


class RecordReader:
    """Reads the records in a byte range of an archive, decoding blocks on demand.

    After each ``next_header``, call either ``read_block`` or ``skip_block``.
    """

    def __init__(self, file: BinaryIO, start: int, stop: int) -> None:
        file.seek(start)
        reader_cls = (
            _GzipRangeReader if file.read(2) == GZIP_MAGIC else _PlainRangeReader
        )
        self._source = reader_cls(file, start, stop)
        self._ahead = bytearray()
        self._length = 0

    def next_header(self) -> dict[str, str] | None:
        """Return the next header's fields by lowercase name, or None at the end of the range."""
        read_size = _HEADER_STEP
        while (end := self._ahead.find(BLANK_LINE)) < 0:
            if not (chunk := self._source.read(read_size)) and not self._ahead.strip():
                return None
            if not chunk or len(self._ahead) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a header does not end")
            self._ahead += chunk
            read_size = min(2 * read_size, _BLOCK_STEP)
        header = (
            self._take(end + len(BLANK_LINE)).decode(errors="replace").strip("\r\n")
        )
        version, *lines = _HEADER_FOLD_PATTERN.sub(" ", header).split("\r\n")
        fields: dict[str, str] = {}
        for name, _, value in (line.partition(":") for line in lines):
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"not a record header: {header[:60]!r}")
        self._length = int(fields["content-length"])
        return fields

    def read_block(self) -> bytes:
        block = self._take(self._length)
        if self._take(len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptArchiveError("a block is not as long as its header says")
        return block

    def skip_block(self) -> None:
        size = self._length + len(BLANK_LINE)
        self._source.skip(max(0, size - len(self._ahead)))
        del self._ahead[:size]

    def _take(self, size: int) -> bytes:
        while len(self._ahead) < size:
            if not (
                chunk := self._source.read(min(size - len(self._ahead), _BLOCK_STEP))
            ):
                raise CorruptArchiveError("the archive ends inside a record")
            self._ahead += chunk
        data = bytes(self._ahead[:size])
        del self._ahead[:size]
        return data


class _PlainRangeReader:
    def __init__(self, file: BinaryIO, start: int, stop: int) -> None:
        self._file = file
        self.position = start
        self._stop = stop

    def read(self, size: int) -> bytes:
        self._file.seek(self.position)
        data = self._file.read(min(size, self._stop - self.position))
        self.position += len(data)
        return data

    def skip(self, size: int) -> None:
        self.position += size
        if self.position > self._stop:
            raise CorruptArchiveError("the archive ends inside a record")


class _GzipRangeReader:
    """Reads consecutive gzip members as one stream, decompressing lazily."""

    def __init__(self, file: BinaryIO, start: int, stop: int) -> None:
        self._packed = _PlainRangeReader(file, start, stop)
        self._pending = b""
        self._inflater = None
        # The member's end offset and remaining uncompressed bytes; negative if not in its header.
        self._member_stop = self._member_left = -1

    def read(self, size: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._pending or self._packed.read(_READ_STEP)
            try:
                decompressed = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._pending = self._inflater.unconsumed_tail
            self._member_left -= len(decompressed)
            if self._inflater.eof:
                self._leave_member(
                    self._packed.position - len(self._inflater.unused_data)
                )
            elif not decompressed and not compressed:
                raise CorruptArchiveError("the archive ends inside a gzip member")
            if decompressed:
                return decompressed
        return b""

    def skip(self, size: int) -> None:
        if self._inflater and size == self._member_left:
            self._leave_member(self._member_stop)
            return
        while size:
            if not (chunk := self.read(min(size, _BLOCK_STEP))):
                raise CorruptArchiveError("the archive ends inside a record")
            size -= len(chunk)

    def _open_member(self) -> bool:
        start = self._packed.position
        self._pending = header = self._packed.read(_READ_STEP)
        if not header:
            return False
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._member_left = -1
        has_extra = len(header) >= _MEMBER_HEADER_BYTES and header[3] & 4
        if has_extra and header.startswith(_SKIP_FIELD, len(_MEMBER_START)):
            sizes = _SIZES_STRUCT.unpack_from(
                header, _MEMBER_HEADER_BYTES - _SIZES_STRUCT.size
            )
            self._member_stop, self._member_left = start + sizes[0], sizes[1]
        return True

    def _leave_member(self, stop: int) -> None:
        self._packed.skip(stop - self._packed.position)
        self._inflater, self._pending = None, b""
