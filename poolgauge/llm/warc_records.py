"""Serialize WARC records (ISO 28500), and recover valid records from corrupt files."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# A record or gzip member larger than this is quarantined rather than loaded into memory.
MAX_RECORD_BYTES = 512 << 20

_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 13
_GZIP_LEVEL = 3

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class Record(NamedTuple):
    """A valid record and its byte range in the file."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers, if it has any."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class Gap(NamedTuple):
    """A byte range that contains no valid record, with its first validation error."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, omitting None `fields` and adding the content length and block digest."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [_VERSION_LINES[0], header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return gzip.compress(record, _GZIP_LEVEL, mtime=0) if compress else record


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest in the conventional WARC form, `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def recover_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield every valid record of a plain or gzipped archive, and the gaps between them, in order.

    After a validation failure, scanning resumes at the next byte rather than at the corrupt
    record's declared end, and continues to the next gzip member or version line that starts a valid
    record.
    """
    return _recover_records(file, max_record_bytes, may_be_gzipped=True)


def _recover_records(
    file: BinaryIO, max_bytes: int, may_be_gzipped: bool
) -> Iterator[Record | Gap]:
    file_size, offset, gap = file.seek(0, io.SEEK_END), 0, None
    while offset < file_size:
        file.seek(offset)
        try:
            if may_be_gzipped and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                content, length = _inflate(file, offset, max_bytes)
                entries = _recover_records(
                    io.BytesIO(content), max_bytes, may_be_gzipped=False
                )
            else:
                entries = [_parse_record(file, offset, max_bytes)]
                length = entries[0].length
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, file_size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from (entry._replace(offset=offset, length=length) for entry in entries)
        offset, gap = offset + length, None
    if gap:
        yield gap._replace(length=file_size - gap.offset)


def _find_next_record_start(file: BinaryIO, offset: int, file_size: int) -> int:
    for chunk_start in range(offset, file_size, _READ_BYTES):
        file.seek(chunk_start)
        match = _RECORD_START_PATTERN.search(
            file.read(_READ_BYTES + len(_VERSION_LINES[0]))
        )
        if match and match.start() < _READ_BYTES:
            return chunk_start + match.start()
    return file_size


def _inflate(file: BinaryIO, offset: int, max_bytes: int) -> tuple[bytearray, int]:
    """Decompress the gzip member at `offset` and return its content and compressed length."""
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
    content = bytearray()
    file.seek(offset)
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(data)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("oversized gzip member")
    return content, file.tell() - len(decompressor.unused_data) - offset


def _parse_record(file: BinaryIO, offset: int, max_bytes: int) -> Record:
    file.seek(offset)
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = _parse_fields(file)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed content length")
    if (length := int(fields["content-length"])) > max_bytes:
        raise _CorruptRecordError("oversized record")
    block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("record does not end at its content length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(offset, file.tell() - offset, fields, block)


def _parse_fields(file: BinaryIO) -> dict[str, str]:
    header = bytearray()
    while (line := file.readline(_MAX_HEADER_BYTES - len(header))) != b"\r\n":
        # A version line means that this header was truncated and the next record starts here.
        if not line.endswith(b"\r\n") or line.endswith(_VERSION_LINES):
            raise _CorruptRecordError("unfinished header")
        header += line
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        :-1
    ]
    matches = list(map(_FIELD_PATTERN.fullmatch, lines))
    if not all(matches):
        raise _CorruptRecordError("malformed header field")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    if not _MANDATORY_FIELDS.issubset(fields):
        raise _CorruptRecordError("missing header field")
    return fields


def _digest_matches(labelled_digest: str, block: bytes) -> bool:
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = (
        encode(digest)
        for encode in (base64.b32encode, base64.b16encode, base64.b64encode)
    )
    return any(
        encoded.decode().lower().rstrip("=") == expected.rstrip("=")
        for encoded in encoded_digests
    )
