"""Encode and decode individual WARC records (ISO 28500), each in its own gzip member."""

from __future__ import annotations

import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 2**13


@dataclass(frozen=True)
class Record:
    """A WARC record or a decoding error at a byte offset in an archive. Header names are lowercase."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used in WARC headers."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest headers and omitting null headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_WBITS
    )


def decode_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream all records from a seekable archive, holding one record in memory at a time.

    A byte range that cannot be decompressed or parsed yields one record with an ``error``, and reading resumes at the
    next gzip member. A record with a digest mismatch also has an ``error``, but keeps its headers and payload.
    """
    offset, in_corrupt_range = 0, False
    while archive.seek(offset) == offset and archive.read(1):
        archive.seek(offset)
        member = _GzipMemberReader(archive)
        try:
            stream = io.BufferedReader(member)
            lookahead = stream.peek(1)
            while lookahead:
                record = _parse_record(stream, offset)
                # Reaching the end of the member makes zlib verify its CRC before the record is yielded.
                lookahead = stream.peek(1)
                yield record
            offset, in_corrupt_range = member.end(), False
        except (zlib.error, EOFError, ValueError) as error:
            if not in_corrupt_range:
                yield Record(offset, error=str(error))
            offset, in_corrupt_range = _find_next_member(archive, offset + 1), True


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the archive's current position."""

    def __init__(self, archive: BinaryIO):
        self.archive = archive
        self.inflater = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.archive.read(CHUNK_BYTES)
            if content := self.inflater.decompress(compressed, len(buffer)):
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                raise EOFError("the archive ends inside a gzip member")
        return 0

    def end(self) -> int:
        return self.archive.tell() - len(self.inflater.unused_data)


def _parse_record(stream: BinaryIO, offset: int) -> Record:
    if not stream.readline(CHUNK_BYTES).startswith(b"WARC/"):
        raise ValueError("no WARC version line")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.lstrip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            headers[name := raw_name.lower()] = value.strip(" \t")
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no valid Content-Length")

    # Read in chunks so that an incorrect Content-Length cannot allocate more memory than the member's actual size.
    chunks = []
    remaining_bytes = int(headers["content-length"])
    while chunk := stream.read(min(remaining_bytes, 2**20)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise ValueError("the record does not end where Content-Length says")

    block = b"".join(chunks)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    error = _check_digest("block", block, headers)
    # A revisit's payload digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit":
        error = error or _check_digest("payload", payload, headers)
    return Record(offset, headers, payload, error)


def _check_digest(part: str, content: bytes, headers: Mapping[str, str]) -> str | None:
    """Validate the base32 or hex digest of ``part``. Return an error message, or None if it matches or is absent."""
    if (declared_digest := headers.get(f"warc-{part}-digest")) is None:
        return None
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return f"unknown {part} digest algorithm"
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (b32encode(digest).decode().lower().rstrip("="), digest.hex())
    return None if value.rstrip("=") in encoded_digests else f"{part} digest mismatch"


def _find_next_member(archive: BinaryIO, offset: int) -> int:
    """Return the offset of the next gzip magic bytes, or the end of the archive if there are none."""
    while True:
        archive.seek(offset)
        chunk = archive.read(CHUNK_BYTES)
        if GZIP_MAGIC in chunk:
            return offset + chunk.index(GZIP_MAGIC)
        if len(chunk) < CHUNK_BYTES:
            return offset + len(chunk)
        offset += CHUNK_BYTES - len(GZIP_MAGIC) + 1
