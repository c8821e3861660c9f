"""Read and write WARC (ISO 28500) records and files. DataFrames store raw record bytes in a ``record`` column."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.tasks import map_batches
from tillhouse.sources import folders, task_files

_BYTES_PER_BATCH = 2**22
_MAX_LINE = 2**16
_COMPRESSED_CHUNK_BYTES = 2**15
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CONTENT_LENGTH_PATTERN = re.compile(rb"content-length:\s*(\d{1,18})\s*", re.IGNORECASE)


@dataclass(frozen=True)
class Message:
    """A start line, header fields and a body. Represents either a WARC record or the HTTP response it contains."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse arbitrary bytes into a message, unfolding headers and skipping header lines without a colon."""
        end = _HEADER_END.search(data)
        first_line, *lines = re.sub(
            r"\r?\n[ \t]+", " ", data[: end.start()].decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, data[end.end() :])

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), default
        )


def parse_record(record: bytes) -> Message:
    """Parse a WARC record's headers and content block. Raises ``ValueError`` if it is malformed or truncated."""
    message = Message.parse(record)
    if (
        not message.first_line.startswith("WARC/")
        or not message.get("Content-Length", "").isdecimal()
    ):
        raise ValueError("not a WARC record")
    if len(message.body) < (length := int(message.get("Content-Length"))):
        raise ValueError("the record is cut short")
    return Message(message.first_line, message.fields, message.body[:length])


def build_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, setting ``Content-Length``, omitting None fields and escaping header line breaks."""
    fields = {**fields, "Content-Length": str(len(block))}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    return b"".join([header.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(data: bytes, expected: str | None) -> bool | None:
    """Check ``data`` against a Base32 or hex digest. Return None for a missing digest or unsupported algorithm."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of uncompressed or ``.gz`` WARC files into ``file`` and ``record`` columns.

    Files are streamed, so they can be of any size. Malformed data, such as the tail of a truncated
    file, also produces a row, which ``parse_record`` rejects. After a corrupt gzip member, reading
    resumes at the next member that starts with a record.
    """
    files = spark.read.format("binaryFile").load(folder).select("path")
    return files.mapInArrow(_read_files, "file string, record binary")


def write_warc(
    records: DataFrame, folder: str, suffix: str = "warc", level: int = 1
) -> None:
    """Write each non-null ``record`` as a separate gzip member, with one file per partition.

    ``folder`` must be new or empty. A retried task overwrites its own file.
    """
    folder = folders.require_empty(records.sparkSession, folder)
    files = map_batches(
        records.select("record"),
        partial(_write_file, folder, suffix, level),
        "file string",
    )
    files.write.format("noop").mode("append").save()
    folders.create_marker(records.sparkSession, f"{folder}/_SUCCESS")


def _write_file(
    folder: str, suffix: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is not None:
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.{suffix}.gz"
        with task_files.creating(path) as file:
            for records in (
                batch["record"].drop_null() for batch in chain([first_batch], batches)
            ):
                file.write(
                    b"".join(
                        gzip.compress(record.as_py(), level, mtime=0)
                        for record in records
                    )
                )
        yield pa.record_batch({"file": [path]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with task_files.open_file(path) as file:
            record_iter = (
                _read_gzip_records(file)
                if path.endswith(".gz")
                else _split_records(io.BufferedReader(file))
            )
            for records in _batch_records(record_iter):
                yield pa.record_batch(
                    {"file": [path] * len(records), "record": records}
                )


class _GzipMemberReader(io.RawIOBase):
    """Decompress consecutive gzip members from offset ``start``. ``start`` tracks the current member's offset."""

    def __init__(self, file: pa.NativeFile, start: int):
        file.seek(start)
        self.start = start
        self._file = file
        self._packed = b""
        self._inflater = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            compressed := self._packed or self._file.read(_COMPRESSED_CHUNK_BYTES)
        ) or self._inflater:
            if not self._inflater:
                self._packed = compressed.lstrip(b"\0")
                self.start = self._file.tell() - len(self._packed)
                self._inflater = (
                    zlib.decompressobj(_GZIP_WINDOW) if self._packed else None
                )
                continue
            data = self._inflater.decompress(compressed, len(buffer))
            self._packed = self._inflater.unconsumed_tail
            if self._inflater.eof:
                self._packed, self._inflater = self._inflater.unused_data, None
            elif not (data or compressed):
                raise EOFError("The file ends inside a gzip member.")
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0


def _read_gzip_records(file: pa.NativeFile) -> Iterator[bytes]:
    start = 0
    while start is not None:
        reader = _GzipMemberReader(file, start)
        try:
            yield from _split_records(
                io.BufferedReader(reader, _COMPRESSED_CHUNK_BYTES)
            )
            return
        except (EOFError, zlib.error):
            start = _find_next_record_member(file, reader.start + 1)


def _find_next_record_member(file: pa.NativeFile, start: int) -> int | None:
    """Return the offset of the first gzip member at or after ``start`` that begins with a WARC record, or None."""
    for offset in range(start, file.size(), _COMPRESSED_CHUNK_BYTES):
        window = file.read_at(2 * _COMPRESSED_CHUNK_BYTES, offset)
        for magic in re.finditer(_GZIP_MAGIC, window):
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(_GZIP_WINDOW).decompress(
                        window[magic.start() :], len("WARC/")
                    )
                    == b"WARC/"
                ):
                    return offset + magic.start()
    return None


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        if (size := size + len(record)) >= _BYTES_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records. On a decompression error, yield the partial record before re-raising."""
    lines = iter(partial(stream.readline, _MAX_LINE), b"")
    parts = []
    try:
        for first_line in filter(bytes.strip, lines):
            parts = [first_line]
            if first_line.startswith(b"WARC/"):
                while parts[-1].strip():
                    parts.append(next(lines, b""))
                remaining = next(
                    (
                        int(match[1])
                        for match in map(_CONTENT_LENGTH_PATTERN.fullmatch, parts)
                        if match
                    ),
                    0,
                )
                while remaining and (
                    data := stream.read(min(remaining, _BYTES_PER_BATCH))
                ):
                    parts.append(data)
                    remaining -= len(data)
                parts.append(b"" if remaining else b"\r\n\r\n")
            yield b"".join(parts)
            parts = []
    except (EOFError, zlib.error):
        yield b"".join(parts)
        raise
