"""Extract ZIP archives inside Spark tasks, since Spark has no built-in ZIP support.

This module is pickled by value for the executors, so it must not import anything else from the package.
"""

import io
import lzma
import re
import string
import struct
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from typing import BinaryIO
from urllib.parse import quote
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Unpack = Callable[[ZipFile, ZipInfo], Iterable[dict]]

# Exceptions that `zipfile` raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

_BATCH_BYTES = 32 * 2**20
_BYTES_PER_ROW = 256


def unzip_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, unpack: Unpack
) -> Iterator:
    """Apply `unpack` to every archive member and yield the resulting rows in size-bounded batches.

    An archive with an unreadable central directory produces one row with `member_no` 0.
    """
    rows, buffered_bytes = [], 0
    for batch in batches:
        for index in range(batch.num_rows):
            (archive_row,) = batch.slice(index, 1).to_pylist()
            for row in _rows(
                _open(archive_row.pop("content"), archive_row.pop("location", None)),
                unpack,
            ):
                rows.append(archive_row | row)
                buffered_bytes += _BYTES_PER_ROW + len(row.get("content") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def list_only(archive: ZipFile, member: ZipInfo) -> Iterator[dict]:
    yield {}


def whole_if_small(
    archive: ZipFile, member: ZipInfo, periods: range, block_bytes: int
) -> Iterator[dict]:
    """Yield the content of a member in `periods` that fits in one block. Content is null if extraction fails."""
    if _is_member_in_periods(member, periods) and member.file_size <= block_bytes:
        try:
            yield {"content": archive.read(member)}
        except _CORRUPT_ARCHIVE_ERRORS:
            yield {"content": None}


def blocks_if_large(
    archive: ZipFile, member: ZipInfo, periods: range, block_bytes: int
) -> Iterator[dict]:
    """Yield a large member in `periods` as line-aligned blocks, ending with a null block if extraction fails."""
    if _is_member_in_periods(member, periods) and member.file_size > block_bytes:
        block_counter = count()
        try:
            with archive.open(member) as stream:
                while block := stream.read(block_bytes) + stream.readline():
                    yield {
                        "block": next(block_counter),
                        "content": block.removesuffix(b"\n"),
                    }
        except _CORRUPT_ARCHIVE_ERRORS:
            yield {"block": next(block_counter), "content": None}


def _open(content: bytes | None, location: str | None) -> BinaryIO:
    if location is None:
        return io.BytesIO(content)
    # Hadoop URIs leave non-ASCII characters unescaped and use the s3a scheme; pyarrow supports neither.
    uri = quote(re.sub("^s3a:", "s3:", location), safe=string.punctuation)
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _rows(archive_file: BinaryIO, unpack: Unpack) -> Iterator[dict]:
    with archive_file:
        try:
            archive = ZipFile(archive_file)
        except _CORRUPT_ARCHIVE_ERRORS:
            yield {"member_no": 0}
            return
        for member_no, member in enumerate(archive.infolist(), start=1):
            metadata = {
                "member_no": member_no,
                "member_name": member.filename,
                "n_bytes": member.file_size,
            }
            yield from (metadata | row for row in unpack(archive, member))


def _is_member_in_periods(member: ZipInfo, periods: range) -> bool:
    period_match = re.search("[0-9]{6}", member.filename)
    return (
        period_match is not None
        and int(period_match[0]) in periods
        and 1 <= int(period_match[0]) % 100 <= 12
    )
