"""Executor-side file I/O: checksums, atomic writes, line reading and access to CSV files inside ZIP archives.

All operations stream in blocks, so file size is not limited by memory.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import sys
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import CompressedInputStream, fs
from pyspark import cloudpickle

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
HEAD_BYTES = 1 << 14
MEMBER_SUFFIX = ".csv.gz"
NO_MEMBER = "no_member"
UNREADABLE = "unreadable"

# Compression codecs by file extension.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "lz4": "lz4"}


class BadArchiveError(Exception):
    """Raised when the archive itself is invalid. The message is `no_member` or `unreadable`."""


class StorageError(Exception):
    """Raised on a file system failure, which must fail the task so that it is retried."""


class _StoredFile(io.RawIOBase):
    """File wrapper that distinguishes file system read errors from decompression errors on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.tell = file.tell
        self.seekable = file.seekable
        self.readable = file.readable

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # The ZIP reader seeks before the start of short archives and expects an OSError.
            raise OSError(error) from error

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(error) from error


def iter_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield a stream's content in blocks."""
    while block := stream.read(BLOCK_BYTES):
        yield block


def compute_size_and_checksum(
    blocks: Iterable[bytes], copy_to: BinaryIO | None = None
) -> tuple[int, str]:
    """Return the total size and SHA-256 of `blocks`, optionally writing them to `copy_to` in the same pass."""
    size = 0
    checksum = hashlib.sha256()
    for block in blocks:
        size += len(block)
        checksum.update(block)
        if copy_to is not None:
            copy_to.write(block)
    return size, checksum.hexdigest()


def _iter_line_blocks(
    stream: BinaryIO, start: int = 0, end: int = sys.maxsize
) -> Iterator[list[str]]:
    """Yield blocks of non-blank lines that begin before byte `end`, from a stream at the line boundary `start`.

    All text is decoded here, so decoding is consistent regardless of file size or compression.
    """
    while start < end and (
        block := stream.read(min(BLOCK_BYTES, end - start, start + HEAD_BYTES))
    ):
        block += b"" if block.endswith(b"\n") else stream.readline()
        text = block.decode("utf-8" if start else "utf-8-sig", errors="replace")
        if lines := [
            line for line in text.replace("\r", "\n").split("\n") if line.strip(" \t")
        ]:
            yield lines
        start += len(block)


class TaskFolder:
    """Executor-side access to a folder on shared storage, given its fully qualified Hadoop URI."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        arrow_scheme = "s3" if scheme == "s3a" else scheme
        self._files, self._root = fs.FileSystem.from_uri(
            f"{arrow_scheme}:{quote(location, safe='/:@')}"
        )

    @contextmanager
    def open(self, name: str, buffer_bytes: int = BLOCK_BYTES) -> Iterator[BinaryIO]:
        """Open a file for buffered reading and seeking."""
        with self._files.open_input_file(f"{self._root}/{name}") as file:
            yield io.BufferedReader(_StoredFile(file), buffer_bytes)

    def lines(self, name: str, start: int, end: int) -> Iterator[list[str]]:
        """Yield the non-blank lines that begin within a byte range, in blocks of bounded size.

        A compressed file is read in full and raises `BadArchiveError` if it is corrupt.
        """
        with self.open(name, HEAD_BYTES) as file:
            if codec := CODECS.get(name.rpartition(".")[2]):
                try:
                    yield from _iter_line_blocks(
                        io.BufferedReader(CompressedInputStream(file, codec))
                    )
                except OSError as error:
                    raise BadArchiveError(UNREADABLE) from error
            else:
                file.seek(max(start - 1, 0))
                first_line_offset = start and start - 1 + len(file.readline())
                yield from _iter_line_blocks(file, first_line_offset, end)

    def checksum(self, name: str) -> tuple[int, str] | tuple[None, None]:
        """Return a file's size and SHA-256, or `(None, None)` if it does not exist."""
        try:
            with self._files.open_input_file(f"{self._root}/{name}") as file:
                return compute_size_and_checksum(iter_blocks(file))
        except FileNotFoundError:
            return None, None

    def write(self, name: str, blocks: Iterable[bytes]) -> tuple[int, str]:
        """Write a file atomically via a hidden temporary file and return its size and SHA-256."""
        temp_path = f"{self._root}/.draft-{uuid.uuid4().hex}"
        file = self._files.open_output_stream(temp_path)
        try:
            with file:
                size_and_checksum = compute_size_and_checksum(blocks, copy_to=file)
        except Exception:
            self._files.delete_file(temp_path)
            raise
        self._files.move(temp_path, f"{self._root}/{name}")
        return size_and_checksum

    @contextmanager
    def open_member(self, name: str) -> Iterator[tuple[str, BinaryIO]]:
        """Yield the name and decompressed stream of an archive's first gzipped CSV member.

        Raises `BadArchiveError` on corruption, even if it is only detected while the stream is being read.
        """
        try:
            file = self._files.open_input_file(f"{self._root}/{name}")
        except FileNotFoundError as error:
            raise BadArchiveError(UNREADABLE) from error
        try:
            with file, zipfile.ZipFile(io.BufferedReader(_StoredFile(file))) as archive:
                csv_members = (
                    info
                    for info in archive.infolist()
                    if info.filename.lower().endswith(MEMBER_SUFFIX)
                )
                if (member := next(csv_members, None)) is None:
                    raise BadArchiveError(NO_MEMBER)
                yield member.filename, gzip.open(archive.open(member))
        except (BadArchiveError, StorageError, MemoryError):
            raise
        except Exception as error:
            raise BadArchiveError(UNREADABLE) from error

    def member_blocks(self, name: str) -> Iterator[bytes]:
        """Yield the decompressed bytes of an archive's CSV member in blocks."""
        with self.open_member(name) as (_, stream):
            yield from iter_blocks(stream)

    def inspect_member(self, name: str) -> tuple[str, str | None, int]:
        """Read an archive's CSV member in full and return its name, header line and decompressed size."""
        with self.open_member(name) as (member_name, stream):
            header, *_ = next(_iter_line_blocks(stream), [None])
            return member_name, header, stream.seek(0, io.SEEK_END)

    def member_lines(self, name: str) -> Iterator[list[str]]:
        """Yield the non-blank lines of an archive's CSV member, in blocks of bounded size."""
        with self.open_member(name) as (_, stream):
            yield from _iter_line_blocks(stream)
