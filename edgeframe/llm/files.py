"""Binary file I/O on shared storage for Spark tasks, using PyArrow filesystems."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from edgeframe.sources import filesystem

_READ_AHEAD_BYTES = 4 * 1024 * 1024


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise if it already exists."""
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    return filesystem.create_folder(spark, folder)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = _resolve_filesystem(address)
    return arrow_fs.open_input_file(path)


class RandomAccess(Protocol):
    """A byte source that supports random-access reads, such as an open file."""

    def size(self) -> int: ...

    def read_at(self, n_bytes: int, offset: int, /) -> bytes: ...


class ReadAheadBuffer:
    """A file wrapper with bytes-like slicing that serves many small slices from few large reads."""

    def __init__(self, file: RandomAccess):
        self._file, self._size = file, file.size()
        self._start, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            n_bytes = max(stop - start, min(_READ_AHEAD_BYTES, self._size - start))
            self._start, self._held = start, self._file.read_at(n_bytes, start)
        return self._held[start - self._start : stop - self._start]


@contextmanager
def whole_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Data goes to a hidden temporary file that is renamed on close, so readers never see partial
    output from a failed task, and a retry writes to the same final path.
    """
    arrow_fs, path = _resolve_filesystem(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, path)


def split_into_files[T](
    items: Iterable[T], size_of: Callable[[T], int], file_size: int
) -> Iterator[tuple[str, Iterator[T]]]:
    """Split a task's items into files of about ``file_size``, yielding ``(file name, items)``.

    File names sort by partition id, then by item order within the partition.
    """
    for file_idx, chunk in enumerate(chunk_by_size(items, size_of, file_size)):
        yield f"part-{TaskContext.get().partitionId():08d}-{file_idx:06d}", chunk


def chunk_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], chunk_size: int
) -> Iterator[Iterator[T]]:
    """Split items into consecutive chunks that exceed ``chunk_size`` by at most one item.

    Each chunk must be consumed before advancing to the next.
    """
    total_size = 0

    def assign_chunk(item: T) -> int:
        nonlocal total_size
        chunk_idx = total_size // chunk_size
        total_size += size_of(item)
        return chunk_idx

    return (chunk for _, chunk in groupby(items, assign_chunk))


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", address)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", address))
