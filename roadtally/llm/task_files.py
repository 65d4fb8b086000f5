"""Binary files that tasks write to and read from shared storage."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path for a qualified Hadoop path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access."""
    system, located = _locate(path)
    return system.open_input_file(located)


def open_buffered(path: str) -> io.BufferedReader:
    """Open a file for many small reads."""
    return io.BufferedReader(open_file(path), 1 << 20)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all. An attempt that is lost leaves only a hidden file."""
    system, located = _locate(path)
    folder = posixpath.dirname(located)
    partial = f"{folder}/.{uuid.uuid4().hex}.partial"
    system.create_dir(folder)
    with system.open_output_stream(
        partial, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(partial, located)
