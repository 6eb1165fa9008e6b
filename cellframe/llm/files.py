"""Binary files on shared storage, read and written by tasks.

A path is absolute or a URI of a file system that PyArrow knows, such as ``hdfs:`` or ``s3:``.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only when complete, so a lost task leaves no half file."""
    file_system, location = _resolve_filesystem(path)
    folder = posixpath.dirname(location)
    file_system.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(draft, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), path
    # Hadoop has its own name for the S3 scheme, and does not escape spaces.
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path).replace(" ", "%20"))
