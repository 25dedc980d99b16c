"""Raw files on any file system that PyArrow can open from a path or URI, for use inside tasks."""

import contextlib
import io
import os
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Send these functions along with the tasks, so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or not re.match(r"[A-Za-z][\w+.-]*://", path):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    system, location = _locate(path)
    return system.open_input_file(location)


def iter_text_lines(path: str) -> Iterator[str]:
    """The lines of a plain or compressed UTF-8 file, without their ends."""
    system, location = _locate(path)
    with io.TextIOWrapper(
        system.open_input_stream(location), "utf-8-sig", "replace"
    ) as lines:
        yield from (line.removesuffix("\n") for line in lines)


@contextlib.contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and then rename it, so that a lost or repeated task leaves no torn file."""
    system, location = _locate(path)
    folder = location.rpartition("/")[0]
    system.create_dir(folder)
    unfinished = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(unfinished, compression=None) as stream:
        yield stream
    system.move(unfinished, location)
