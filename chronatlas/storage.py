"""File-level access to shared storage, for tasks that need exact file names or byte ranges."""

import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_CHUNK_BYTES = 8 << 20
_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://[^/]*)?(?P<path>/.*)?", re.DOTALL
)


class Folder:
    """A folder accessible to all executors. Methods take paths relative to it."""

    def __init__(self, uri: str):
        parts = _URI.fullmatch(uri)
        if parts is None:
            raise ValueError(f"not a URI: {uri!r}")
        self.uri = uri.rstrip("/")
        self.is_mounted = parts["scheme"] == "file"
        if self.is_mounted:
            self._system = fs.LocalFileSystem()
            root = parts["path"]
        else:
            self._system, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        self._root = root.rstrip("/")

    def __reduce__(self):
        return type(self), (self.uri,)

    def __truediv__(self, name: str) -> "Folder":
        return type(self)(f"{self.uri}/{name}")

    def locate(self, path: str) -> str:
        """Return the full file system path for ``path``, rejecting paths that escape the folder."""
        if not {"", ".", ".."}.isdisjoint(path.split("/")):
            raise ValueError(f"not a plain relative path: {path!r}")
        return f"{self._root}/{path}"

    def entries(self, path: str = "") -> Iterator[fs.FileInfo]:
        """Yield a subfolder's direct children, if it exists. Mounted folders are listed lazily."""
        full_path = self.locate(path) if path else self._root
        if not self.is_mounted:
            yield from self._system.get_file_info(
                fs.FileSelector(full_path, allow_not_found=True)
            )
        elif os.path.isdir(full_path):
            with os.scandir(full_path) as dir_entries:
                yield from (
                    self._system.get_file_info(entry.path) for entry in dir_entries
                )

    def check_shared(self) -> None:
        """Raise if this folder, created on another node, does not exist on the current node."""
        if self.is_mounted and not os.path.isdir(self._root):
            raise OSError(
                f"{self.uri} is not on a file system that all executors share"
            )

    def is_empty(self) -> bool:
        """Return whether the folder is empty or does not exist."""
        return next(self.entries(), None) is None

    def size(self, path: str) -> int | None:
        """Return a file's size in bytes, or None if it does not exist."""
        return self._system.get_file_info(self.locate(path)).size

    def modified_micros(self, path: str) -> int:
        """Return a file's modification time in microseconds since the epoch."""
        return self._system.get_file_info(self.locate(path)).mtime_ns // 1000

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(self.locate(path))

    def chunks(self, path: str, start: int, stop: int) -> Iterator[bytes]:
        """Yield the byte range ``[start, stop)`` in chunks of a few megabytes."""
        with self.open(path) as file:
            if file.size() < stop:
                raise OSError(f"{self.uri}/{path} is shorter than when it was listed")
            for offset in range(start, stop, _CHUNK_BYTES):
                yield file.read_at(min(_CHUNK_BYTES, stop - offset), offset)

    def open_for_update(self, path: str) -> BinaryIO:
        """Open a file in a mounted folder for concurrent writes to disjoint byte ranges."""
        return open(os.open(self._prepare(path), os.O_WRONLY | os.O_CREAT, 0o666), "wb")

    def create(self, path: str, content_type: str | None = None) -> pa.NativeFile:
        """Open a new file for writing. Object stores preserve its ``content_type`` across moves."""
        metadata = {"Content-Type": content_type} if content_type else None
        return self._system.open_output_stream(
            self._prepare(path), None, metadata=metadata
        )

    def adopt(self, source: "Folder", name: str, path: str) -> None:
        """Move a completed file here from ``source``, atomically replacing any existing file."""
        self._system.move(source.locate(name), self._prepare(path))

    @contextmanager
    def temporary(self, purpose: str) -> Iterator["Folder"]:
        """Create a temporary sibling folder and delete it on exit."""
        temp_dir = type(self)(f"{self.uri}.{purpose}-{uuid4().hex}")
        temp_dir._system.create_dir(temp_dir._root)
        try:
            yield temp_dir
        finally:
            if (
                temp_dir._system.get_file_info(temp_dir._root).type
                == fs.FileType.Directory
            ):
                temp_dir._system.delete_dir(temp_dir._root)

    def _prepare(self, path: str) -> str:
        full_path = self.locate(path)
        self._system.create_dir(posixpath.dirname(full_path))
        return full_path


def resolve_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve a location as Spark does, using the default file system if it has no scheme."""
    if _URI.fullmatch(location):
        return Folder(location)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    hadoop_fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return Folder(hadoop_fs.makeQualified(path).toString())
