"""File system utilities for I/O outside Spark's readers and writers.

The functions manage folders and small marker files through the session's Hadoop file systems.
``FileStore`` lets tasks read and write whole files with explicit names.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import cached_property
from typing import BinaryIO, NamedTuple

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20


def _get_fs_and_path(spark: SparkSession, path: str):
    # Look up the fully qualified class name to avoid one Py4J call per package segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_safe_relative_path(name: str) -> bool:
    """Check that ``name`` is relative and has no ``..`` segments, to prevent path traversal."""
    return not name.startswith("/") and ".." not in name.split("/")


class FileDigest(NamedTuple):
    """The size and SHA-256 checksum of a file's content."""

    size_bytes: int
    sha256: str


def digest(source: BinaryIO, copy_to: BinaryIO | None = None) -> FileDigest:
    """Compute the size and checksum of ``source`` in chunks, optionally copying to ``copy_to``."""
    size, checksum = 0, hashlib.sha256()
    while chunk := source.read(CHUNK_BYTES):
        size += len(chunk)
        checksum.update(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return FileDigest(size, checksum.hexdigest())


class FileStore:
    """A folder or bucket that Spark tasks access directly.

    ``options`` are the caller's connection settings for Arrow's S3 or GCS file system, such as
    ``endpoint_override``, ``access_key`` and ``secret_key``.
    """

    # Matches the temporary key of an in-progress write.
    UNFINISHED = r"_incoming/[0-9a-f]{32}\.unfinished"

    def __init__(self, uri: str, options: Mapping[str, object] | None = None):
        self.uri = uri.rstrip("/")
        self._options = dict(options or {})

    @cached_property
    def _connection(self) -> tuple[arrow_fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
        if scheme in ("s3", "s3a"):
            return arrow_fs.S3FileSystem(**self._options), path.lstrip("/")
        if scheme == "gs":
            return arrow_fs.GcsFileSystem(**self._options), path.lstrip("/")
        return arrow_fs.FileSystem.from_uri(self.uri)

    def __getstate__(self) -> dict:
        """Omit the connection when pickling so each task reconnects with its host's credentials."""
        return {"uri": self.uri, "_options": self._options}

    def has_folder(self, folder: str) -> bool:
        """Check whether ``folder`` exists. An empty string refers to the root."""
        fs, root = self._connection
        info = fs.get_file_info(posixpath.normpath(f"{root}/{folder}"))
        return info.type == arrow_fs.FileType.Directory

    def entries(self, folder: str) -> Iterator[tuple[str, arrow_fs.FileInfo]]:
        """Yield ``(key, info)`` for each child of ``folder``, skipping incomplete writes."""
        fs, root = self._connection
        for info in fs.get_file_info(
            arrow_fs.FileSelector(posixpath.join(root, folder))
        ):
            key = posixpath.join(folder, info.base_name)
            if not re.fullmatch(self.UNFINISHED, key):
                yield key, info

    def open(self, key: str) -> BinaryIO:
        """Open the file at ``key`` as a binary input stream."""
        fs, root = self._connection
        return fs.open_input_stream(f"{root}/{key}", compression=None)

    def put(
        self, key: str, source: BinaryIO, size_bytes: int | None = None
    ) -> FileDigest:
        """Write a stream to ``key``, overwriting any existing file.

        The new content becomes visible only once fully written, so a task can safely be interrupted
        or retried. Raises ``OSError`` if ``size_bytes`` is given and the stream's size differs.
        """
        if not is_safe_relative_path(key):
            raise ValueError(f"{key!r} leads out of the store")
        fs, root = self._connection
        temp_path = f"{root}/_incoming/{uuid.uuid4().hex}.unfinished"
        target_path = f"{root}/{key}"
        self._make_parents(temp_path, target_path)
        try:
            with fs.open_output_stream(temp_path, compression=None) as sink:
                file_digest = digest(source, sink)
            if size_bytes not in (None, file_digest.size_bytes):
                raise OSError(
                    f"{key}: got {file_digest.size_bytes} of {size_bytes} bytes"
                )
            fs.move(temp_path, target_path)
        except Exception:
            with suppress(OSError):
                fs.delete_file(temp_path)
            raise
        return file_digest

    def move(self, key: str, other: "FileStore") -> None:
        """Move a file, if it exists, to the same key in another store on the same file system."""
        (fs, root), (_, other_root) = self._connection, other._connection
        if is_safe_relative_path(key) and fs.get_file_info(f"{root}/{key}").is_file:
            self._make_parents(f"{other_root}/{key}")
            fs.move(f"{root}/{key}", f"{other_root}/{key}")

    def _make_parents(self, *paths: str) -> None:
        fs, _ = self._connection
        for path in paths if fs.type_name not in ("s3", "gcs") else ():
            fs.create_dir(posixpath.dirname(path))


def get_file_store(
    spark: SparkSession, path: str, options: Mapping[str, object] | None = None
) -> FileStore:
    """Return a ``FileStore`` for ``path``, using Spark's default file system if it has no scheme."""
    return FileStore(path if "://" in path else qualify_path(spark, path), options)
