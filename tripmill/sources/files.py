"""File listing and small I/O helpers for any file system Spark is configured to use."""

from __future__ import annotations

import re
from contextlib import closing
from functools import cache, partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tripmill.runtime import unique_name

# By default a file stream skips files over a week older than the newest it has seen, which would
# drop a backfilled month copied in with its original timestamp. A file replaced before it is read
# is safe to ignore, because the stream will pick up its replacement.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "ignoreMissingFiles": True}

# Matches Java and Hadoop error messages for non-gzip, corrupt or truncated data.
_GZIP_ERROR_PATTERN = re.compile(
    "ZipException|EOFException|DataFormatException|gzip (file|stream|header)"
)


class InvalidGzipError(OSError):
    """Raised when a file is not valid gzip."""


def is_gzip_error(error: Exception) -> bool:
    """Return whether a read failed because of invalid gzip content, which is not retryable."""
    return _GZIP_ERROR_PATTERN.search(str(error)) is not None


class FileEntry(NamedTuple):
    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class HadoopFileSystem:
    """Wrapper around Hadoop's FileSystem API, supporting local, HDFS and object-store paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._java_class = cache(partial(getattr, spark._jvm))
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java_class("org.apache.hadoop.fs.Path")

    def absolute(self, location: str) -> str:
        """Return the fully qualified path of `location`, including its scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def children(self, folder: str) -> list[FileEntry]:
        """List a folder, skipping names Spark treats as hidden. Raise if the folder is missing."""
        fs, path = self._locate(folder)
        if not fs.exists(path):
            raise FileNotFoundError(folder)
        entries = (
            FileEntry(
                status.getPath().toString(), status.getLen(), status.isDirectory()
            )
            for status in fs.listStatus(path)
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def parts(self, entry: FileEntry) -> list[FileEntry]:
        """List a folder's files recursively, or just the entry itself if it is a file."""
        if not entry.is_folder:
            return [entry]
        return [
            part for child in self.children(entry.path) for part in self.parts(child)
        ]

    def first_line(self, file: str, encoding: str) -> str:
        """Return the first line of a gzip file without reading the whole file."""
        fs, path = self._locate(file)
        with closing(fs.open(path)) as stream:
            try:
                gzip_stream = self._java_class("java.util.zip.GZIPInputStream")(stream)
                return self._next_line(gzip_stream, encoding)
            except Py4JJavaError as error:
                if is_gzip_error(error):
                    raise InvalidGzipError(file) from error
                raise

    def read_line(self, file: str) -> str:
        """Read a single-line UTF-8 file written by `write_line`."""
        fs, path = self._locate(file)
        with closing(fs.open(path)) as stream:
            return self._next_line(stream, "UTF-8")

    def write_line(self, file: str, line: str) -> None:
        """Write a new single-line file via a temporary file, so it appears only once complete."""
        temp_file = f"{file.rpartition('/')[0]}/_{unique_name()}"
        fs, path = self._locate(temp_file)
        with closing(fs.create(path)) as stream:
            stream.write(line.encode())
        self.move(temp_file, file)

    def make_folder(self, folder: str) -> None:
        fs, path = self._locate(folder)
        fs.mkdirs(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to `target`, which must not already exist."""
        fs, path = self._locate(target)
        if fs.exists(path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target}")

    def _next_line(self, stream, encoding: str) -> str:
        reader = self._java_class("java.io.InputStreamReader")(stream, encoding)
        return self._java_class("java.io.BufferedReader")(reader).readLine() or ""

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path


class VersionedText:
    """A line of text stored as numbered version files in a folder. Reads return the latest."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = HadoopFileSystem(spark)
        self._folder = folder

    def read(self) -> str | None:
        versions = self._versions()
        return self._files.read_line(versions[-1].path) if versions else None

    def write(self, line: str) -> None:
        next_version = 1 + max(
            (int(version.name) for version in self._versions()), default=0
        )
        self._files.write_line(f"{self._folder}/{next_version:08d}", line)

    def _versions(self) -> list[FileEntry]:
        return (
            self._files.children(self._folder)
            if self._files.exists(self._folder)
            else []
        )
