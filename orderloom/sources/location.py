"""Path utilities for Hadoop-compatible file systems. Used only for metadata and header lines, not bulk data."""

from __future__ import annotations

import re
import uuid
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr


def encode_folder_name(value: str) -> str:
    """Percent-encode any string as a non-hidden folder name, preserving ASCII alphanumerics, '-' and non-leading '_'."""
    return (
        re.sub(r"^[_.]", lambda match: f"%{ord(match[0]):02X}", quote(value, safe=""))
        or "%"
    )


def decode_folder_name(name: str) -> str:
    """Decode a name produced by ``encode_folder_name``."""
    return "" if name == "%" else unquote(name)


def partition_name(column: str, value: str) -> str:
    """Build the partition folder name for ``value``. Non-ASCII characters stay as is, since Spark only unescapes ASCII."""
    return f"{column}=" + "".join(
        quote(char, safe="") if char.isascii() else char for char in value
    )


class Location:
    """A file or folder, accessed through the session's Hadoop configuration. ``str()`` returns its path."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __repr__(self) -> str:
        return f"Location({self._text!r})"

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text}/{name.strip('/')}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._text.rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def folders(self) -> list[Location]:
        """List the subfolders visible to Spark readers, sorted by name. Empty if this folder does not exist."""
        if not self.exists():
            return []
        names = [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path)
            if status.isDirectory()
        ]
        return [self / name for name in sorted(names) if _is_visible(name)]

    def move_to(self, target: Location) -> None:
        """Move to ``target`` with a single rename. Never overwrites or merges into an existing path."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def write_line(self, line: str) -> None:
        """Create a one-line text file."""
        self.write_bytes(f"{line}\n".encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Never overwrites an existing file."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def first_line(self) -> str | None:
        """Read the first non-blank line of this file, or of one of the part files in this folder."""
        if self._fs.getFileStatus(self._path).isFile():
            return self._first_line_of(self._path)
        files = self._fs.listFiles(self._path, False)
        while files.hasNext():
            path = files.next().getPath()
            if (
                _is_visible(path.getName())
                and (line := self._first_line_of(path)) is not None
            ):
                return line
        return None

    def _first_line_of(self, path) -> str | None:
        jvm = self.spark._jvm
        codec_factory = getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._fs.getConf())
        stream = self._fs.open(path)
        try:
            if codec := codec_factory.getCodec(path):
                stream = codec.createInputStream(stream)
            reader = jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip()), None)
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new, uniquely named folder under ``parent``. This is the only kind of path that the library deletes."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent}/{label}.{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def source_folder(root: Location) -> Column:
    """Return the name of the subfolder of ``root`` that each row was read from, decoded as in ``decode_folder_name``."""
    depth = root.qualified().replace(":///", ":/").count("/") + 1
    segment_expr = f"split(replace(_metadata.file_path, ':///', ':/'), '/')[{depth}]"
    # Spark reports the file path as a URI, which encodes the on-disk name a second time.
    return expr(
        f"coalesce(try_url_decode(url_decode(replace({segment_expr}, '+', '%252B'))), '')"
    )


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
