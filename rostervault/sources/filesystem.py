"""Lightweight metadata operations on any file system that Spark can access."""

import re
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder, identified by a local path or a Hadoop URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = str(uri).rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def arrow_uri(self) -> str:
        """Return the URI in a form that ``pyarrow.fs`` accepts."""
        uri = self._fs.makeQualified(self._path).toUri().toASCIIString()
        return re.sub(r"^s3[an]:", "s3:", uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        jvm = self._spark._jvm
        statuses = self._fs.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create(self, content: str | bytes = "") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")


class UniqueFolder(Location):
    """A folder with a new, unique name, which makes it the only location that is safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)
