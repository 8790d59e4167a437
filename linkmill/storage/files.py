"""File and directory operations on any Spark-supported file system (HDFS, object stores, local)."""

import re

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([folder.rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def sibling(path: str, name: str) -> str:
    """Return the path of ``name`` in the parent directory of ``path``."""
    return path.rstrip("/").removesuffix(base_name(path)) + name


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _is_hidden(path: str) -> bool:
    return base_name(path).startswith(("_", "."))


class Files:
    """Wrapper around the Hadoop FileSystem for ``location``, using plain strings as paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str, include_hidden: bool = False) -> list[str]:
        """Return matching paths. By default, skip hidden names (starting with ``_`` or ``.``)."""
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = self._strings(
            file_util.stat2Paths(self._fs.globStatus(self._path(pattern)))
        )
        return [path for path in paths if include_hidden or not _is_hidden(path)]

    def names_in(self, folder: str) -> list[str]:
        """List the non-hidden names in ``folder``. Return an empty list if it does not exist."""
        return [base_name(path) for path in self.glob(join(literal(folder), "*"))]

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. The target must not exist, but its parent must."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def discard(self, path: str) -> None:
        """Recursively delete a uniquely named directory that the caller created in this run."""
        self._fs.delete(self._path(path), True)

    def discard_at_exit(self, path: str) -> None:
        """Like ``discard``, but defer the deletion until the application exits."""
        self._fs.deleteOnExit(self._path(path))

    def _strings(self, array: JavaArray | None) -> list[str]:
        """Convert a Java array to strings, fetching them in one JVM call rather than one by one."""
        if not array:
            return []
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(array)
            .mkString("\0")
            .split("\0")
        )
