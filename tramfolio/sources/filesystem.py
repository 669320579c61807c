"""A minimal wrapper around the Hadoop FileSystem API for the file operations this library needs."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """A client for the Hadoop file system that contains ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._package = spark._jvm.org.apache.hadoop.fs
        self._path = self._package.Path
        self._hadoop = self._path(base_path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def fingerprint(self, path: str) -> str:
        """Return a hash of the file's URI, size and modification time, without reading its content."""
        if not self.is_file(path):
            raise FileNotFoundError(f"{path} is not a file")
        status = self._hadoop.getFileStatus(self._path(path))
        metadata = f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
        return hashlib.sha256(metadata.encode()).hexdigest()

    def size(self, path: str) -> int:
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        ]

    def root_address(self) -> str:
        return self._hadoop.makeQualified(self._path("/")).toUri().toString()

    def hidden_files(self, path: str, passed_over: str) -> Iterator[str]:
        """Yield the absolute paths of files at or under ``path`` that are hidden by a leading underscore or dot.

        Files and directories whose name matches the regex ``passed_over`` are skipped.
        """

        def walk_files(statuses: Iterable) -> Iterator[str]:
            for status in statuses:
                if re.fullmatch(passed_over, status.getPath().getName()):
                    continue
                if status.isDirectory():
                    yield from walk_files(self._hadoop.listStatus(status.getPath()))
                else:
                    yield status.getPath().toUri().getPath()

        root_status = self._hadoop.getFileStatus(self._path(path))
        if root_status.isFile() and root_status.getPath().getName().startswith(
            ("_", ".")
        ):
            yield from walk_files([root_status])
        while root_status.isDirectory() and self._hadoop.globStatus(
            self._path(f"{path}/*")
        ):
            yield from walk_files(self._hadoop.globStatus(self._path(f"{path}/[_.]*")))
            path += "/[^_.]*"

    def copy(self, source: str, target: str) -> None:
        """Copy a file to any file system, preserving its modification time."""
        status = self._hadoop.getFileStatus(self._path(source))
        target_path = self._path(target)
        conf = self._hadoop.getConf()
        target_fs = target_path.getFileSystem(conf)
        self._package.FileUtil.copy(
            self._hadoop, status.getPath(), target_fs, target_path, False, conf
        )
        target_fs.setTimes(target_path, status.getModificationTime(), -1)

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._hadoop.createNewFile(self._path(path))

    def write(self, path: str, content: bytes) -> str:
        """Write a small new file and return its fully qualified path."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)
        return self._hadoop.makeQualified(self._path(path)).toString()

    def rename(self, source: str, target: str) -> None:
        """Rename a directory, raising ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
        # If the target directory was created concurrently, Hadoop moves the source into it instead of failing.
        if self.exists(f"{target}/{self._path(source).getName()}"):
            raise FileExistsError(target)

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        self._hadoop.deleteOnExit(self._path(path))
