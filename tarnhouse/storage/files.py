"""Utilities for small metadata files on the cluster's shared file system."""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return "".join("\\" + c if c in "\\*?[]{}" else c for c in path)


class Folder:
    """A directory on HDFS, an object store or local disk, accessed via the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(os.fspath(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of entries matching a glob relative to this directory."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def has_match(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a file if it does not exist. Return whether it was created."""
        temp_name = f"_draft-{unique_name()}"
        if self._mounted_path:
            return self._create_by_link(temp_name, name, text)
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            return True
        self.discard_own(temp_name)
        return False

    def discard_own(self, name: str) -> None:
        """Delete a file or directory. Use only on paths the caller created in this run."""
        self._fs.delete(self._child(name), True)

    def discard_own_matches(self, pattern: str) -> None:
        """Delete files matching a glob. It must match only files the caller created in this run."""
        for status in self._matches(pattern):
            self._fs.delete(status.getPath(), False)

    def _create_by_link(self, temp_name: str, name: str, text: str) -> bool:
        # On a mounted file system, rename overwrites an existing target, whereas a hard link fails.
        os.makedirs(self._mounted_path, exist_ok=True)
        temp_path = os.path.join(self._mounted_path, temp_name)
        with open(temp_path, "x", encoding="utf-8") as file:
            file.write(text)
        try:
            os.link(temp_path, os.path.join(self._mounted_path, name))
        except FileExistsError:
            return False
        finally:
            os.unlink(temp_path)
        return True

    @cached_property
    def _mounted_path(self) -> str | None:
        return (
            self.path.removeprefix("file:") if self.path.startswith("file:") else None
        )

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._as_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")
