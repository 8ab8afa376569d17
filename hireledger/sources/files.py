"""Marker files and directory listings on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def files(self) -> Iterator[str]:
        """Recursively yield absolute file paths, skipping the hidden paths that Spark ignores."""
        pending = [self._path] if self.exists() else []
        while pending:
            for status in self._fs.listStatus(pending.pop()):
                path = status.getPath().toString()
                if path.rpartition("/")[2].startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending.append(status.getPath())
                else:
                    yield path

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, failing if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            error_cls = FileExistsError if self.holds(name) else OSError
            raise error_cls(f"cannot create {self.qualified()}/{name}")

    def publish(self, name: str, staged_path: str) -> None:
        """Atomically rename `staged_path` to `name`, overwriting any existing file."""
        source = self._new_path(staged_path)
        self._fs.mkdirs(self._path)
        if not self.holds(name) and self._fs.rename(source, self._child(name)):
            return
        jvm = self._spark._jvm
        package = "org.apache.hadoop.fs"
        rename_enum = getattr(jvm, f"{package}.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(jvm, f"{package}.FileContext")
        file_context = file_context_cls.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(source, self._child(name), options)

    def _child(self, name: str):
        return self._new_path(self._path, name)


class OwnFolder(Location):
    """A new, randomly named directory under `parent`. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "rows"):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def subfolders(self) -> list["OwnFolder"]:
        """List the immediate subdirectories created by a partitioned write."""
        subdirs = []
        for status in self._fs.listStatus(self._path):
            if status.isDirectory():
                subdirs.append(subdir := copy(self))
                subdir._path = status.getPath()
                subdir.path = f"{self.path}/{subdir._path.getName()}"
        return subdirs

    def remove_at_exit(self) -> None:
        # deleteOnExit only registers paths that already exist.
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
