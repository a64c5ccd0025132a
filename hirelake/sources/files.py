"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from contextlib import closing
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        if isinstance(path, Location):
            self.file_system = path.file_system

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.path}/{name}")

    def beside(self, sibling_dir: str) -> Location:
        """Return the location with the same basename inside a sibling directory."""
        return self._at(
            posixpath.join(posixpath.dirname(self.path), sibling_dir, self.name)
        )

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def url(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        return self.file_system.isDirectory(self.hadoop_path)

    def modified_millis(self) -> int:
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def names(self) -> list[str]:
        """Return sorted entry names visible to Spark, or ``[]`` if the directory is missing."""
        statuses = (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        )
        if not len(statuses):
            return []
        # Serialize the listing as {path,path} in the JVM: one Py4J call, not several per entry.
        jvm = self.spark._jvm
        parent_dir = statuses[0].getPath().getParent().toString().rstrip("/")
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        serialized_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        _, *names = f",{serialized_paths[1:-1]}".split(f",{parent_dir}/")
        return sorted(name for name in names if not _is_hidden(name))

    def entry_of(self, url: str) -> str:
        """Convert a file URL reported by Spark to a path relative to this directory."""
        dir_path, file_path = (unquote(urlsplit(uri).path) for uri in (self.url, url))
        return posixpath.relpath(file_path, dir_path)

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self.file_system.create(self.hadoop_path)) as stream:
            stream.write(content)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def remove_own(self) -> None:
        """Delete recursively. Use only on a scratch directory the caller just named and created."""
        self.file_system.delete(self.hadoop_path, True)

    def _at(self, path: str) -> Location:
        location = Location(self.spark, path)
        location.file_system = self.file_system
        return location


def input_files(df: DataFrame):
    """Return the DataFrame's input file URLs as a JVM array, without copying them to Python."""
    return df._jdf.inputFiles()


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
