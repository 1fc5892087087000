"""Path utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, suitable for comparing locations."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"Cannot create the folder {self.path}")

    def temporary_child(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = TemporaryFolder(
            self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path
        )
        temp_dir.make_folder()
        temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def rename(self, name: str) -> None:
        """Rename this path within its parent directory. Fails if the target already exists."""
        target = Location(
            self.spark, f"{self.path.rstrip('/').rpartition('/')[0]}/{name}"
        )
        paths = self._hadoop_path, target._hadoop_path
        if target.exists() or not self._file_system.rename(*paths):
            raise OSError(f"Cannot rename {self.path} to {name}")

    def child_names(self) -> list[str]:
        """List directory entry names. A file returns its own name, a missing path an empty list."""
        if not self.exists():
            return []
        return [
            s.getPath().getName()
            for s in self._file_system.listStatus(self._hadoop_path)
        ]

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def fingerprint(self) -> str:
        """Return a digest that changes when data files under this path are added, removed or modified.

        Spark lists the files and sums their metadata hashes, so no file is opened or iterated here.
        """
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        file_hash = "CAST(xxhash64(path, length, modificationTime) AS DECIMAL(20, 0))"
        file_count, digest = files_df.selectExpr(
            "count(*)", f"sum({file_hash})"
        ).first()
        return f"{file_count} files, {digest}"


class TemporaryFolder(Location):
    """A uniquely named directory created by this application, and therefore safe to delete."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
