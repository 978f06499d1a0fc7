"""Directory and small-file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def names(self) -> list[str]:
        """List the names of the immediate files and subdirectories in sorted order."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, destination: "Folder") -> None:
        """Move a file or subdirectory into ``destination``, failing if it already exists there."""
        self._files.mkdirs(destination._path)
        source_path, target_path = (
            self._new_path(folder._path, name) for folder in (self, destination)
        )
        if destination.holds(name) or not self._files.rename(source_path, target_path):
            raise OSError(
                f"{self.path}/{name} could not be moved to {destination.path}"
            )

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically, never overwriting an existing file."""
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
