"""Path operations on any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A file system path, accessed using a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system().exists(self._hadoop_path())

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system().isFile(self._hadoop_path())

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._file_system().getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system().listStatus(self._hadoop_path())
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values parsed from Hive-style ``column=value`` subfolder names."""
        return [
            name.partition("=")[2]
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system().mkdirs(self._hadoop_path())

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system().deleteOnExit(self._hadoop_path())

    def move_to(self, target: "Folder") -> None:
        """Rename the folder so that its files appear at ``target`` atomically. Fail if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system().mkdirs(target._hadoop_path().getParent())
        if not self._file_system().rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created during the current run."""
        self._file_system().delete(self._hadoop_path(), True)

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
