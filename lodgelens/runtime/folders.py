"""Folder operations on any Hadoop-compatible file system, using the cluster's credentials."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. ``str(folder)`` returns the fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def require_unused(self) -> "Folder":
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        return self

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._path)
        return self

    def publish_as(self, target: "Folder") -> None:
        """Publish the folder atomically by renaming it to ``target``."""
        target.require_unused()
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
