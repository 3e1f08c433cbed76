"""Access to small metadata files on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_temporary = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder rather than a file."""
        fs, path = self._locate()
        return fs.getFileStatus(path).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those that Spark treats as hidden."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a file in this folder as text."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        fs, target_path = (self / name)._locate()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run.")

    def make_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        fs, path = self._locate()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete this folder now. It must have been created by this instance's ``make_temporary``."""
        if not self._is_temporary:
            raise PermissionError(
                f"{self.path} is not a temporary folder of this application."
            )
        fs, path = self._locate()
        fs.delete(path, True)

    def _locate(self) -> tuple:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
