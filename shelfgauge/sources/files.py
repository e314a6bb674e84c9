"""Hadoop file system operations that Spark's reader and writer do not provide."""

from pyspark.sql import SparkSession


class Location:
    """A path whose URI scheme selects the file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._native = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._native.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._native).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._native)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._native)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._native)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._native, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> bool:
        """Rename the file unless ``target`` exists, and return whether the rename succeeded."""
        return not target.exists() and self._fs.rename(self._native, target._native)

    def make_temporary_folder(self) -> None:
        """Create the folder and mark it for deletion on exit, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._native)
        self._fs.deleteOnExit(self._native)

    def remove_temporary_folder(self) -> None:
        """Delete the folder now. No-op unless this application created it as temporary."""
        if self._fs.cancelDeleteOnExit(self._native):
            self._fs.delete(self._native, True)
