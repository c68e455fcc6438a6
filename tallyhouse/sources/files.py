"""Basic file and directory operations for any file system that Spark can access."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk, accessed via Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def _resolve(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified, normalised URI. Symlinks are not resolved."""
        return self._fs.makeQualified(self._resolve()).toString().rstrip("/")

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._resolve(name))

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name. Only data under reserved names can be discarded."""
        name = f"{prefix}-{uuid4().hex}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Recursively delete an entry reserved by this instance, or a direct child of one."""
        if self._own.isdisjoint([name, name.rpartition("/")[0]]):
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._fs.delete(self._resolve(name), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits; return its path."""
        name = self.reserve(prefix)
        self.make(name)
        self._fs.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    def has(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entry names of the directory or a subdirectory; empty if it is missing."""
        if not self.has(name):
            return []
        entries = self._fs.listStatus(self._resolve(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def touch(self, name: str) -> None:
        """Write an empty marker file, creating parent directories as needed."""
        self._fs.create(self._resolve(name)).close()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._resolve(name))) as file:
            return file.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a new small file under a temporary name, then rename it once it is complete."""
        temp_name = self.reserve(".draft")
        with closing(self._fs.create(self._resolve(temp_name))) as file:
            file.write(text.encode())
        self.make(name.rpartition("/")[0])
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"cannot move {source} to {target} in {self.path}")
