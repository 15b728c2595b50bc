"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._file_system.exists(self._root):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        """Return whether a child with this name exists."""
        return self._file_system.exists(self._child(name))

    def uri(self, name: str) -> str:
        """Return a child's fully qualified URI, for code that uses a different default file system."""
        return self._file_system.makeQualified(self._child(name)).toString()

    def size(self, name: str) -> int:
        """Return a child's total size in bytes, including nested files."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        stream = self._file_system.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child so that it appears at the destination atomically. Fails if the destination exists."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._file_system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete a child recursively."""
        self._file_system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
