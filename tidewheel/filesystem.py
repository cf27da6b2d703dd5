"""File operations that Spark has no API for, supported on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that Spark uses to read and write `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching `pattern`, sorted by name."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` exists and is a file."""
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def settle_text(self, path: str, text: str) -> str:
        """Read a small text file, first creating it with `text` if it does not exist."""
        if not self.exists(path):
            self.create_text(path, text)
        return self.read_text(path)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def create_folder(self, path: str) -> None:
        """Ensure a directory exists, tracking it as owned if this instance created it."""
        if not self.exists(path) and self._fs.mkdirs(self._path(path)):
            self._own_folders.add(path)

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a directory only if this instance created it or an ancestor of it."""
        if any(
            f"{path}/".startswith(f"{owned_dir}/") for owned_dir in self._own_folders
        ):
            self._own_folders.discard(path)
            self._fs.delete(self._path(path), True)
