"""Small-file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._path_class(self._path, name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def delete_on_exit(self) -> None:
        """Delete the directory when the application exits. Use only on one it just created."""
        self._files.deleteOnExit(self._path)

    def add(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path_class(self._path, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_class(self._path, name)
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )
