"""Directory and small metadata file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: list[str] = []
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        folder = self._child(subfolder)
        if not self._files.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(folder)
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match by name, or None. Faster than `names` on large folders."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        sorted_matches = self._files.globStatus(self._path(f"{escaped_uri}/{pattern}"))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self.has(name) and self._files.getFileStatus(self._child(name)).isFile()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self._files.exists(path) and self._files.rename(temp_path, path)
        if not published:
            self._files.delete(temp_path, False)
        return published

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raise OSError if the target exists or the rename fails."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.uri}")

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique subfolder name and track it for cleanup."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.append(name)
        return name

    def discard_new_subfolders(self) -> None:
        """Delete only the subfolders that this instance allocated with `new_subfolder`."""
        while self._made:
            self._files.delete(self._child(self._made.pop()), True)
