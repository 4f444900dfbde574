"""Minimal file operations for commits, on any file system that Spark can write to."""

import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from dockpulse.session import runs_on_executors

DRAFT_PREFIX = "_draft-"


@runs_on_executors
def arrow_filesystem(url: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve the ``url`` of a ``Folder`` to a PyArrow file system and path for use in Python tasks."""
    if url.startswith(("file:", "/")):
        return arrow_fs.LocalFileSystem(), "/" + url.removeprefix("file:").lstrip("/")
    return arrow_fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url: str = self._fs.makeQualified(root).toString()

    def _path(self, relative_path: str):
        return self._path_class(f"{self.url}/{relative_path}")

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._path_class(self.url))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            self._relative(status)
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path that matches a glob pattern, or ``None``."""
        matches = self._fs.globStatus(self._path(pattern))
        return self._relative(matches[len(matches) - 1]) if matches else None

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.url}/")

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self.draft_name()
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, relative_path)

    @staticmethod
    def draft_name() -> str:
        """Return a unique temporary name that Spark's readers ignore."""
        return f"{DRAFT_PREFIX}{uuid.uuid4().hex}"

    def publish(self, temp_path: str, relative_path: str) -> None:
        """Rename a temporary path to its final path. Raises ``FileExistsError`` if the target already exists."""
        target = self._path(relative_path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(temp_path), target
        ):
            raise FileExistsError(f"{self.url}/{relative_path}")
