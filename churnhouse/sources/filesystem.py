"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The folder's fully qualified path, including the scheme."""
        return self._path.toString()

    def matches(self, pattern: str) -> bool:
        """Return whether anything in the folder matches a glob pattern."""
        return bool(self._files.globStatus(self._to_path(self._path, pattern)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        statuses = self._files.globStatus(self._to_path(self._path, pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def make_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._to_path(self._path, name))

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._files.create(self._to_path(self._path, name))) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return a small file's content, or an empty string if the file does not exist."""
        if not self.matches(name):
            return ""
        with closing(self._files.open(self._to_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique subfolder path and delete the subfolder on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._files.delete(self._to_path(self._path, name), True)
