"""File operations missing from the DataFrame API, for any file system Spark is configured for."""

import re
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Matches the output of Hadoop's FileStatus.toString() for a file.
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=((?:(?!\{path=).)*?); isDirectory=false; length=(\d+);.*?modification_time=(\d+)",
    re.S,
)


class ListedFile(NamedTuple):
    path: str
    length: int
    modified_millis: int


class Folder:
    """A folder on a Hadoop file system. Methods take relative paths and never delete files."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Fully qualify the path: add the scheme and resolve it against the working directory.
        self.path = (
            self._files.makeQualified(self._hadoop_path(path)).toString().rstrip("/")
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        paths = self._paths_of(self._files.listStatus(self._at(subfolder)))
        if not paths:
            return []
        # Fetch the listing as one string, "{parent/a,parent/b}", to avoid JVM calls per entry.
        listing = self._as_text(paths)[1:-1]
        parent = paths[0].getParent().toString()
        return sorted(f",{listing}".split(f",{parent}/")[1:])

    def glob(self, pattern: str) -> list[ListedFile]:
        """List files matching a glob pattern, fetching the listing from the JVM as one string."""
        prefix = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        listing = self._as_text(
            self._files.globStatus(self._hadoop_path(f"{prefix}/{pattern}"))
        )
        matches = _FILE_STATUS_PATTERN.findall(listing)
        return [
            ListedFile(path, int(length), int(millis))
            for path, length, millis in matches
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def make(self, subfolder: str) -> None:
        self._files.mkdirs(self._at(subfolder))

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def create(self, name: str, text: str = "") -> None:
        """Create a small text file. Raise an error if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def try_create(self, name: str) -> bool:
        """Create an empty file. Return False if it already exists."""
        try:
            self.create(name)
        except Py4JJavaError:
            if self.exists(name):
                return False
            raise
        return True

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
