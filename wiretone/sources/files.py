"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder itself, or the named entry in it, exists."""
        return self._system.exists(self._at(name))

    def create(self) -> str:
        """Create the folder if it does not exist and return its path."""
        if not self.exists():
            self._system.mkdirs(self._at(""))
        return self.path

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on a folder that the caller has just created."""
        self._system.delete(self._at(""), True)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, which may include subfolders.

        Paths are fetched as one string because streams create thousands of folders a day and each Py4J call is slow.
        """
        if not (statuses := self._system.globStatus(self._at(pattern))):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-pattern.count("/") - 1 :])
            for path in joined.split("\0")
        )

    def numbered(self, prefix: str) -> list[str]:
        """List the entries starting with `prefix` in ascending order of their numeric suffix."""
        return sorted(
            self.names(f"{prefix}*"), key=lambda name: int(name.removeprefix(prefix))
        )

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map each relative path matching a glob pattern, which may include subfolders, to its size in bytes."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._at(pattern)) or ()
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
            for status in statuses
        }

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time. Object stores ignore this and use the time of the next rename instead."""
        self._system.setTimes(self._at(name), epoch_millis, -1)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> bool:
        """Move an entry, or return False if it is missing or the target exists. Only one concurrent move succeeds."""
        if self.exists(new_name) or not self.exists(name):
            return False
        self._system.mkdirs(self._at(new_name).getParent())
        try:
            return self._system.rename(self._at(name), self._at(new_name))
        except Py4JJavaError:
            if self.exists(name):
                raise
            return False

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting, raising `FileExistsError` if it is not moved."""
        if not self.move(name, new_name):
            raise FileExistsError(
                f"Cannot create {self.path}/{new_name}; another job may have written it"
            )

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file. An existing file is never overwritten."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)
