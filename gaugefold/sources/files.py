"""Basic file operations on any file system that Spark is configured for."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._temporary = []

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme that Spark resolves."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file."""
        return self._fs.isFile(self._hadoop_path(self / name))

    def make(self, name: str, *, temporary: bool = False) -> str:
        """Create a directory, failing if it exists. Temporary directories are deleted on exit."""
        if self.exists(name):
            raise FileExistsError(self / name)
        dir_path = self._hadoop_path(self / name)
        self._fs.mkdirs(dir_path)
        if temporary:
            self._fs.deleteOnExit(dir_path)
            self._temporary.append(dir_path)
        return self / name

    def free_temporary(self) -> None:
        """Delete the temporary directories created by this instance without waiting for exit."""
        while self._temporary:
            self._fs.delete(self._temporary.pop(), True)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        return [self._relative(match, pattern) for match in self._matches(pattern)]

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over ``glob`` results in reverse order, for callers that stop early."""
        matches = self._matches(pattern)
        return (
            self._relative(matches[i], pattern) for i in reversed(range(len(matches)))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it exists."""
        stream = self._fs.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, new_name: str) -> None:
        """Atomically rename a completed file or directory, failing if the target exists."""
        target = self._hadoop_path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._hadoop_path(self / name), target
        ):
            raise FileExistsError(self / new_name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []

    @staticmethod
    def _relative(match, pattern: str) -> str:
        return "/".join(
            match.getPath().toString().split("/")[-len(pattern.split("/")) :]
        )
