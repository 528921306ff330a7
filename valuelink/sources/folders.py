"""Hadoop file system operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._root)

    def contains(self, child: str) -> bool:
        """Return whether this path is a directory containing ``child``."""
        return self._files.isDirectory(self._root) and self._files.exists(
            self._path_class(self._root, child)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._path_class(self._root, pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def make_folder(self, child: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._path_class(self._root, child))

    def make_note(self, child: str, text: str) -> None:
        """Create a small text file, failing if it exists."""
        with closing(
            self._files.create(self._path_class(self._root, child), False)
        ) as file:
            file.write(text.encode())

    def make_marker(self, child: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._path_class(self._root, child), False).close()
