"""Basic file operations on any Hadoop-compatible file system that Spark can resolve."""

import re
from posixpath import basename
from uuid import uuid4

from pyspark.sql import SparkSession

GLOB_CHARACTERS = "*?[]{}\\"


class Folder:
    """A folder on a Hadoop file system. Each instance can delete only the subfolders it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files, hadoop_path = _get_filesystem_and_path(spark, path)
        self._made: set[str] = set()
        self.path: str = self._files.makeQualified(hadoop_path).toString()
        if any(character in self.path for character in GLOB_CHARACTERS):
            raise ValueError(
                f"Spark would read {self.path} as a pattern; choose a path without {GLOB_CHARACTERS}"
            )

    def create(self) -> str:
        """Create the folder if it does not exist, and return its path with any mount points resolved."""
        self._files.mkdirs(self._as_path(self.path))
        return self._files.resolvePath(self._as_path(self.path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths in this folder that match ``pattern``."""
        return glob(self._spark, f"{self.path}/{pattern}")

    def names(self, path: str) -> set[str]:
        """Return the entry names in ``path``, which is this folder or one of its subfolders."""
        return {basename(entry) for entry in glob(self._spark, f"{path}/*")}

    def new_subfolder(self, prefix: str, temporary: bool = False) -> str:
        """Create ``<prefix>.<unique suffix>`` and return its path. If ``temporary``, it is deleted when Spark exits."""
        path = f"{self.path}/{prefix}.{uuid4().hex}"
        self._files.mkdirs(self._as_path(path))
        self._made.add(path)
        if temporary:
            self._files.deleteOnExit(self._as_path(path))
        return path

    def discard_own(self, subfolder: str) -> None:
        """Delete a subfolder created by this instance's ``new_subfolder``. Any other path is ignored."""
        if subfolder in self._made:
            self._made.remove(subfolder)
            self._files.cancelDeleteOnExit(self._as_path(subfolder))
            self._files.delete(self._as_path(subfolder), True)

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder, raising ``FileExistsError`` if the destination exists."""
        if self._files.exists(self._as_path(destination)):
            raise FileExistsError(f"{destination} exists already")
        if not self._files.rename(self._as_path(source), self._as_path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._as_path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        return read_text(self._spark, path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``. Unlike Spark's readers, this includes empty and hidden files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return []
    # Concatenate the paths in the JVM to save two Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    return sorted(
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(f"[{re.escape(GLOB_CHARACTERS)}]", r"\\\g<0>", path)


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size of a file in bytes, or None for a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI with special characters percent-encoded."""
    return _get_filesystem_and_path(spark, path)[1].toUri().toString()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
