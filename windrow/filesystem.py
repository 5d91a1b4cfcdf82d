"""Directory operations on any Hadoop-compatible file system configured in Spark."""

from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark

    @cached_property
    def _handle(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._handle.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        # A fully qualified name resolves in one JVM call instead of one per package level.
        return getattr(self._spark._jvm, class_name)

    def child(self, name: str) -> "Folder":
        """Return the child path with the given name."""
        return Folder(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._handle)

    def names(self) -> list[str]:
        """The names of the entries; none if the folder does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, because one Py4J call per entry is slow for large directories.
        statuses = self._files.listStatus(self._handle)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def has_file(self, suffix: str) -> bool:
        """Check recursively whether a file with the given suffix exists at or under this path."""
        files = self._files.listFiles(self._handle, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(suffix):
                return True
        return False

    def make(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._handle)

    def claim(self) -> bool:
        """Create an empty file at this path. Return False if it already exists."""
        return self._files.createNewFile(self._handle)

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file at this path, which must not already exist."""
        with closing(self._files.create(self._handle, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: "Folder") -> None:
        """Rename this directory. The target must not exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Only use on directories the caller created."""
        self._files.delete(self._handle, True)
