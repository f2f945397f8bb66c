"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# HDFS atomically rejects a rename to an existing path. Local file systems and object stores use a non-atomic
# check-then-rename, so this lock serializes the writers within one application.
_rename_lock = Lock()


class Folder:
    """A directory on a Hadoop file system, intended for small control files."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._file(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._system.globStatus(self._file(pattern)) or ()
        ]

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to `target`. Does nothing if another writer has already moved it."""
        self._system.mkdirs(target._path)
        if not self._system.rename(
            self._file(name), target._file(name)
        ) and self._system.exists(self._file(name)):
            raise OSError(f"Cannot move {self.uri}/{name} to {target.uri}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if it already exists."""
        temp_path = self._file(f"_pending-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # FileSystem.rename overwrites on some file systems; FileContext.rename without options never does.
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        no_options = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            with _rename_lock:
                file_context.rename(temp_path, self._file(name), no_options)
        except Py4JJavaError as error:
            if self._system.exists(self._file(name)):
                raise FileExistsError(f"{self.uri}/{name}") from error
            raise

    def child_until_exit(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        subdir = self._new_child()
        self._system.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        subdir = self._new_child()
        try:
            yield subdir.toString()
        finally:
            self._system.delete(subdir, True)

    def _new_child(self):
        subdir = self._file(f"scratch-{uuid4().hex}")
        self._system.mkdirs(subdir)
        return subdir

    def _file(self, name: str):
        return self._hadoop.Path(self._path, name)
