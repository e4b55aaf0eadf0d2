"""Small-file I/O on any file system addressed by a Spark path."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Spark path to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


@contextmanager
def creating(path: str) -> Iterator[NativeFile]:
    """Write via a temporary file and rename, so failed or duplicate task attempts expose no partial output."""
    fs, target_path = resolve_file_system(path)
    temp_path = f"{target_path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        yield file
    fs.move(temp_path, target_path)


class Directory:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(self._new_path(path))

    def create(self) -> None:
        """Create the directory and its parents if missing."""
        self._system.mkdirs(self._path)

    def names(self, missing_ok: bool = True) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._system.exists(self._path):
            if missing_ok:
                return []
            raise FileNotFoundError(self._path.toString())
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        root = self._path.toString()
        statuses = self._system.globStatus(
            self._new_path(re.sub(r"[\\*?{}[\]]", r"\\\g<0>", root), pattern)
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{root}/")
            for status in statuses or []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._system.exists(self._new_path(self._path, name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        with self.drafting(name) as temp_path:
            stream = self._system.create(self._new_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def remove(self, name: str) -> None:
        """Delete an entry recursively."""
        self._system.delete(self._new_path(self._path, name), True)

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path for a new file or directory, then rename it to `name` on success."""
        temp_path, target_path = (
            self._new_path(self._path, entry)
            for entry in (f"_{uuid.uuid4().hex}", name)
        )
        yield temp_path.toString()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
