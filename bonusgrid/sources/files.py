"""Hadoop FileSystem helpers for directory listings, renames and small metadata files.

Table data is read and written by Spark, never by this module.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Spark ignores files and directories with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List this directory's entry names in sorted order, excluding those hidden from Spark."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def empty_files(self) -> Iterator[tuple[str, datetime]]:
        """Recursively yield the path and modification time of each zero-byte file.
        Spark's readers silently skip these files."""
        pending_dirs = [self._path]
        while pending_dirs:
            for status in self._files.listStatus(pending_dirs.pop()):
                is_dir = status.isDirectory()
                if not is_dir and status.getLen():
                    continue
                path = status.getPath()
                if path.getName().startswith(HIDDEN_PREFIXES):
                    continue
                if is_dir:
                    pending_dirs.append(path)
                else:
                    modified_at = datetime.fromtimestamp(
                        status.getModificationTime() / 1000, UTC
                    )
                    yield path.toString(), modified_at

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. The target must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. The file must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class Journal:
    """An append-only log of numbered JSON files. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def append(self, entry: dict, position: int | None = None) -> None:
        """Append an entry. If `position` is given, fail if another writer has already used it."""
        temp_file = self._folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(entry, default=str))
        temp_file.move_to(self._file(self._count() if position is None else position))

    def entries(self) -> list[dict]:
        return [self._read(position) for position in range(self._count())]

    def head(self) -> tuple[int, dict | None]:
        """Return the entry count and the latest entry (None if the journal is empty)."""
        count = self._count()
        return count, self._read(count - 1) if count else None

    def _count(self) -> int:
        """Count entries by exponential search. Numbering has no gaps, so no listing is needed."""
        limit = 1
        while self._file(limit - 1).exists():
            limit *= 2
        return bisect_left(
            range(limit - 1), True, limit // 2, key=lambda n: not self._file(n).exists()
        )

    def _file(self, position: int) -> Location:
        return self._folder / f"{position:010d}.json"

    def _read(self, position: int) -> dict:
        return json.loads(self._file(position).read_text())
