"""A stored table that grows by many small writes and is merged into large files.

Each write goes to a folder of its own under ``incoming`` and becomes visible by being
moved to ``parts``, in one step.  Merging small files works alike: the folder with the
large files also holds the list of the files that they replace, so readers change over
to them at once.  A merge that stops half-way leaves nothing but a folder in
``incoming``, which nobody reads.

Replaced files stay until ``clean_up``, for readers that have started on them.  Several
writers may append during a merge, but only one merge may run at a time.  The file
system must move folders in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("shopfloor")

SMALL = 64 * 2 ** 20  # bytes; smaller files are merged
REPLACED = "_replaced_files"


class AppendedTable:
    """The table at ``root`` with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema, small: int = SMALL):
        self.spark, self.root, self.schema, self.small = spark, root.rstrip("/"), schema, small
        self.replaced: dict[str, float] = {}  # files of this object's writes, and when they were replaced
        self.written: set[str] = set()  # parts that this object has written
        self.failed: set[str] = set()  # those of them that were cut short
        hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # --- reading ---

    def _find(self, pattern: str) -> dict[str, int]:
        found = self._files.globStatus(self._path(f"{self.root}/{pattern}")) or []
        return {status.getPath().toString(): status.getLen() for status in found}

    def _stored(self) -> tuple[dict[str, int], set[str]]:
        """All stored files with their sizes, and those of them that merged files replace.

        Both come from one listing: parts never change, so it either has a merged part
        with its list or neither.
        """
        found, replaced = self._find("parts/*/*"), set()
        for path in found:
            if path.endswith(f"/{REPLACED}"):
                stream = self._files.open(self._path(path))
                try:
                    replaced.update(bytes(stream.readAllBytes()).decode().splitlines())
                finally:
                    stream.close()
        files = {path: size for path, size in found.items() if path.endswith(".parquet")}
        return files, files.keys() & replaced

    def files(self) -> dict[str, int]:
        """The files that hold the table now, with their sizes."""
        files, replaced = self._stored()
        return {path: size for path, size in files.items() if path not in replaced}

    def read(self) -> DataFrame:
        """All rows appended so far.  The result doesn't change with later writes."""
        files = list(self.files())
        return self._rows(files) if files else self.spark.createDataFrame([], self.schema)

    def _rows(self, files: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*files)

    # --- writing ---

    def write(self, rows: DataFrame) -> str:
        """Store ``rows`` without showing them yet; returns the part's name for ``publish``."""
        part = uuid.uuid4().hex
        self.written.add(part)
        try:
            rows.write.parquet(f"{self.root}/incoming/{part}")
        except Exception:
            self.failed.add(part)
            raise
        return part

    def publish(self, part: str) -> None:
        self._files.mkdirs(self._path(f"{self.root}/parts"))
        if not self._files.rename(self._path(f"{self.root}/incoming/{part}"),
                                  self._path(f"{self.root}/parts/{part}")):
            raise OSError(f"{self.root}: part {part} could not be published")

    def append(self, rows: DataFrame) -> None:
        self.publish(self.write(rows))

    def compact(self) -> tuple[int, int]:
        """Merge small files until at most one is left; returns the number of files before and after.

        Large files are never rewritten, so each row is rewritten only until its file is large.
        """
        files = self.files()
        before = len(files)
        while len(small := [path for path, size in files.items() if size < self.small]) > 1:
            count = max(1, sum(files[path] for path in small) // (2 * self.small))
            part = self.write(self._rows(small).repartition(count))
            try:
                self._replace(part, small)
            except Exception:
                self.failed.add(part)
                raise
            files = self.files()
        log.info("%s: %d files before merging, %d after", self.root, before, len(files))
        return before, len(files)

    def _replace(self, part: str, files: list[str]) -> None:
        """Publish ``part`` in place of ``files``."""
        # Files replaced earlier are listed again, so that any merged part can itself be removed.
        replaced = sorted({*self._stored()[1], *files})
        stream = self._files.create(self._path(f"{self.root}/incoming/{part}/{REPLACED}"))
        try:
            stream.write("\n".join(replaced).encode())
        finally:
            stream.close()
        self.publish(part)
        self.replaced.update({path: time.monotonic() for path in files
                              if path.rsplit("/", 2)[1] in self.written})

    def clean_up(self, unread_for: float = 0) -> int:
        """Remove files that were replaced at least ``unread_for`` seconds ago, and writes that
        were cut short; returns the number of replaced files removed.

        Choose a time that no reader takes longer than.  Only what this object has
        written is removed; ``left_over`` lists what other runs have left.
        """
        due = [path for path, at in self.replaced.items() if time.monotonic() - at >= unread_for]
        for path in due:
            self._files.delete(self._path(path), False)
            del self.replaced[path]
        for part in list(self.failed):
            self._files.delete(self._path(f"{self.root}/incoming/{part}"), True)
            self.failed.remove(part)
        return len(due)

    def left_over(self) -> list[str]:
        """Replaced files still stored, and folders of writes that are under way or were cut short."""
        return sorted(self._stored()[1] | self._find("incoming/*").keys())
