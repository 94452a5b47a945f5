"""Directory operations and atomic publishing on any file system that Spark can write to.

Output is written to a staging directory and renamed into place, so a failed job leaves existing
data intact. Replaced versions are archived under the sibling ``_versions/replaced`` directory.
Cleanup is left to the owner's retention policy; a job can only be configured to prune versions
that it wrote itself. Assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Spark readers ignore names that start with an underscore.
_VERSIONS_DIR = "_versions"
_PUBLISHED_MARKER = "_published"


def generate_unique_name() -> str:
    """Return a unique directory name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


class Folder:
    """Hadoop path wrapper with the file system operations jobs need alongside Spark's writers."""

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self._keep_versions = keep_versions
        self._holds_own_version = False
        self._own_replaced: list[Folder] = []
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._handle = self._system.makeQualified(hadoop_path)
        self.path: str = self._handle.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def create(self) -> None:
        """Create the directory and its parents if the path does not exist."""
        if not self.exists():
            self._system.mkdirs(self._handle)

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        self._system.createNewFile((self / name)._handle)

    def entry_count(self) -> int:
        """Count the files and subdirectories in this directory, non-recursively."""
        return len(self._system.listStatus(self._handle))

    def subfolders(self) -> list[str]:
        """List the names of immediate subdirectories in ascending order."""
        statuses = self._system.listStatus(self._handle) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def empty_files(self) -> list[str]:
        """List the names of zero-byte files in this directory, non-recursively."""
        statuses = self._system.listStatus(self._handle)
        # Py4J calls are slow, so stringify the listing in one call and use it to prefilter entries.
        array_utils = getattr(self.spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        status_strings = array_utils.toString(statuses).split("{path=")[1:]
        candidate_indices = range(len(statuses))
        if len(status_strings) == len(candidate_indices):
            candidate_indices = [
                i for i in candidate_indices if "; length=0;" in status_strings[i]
            ]
        return [
            status.getPath().getName()
            for status in map(statuses.__getitem__, candidate_indices)
            if not status.getLen() and status.isFile()
        ]

    def move_to(self, target: Folder) -> None:
        """Rename this directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def child_until_exit(self, prefix: str) -> Folder:
        """Create a subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{generate_unique_name()}"
        temp_dir.create()
        temp_dir._system.deleteOnExit(temp_dir._handle)
        return temp_dir

    @contextmanager
    def temporary_child(self) -> Iterator[Folder]:
        """Yield a unique child path and delete it recursively when the context exits."""
        temp_dir = self / generate_unique_name()
        try:
            yield temp_dir
        finally:
            temp_dir._system.delete(temp_dir._handle, True)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a hidden, temporary staging path for output that the caller can move into place."""
        with self._beside("drafts").temporary_child() as staging_dir:
            yield staging_dir

    @contextmanager
    def publication(self) -> Iterator[Folder]:
        """Like :meth:`replacement`, but refuse to overwrite data other than published output."""
        if (
            self.exists()
            and self.entry_count()
            and not (self / _PUBLISHED_MARKER).exists()
        ):
            raise FileExistsError(
                f"{self.path} holds something other than earlier output"
            )
        with self.replacement() as staging_dir:
            yield staging_dir
            staging_dir.mark(_PUBLISHED_MARKER)

    @contextmanager
    def replacement(self) -> Iterator[Folder]:
        """Yield a staging path that replaces this directory if the context exits without error."""
        with self.draft() as staging_dir:
            yield staging_dir
            self.finish_replacement()
            staging_dir.move_to(self._successor())
        archived_dir = self.finish_replacement()
        if archived_dir and self._holds_own_version and self._keep_versions is not None:
            self._own_replaced.append(archived_dir)
            while len(self._own_replaced) > self._keep_versions:
                self._system.delete(self._own_replaced.pop(0)._handle, True)
        self._holds_own_version = True

    def finish_replacement(self) -> Folder | None:
        """Commit a fully written replacement, including one left by an interrupted job.

        Returns the archive location of the replaced version, if any.
        """
        pending_dir = self._successor()
        archived_dir = None
        if pending_dir.exists():
            if self.exists():
                self.move_to(
                    archived_dir := self._beside(
                        f"replaced/{self.name}/{generate_unique_name()}"
                    )
                )
            pending_dir.move_to(self)
        return archived_dir

    def retire(self, name: str) -> None:
        """Move the named entry to this directory's version archive."""
        (self / name).move_to(
            self._beside(f"replaced/{self.name}/{generate_unique_name()}/{name}")
        )

    def current(self) -> Folder:
        """Return the latest complete version: this directory, unless a commit was interrupted."""
        pending_dir = self._successor()
        return pending_dir if pending_dir.exists() else self

    def _successor(self) -> Folder:
        return self._beside(f"ready/{self.name}")

    def _beside(self, name: str) -> Folder:
        return Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/{_VERSIONS_DIR}/{name}"
        )
