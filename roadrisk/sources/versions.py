"""Versioned folders for replacing output atomically."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from roadrisk.sources import filesystem

_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIGITS = 10


def get_version_name(path: str) -> str:
    """Return the last component of a version path."""
    return path.rpartition("/")[2]


class VersionedFolder:
    """A dataset stored as numbered version subfolders. The latest committed version is current.

    Overwriting in place would lose the old data when a job fails, break readers mid-scan,
    and prevent a job from reading the data it replaces. Writing a new version avoids all three.

    Assumes a single writer. If ``keep`` is set, the writer retains only that many of its own most recent
    versions, plus any named in ``in_use``. Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self._spark = spark
        self._keep = keep
        self._written: list[filesystem.ManagedFolder] = []
        self.in_use: set[str] = set()
        self.root = root

    def _names(self) -> list[str]:
        return filesystem.list_names(
            self._spark, self.root, "v" + "[0-9]" * _VERSION_DIGITS
        )

    def current(self) -> str | None:
        """Return the path of the current version, or ``None`` before the first commit."""
        for name in reversed(self._names()):
            if filesystem.exists(self._spark, f"{self.root}/{name}/{_COMMIT_MARKER}"):
                return f"{self.root}/{name}"
        return None

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield an empty folder and commit it as the current version if the block succeeds."""
        names = self._names()
        next_version = int(names[-1][1:]) + 1 if names else 1
        folder = filesystem.ManagedFolder(
            self._spark, f"{self.root}/v{next_version:0{_VERSION_DIGITS}d}"
        )
        yield folder.path
        filesystem.write_text(self._spark, f"{folder.path}/{_COMMIT_MARKER}", "")
        if self._keep:
            self._written.append(folder)
            for old_version in self._written[: -self._keep]:
                if get_version_name(old_version.path) not in self.in_use:
                    self._written.remove(old_version)
                    old_version.remove()
