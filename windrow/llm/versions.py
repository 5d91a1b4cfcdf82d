"""Versioned directories with atomic commits."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from windrow.filesystem import Folder

_PREFIX = "version-"


class VersionStore:
    """Single-writer store of versioned directories, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        names = (name for name in self._folder.names() if name.startswith(_PREFIX))
        return max((int(name.removeprefix(_PREFIX)) for name in names), default=0)

    def path(self, version: int) -> str:
        """Return the directory path of the given version."""
        return self._child(version).path

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging path, and commit it as the next version if the block succeeds."""
        target = self._child(self.latest() + 1)
        staging = self._folder.child(f"draft-{uuid.uuid4().hex}")
        try:
            yield staging.path
            staging.move_to(target)
        finally:
            staging.remove()

    def _child(self, version: int) -> Folder:
        return self._folder.child(f"{_PREFIX}{version}")
