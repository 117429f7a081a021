"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a failure can lose both.
Instead, each write goes to a new directory and is committed by adding a small manifest that references it::

    <path>/data/0000000002-9f2c41d7/...    immutable data files written by Spark
    <path>/_versions/0000000002.json       manifest listing the directories in version 2

Readers use the latest version, so they never see a partial write. Nothing is ever deleted: ``superseded``
lists what a retention job may remove. A single writer is assumed; a concurrent commit is rejected on file
systems with atomic rename.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from wakeline.errors import MissingTableError, WriteConflictError
from wakeline.files import SharedPath

UNPARTITIONED = "all"
LOG_FOLDER = "_versions"


@dataclass(frozen=True)
class Version:
    """A manifest of an output's partition directories and writer progress. Version 0 means no commits yet.

    ``attachment`` identifies side tables that were written with this version and become visible when it commits.
    ``row_count`` is set only if the writer provided it.
    """

    number: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    attachment: str | None = None
    row_count: int | None = None


class VersionedFolder:
    """A handle pinned to one version, by default the latest when opened. Only its own commits advance it."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self._root = SharedPath(spark, path)
        self._log = self._root / LOG_FOLDER
        self.path = str(self._root)
        manifest_name = (
            self._log.last_name("*.json")
            if version is None
            else version and f"{version:010d}.json"
        )
        self.version = (
            Version(**json.loads((self._log / manifest_name).read_text()))
            if manifest_name
            else Version()
        )

    def holds_foreign_data(self) -> bool:
        """Return whether the path contains unmanaged data, meaning it is non-empty but has no version log."""
        return not self._log.exists() and bool(self._root.names())

    def new_folder(self) -> str:
        """Return a unique directory name for the next write, relative to the root path."""
        if self.holds_foreign_data():
            raise WriteConflictError(
                f"{self.path} already holds other data; choose a new folder"
            )
        self._log.make_folder()
        return f"data/{self.version.number + 1:010d}-{uuid.uuid4().hex[:8]}"

    @staticmethod
    def written_in(folder: str) -> int:
        """Parse the version number from a data directory's relative path."""
        return int(folder.removeprefix("data/").partition("-")[0])

    def commit(
        self,
        folders: Mapping[str, str],
        progress: Mapping[str, int] | None = None,
        attachment: str | None = None,
        row_count: int | None = None,
    ) -> None:
        progress = {**self.version.progress, **(progress or {})}
        version = Version(
            self.version.number + 1, dict(folders), progress, attachment, row_count
        )
        temp_manifest = self._log / f"_draft-{uuid.uuid4().hex}"
        temp_manifest.create(json.dumps(asdict(version), indent=1, sort_keys=True))
        if not temp_manifest.move_to(self._log / f"{version.number:010d}.json"):
            raise WriteConflictError(
                f"{self.path} was changed by another writer; run the job again"
            )
        self.version = version

    def superseded(self) -> list[str]:
        """List directories from earlier or failed writes that the current version does not reference."""
        referenced = set(self.version.folders.values())
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for name in (self._root / "data").names():
            data_folder = f"data/{name}"
            may_be_in_progress = self.written_in(data_folder) > self.version.number
            if data_folder in referenced_parents:
                candidates += [
                    f"{data_folder}/{partition}"
                    for partition in (self._root / data_folder).names()
                ]
            elif not may_be_in_progress:
                candidates.append(data_folder)
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new output directory and commit it as the latest version of ``path`` if the block succeeds."""
    output = VersionedFolder(spark, path)
    folder = output.new_folder()
    yield f"{output.path}/{folder}"
    output.commit({UNPARTITIONED: folder})


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the directory most recently published at ``path``."""
    output = VersionedFolder(spark, path)
    if UNPARTITIONED not in output.version.folders:
        raise MissingTableError(f"Nothing has been published at {path}")
    return f"{output.path}/{output.version.folders[UNPARTITIONED]}"
