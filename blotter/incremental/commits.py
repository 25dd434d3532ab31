"""A commit log of versioned manifests that record the folders in each snapshot."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from blotter.runtime import filesystem

# Superseded data is retained for this many more commits so that in-flight readers can finish.
GRACE_COMMITS = 4

# Per root folder: the manifests and folders created by this run, and the last version to use each.
_made_in_this_run: dict[str, dict[str, int]] = defaultdict(dict)


class CommitLog:
    """Track the ``content`` and ``version`` of a folder's latest manifest and commit new ones.

    A manifest is committed by renaming it into place, so a job that fails at any point leaves the
    previous snapshot intact, and readers never see a partial update. Concurrent writers are not
    supported. A pointer file identifies the latest manifest to avoid a directory listing.

    Each run deletes the files it has both written and superseded, which bounds storage for
    long-running streams. Files from earlier runs are never deleted; ``leftovers`` lists stale ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.version = self._newest_version()
        self.content: dict = {}
        if self.version >= 0:
            self.content = json.loads(
                filesystem.read_text(spark, self._manifest(self.version))
            )

    def path(self, *segments: str) -> str:
        """Return a path under the root folder."""
        return filesystem.join(self._folder, *segments)

    def new_path(self, name: str) -> str:
        """Register and return an output path for this run. The path must not already exist."""
        path = self.path(name)
        if filesystem.exists(self._spark, path):
            raise FileExistsError(path)
        _made_in_this_run[self._folder][path] = self.version - 1
        return path

    def commit(self, content: dict, active_folders: Sequence[str]) -> None:
        """Publish the next version, which references ``active_folders``; delete expired paths."""
        version = self.version + 1
        temp_path = filesystem.make_temp_path(self.path("commits", "next"))
        self._ensure_current()
        filesystem.write_text(self._spark, temp_path, json.dumps(content))
        filesystem.publish(self._spark, temp_path, self._manifest(version))
        self.version, self.content = version, content
        last_used = _made_in_this_run[self._folder]
        last_used.update(
            {
                path: version
                for path in map(self.path, active_folders)
                if path in last_used
            }
        )
        last_used[self._manifest(version)] = version
        filesystem.write_text(
            self._spark, self._pointer(), str(version), overwrite=True
        )
        self.clear(active_folders, GRACE_COMMITS)

    def clear(self, active_folders: Iterable[str], grace_commits: int = 0) -> None:
        """Delete paths created by this run that are unreferenced and past the grace period."""
        self._ensure_current()
        last_used = _made_in_this_run[self._folder]
        for path in last_used.keys() - {
            *map(self.path, active_folders),
            self._manifest(self.version),
        }:
            if last_used[path] < self.version - grace_commits:
                filesystem.discard(self._spark, path)
                del last_used[path]

    def leftovers(
        self, parents: Iterable[str], active_folders: Iterable[str]
    ) -> list[str]:
        """List old manifests and any paths under ``parents`` that are not in ``active_folders``."""
        self._ensure_current()
        referenced_paths = {
            *map(self.path, active_folders),
            self._manifest(self.version),
            self._pointer(),
        }
        existing_paths = (
            self.path(parent, name)
            for parent in ("commits", *parents)
            for name in filesystem.names_in(self._spark, self.path(parent))
        )
        return sorted(set(existing_paths) - referenced_paths)

    def _ensure_current(self) -> None:
        if self._newest_version() != self.version:
            raise FileExistsError(f"{self._folder} has a newer commit; open it again")

    def _manifest(self, version: int) -> str:
        return self.path("commits", f"{version:012}.json")

    def _pointer(self) -> str:
        return self.path("commits", "newest")

    def _newest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none.

        The pointer file is only a hint: a crash may leave it stale, empty or missing.
        """
        spark, pointer = self._spark, self._pointer()
        hint = (
            filesystem.read_text(spark, pointer)
            if filesystem.exists(spark, pointer)
            else ""
        )
        if hint.isdigit() and filesystem.exists(spark, self._manifest(int(hint))):
            version = int(hint)
        else:
            names = filesystem.names_in(spark, self.path("commits"))
            version = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=-1
            )
        while filesystem.exists(spark, self._manifest(version + 1)):
            version += 1
        return version
