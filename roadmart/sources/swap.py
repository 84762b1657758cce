"""Crash-safe replacement of files in a folder.

Spark's overwrite mode deletes first, so a job that fails midway loses rows. Here, new files are staged next to
the folder. A small plan file then lists the files to replace, and both sets are moved. A crash before the plan is
written leaves the folder unchanged; after that, the next reader or writer completes the moves. Replaced files are
retained in a sibling `_swaps` folder until the owner deletes them, so a bad load can be rolled back.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from roadmart.sources.filesystem import Folder

PLAN_FILE = "plan.json"

_swap_lock = threading.RLock()


class DirectorySwap:
    """Manages swaps for the folder at `path`, which contains files or one level of partitions."""

    def __init__(self, spark: SparkSession, path: str):
        parent, separator, name = path.rstrip("/").rpartition("/")
        self.target = Folder(spark, path)
        self._beside = f"{parent}{separator}_swaps/{name}"
        self._work = Folder(spark, self._beside)

    @contextmanager
    def staging(self, names_to_replace: Iterable[str]) -> Iterator[str]:
        """Yield a new staging path whose contents replace `names_to_replace` when the block exits successfully."""
        swap_id = uuid.uuid4().hex
        try:
            yield f"{self._beside}/{swap_id}/new"
        except BaseException:
            self._work.remove(swap_id)
            raise
        with _swap_lock:
            self.finish()
            existing_names = list(filter(self.target.contains, names_to_replace))
            self._work.add_text(
                PLAN_FILE, json.dumps({"write": swap_id, "replaced": existing_names})
            )
            self.finish()

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a temporary path on the folder's file system and delete it on exit."""
        name = uuid.uuid4().hex
        try:
            yield f"{self._beside}/{name}/draft"
        finally:
            self._work.remove(name)

    def finish(self) -> None:
        """Complete the remaining moves of a pending swap, if there is one."""
        with _swap_lock:
            if not self._work.contains(PLAN_FILE):
                return
            plan = json.loads(self._work.read_text(PLAN_FILE))
            target = self.target
            swap_folder = self._work / plan["write"]
            backup_folder = swap_folder / "old"
            staging_folder = swap_folder / "new"
            for name in plan["replaced"]:
                if not backup_folder.contains(name):
                    target.move(name, backup_folder)
            for name in sorted(set(staging_folder.names()) - {"_SUCCESS"}):
                staging_folder.merge(name, target)
            self._work.move(PLAN_FILE, swap_folder)

    def leftovers(self) -> list[str]:
        """Return the paths of previous swaps, which hold backups of the replaced files."""
        self.finish()
        return [f"{self._beside}/{name}" for name in self._work.names()]
