"""Retention policy for partitions replaced by table updates.

Only partitions written by the current process are ever deleted. This is enough to bound the history
of a streaming job, which repeatedly overwrites the same partitions.
"""

from collections import deque
from collections.abc import Iterable
from functools import cache

from pyspark.sql import SparkSession

from rollcall.sources.files import FileSystem

KEPT_UPDATES_SETTING = "spark.rollcall.keptUpdates"


class Retention:
    """Tracks the partitions of a table written by this process and their current locations."""

    def __init__(self) -> None:
        self._written: set[str] = set()
        self._replaced: deque[tuple[str, set[str]]] = deque()

    def note_update(
        self,
        spark: SparkSession,
        history_dir: str,
        written: Iterable[str],
        deleted: Iterable[str],
    ) -> None:
        """Record an update that archived partitions to ``history_dir`` and expire older updates."""
        written, deleted = set(written), set(deleted)
        replaced = self._written & (written | deleted)
        self._written = self._written - deleted | written
        if (max_updates := spark.conf.get(KEPT_UPDATES_SETTING, None)) is not None:
            self._replaced.append((history_dir, replaced))
            while len(self._replaced) > int(max_updates):
                self._expire(spark, *self._replaced.popleft())

    @staticmethod
    def _expire(spark: SparkSession, history_dir: str, partitions: set[str]) -> None:
        fs = FileSystem(spark, history_dir)
        replaced_dir = f"{history_dir}/_replaced"
        for partition in partitions:
            fs.remove(f"{replaced_dir}/{partition}")
        if fs.exists(replaced_dir) and not fs.names_in(replaced_dir):
            fs.remove(history_dir)


@cache
def retention_of(table: str) -> Retention:
    """Return the process-wide retention tracker for the given table path."""
    return Retention()
