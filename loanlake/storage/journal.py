"""A durable commit log of a job's completed work."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from loanlake.storage import files


@dataclass(frozen=True)
class Journal:
    """A single-writer commit log, stored as sequentially numbered JSON files in a directory.

    A job writes its data, then commits by appending an entry. Readers only use data referenced by
    the latest entry, so an interrupted job has no visible effect and can safely be retried.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        count = self._count()
        return (
            json.loads(files.read_text(self.spark, self._path(count - 1)))
            if count
            else None
        )

    def append(self, entry: dict[str, Any]) -> None:
        """Append an entry atomically."""
        files.create_text(
            self.spark, self._path(self._count()), json.dumps(entry, indent=1)
        )

    def _count(self) -> int:
        # Entry numbers are contiguous, so an exponential search avoids listing a long journal.
        def is_missing(index: int) -> bool:
            return not files.exists(self.spark, self._path(index))

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound), True, bound // 2, bound - 1, key=is_missing)

    def _path(self, index: int) -> str:
        return files.join(self.folder, f"{index:010d}.json")
