"""A single-writer journal that lets a restarted job finish its last change without reapplying completed ones."""

from __future__ import annotations

import json
from bisect import bisect_left
from urllib.parse import quote

from pyspark.sql import SparkSession

from postlake.sources import files


class Journal:
    """A directory of small, immutable JSON entries, numbered from 1 and written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def count(self) -> int:
        """Return the number of entries, using exponential search to avoid listing the directory."""

        def is_missing(entry_id: int) -> bool:
            return not files.exists(self._spark, self._entry_path(entry_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def entry(self, entry_id: int) -> dict:
        return json.loads(files.read_text(self._spark, self._entry_path(entry_id)))

    def add(self, **entry: object) -> None:
        files.write_lines(
            self._spark, self._entry_path(self.count() + 1), [json.dumps(entry)]
        )

    def unfinished(self) -> dict | None:
        """Return the latest entry, or None if there is none or its ``name`` is marked as finished."""
        latest = self.entry(count) if (count := self.count()) else None
        return None if latest is None or self.is_finished(latest["name"]) else latest

    def mark_finished(self, name: str) -> None:
        files.write_lines(self._spark, self._marker_path(name))

    def is_finished(self, name: str) -> bool:
        return files.exists(self._spark, self._marker_path(name))

    def _entry_path(self, entry_id: int) -> str:
        return f"{self.path}/{entry_id:010d}.json"

    def _marker_path(self, name: str) -> str:
        return f"{self.path}/{quote(name, safe='')}.finished"
