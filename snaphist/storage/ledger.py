"""A commit log of versioned JSON records that tracks a location's active data directories."""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from snaphist.storage import files

_MAX_PARTS = 16


class CommitLog:
    """The commit log for a single storage location.

    Each record stores the full `state`, so readers only need the latest one, plus an optional event
    describing the commit. Directories that no record references are never read. Only one writer at
    a time is supported; a stale writer fails on its next commit.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.data_folder = files.join(location, "data")
        self._record_folder = files.join(location, "ledger")
        self._length = self._count_records()
        self.state: dict[str, Any] = (
            self._read(self._length)["state"] if self._length else {}
        )

    @staticmethod
    def new_part() -> str:
        """Generate a directory name that is unique across all writes, including incomplete ones."""
        return f"write=w{uuid4().hex}"

    def is_empty(self) -> bool:
        return self._length == 0

    def path(self, part: str) -> str:
        return files.join(self.data_folder, part)

    def commit(self, event: dict[str, Any] | None = None, **changes: Any) -> None:
        """Append a record that merges `changes` into the state, overwriting matching keys."""
        state = {**self.state, **changes}
        record = json.dumps({"state": state, "event": event})
        files.create_text_file(self.spark, self._record_path(self._length + 1), record)
        self._length += 1
        self.state = state

    def events(self, kind: str, fields_ddl: str) -> DataFrame:
        """Return all events committed with `event={kind: {...}}`, using `fields_ddl` as the schema."""
        commits_df = self.spark.read.schema(
            f"event struct<{kind}: struct<{fields_ddl}>>"
        ).json(self._record_folder)
        return commits_df.filter(f"event.{kind} IS NOT NULL").select(f"event.{kind}.*")

    def parts_to_merge(self, parts: Sequence[str]) -> list[str]:
        """Select the newest parts for size-tiered compaction once there are at least `_MAX_PARTS`.

        The selection starts at the oldest part that is no larger than all newer parts combined. A part is
        therefore only merged into one at least twice its size, so the number of rewrites is logarithmic.
        """
        if len(parts) < _MAX_PARTS:
            return []
        sizes = [files.size(self.spark, self.path(part)) for part in parts]
        return next(
            (
                list(parts[i:])
                for i, size in enumerate(sizes)
                if size <= sum(sizes[i + 1 :])
            ),
            [],
        )

    def unused_folders(self, active_parts: Iterable[str]) -> list[str]:
        """List unreferenced data directories, either superseded or orphaned by a failed write.

        In-progress writes also appear unreferenced, so only call this while no job is running.
        """
        active_dirs = {part.partition("/")[0] for part in active_parts}
        names = files.list_folder(self.spark, self.data_folder)
        return [self.path(name) for name in names if name not in active_dirs]

    def _record_path(self, version: int) -> str:
        return files.join(self._record_folder, f"{version:010d}.json")

    def _read(self, version: int) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._record_path(version)))

    def _count_records(self) -> int:
        """Count records by exponential search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
