"""SCD Type 2 history storage on immutable Parquet files."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit
from pyspark.sql.types import StructType

from snaphist.functions.columns import select_columns
from snaphist.operators.versions import (
    apply_changes,
    change_schema,
    diff_snapshot,
    is_open,
)
from snaphist.session import create_small_df
from snaphist.spec import SnapshotSpec
from snaphist.storage import files
from snaphist.storage.ledger import CommitLog

_PART_KINDS = ("closed", "open", "changes", "revisions")


@dataclass(frozen=True)
class HistoryStats:
    """Row counts for a history table, and the highest load id it contains or has ever reserved."""

    history_rows: int
    open_rows: int
    last_load_id: int


class HistoryStore:
    """A merge-on-read history table, tracked as lists of directories to minimize write amplification.

    - `closed`: expired versions. Loads never compare or rewrite them.
    - `open`: the current versions as of the last consolidation.
    - `changes`: subsequent change sets, each with its last committed period. `read` applies them.
    - `revisions`: streaming change sets. Each supersedes earlier revisions for the same keys.

    A new store is initialized from the optional Parquet table at `seed`, which is never modified. The seed
    path is fixed by the first committed change and is no longer needed after the first consolidation.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: SnapshotSpec,
        seed: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.ledger = CommitLog(spark, location)
        state = {
            "seed": seed,
            "closed": [],
            "open": [],
            "changes": {},
            "revisions": [],
        } | self.ledger.state
        if seed and state["seed"] and not state["changes"]:
            state["seed"] = files.qualify_path(spark, seed)
        self.ledger.state = state

    def read(self) -> DataFrame:
        """Return the full history as of the latest commit."""
        closed_parts = self.ledger.state["closed"]
        return (
            self._changeable().unionByName(self._read_parts(closed_parts))
            if closed_parts
            else self._changeable()
        )

    def consolidated_open_versions(self) -> DataFrame:
        """Return the versions that were current at the last consolidation."""
        return self._base().filter(is_open(self.spec))

    def diff(self, snapshots_df: DataFrame, load_id: Column) -> DataFrame:
        """Compute the change set between conformed snapshots and the history."""
        pending_df = self.committed_changes() if self._has_changes else None
        return diff_snapshot(snapshots_df, self._base(), self.spec, load_id, pending_df)

    def totals(self) -> HistoryStats:
        """Return the stats the last load cached in the commit log, or recompute them after any other change."""
        if cached_totals := self.ledger.state.get("totals"):
            return HistoryStats(
                **cached_totals | {"last_load_id": self.ledger.state["last_load_id"]}
            )
        last_id = greatest(
            F.max(self.spec.load_id), lit(self.ledger.state.get("last_load_id", 0))
        )
        return HistoryStats(
            *self.read().agg(count("*"), count_if(is_open(self.spec)), last_id).first()
        )

    def last_load_id(self) -> int:
        return self.totals().last_load_id

    def write_changes(self, changes_df: DataFrame) -> str:
        """Stage a change set and return its part name. It is invisible to readers until committed."""
        part = self.ledger.new_part()
        changes_df.write.parquet(self.ledger.path(part))
        return part

    def read_changes(self, *parts: str) -> DataFrame:
        return self._read_parts(parts, change_schema(self.spec))

    def commit_period(
        self,
        part: str,
        period: int,
        totals: HistoryStats | None = None,
        event: dict | None = None,
        **state: Any,
    ) -> None:
        """Commit a staged change set up to and including `period`, recording `totals` as the resulting stats."""
        self._refuse_if_pinned()
        changes = {**self.ledger.state["changes"], part: period}
        self.ledger.commit(
            event, changes=changes, totals=totals and asdict(totals), **state
        )

    def pin(self, **state: Any) -> None:
        """Lock the stored versions so a stream can diff against a fixed baseline."""
        self.ledger.commit(pinned=True, **state)

    def unpin(self, **state: Any) -> None:
        self.ledger.commit(pinned=False, **state)

    def revise_changes(
        self, keys: DataFrame | None, changes_df: DataFrame, batch_id: int
    ) -> None:
        """Commit `changes_df` and retract earlier batches' changes for `keys`. Nothing else is rewritten."""
        revision_df = (
            changes_df
            if keys is None
            else changes_df.unionByName(keys, allowMissingColumns=True)
        )
        part = self.write_changes(
            revision_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        parts = [*self.ledger.state["revisions"], part]
        if parts_to_merge := self.ledger.parts_to_merge(parts):
            parts = [
                *parts[: -len(parts_to_merge)],
                self.write_changes(self._latest_revisions(parts_to_merge)),
            ]
        self.ledger.commit(revisions=parts, totals=None, batch_id=batch_id)

    def committed_changes(self) -> DataFrame:
        """Return the active changes committed since the last consolidation."""
        change_dfs = [
            self.read_changes(part).filter(col(self.spec.load_period) <= last_period)
            for part, last_period in self.ledger.state["changes"].items()
        ]
        if revisions := self.ledger.state["revisions"]:
            change_dfs.append(
                self._latest_revisions(revisions)
                .filter("change_type IS NOT NULL")
                .drop("batch_id")
            )
        return reduce(DataFrame.unionByName, change_dfs or [self.read_changes()])

    def consolidate(self) -> None:
        """Compact committed changes into the stored versions so reads don't need a join."""
        if self._has_changes or self.ledger.state["seed"]:
            self.rewrite_open(lambda df: df, totals=self.ledger.state.get("totals"))

    def sort_open_versions(self) -> None:
        """Consolidate into files sorted by key to enable data skipping on key lookups."""
        self._commit_versions(
            self._changeable(), self.ledger.state["closed"], None, {}, by_key=True
        )

    def rewrite_open(
        self,
        transform: Callable[[DataFrame], DataFrame],
        event: dict | None = None,
        **state: Any,
    ) -> None:
        """Apply `transform` and commit without rewriting the closed parts. It must not modify closed rows."""
        self._commit_versions(
            transform(self._changeable()), self.ledger.state["closed"], event, state
        )

    def replace(
        self, history_df: DataFrame, event: dict | None = None, **state: Any
    ) -> None:
        """Overwrite the full history with `history_df`, which may be derived from `read()`."""
        self._commit_versions(history_df, [], event, state)

    def folders(self) -> dict[str, list[str]]:
        """Return the active directories. Once consolidated, `closed` and `open` hold the history as plain Parquet."""
        return {
            kind: [self.ledger.path(part) for part in self.ledger.state[kind]]
            for kind in _PART_KINDS
        }

    def unused_folders(self) -> list[str]:
        return self.ledger.unused_folders(
            part for kind in _PART_KINDS for part in self.ledger.state[kind]
        )

    @property
    def _has_changes(self) -> bool:
        return bool(self.ledger.state["changes"] or self.ledger.state["revisions"])

    def _refuse_if_pinned(self) -> None:
        if self.ledger.state.get("pinned"):
            raise RuntimeError(
                f"a stream keeps the history at {self.ledger.location}; nothing else may change it"
            )

    def _base(self) -> DataFrame:
        if seed := self.ledger.state["seed"]:
            return self.spark.read.schema(self.spec.history_schema).parquet(seed)
        return self._read_parts(self.ledger.state["open"])

    def _changeable(self) -> DataFrame:
        if not self._has_changes:
            return self._base()
        return apply_changes(self._base(), self.committed_changes(), self.spec)

    def _latest_revisions(self, parts: Sequence[str]) -> DataFrame:
        """Return each key's rows from its latest batch. A row with a null change type only marks the key as revised."""
        revisions_df = self._read_parts(
            parts, change_schema(self.spec).add("batch_id", "long")
        )
        is_latest = col("batch_id") == F.max("batch_id").over(
            Window.partitionBy(self.spec.key)
        )
        return (
            revisions_df.withColumn("is_latest", is_latest)
            .filter("is_latest")
            .drop("is_latest")
        )

    def _commit_versions(
        self,
        versions_df: DataFrame,
        retained_parts: list[str],
        event: dict | None,
        state: dict,
        by_key: bool = False,
    ) -> None:
        self._refuse_if_pinned()
        part = self.ledger.new_part()
        flagged_df = select_columns(versions_df, self.spec.history_columns).withColumn(
            "open", is_open(self.spec)
        )
        if by_key:
            flagged_df = flagged_df.sortWithinPartitions("open", self.spec.key)
        flagged_df.write.partitionBy("open").parquet(self.ledger.path(part))
        partition_dirs = [
            name
            for name in files.list_folder(self.spark, self.ledger.path(part))
            if "=" in name
        ]
        self.ledger.commit(
            event,
            seed=None,
            closed=retained_parts
            + [f"{part}/{name}" for name in partition_dirs if name != "open=true"],
            open=[f"{part}/{name}" for name in partition_dirs if name == "open=true"],
            changes={},
            revisions=[],
            **{"totals": None} | state,
        )

    def _read_parts(
        self, parts: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.spec.history_schema
        if not parts:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.ledger.path, parts))
