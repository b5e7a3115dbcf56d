"""A Parquet table with atomic overwrites and appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaphist.functions.columns import select_columns
from snaphist.storage.ledger import CommitLog


class Table:
    """Parquet directories under `location`, with a commit log that tracks the active ones.

    Streams pass a `batch_id` with each write, which makes replaying a batch after a restart
    idempotent. With `sort_by`, each file is sorted so that filters can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self._ledger = CommitLog(spark, location)
        self._sort_by = tuple(sort_by)
        self._partition_by = tuple(partition_by)

    @property
    def folders(self) -> list[str]:
        """The table's active data directories, for tools that read the Parquet files directly."""
        return [self._ledger.path(part) for part in self._parts]

    def exists(self) -> bool:
        return bool(self._parts)

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._ledger.state.get("batch_id", -1)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"nothing has been committed at {self._ledger.location}"
            )
        return self._read_parts(self._parts)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Overwrite the table with `df`, even if it is empty. `df` may be derived from `read()`."""
        return self._write(df, [], batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        return self._write(df, self._parts, batch_id)

    def compact(self) -> None:
        """Merge the small parts created by repeated appends."""
        if parts_to_merge := self._ledger.parts_to_merge(self._parts):
            self._write(
                self._read_parts(parts_to_merge).hint("rebalance"),
                self._parts[: -len(parts_to_merge)],
                None,
            )

    def unused_folders(self) -> list[str]:
        return self._ledger.unused_folders(self._parts)

    @property
    def _parts(self) -> list[str]:
        return self._ledger.state.get("parts", [])

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._ledger.state["schema"])
        reader = self._ledger.spark.read.schema(schema).option(
            "basePath", self._ledger.data_folder
        )
        return select_columns(
            reader.parquet(*map(self._ledger.path, parts)), schema.names
        )

    def _write(
        self, df: DataFrame, retained_parts: list[str], batch_id: int | None
    ) -> "Table":
        if batch_id is not None and self.has_batch(batch_id):
            return self
        part = self._ledger.new_part()
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        df.write.partitionBy(*self._partition_by).parquet(self._ledger.path(part))
        batch_state = {} if batch_id is None else {"batch_id": batch_id}
        self._ledger.commit(
            parts=[*retained_parts, part], schema=df.schema.jsonValue(), **batch_state
        )
        return self
