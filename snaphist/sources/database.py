"""Read and write SQL database tables over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from snaphist.storage.scratch import is_local_mode

SETTINGS_PREFIX = "spark.snaphist.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"

# SQLSTATE that Derby raises when a database is dropped successfully.
_SQLSTATE_DATABASE_DROPPED = "08006"

# SQLSTATE class that includes "table not found" errors.
_SQLSTATE_UNKNOWN_NAME_PREFIX = "42"

# Approximate number of keys sampled to compute partition boundaries.
_SAMPLED_KEYS = 2_000


class DatabaseWriteError(RuntimeError):
    """Raised when a database write fails or produces an unexpected row count."""


@dataclass(frozen=True)
class Database:
    """JDBC client with a connection limit per read or write and a write batch size."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def configured(cls, spark: SparkSession, url: str) -> "Database":
        """Create a client for `url`, using the Spark settings under SETTINGS_PREFIX as connection properties."""
        settings = {
            name: value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        settings.pop(URL_SETTING, None)
        return cls(
            spark,
            url,
            {
                name.removeprefix(SETTINGS_PREFIX): value
                for name, value in settings.items()
            },
        )

    def column(self, name: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return f"{self._quote}{name}{self._quote}"

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table, with predicate pushdown and column pruning.

        If `split_on` names a non-null integer column, the read is parallelized with range predicates,
        which can use an index. IDs are heavily skewed, so the partition boundaries are quantiles.
        """
        predicates = None
        if bounds := split_on and self._quantiles(table, split_on):
            key = self.column(split_on)
            inner_predicates = (
                f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
            )
            predicates = [
                f"{key} < {bounds[0]}",
                *inner_predicates,
                f"{key} >= {bounds[-1]}",
            ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def has_table(self, table: str) -> bool:
        try:
            self.select_numbers(f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if str(error.java_exception.getSQLState()).startswith(
                _SQLSTATE_UNKNOWN_NAME_PREFIX
            ):
                return False
            raise
        return True

    def count(self, table: str) -> int:
        return self.select_numbers(f"SELECT COUNT(*) FROM {table}")[0]

    def read_lookup(self, table: str) -> DataFrame:
        """Read the first two columns of a lookup table as (code, label), regardless of their names."""
        lookup_df = self.read(table)
        return lookup_df.select(
            lookup_df[0].cast("bigint").alias("code"), lookup_df[1].alias("label")
        )

    def create_table(self, df: DataFrame, table: str) -> None:
        """Create a table from a DataFrame. Fails if the table already exists."""
        self._write(df, table, "errorifexists")

    def append_rows(self, df: DataFrame, table: str) -> int:
        """Append rows, matching columns by name, and return the increase in the table's row count.

        Each task commits independently, so a retry can insert duplicates. The returned count reveals this.
        """
        initial_count = self.count(table) if self.has_table(table) else 0
        self._write(df, table, "append")
        return self.count(table) - initial_count

    def stage_rows(self, df: DataFrame, table: str, max_attempts: int = 3) -> int:
        """Truncate a staging table, load `df` (which may be empty) and return the row count.

        A task lost just after committing is retried and inserts duplicates, so the table is
        reloaded if the row count doesn't match.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            self.execute([f"TRUNCATE TABLE {table}"])
            if self.append_rows(df, table) == expected_count:
                return expected_count
        raise DatabaseWriteError(
            f"{table} doesn't hold the {expected_count} rows that were sent to it"
        )

    def execute(self, statements: Sequence[str]) -> None:
        """Execute statements atomically in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError as error:
                connection.rollback()
                raise DatabaseWriteError(error.java_exception.getMessage()) from error

    def select_numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as 0."""
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _quantiles(self, table: str, column: str) -> list[int]:
        """Estimate partition boundaries by sampling the keys divisible by a modulus that ends in 1."""
        key = self.column(column)
        modulus = self.count(table) // (10 * _SAMPLED_KEYS) * 10 + 1
        sample_df = self.read(
            f"(SELECT DISTINCT {key} FROM {table} WHERE MOD({key}, {modulus}) = 0) sampled"
        )
        probabilities = [
            index / self.connections for index in range(1, self.connections)
        ]
        return sorted(
            set(map(int, sample_df.approxQuantile(column, probabilities, 0.01)))
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.options(
            batchsize=self.batch_rows, numPartitions=self.connections
        )
        try:
            writer.jdbc(self.url, table, mode, dict(self.properties))
        except (Py4JJavaError, PySparkException) as error:
            raise DatabaseWriteError(f"writing to {table} failed") from error

    @cached_property
    def _quote(self) -> str:
        with self._connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString().strip()

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Apache Derby database in the driver JVM and drop it on exit.

    It opens no port and is invisible to other processes, so it is only suitable for local test runs.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors can't reach an embedded database; set {URL_SETTING} to a shared one"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:snaphist{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise
