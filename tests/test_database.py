"""Tests for the SQL database merge, using the embedded database bundled with Spark."""

import pytest
from pyspark.sql.functions import col, spark_partition_id
from snaphist.sources.database import Database, embedded_database
from snaphist.sources.inputs import SNAPSHOT_ROWS
from tests.shops import make_snapshot_row, make_shop_inputs, version
from tests.support import append_rows

INITIAL_HISTORY = [
    version(301, "old"),
    version(301, "old"),
    version(302, "", seen="1677-09-22", load=None, period=None),
]
LONG_NAME = "ñ" * 40_000


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


@pytest.fixture
def inputs(spark, tmp_path):
    inputs = make_shop_inputs(spark, tmp_path, *INITIAL_HISTORY)
    rows = [
        make_snapshot_row(1, 202001, "301", LONG_NAME),
        make_snapshot_row(2, 202001, "303", " "),
        make_snapshot_row(3, 202002, "303", ""),
    ]
    append_rows(inputs, SNAPSHOT_ROWS, rows)
    return inputs


def test_appends_all_rows_when_count_is_multiple_of_batch_size(spark, database):
    numbers_df = spark.range(20_000, numPartitions=1).withColumn("twice", col("id") * 2)
    assert database.append_rows(numbers_df, "numbers") == 20_000
    assert (
        database.append_rows(spark.range(1).selectExpr("7L AS twice", "id"), "numbers")
        == 1
    )
    assert database.select_numbers("SELECT COUNT(*) FROM numbers") == [20_001]
    assert database.select_numbers(
        'SELECT COUNT(*) FROM numbers WHERE "twice" = 7'
    ) == [1]


def test_staging_recovers_from_duplicate_task_execution(spark, database, monkeypatch):
    df = spark.range(5)
    original_append = Database.append_rows
    repeat_counts = iter([2, 1])
    database.append_rows(df, "staging")

    def append_repeatedly(self, *args):
        return sum(original_append(self, *args) for _ in range(next(repeat_counts)))

    monkeypatch.setattr(Database, "append_rows", append_repeatedly)
    database.stage_rows(df, "staging")
    assert database.select_numbers("SELECT COUNT(*) FROM staging") == [5]


def test_skewed_key_ranges_are_read_into_balanced_partitions(spark, database):
    database.create_table(
        spark.range(4_000).selectExpr("id + if(id % 10 = 0, 9000000000000, 0) AS id"),
        "numbers",
    )
    partition_sizes = (
        database.read("numbers", split_on="id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 4_000
        and max(size for _, size in partition_sizes) < 600
    )
