import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from snaphist.cli import QUERIES
from snaphist.session import get_session
from tests.rough_tables import TABLES, write_dirty_copy

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the queries on the tables in this folder, taken as they are",
    )


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the unmodified sample registry."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    """Return the `--tables` directory if set, otherwise a copy of the sample registry with dirty rows added."""
    return request.config.getoption("--tables") or write_dirty_copy(
        sample_dir, tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Yield a function that returns a query's result as an Arrow table.

    Queries whose names appear in the module's selected test names run concurrently, because a single
    query leaves most cores idle.
    """
    test_names = " ".join(
        item.name for item in request.session.items if item.module is request.module
    )

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        futures = {
            query: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                run_query, query
            )
            for name, query in QUERIES.items()
            if name in test_names
        }
        yield lambda query: futures[query].result()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
