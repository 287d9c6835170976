"""Shared fixtures: the Spark session, input data directories and a query result cache."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from staymix.catalog import QUERIES
from staymix.session import create_local_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import sample_folder
from tests.worked_tables import build_example_tables

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.fallback": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
    }
    session = create_local_session(os.cpu_count(), options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _new_session(spark: SparkSession, options: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in options.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs, with auto-broadcast joins disabled and a 4 KB skew threshold."""
    options = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    return _new_session(spark, options | NO_BROADCASTS)


class _LazyDataFolders(dict):
    """Resolves the sample data directory only when a test requests it."""

    def __missing__(self, name: str) -> str:
        return sample_folder({"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map datasets to directories: `sample` (realistic), `awkward` (edge cases), `worked` (small examples) and `empty`."""
    edge_case_tables = generate_edge_case_tables()
    empty_tables = {name: table.slice(0, 0) for name, table in edge_case_tables.items()}
    return _LazyDataFolders(
        awkward=write_tables(edge_case_tables, tmp_path_factory.mktemp("awkward")),
        worked=write_tables(
            build_example_tables(empty_tables), tmp_path_factory.mktemp("worked")
        ),
        empty=write_tables(empty_tables, tmp_path_factory.mktemp("empty")),
    )


class QueryResultCache:
    """Runs each query at most once per dataset. Small jobs are mostly idle, so prefetched queries run concurrently."""

    def __init__(
        self, spark: SparkSession, folders: dict[str, str], pool: ThreadPoolExecutor
    ) -> None:
        self._spark = spark
        self._folders = folders
        self._pool = pool
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, query_name: str, tables: str) -> Future:
        if (query_name, tables) not in self._started:
            self._started[query_name, tables] = self._pool.submit(
                self._run, query_name, tables
            )
        return self._started[query_name, tables]

    def table(self, query_name: str, tables: str) -> pa.Table:
        return self.start(query_name, tables).result()

    def rows(self, query_name: str, tables: str) -> list[dict]:
        return self.table(query_name, tables).to_pylist()

    def _run(self, query_name: str, tables: str) -> pa.Table:
        # Disable auto-broadcast for the edge-case tables to exercise the shuffle joins used for large inputs.
        session = _new_session(
            self._spark, NO_BROADCASTS if tables == "awkward" else {}
        )
        return QUERIES[query_name](session, self._folders[tables]).toArrow()


@pytest.fixture(scope="session")
def results(spark: SparkSession, folders: dict[str, str]) -> Iterator[QueryResultCache]:
    # Start the Py4J callback server up front; otherwise concurrent streams would race to start it.
    ensure_callback_server_started(spark.sparkContext._gateway)
    with ThreadPoolExecutor(max(os.cpu_count() // 2, 1)) as pool:
        yield QueryResultCache(spark, folders, pool)
        pool.shutdown(cancel_futures=True)
