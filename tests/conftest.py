"""Spark session and dataset fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from kinrate.runtime.session import local_session
from kinrate.runtime.settings import GROUP_LIMIT, HOT_KEY_ROWS, SHARD_SIZE
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import Dataset, create_session

# These low limits let a few hundred rows exercise every code path intended for very large groups.
LOW_LIMITS_CONFIG = {
    GROUP_LIMIT: "6",
    SHARD_SIZE: "8",
    HOT_KEY_ROWS: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Compilation overhead outweighs its benefit for jobs with only a few rows.
SMALL_JOB_CONFIG = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}
CODEGEN_CONFIG = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session(8, settings=SMALL_JOB_CONFIG)


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with low hot-key thresholds and automatic broadcast joins disabled."""
    return create_session(spark, LOW_LIMITS_CONFIG)


@pytest.fixture(scope="session")
def compiled(spark: SparkSession) -> SparkSession:
    """A session with Spark's default code generation, for larger inputs."""
    return create_session(spark, CODEGEN_CONFIG)


@pytest.fixture(scope="session")
def pool() -> Iterator[ThreadPoolExecutor]:
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def stored(compiled: SparkSession, pool: ThreadPoolExecutor) -> Dataset:
    """A realistic dataset large enough to evaluate model accuracy."""
    return Dataset(compiled, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), pool)


@pytest.fixture(scope="session")
def awkward(
    cramped: SparkSession,
    pool: ThreadPoolExecutor,
    tmp_path_factory: pytest.TempPathFactory,
) -> Dataset:
    """A small edge-case dataset with skewed and dirty data, run in the low-limits session."""
    return Dataset(
        cramped,
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()),
        pool,
    )


@pytest.fixture(scope="session")
def empty(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    tmp_path_factory: pytest.TempPathFactory,
) -> Dataset:
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty"), {}), pool)


@pytest.fixture
def dataset(request: pytest.FixtureRequest) -> Dataset:
    """Resolve the dataset fixture named by the test's parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", autouse=True)
def start_queries_early(request: pytest.FixtureRequest) -> None:
    """Start the queries for this module's selected tests concurrently, since a single query leaves cores idle.

    A test declares its queries in a ``query`` parameter or a ``runs`` marker, alongside its ``dataset``.
    """
    for item in request.session.items:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if item.module is request.module and "dataset" in parameters:
            queries = [
                query for mark in item.iter_markers("runs") for query in mark.args[0]
            ]
            for query in queries + (
                [parameters["query"]] if "query" in parameters else []
            ):
                request.getfixturevalue(parameters["dataset"]).start(query)
