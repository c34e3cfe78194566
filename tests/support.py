"""Test helpers for running queries, caching their results per dataset and comparing rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Executor, Future
from contextlib import contextmanager
from functools import reduce
from itertools import combinations
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from kinrate.sources.stored import StoredTable
from kinrate.sources.tables import SCHEMAS
from tests.made_up import to_arrow_table

Query = Callable[[SparkSession, str], DataFrame]


class Dataset:
    """A directory of Parquet tables with cached query results."""

    def __init__(self, spark: SparkSession, path: str, pool: Executor) -> None:
        self.spark = spark
        self.path = path
        self._pool = pool
        self._runs: dict[Query, Future] = {}
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            self._duckdb.execute(f"CREATE VIEW {name} AS FROM '{path}/{name}.parquet'")

    def start(self, query: Query) -> Future:
        if query not in self._runs:
            self._runs[query] = self._pool.submit(
                lambda: query(self.spark, self.path).toArrow()
            )
        return self._runs[query]

    def run(self, query: Query) -> pa.Table:
        return self.start(query).result()

    def frame(self, query: Query) -> pd.DataFrame:
        return self.run(query).to_pandas()

    def table(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.path}/{name}.parquet")

    def sql(self, sql: str) -> list[tuple]:
        return self._duckdb.sql(sql).fetchall()

    def assert_matches_sql(self, query: Query, sql: str) -> None:
        result = self.run(query)
        expected = self._duckdb.sql(sql)
        assert result.column_names == list(expected.columns)
        assert_same_rows(
            [tuple(row.values()) for row in result.to_pylist()], expected.fetchall()
        )


def parametrize_datasets(
    *queries: Query, on: Iterable[str] = ("stored", "awkward")
) -> Callable:
    """Parametrize a test's ``dataset`` fixture over the named datasets and mark the queries the test runs."""
    with_datasets = pytest.mark.parametrize("dataset", list(on), indirect=True)
    return lambda test: pytest.mark.runs(queries)(with_datasets(test))


@contextmanager
def stopping_at(table: StoredTable) -> Iterator[None]:
    """Inject a failure just before writing to ``table`` and assert that the block raises it."""
    with pytest.raises(Exception, match="stopped"), patch.object(
        table, "_write", side_effect=RuntimeError("stopped")
    ):
        yield


@contextmanager
def recording_scans() -> Iterator[list[DataFrame]]:
    """Capture the ``StoredTable`` scans created inside the block."""
    scans, original_scan = [], StoredTable._scan

    def record_scan(table: StoredTable, *args: object) -> DataFrame:
        df = original_scan(table, *args)
        scans.append(df)
        return df

    with patch.object(StoredTable, "_scan", record_scan):
        yield scans


def count_scanned_bytes(scans: Iterable[DataFrame]) -> int:
    """Return the total size of the input files, counting each file once per scan that reads it."""
    files_df = reduce(
        DataFrame.union, (scan.select(F.input_file_name()).distinct() for scan in scans)
    )
    return sum(os.path.getsize(urlparse(uri).path) for (uri,) in files_df.collect())


def create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(list(rows), schema))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_writes() -> Iterator[list[DataFrame]]:
    """Capture DataFrames written inside the block, including intermediates, and plan them while their inputs exist."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer: DataFrameWriter, df: DataFrame) -> None:
        df._jdf.queryExecution().executedPlan()
        written_dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_write):
        yield written_dfs


def get_shuffle_schemas(*dfs: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of every shuffle in the DataFrames' physical plans."""
    nodes = [df._jdf.queryExecution().executedPlan() for df in dfs]
    schemas = []
    while nodes:
        node = nodes.pop()
        node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        if node.nodeName() == "Exchange":
            schemas.append(
                {
                    field.name(): field.dataType().simpleString()
                    for field in node.schema().fields()
                }
            )
        nodes += map(node.children().apply, range(node.children().size()))
    return schemas


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (2, [_sort_key(item) for item in value])
    return (
        (0, "")
        if value is None
        else (
            1,
            f"{value + 0.0:.6f}" if isinstance(value, int | float) else repr(value),
        )
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    assert not mismatches, mismatches[:3]
    assert len(actual) == len(expected), (len(actual), len(expected))


def group_members_by_owner(memberships: Iterable[tuple]) -> dict:
    """Map each owner to its set of members."""
    members_by_owner: dict = {}
    for owner, member in memberships:
        members_by_owner.setdefault(owner, set()).add(member)
    return members_by_owner


def get_raters_by_business(*tables: pd.DataFrame) -> dict[str, set[str]]:
    return group_members_by_owner(
        pd.concat(
            table[["business_id", "user_id"]].dropna() for table in tables
        ).itertuples(index=False)
    )


def brute_force_jaccard(sets: dict) -> dict[tuple, float]:
    """Compute the Jaccard similarity of every pair of overlapping sets by brute force."""
    pairs = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}
