"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics, so Spark broadcasts it only when it is actually small.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kinrate.runtime.files import ManagedPath
from kinrate.runtime.session import CHECKPOINT_DIR, create_local_checkpoint_dir
from kinrate.runtime.settings import shuffle_partition_count

SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# IDs are random strings, which only compress under a codec with entropy coding.
COMPRESSION = "zstd"
TABLE_OPTIONS = {SUCCESS_MARKER: "false", "compression": COMPRESSION}

_application_folders: dict[str, ManagedPath] = {}
_application_lock = threading.Lock()
_scope_folder: ContextVar[ManagedPath | None] = ContextVar(
    "scratch_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, ManagedPath] = WeakKeyDictionary()
_active_shuffle_cleanups: dict[SparkSession, list[str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = (
        spark.conf.get(CHECKPOINT_DIR, None)
        or sc.getCheckpointDir()
        or create_local_checkpoint_dir(sc.master)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _current_folder(spark: SparkSession) -> ManagedPath:
    if scope_dir := _scope_folder.get():
        return scope_dir
    root = shared_root(spark)
    app_key = f"{root}/{spark.sparkContext.applicationId}"
    with _application_lock:
        if app_key not in _application_folders:
            _application_folders[app_key] = ManagedPath.fresh(spark, root, "kinrate")
            _application_folders[app_key].remove_on_exit()
        return _application_folders[app_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is deleted when the application or enclosing scratch scope ends."""
    return f"{_current_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Long-running applications should wrap each unit of work in a scope. Results must be written out
    before the block exits, since DataFrames built inside it may read those tables.
    """
    scope_dir = ManagedPath.fresh(spark, _current_folder(spark).path, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each write inside the block completes.

    Otherwise they remain until garbage collection, and a multi-step job needs disk space for all its shuffles at once.
    Blocks may overlap across threads: the last one to exit restores the session's original setting.
    """
    with _shuffle_cleanup_lock:
        _active_shuffle_cleanups.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP)
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            previous_value = _active_shuffle_cleanups[spark].pop()
            if not _active_shuffle_cleanups[spark]:
                del _active_shuffle_cleanups[spark]
                spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _write_table(
    rows: DataFrame,
    table_dir: ManagedPath,
    reader: SparkSession | None = None,
    **options: int,
) -> DataFrame:
    with shuffles_released(rows.sparkSession):
        rows.write.options(**options, **TABLE_OPTIONS).parquet(table_dir.path)
    table = (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(table_dir.path)
    )
    _table_folders[table] = table_dir
    return table


def _table_folder(spark: SparkSession) -> ManagedPath:
    return ManagedPath.fresh(spark, _current_folder(spark).path, "table")


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to an intermediate table and read it back, using the ``reader`` session if given."""
    return _write_table(rows, _table_folder(rows.sparkSession), reader)


def materialize_bucketed(
    rows: DataFrame, *keys: str, n_buckets: int | None = None
) -> DataFrame:
    """Materialize rows already partitioned by ``keys`` as buckets, so joins and aggregations on them avoid a shuffle.

    The input must have no hot keys. The table is registered in the catalog only long enough to read its bucket spec.
    """
    spark = rows.sparkSession
    table_dir = _table_folder(spark)
    name = f"kinrate_{uuid.uuid4().hex}"
    writer = (
        rows.write.bucketBy(n_buckets or shuffle_partition_count(spark), *keys)
        .sortBy(*keys)
        .options(**TABLE_OPTIONS)
    )
    with shuffles_released(spark):
        writer.saveAsTable(name, "parquet", path=table_dir.uri)
    try:
        table = spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
    _table_folders[table] = table_dir
    return table


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete every intermediate table it created."""
    table_dir = _table_folder(spark)
    with scratch_scope(spark):
        return _write_table(build_fn(), table_dir)


def keeps_only_its_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a query function in ``materialize_with_cleanup``. Its first argument must be the session."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        return materialize_with_cleanup(spark, lambda: query(spark, *args, **kwargs))

    return wrapper


def materialize_observed(
    rows: DataFrame,
    bucket_key: str | None = None,
    file_rows: int | None = None,
    n_buckets: int | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows``, bucketed if a key is given, and compute aggregate metrics in the same pass.

    For unbucketed tables, ``file_rows`` optionally limits the number of records per file.
    """
    observation = Observation()
    rows = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    if bucket_key:
        return (
            materialize_bucketed(rows, bucket_key, n_buckets=n_buckets),
            observation.get,
        )
    options = {"maxRecordsPerFile": file_rows} if file_rows else {}
    return (
        _write_table(rows, _table_folder(rows.sparkSession), **options),
        observation.get,
    )


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    table, metrics = materialize_observed(rows, n_rows=F.count("*"))
    return table, metrics["n_rows"]


def discard(table: DataFrame) -> None:
    """Delete a materialized table early to free space. All results that depend on it must already be written."""
    _table_folders.pop(table).remove()
