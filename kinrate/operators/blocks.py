"""Vectorized processing of row blocks, which Spark shuffles as compressed Parquet payloads.

Per-row shuffle overhead makes a row of a few small numbers several times larger than its data. Each task therefore
serializes its rows for a block into a single Parquet value (a ``parcel``), and the block is processed with Arrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import kinrate
from kinrate.operators.joins import KeySkew
from kinrate.runtime.settings import task_rows

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(kinrate)

# Memory footprint of one hash table row, measured in numeric array values.
VALUES_PER_ROW = 24

# Memory footprint of a typical ID, including working memory for matching it, measured in numeric array values.
VALUES_PER_ID = 6

BUFFER_BYTES = 48 << 20
SLICE_BYTES = 4 << 20
PIECE_ROWS = 200_000


def block_count(spark: SparkSession, n_values: int) -> int:
    """Return the number of blocks needed to split ``n_values`` into task-sized blocks and use every core."""
    return max(
        spark.sparkContext.defaultParallelism,
        -(-n_values // (VALUES_PER_ROW * task_rows(spark))),
    )


def block_id_for(key: str, n_blocks: int) -> Column:
    """Return the block ID of a key, which matches its bucket ID in a table with ``n_blocks`` buckets."""
    return F.pmod(F.hash(key), F.lit(n_blocks))


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Parquet. Numbers use byte stream split because their high bytes rarely vary."""
    leaf_columns = (
        (
            (f"{name}.list.element", dtype.value_type)
            if pa.types.is_list(dtype)
            else (name, dtype)
        )
        for name, dtype in zip(table.column_names, table.schema.types)
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_byte_stream_split=[
            path
            for path, dtype in leaf_columns
            if pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
        ],
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_tables(
    parcels: pa.ChunkedArray, columns: Sequence[str] | None = None
) -> pa.Table:
    """Deserialize one or more Parquet payloads and concatenate them in order."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in parcels
    )
    return pa.concat_tables(
        [file.read(columns, use_threads=False) for file in files]
    ).combine_chunks()


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def split_by_key(table: pa.Table, key: str, chunk_rows: int = 1) -> Iterator[pa.Table]:
    """Yield chunks of about ``chunk_rows`` rows in ``key`` order, never splitting a key across chunks."""
    keys = table[key].to_numpy()
    order = np.argsort(keys, kind="stable")
    starts = run_bounds(keys[order])[:-1]
    for start, end in pairwise(
        [*starts[run_bounds(starts // chunk_rows)[:-1]], len(keys)]
    ):
        yield table.take(order[start:end])


def co_partition_tables(
    key: str, n_rows: int, *tables: pa.Table
) -> Iterator[tuple[pa.Table, ...]]:
    """Co-partition tables by an integer ``key``, choosing the partition count for a workload of ``n_rows``."""
    n_partitions = n_rows // PIECE_ROWS | 1

    def partition_table(table: pa.Table) -> Iterator[pa.Table]:
        partition_ids = table[key].to_numpy() % n_partitions
        order = np.argsort(partition_ids, kind="stable")
        for start, end in pairwise(
            np.searchsorted(partition_ids[order], np.arange(n_partitions + 1))
        ):
            yield table.take(order[start:end])

    return zip(*map(partition_table, tables))


def explode_lists(table: pa.Table) -> pa.Table:
    """Explode all list columns together. The lists within a row must have the same length."""
    list_columns = [
        field.name for field in table.schema if pa.types.is_list(field.type)
    ]
    repeated = table.drop_columns(list_columns).take(
        pc.list_parent_indices(table[list_columns[0]])
    )
    return reduce(
        lambda acc, name: acc.append_column(name, pc.list_flatten(table[name])),
        list_columns,
        repeated,
    )


def top_k_rows(
    table: pa.Table, group_key: str, scores: np.ndarray, tie_breaker: str, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring rows in each group, with a 1-based ``rank`` column."""
    groups = table[group_key].to_numpy()
    order = np.lexsort((table[tie_breaker].to_numpy(), -scores, groups))
    bounds = run_bounds(groups[order])
    ranks = np.arange(1, len(order) + 1) - np.repeat(bounds[:-1], np.diff(bounds))
    return table.take(order[ranks <= k]).append_column(
        "rank", pa.array(ranks[ranks <= k])
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """Read batches into one table until ``BUFFER_BYTES`` is reached. Return None if no batches remain."""
    buffered, n_bytes = [], 0
    while n_bytes < BUFFER_BYTES and (batch := next(batches, None)) is not None:
        buffered.append(batch)
        n_bytes += batch.nbytes
    return pa.Table.from_batches(buffered).combine_chunks() if buffered else None


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while table := _buffer_batches(batches):
        payloads = {
            chunk["block"][0].as_py(): serialize_table(chunk)
            for chunk in split_by_key(table, "block")
        }
        del table
        yield pa.record_batch(
            {
                "block": pa.array(list(payloads), pa.int32()),
                "parcel": list(payloads.values()),
            }
        )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from deserialize_tables(batch["parcel"][i : i + 1]).drop_columns(
                "block"
            ).to_batches()


def rebalance_by_block(df: DataFrame, block: Column) -> DataFrame:
    """Rebalance a DataFrame of string and numeric columns by ``block``. Large blocks are split across tasks."""
    serialized = df.withColumn("block", block).mapInArrow(
        _serialize_batches, "block int, parcel binary"
    )
    return serialized.hint("rebalance", "block").mapInArrow(
        _deserialize_batches, ", ".join(map(_field_ddl, df.dtypes))
    )


def _field_ddl(column: tuple[str, str]) -> str:
    return "`{}` {}".format(*column)


def apply_per_block(
    func: Callable[..., Iterable[pa.Table]],
    schema: str,
    n_blocks: int,
    *inputs: DataFrame,
    optional: DataFrame | None = None,
) -> DataFrame:
    """Cogroup the inputs by ``block`` and apply ``func`` to each block, passing one Arrow table per input.

    Block IDs start at 0, and each block runs as one task. A block is skipped if any required input has no rows
    for it. The ``optional`` input is passed last and may be empty.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    n_required = len(inputs)
    inputs, optional_schema = (
        (inputs, None)
        if optional is None
        else ((*inputs, optional), to_arrow_schema(optional.schema))
    )
    n_inputs = len(inputs)

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        received = pa.Table.from_batches(batches)
        payloads = [
            received["parcel"].filter(pc.equal(received["side"], side))
            for side in range(n_inputs)
        ]
        if all(map(len, payloads[:n_required])):
            for result in func(
                *(
                    (
                        deserialize_tables(side)
                        if len(side)
                        else optional_schema.empty_table()
                    )
                    for side in payloads
                )
            ):
                yield from result.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()
        pa.default_memory_pool().release_unused()

    serialized = (
        df.mapInArrow(_serialize_batches, "block int, parcel binary") for df in inputs
    )
    tagged = reduce(
        DataFrame.union,
        (df.withColumn("side", F.lit(side)) for side, df in enumerate(serialized)),
    )
    return tagged.repartitionById(n_blocks, F.col("block")).mapInArrow(
        process_block, schema
    )


def apply_per_key(
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    n_blocks: int,
    df: DataFrame,
    key: str,
) -> DataFrame:
    """Apply ``func`` to chunks of a few megabytes, keeping each key's rows together. Hot keys are not supported."""

    def apply_in_chunks(block: pa.Table) -> Iterator[pa.Table]:
        chunk_rows = max(block.num_rows * SLICE_BYTES // block.nbytes, 1)
        return map(func, split_by_key(block.drop_columns("block"), key, chunk_rows))

    return apply_per_block(
        apply_in_chunks,
        schema,
        n_blocks,
        df.withColumn("block", block_id_for(key, n_blocks)),
    )


def lookup_in_blocks(
    df: DataFrame, table: DataFrame, key: str, skew: KeySkew
) -> DataFrame:
    """Inner join ``df`` to a lookup ``table`` with one row per ``key``, then drop the join key.

    ``skew`` describes ``df`` or a superset of it. Hot keys are salted across several blocks, and their lookup
    rows are replicated to each of those blocks.
    """
    df = df.dropna(subset=[key])
    table = table.dropna(subset=[key])
    columns = [*df.drop(key).dtypes, *table.drop(key).dtypes]
    n_blocks = block_count(
        df.sparkSession, skew.n_rows * (len(columns) + 2 * VALUES_PER_ID)
    )

    def assign_block(side: DataFrame, salt: Column) -> DataFrame:
        block = F.pmod(
            block_id_for(key, n_blocks) + F.col("block"), F.lit(n_blocks)
        ).cast("int")
        return side.withColumn("block", salt).withColumn("block", block)

    def join_block(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        indices = pc.index_in(left[key], right[key].combine_chunks())
        left_rows = left.drop_columns([key, "block"]).filter(indices.is_valid())
        right_rows = right.drop_columns([key, "block"]).take(indices.drop_null())
        yield pa.table(
            left_rows.columns + right_rows.columns,
            left_rows.column_names + right_rows.column_names,
        )

    # Hash the partition ID too, so that identical rows are still spread across shards.
    row_salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), skew.n_shards)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.least(skew.n_shards, F.lit(n_blocks)) - 1)
    )
    schema = ", ".join(map(_field_ddl, columns))
    return apply_per_block(
        join_block,
        schema,
        n_blocks,
        assign_block(df, row_salt),
        assign_block(table, all_salts),
    )
