"""Block-wise generation and decoding of owner pairs, to avoid shuffling one row per co-occurrence."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.operators.blocks import (
    block_count,
    block_id_for,
    explode_lists,
    apply_per_block,
    apply_per_key,
    split_by_key,
)
from kinrate.operators.matrix import Axis, Matrix
from kinrate.runtime.settings import hot_key_rows

DECODE_BATCH_SIZE = 50_000


def with_larger_owners(
    cells: DataFrame, member_column: str, fields: Sequence[str]
) -> DataFrame:
    """Give each cell a ``<field>_list`` of its member's larger owners. ``fields`` must start with size and owner."""
    grouped = cells.groupBy(member_column).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("cells")
    )
    field_lists = grouped.select(
        member_column, *(F.col("cells")[name].alias(f"{name}_list") for name in fields)
    )
    return field_lists.selectExpr(
        "*", "explode(sequence(0, size(owner_list) - 2)) AS place"
    ).selectExpr(
        member_column,
        *(f"{name}_list[place] AS {name}" for name in fields),
        *(
            f"slice({name}_list, place + 2, size(owner_list)) AS {name}_list"
            for name in fields
        ),
    )


def cooccurrence_block_count(matrix: Matrix) -> int:
    """Return the number of blocks into which ``reduce_cooccurrences`` partitions the smaller owners."""
    members = matrix.members
    return block_count(
        matrix.cells.sparkSession, 2 * (members.n_light_pairs + members.n_cells)
    )


def reduce_cooccurrences(
    matrix: Matrix, field: str, reducer: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``reducer`` to the co-occurrences: pairs of cells that share a light member.

    It receives tables of ``owner`` and ``field``, suffixed ``_1`` for the smaller owner and ``_2`` for the larger.
    All co-occurrences with the same smaller owner are in one table. That owner must not be hot, so the caller
    has to handle the co-occurrences in ``Matrix.among_hot_owners``.
    """
    lists = build_cooccurrence_lists(matrix, field)
    return apply_per_key(
        lambda batch: reducer(explode_lists(batch)),
        schema,
        cooccurrence_block_count(matrix),
        lists,
        "owner_1",
    )


def build_cooccurrence_lists(matrix: Matrix, field: str) -> DataFrame:
    """Build the input of ``reduce_cooccurrences``: one row per cell, with list columns for the larger owners."""
    cells, member_column = matrix.by_member(
        F.col("reach").between(2, matrix.members.light_degree)
    )
    lists = with_larger_owners(
        cells, member_column, list(dict.fromkeys(("size", "owner", field)))
    )
    return lists.filter(F.col("size") <= hot_key_rows(cells.sparkSession)).selectExpr(
        "owner AS owner_1",
        f"{field} AS {field}_1",
        "owner_list AS owner_2",
        f"{field}_list AS {field}_2",
    )


def decode_pairs(df: DataFrame, n_rows: int, **sides: tuple[Axis, str]) -> DataFrame:
    """Replace two code columns with the original ids. ``sides`` maps output names to (axis, code column).

    The rows, at most ``n_rows``, are partitioned into a square grid by both codes. Each tile receives the ids
    for its grid row and column, so ``df`` is shuffled once and without the string ids. If that would replicate
    at least as many ids as the rows contain, this falls back to one lookup join per side.
    """
    code_columns = {name: code_column for name, (_, code_column) in sides.items()}
    (first_axis, first_column), (second_axis, second_column) = sides.values()
    grid_size = (
        math.isqrt(block_count(df.sparkSession, n_rows * len(df.columns)) - 1) + 1
    )
    if grid_size * (first_axis.n_ids + second_axis.n_ids) >= 2 * n_rows:
        for name, (axis, code_column) in sides.items():
            df = axis.decode(df, **{name: code_column})
        return df

    def decode_tile(tile: pa.Table, *axes: pa.Table) -> Iterator[pa.Table]:
        for code_column, axis in zip(code_columns.values(), axes):
            tile = tile.drop_columns(code_column).append_column(
                code_column, pc.index_in(tile[code_column], axis["code"])
            )
        for batch in split_by_key(tile, first_column, DECODE_BATCH_SIZE):
            for (name, code_column), axis in zip(code_columns.items(), axes):
                batch = batch.append_column(name, axis["id"].take(batch[code_column]))
            yield batch

    code_block = block_id_for("code", grid_size)
    replica_index = F.col("along")
    replicated_axes = (
        axis.table.withColumn(
            "along", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
        )
        .withColumn("block", block)
        .select("code", "id", "block")
        for axis, block in (
            (first_axis, code_block * grid_size + replica_index),
            (second_axis, replica_index * grid_size + code_block),
        )
    )
    tiled = df.withColumn(
        "block",
        block_id_for(first_column, grid_size) * grid_size
        + block_id_for(second_column, grid_size),
    )
    fields = [
        *df.drop(first_column, second_column).dtypes,
        *((name, "string") for name in code_columns),
    ]
    return apply_per_block(
        decode_tile,
        ", ".join(f"`{name}` {dtype}" for name, dtype in fields),
        grid_size**2,
        tiled,
        *replicated_axes,
    )
