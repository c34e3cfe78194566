"""Matrix cells partitioned so that member biases can be refitted repeatedly without shuffling the cells.

Members are partitioned into *blocks* and owners into the same number of *strips*. A *tile* holds the cells of one
block and one strip, and is bucketed by block. Blocks and strips use the same owner order within a tile, so an
owner vector is shuffled as one array per tile, without keys, like the factors in blocked alternating least squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from kinrate.operators.blocks import (
    block_count,
    block_id_for,
    deserialize_tables,
    apply_per_block,
    run_bounds,
    split_by_key,
    serialize_table,
)
from kinrate.operators.matrix import CELL_KEY, Matrix
from kinrate.runtime.scratch import materialize_bucketed

TILES_SCHEMA = "block int, strip int, n_owners int, parcel binary"


@dataclass(frozen=True)
class MemberFits:
    """Computes per-member *fits*: regularized means of cell values, ``sum(values) / (cell count + penalty)``.

    Methods that take ``owners`` expect the output of ``residuals``, ideally bucketed by ``strip``.
    """

    tiles: DataFrame
    n_blocks: int
    mean: float | None
    penalty: float

    @classmethod
    def store(cls, matrix: Matrix, mean: float | None, penalty: float) -> MemberFits:
        cells = matrix.cells.select(*CELL_KEY, F.col("stars").cast("double"))
        n_blocks = block_count(
            cells.sparkSession, len(cells.columns) * matrix.members.n_cells
        )
        keyed_cells = cells.withColumns(
            {
                "block": block_id_for("member", n_blocks),
                "strip": block_id_for("owner", n_blocks),
            }
        )
        tiles = apply_per_block(_split_into_tiles, TILES_SCHEMA, n_blocks, keyed_cells)
        return cls(
            materialize_bucketed(tiles, "block", n_buckets=n_blocks),
            n_blocks,
            mean,
            penalty,
        )

    def residuals(self) -> DataFrame:
        """Return each ``owner`` with its ``strip``, ``size``, ``residual`` and the ``blocks`` of its members.

        The ``residual`` is the sum of the owner's mean-centered stars after subtracting each member's fit.
        """
        mean, penalty = self.mean, self.penalty

        def compute_partial_residuals(tiles: pa.Table) -> pa.Table:
            cells = _deserialize_cells(tiles, "owner", "stars", "strip", "block")
            centered = cells["stars"] - mean
            residuals = (
                centered
                - _compute_member_fits(cells, centered, penalty)[cells["member_place"]]
            )
            bounds = run_bounds(cells["owner_place"])
            owner, strip, block = (
                cells[name][bounds[:-1]] for name in ("owner", "strip", "block")
            )
            partials = {
                "size": np.diff(bounds),
                "residual": np.bincount(cells["owner_place"], residuals),
            }
            return pa.table(
                {"owner": owner, "strip": strip, "source": block, **partials}
            )

        def merge_partial_residuals(partials: pa.Table) -> Iterator[pa.Table]:
            by_owner = partials.group_by(["owner", "strip"], use_threads=False)
            totals = by_owner.aggregate(
                [("source", "list"), ("size", "sum"), ("residual", "sum")]
            )
            yield totals.rename_columns(
                {
                    "source_list": "blocks",
                    "size_sum": "size",
                    "residual_sum": "residual",
                }
            )

        schema = "owner long, strip int, size long, residual double"
        partials = self.tiles.groupBy("block").applyInArrow(
            compute_partial_residuals, f"{schema}, source int"
        )
        partials = partials.withColumn("block", F.col("strip"))
        return apply_per_block(
            merge_partial_residuals,
            f"{schema}, blocks array<int>",
            self.n_blocks,
            partials,
        )

    def with_absorbed(self, owners: DataFrame, column: str) -> DataFrame:
        """Fit each member to the owners' ``column`` and add ``absorbed``, the sum of those fits per owner."""
        penalty = self.penalty

        def compute_partial_sums(tiles: pa.Table, vector: pa.Table) -> pa.Table:
            cells = _deserialize_cells(tiles)
            fits = _compute_member_fits(
                cells, _joined(vector, "strip")[cells["owner_place"]], penalty
            )
            sums = np.bincount(cells["owner_place"], fits[cells["member_place"]])
            layout = tiles.drop_columns("parcel").sort_by("strip")
            arrays = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(layout["n_owners"].to_numpy())), sums
            )
            return layout.select(["block", "strip"]).append_column("values", arrays)

        def merge_partial_sums(strip_owners: pa.Table, sums: pa.Table) -> pa.Table:
            _, row_indices = _build_routing_index(strip_owners)
            return strip_owners.append_column(
                "absorbed", pa.array(np.bincount(row_indices, _joined(sums, "block")))
            )

        sums = self._beside_tiles(owners, column).applyInArrow(
            compute_partial_sums, "block int, strip int, values array<double>"
        )
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in [*owners.dtypes, ("absorbed", "double")]
        )
        return (
            owners.groupBy("strip")
            .cogroup(sums.groupBy("strip"))
            .applyInArrow(merge_partial_sums, schema)
        )

    def biases(self, owners: DataFrame, column: str) -> DataFrame:
        """Return each ``member`` with its ``member_bias``, fitted to stars minus the mean and the owners' ``column``."""
        mean, penalty = self.mean, self.penalty

        def fit_block_biases(tiles: pa.Table, vector: pa.Table) -> pa.Table:
            cells = _deserialize_cells(tiles, "member", "stars")
            fits = _compute_member_fits(
                cells,
                cells["stars"] - mean - _joined(vector, "strip")[cells["owner_place"]],
                penalty,
            )
            members = np.empty(len(fits), np.int64)
            members[cells["member_place"]] = cells["member"]
            return pa.table({"member": members, "member_bias": fits})

        return self._beside_tiles(owners, column).applyInArrow(
            fit_block_biases, "member long, member_bias double"
        )

    def _beside_tiles(self, owners: DataFrame, column: str) -> PandasCogroupedOps:
        """Cogroup the tiles by block with the owners' ``column``, packed as one ``values`` array per tile."""

        def pack_tile_values(strip_owners: pa.Table) -> pa.Table:
            blocks, row_indices = _build_routing_index(strip_owners)
            bounds = run_bounds(blocks)
            arrays = pa.ListArray.from_arrays(
                bounds, strip_owners[column].to_numpy()[row_indices]
            )
            strips = pa.repeat(strip_owners["strip"][0], len(arrays))
            return pa.table(
                {"block": blocks[bounds[:-1]], "strip": strips, "values": arrays}
            )

        schema = f"block int, strip int, values array<{dict(owners.dtypes)[column]}>"
        vector = (
            owners.select("owner", "strip", "blocks", column)
            .groupBy("strip")
            .applyInArrow(pack_tile_values, schema)
        )
        return self.tiles.groupBy("block").cogroup(vector.groupBy("block"))


def _split_into_tiles(cells: pa.Table) -> Iterator[pa.Table]:
    """Index a block's owners (by strip, then code) and members, and yield one serialized tile per strip."""
    cells = cells.sort_by([(name, "ascending") for name in ("strip", *CELL_KEY)])
    for key in CELL_KEY:
        cells = cells.append_column(
            f"{key}_place", cells[key].combine_chunks().dictionary_encode().indices
        )
    for tile in split_by_key(cells, "strip"):
        tile_columns = {
            "n_owners": [pc.count_distinct(tile["owner"]).as_py()],
            "parcel": [serialize_table(tile)],
        }
        yield pa.table(
            {"block": tile["block"][:1], "strip": tile["strip"][:1], **tile_columns}
        )


def _deserialize_cells(tiles: pa.Table, *columns: str) -> dict[str, np.ndarray]:
    cells = deserialize_tables(
        tiles.sort_by("strip")["parcel"], ["owner_place", "member_place", *columns]
    )
    return {name: cells[name].to_numpy() for name in cells.column_names}


def _compute_member_fits(
    cells: dict[str, np.ndarray], values: np.ndarray, penalty: float
) -> np.ndarray:
    return np.bincount(cells["member_place"], values) / (
        np.bincount(cells["member_place"]) + penalty
    )


def _build_routing_index(owners: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the block id and owner row index of every value that a strip exchanges, in array order."""
    owner_order = np.argsort(owners["owner"].to_numpy())
    block_lists = owners["blocks"].combine_chunks().take(owner_order)
    blocks = block_lists.flatten().to_numpy()
    block_order = np.argsort(blocks, kind="stable")
    return (
        blocks[block_order],
        owner_order[pc.list_parent_indices(block_lists).to_numpy()[block_order]],
    )


def _joined(arrays: pa.Table, sort_key: str) -> np.ndarray:
    return (
        pc.list_flatten(arrays.sort_by(sort_key)["values"])
        .to_numpy()
        .astype(np.float64)
    )
