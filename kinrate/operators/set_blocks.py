"""Block-wise Arrow versions of the shuffle-heavy set similarity join steps, for inputs too large for one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.operators.blocks import (
    top_k_rows,
    block_id_for,
    apply_per_block,
    apply_per_key,
    run_bounds,
)

ENTRY_COLUMNS = ("owner", "remaining", "size", "parity")


def filter_shared_links(links: DataFrame, n_blocks: int) -> DataFrame:
    """Keep links whose ``member`` occurs more than once, adding its frequency as ``reach``.

    ``member`` must have no hot keys. Members are re-encoded as small integers, which compress better
    than hashes. ``is_hot`` passes through.
    """

    def count_and_filter_members(block: pa.Table) -> Iterator[pa.Table]:
        _, indices, counts = np.unique(
            block["member"].to_numpy(), return_inverse=True, return_counts=True
        )
        columns = {
            "member": indices * n_blocks + block["block"][0].as_py(),
            "reach": counts[indices],
        }
        yield pa.table(
            {"owner": block["owner"], "is_hot": block["is_hot"], **columns}
        ).filter(counts[indices] > 1)

    blocked = links.withColumn("block", block_id_for("member", n_blocks))
    return apply_per_block(
        count_and_filter_members,
        "owner long, is_hot boolean, member long, reach long",
        n_blocks,
        blocked,
    )


def rank_within_sets(links: DataFrame, sets: DataFrame, n_blocks: int) -> DataFrame:
    """Add each link's rank in its set (most frequent member first) as ``remaining``, plus the set's size and parity."""

    def rank_block(block: pa.Table, owners: pa.Table) -> Iterator[pa.Table]:
        rows = top_k_rows(
            block, "owner", block["reach"].to_numpy(), "member", block.num_rows
        )
        set_stats = owners.take(
            pc.index_in(rows["owner"], owners["owner"].combine_chunks())
        )
        rows = rows.rename_columns({"rank": "remaining"})
        yield rows.append_column("size", set_stats["size"]).append_column(
            "parity", set_stats["parity"]
        )

    schema = ", ".join(f"{name} long" for name in ("member", "reach", *ENTRY_COLUMNS))
    blocked_inputs = (
        df.withColumn("block", block_id_for("owner", n_blocks)) for df in (links, sets)
    )
    return apply_per_block(rank_block, schema, n_blocks, *blocked_inputs)


def join_entries_on_member(
    entries: DataFrame, left_filter: Column, n_blocks: int
) -> DataFrame:
    """Self-join entries on ``member``, applying ``left_filter`` to the left side.

    Columns are suffixed ``_1`` and ``_2``. Each member's entries are collected into one row, so groups must be small.
    """

    def collect_entries(table: pa.Table) -> pa.Table:
        offsets = pa.array(run_bounds(table["member"].to_numpy()), pa.int32())
        return pa.table(
            {
                name: pa.ListArray.from_arrays(offsets, table[name].combine_chunks())
                for name in ENTRY_COLUMNS
            }
        )

    schema = ", ".join(f"{name} array<long>" for name in ENTRY_COLUMNS)
    grouped = apply_per_key(
        collect_entries,
        schema,
        n_blocks,
        entries.select("member", *ENTRY_COLUMNS),
        "member",
    )
    left = (
        grouped.select(F.arrays_zip(*ENTRY_COLUMNS).alias("mates"))
        .select("mates", F.inline("mates"))
        .filter(left_filter)
    )
    left_columns = (F.col(name).alias(f"{name}_1") for name in ENTRY_COLUMNS)
    return left.select(
        *left_columns, F.inline("mates").alias(*(f"{name}_2" for name in ENTRY_COLUMNS))
    )
