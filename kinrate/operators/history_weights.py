"""Correlate each requested owner with every owner in the requester's history, without shuffling a row per pair.

Each pair request is routed to the block of its smaller owner, where the pair's co-ratings are co-located. Most pairs
have no co-ratings, so few results are shuffled on to the requester's block, where they are joined to the history.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.operators.blocks import (
    block_count,
    block_id_for,
    explode_lists,
    apply_per_block,
    co_partition_tables,
)
from kinrate.operators.correlation import hot_pair_sums, sum_meetings, weight
from kinrate.operators.joins import measure_key_skew, lookup_join
from kinrate.operators.matrix import CELL_KEY, HistoryMatrix
from kinrate.operators.pairing import build_cooccurrence_lists
from kinrate.operators.sets import OWNERS
from kinrate.runtime.settings import hot_key_rows

REQUESTED_IS_SMALLER = (
    "size < neighbor_size OR size = neighbor_size AND owner < neighbor"
)
PAIR_REQUEST_COLUMNS = ("member", "host", "guest", "host_is_asked")
PAIR_RESULT_SCHEMA = (
    "member long, host long, guest long, host_is_asked boolean, "
    "n_common long, sum_xy double, sum_xx double, sum_yy double"
)
WEIGHTED_SCHEMA = "owner long, member long, neighbor long, stars double, owner_mean double, neighbor_mean double, correlation double"


def correlate_with_histories(
    matrix: HistoryMatrix, asked: DataFrame, candidates: DataFrame
) -> DataFrame | None:
    """Return ``candidates`` as ``WEIGHTED_SCHEMA`` rows; ``correlation`` is null for owners with no common member.

    Candidates pair each requested cell in ``asked`` with every ``neighbor`` in its member's history. All members
    must be light. Returns None if there are no candidates, or if a skewed member or owner would overload its block.
    """
    spark = asked.sparkSession
    limit = hot_key_rows(spark)
    rows_per_user = asked.groupBy("user_id").agg(F.sum("reach").alias("n_rows"))
    n_candidates, max_per_user = rows_per_user.agg(
        F.sum("n_rows"), F.max("n_rows")
    ).first()
    if not n_candidates or max_per_user > limit:
        return None
    pair_requests = candidates.filter("owner != neighbor").selectExpr(
        "member",
        f"if({REQUESTED_IS_SMALLER}, owner, neighbor) AS host",
        f"if({REQUESTED_IS_SMALLER}, neighbor, owner) AS guest",
        f"{REQUESTED_IS_SMALLER} AS host_is_asked",
        f"least(size, neighbor_size) > {limit} AS is_hot",
    )
    non_hot_requests = pair_requests.filter("NOT is_hot").select(*PAIR_REQUEST_COLUMNS)
    if not measure_key_skew(non_hot_requests, "host").is_even:
        return None
    results = _compute_sums_by_host(matrix, non_hot_requests, n_candidates)
    if matrix.owners.has_hot:
        pair_columns = dict(
            zip(OWNERS, (F.least("host", "guest"), F.greatest("host", "guest")))
        )
        hot_pairs = pair_requests.filter("is_hot").withColumns(pair_columns)
        hot_pairs = lookup_join(
            hot_pairs, hot_pair_sums(matrix).drop("host"), OWNERS, "inner"
        )
        results = results.unionByName(hot_pairs.select(*results.columns))
    results = results.select(
        "member",
        F.expr("if(host_is_asked, host, guest)").alias("owner"),
        F.expr("if(host_is_asked, guest, host)").alias("neighbor"),
        weight().alias("correlation"),
    )
    requesters = asked.select("user_id").distinct()
    histories = lookup_join(
        matrix.histories, requesters, "user_id", "left_semi", may_be_hot=False
    )
    n_blocks = block_count(spark, 4 * (n_candidates + matrix.members.n_cells))
    histories = histories.selectExpr(
        "member", "owner AS neighbor", "stars", "mean AS neighbor_mean"
    )
    inputs = (asked.select(*CELL_KEY, "owner_mean", "reach"), histories, results)
    asked, histories, results = (
        df.withColumn("block", block_id_for("member", n_blocks)) for df in inputs
    )
    return apply_per_block(
        _join_sums_to_histories,
        WEIGHTED_SCHEMA,
        n_blocks,
        asked,
        histories,
        optional=results,
    )


def _compute_sums_by_host(
    matrix: HistoryMatrix, questions: DataFrame, n_requests: int
) -> DataFrame:
    """Return the pair requests whose owners share a member, with each pair's ``SUM_COLUMNS``."""
    members = matrix.members
    n_blocks = block_count(
        questions.sparkSession,
        2 * (members.n_light_pairs + members.n_cells) + 3 * n_requests,
    )
    cooccurrences = build_cooccurrence_lists(matrix, "deviation").withColumnRenamed(
        "owner_1", "host"
    )
    inputs = (
        df.withColumn("block", block_id_for("host", n_blocks))
        for df in (cooccurrences, questions)
    )
    return apply_per_block(_compute_block_sums, PAIR_RESULT_SCHEMA, n_blocks, *inputs)


def _compute_block_sums(meetings: pa.Table, questions: pa.Table) -> Iterator[pa.Table]:
    n_rows = (
        pc.sum(pc.list_value_length(meetings["owner_2"])).as_py() + questions.num_rows
    )
    for cooccurrences, requests in co_partition_tables(
        "host", n_rows, meetings.drop_columns("block"), questions.drop_columns("block")
    ):
        if cooccurrences.num_rows and requests.num_rows:
            sums = sum_meetings(
                explode_lists(cooccurrences).rename_columns({"host": "owner_1"})
            )
            guests = pc.if_else(
                pc.equal(sums["host"], sums["owner_1"]),
                sums["owner_2"],
                sums["owner_1"],
            )
            sums = sums.append_column("guest", guests)
            results = requests.join(
                sums, ["host", "guest"], join_type="inner", use_threads=False
            )
            yield results.sort_by([("host", "ascending"), ("member", "ascending")])


def _join_sums_to_histories(
    asked: pa.Table, histories: pa.Table, answers: pa.Table
) -> Iterator[pa.Table]:
    n_rows = pc.sum(asked["reach"]).as_py()
    inputs = (
        table.drop_columns("block")
        for table in (asked.drop_columns("reach"), histories, answers)
    )
    for cells, ratings, correlations in co_partition_tables("member", n_rows, *inputs):
        if cells.num_rows:
            candidates = cells.join(
                ratings, "member", join_type="inner", use_threads=False
            )
            yield candidates.join(
                correlations,
                [*CELL_KEY, "neighbor"],
                join_type="left outer",
                use_threads=False,
            )
