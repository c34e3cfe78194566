"""Approximate nearest neighbour search by inner product, using learned partitions (Dong et al. 2020).

The k-NN graph of a bounded sample is split into balanced partitions (*parts*), and a small network is trained
to predict the parts of a vector's neighbours. Its biases are then adjusted to balance the part sizes. On the
executors, each part is subdivided into *cells* in the same way, using its own sample. A row is indexed under
the most probable cell of its most probable part. A query probes the most probable cells across all parts
and ranks their rows by exact score.

The number of probes needed depends on the data, so it is calibrated: a sample of the queries is searched
by brute force against all rows, and the smallest probe count that reaches the target recall is used.

Indexing and calibration only scan the vectors. The search shuffles them once, into tiles with a bounded
number of rows and queries. Small cells share a tile, and large cells are split across several.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kinrate.llm.learning import SoftmaxNetwork, bounded_sample, uniform_hash
from kinrate.operators.joins import lookup_join
from kinrate.operators.ranking import top_per_group
from kinrate.runtime.scratch import discard, materialize, materialize_and_count
from kinrate.runtime.settings import compute_bound_partition_count

QUERY_BATCH_SIZE = 256
ROUTER_FITS = 2
NEIGHBORHOODS_PER_PART = 3
MATCH_SCHEMA = "query_id long, vec_id long, score double"
MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building and searching an index.

    ``n_parts`` parts are learned from ``sample_size`` rows, and each part's cells from ``cell_sample_size`` rows.
    These counts do not depend on table size, so a small table leaves some cells empty. Recall is measured on
    ``recall_queries`` queries. Routing uses the median vector length, capped at ``max_routed_dimensions``.
    ``router_layers`` sets the widths of a router's hidden layers, which only help with a large sample.
    """

    n_parts: int = 64
    cells_per_part: int = 16
    sample_size: int = 10_000
    cell_sample_size: int = 640
    max_routed_dimensions: int = 2048
    graph_degree: int = 10
    imbalance: float = 0.1
    router_layers: tuple[int, ...] = ()
    target_recall: float = 0.95
    recall_queries: int = 500
    tile_rows: int = 8192
    tile_queries: int = 8192

    def __post_init__(self) -> None:
        for sample_size, n_parts in (
            (self.sample_size, self.n_parts),
            (self.cell_sample_size, self.cells_per_part),
        ):
            min_size = NEIGHBORHOODS_PER_PART * self.graph_degree * n_parts
            if not 0 < min_size <= sample_size:
                raise ValueError(
                    f"cutting a graph into {n_parts} takes a sample of at least {min_size}, not {sample_size}"
                )


@dataclass(frozen=True)
class Router:
    """Two-level classifier that ranks cells by a vector's direction. Cell ids are contiguous within a part."""

    to_parts: SoftmaxNetwork
    to_cells: list[SoftmaxNetwork]
    dimensions: int

    def homes(self, vectors: pa.Array) -> np.ndarray:
        """Return the cell under which each vector is indexed."""
        features = _normalize_rows(_to_matrix(vectors, self.dimensions))
        parts = self.to_parts.logits(features).argmax(axis=1)
        cells = np.empty(len(parts), np.int32)
        for part in np.unique(parts):
            logits = self.to_cells[part].logits(features[parts == part])
            cells[parts == part] = part * logits.shape[1] + logits.argmax(axis=1)
        return cells

    def ranked_cells(self, vectors: pa.Array, cells: np.ndarray) -> np.ndarray:
        """Rank the given cells for each vector by descending probability."""
        features = _normalize_rows(_to_matrix(vectors, self.dimensions))
        by_part = zip(self.to_parts.probabilities(features).T, self.to_cells)
        cell_probs = np.hstack(
            [
                prob[:, None] * network.probabilities(features)
                for prob, network in by_part
            ]
        )
        return cells[np.argsort(-cell_probs[:, cells], axis=1, kind="stable")]


@dataclass(frozen=True)
class NeighborIndex:
    """Approximate nearest neighbour index.

    ``rows`` holds the ``vec_id``, ``embedding`` and ``cell`` of every valid vector. ``sizes`` holds the row
    count of each cell.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    settings: IndexSettings

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return the ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches found per query.

        ``queries`` has the same schema as the indexed table and is cleaned the same way. Rows with the
        query's own id are excluded, ties go to the smaller id, and scores are exact. If ``probes`` is
        omitted, it is first calibrated to the smallest count that reaches the target recall.
        """
        queries = materialize(clean_vectors(queries))
        if probes is None:
            curve = self.recall_curve(queries, k)
            probes = next(
                n
                for n, recall in enumerate(curve, 1)
                if recall >= self.settings.target_recall
            )
        routed = materialize(self.route(queries, probes, k + 1))
        discard(queries)
        return self._best_matches(routed, self.rows, self.sizes, k)

    def route(self, queries: DataFrame, probes: int, min_rows: int = 0) -> DataFrame:
        """Add ``cells``: each query's ``probes`` most probable non-empty cells, extended to cover ``min_rows`` rows."""
        router, sizes = self.router, self.sizes

        def select_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), QUERY_BATCH_SIZE):
                    ranked = router.ranked_cells(
                        batch[start : start + QUERY_BATCH_SIZE], np.flatnonzero(sizes)
                    )
                    rows_before = sizes[ranked].cumsum(axis=1) - sizes[ranked]
                    is_probed = (np.arange(ranked.shape[1]) < probes) | (
                        rows_before < min_rows
                    )
                    offsets = np.append(0, is_probed.sum(axis=1).cumsum())
                    yield pa.ListArray.from_arrays(
                        offsets, ranked[is_probed].astype(np.int32)
                    )

        return queries.withColumn(
            "cells", _apply_nondeterministic_udf(select_cells, "array<int>")
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Compute the exact result that ``search`` approximates, by brute force over all rows."""
        queries = materialize(
            clean_vectors(queries).withColumn("cells", F.array(F.lit(0)))
        )
        return self._best_matches(
            queries,
            self.rows.withColumn("cell", F.lit(0)),
            self.sizes.sum(keepdims=True),
            k,
        )

    def recall_curve(self, queries: DataFrame, k: int) -> list[float]:
        """Estimate recall@k for each probe count, from one to all non-empty cells.

        At most ``recall_queries`` queries are sent to every task, so the indexed rows are not shuffled.
        Only the cells of each query's ``k`` nearest neighbours are collected.
        """
        sample = bounded_sample(
            clean_vectors(queries), self.settings.recall_queries, "vec_id"
        )
        sample = sample.toDF("id", "vector").toArrow().sort_by("id")
        nonempty_cells = np.flatnonzero(self.sizes)
        tile_rows = self.settings.tile_rows

        def search_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in pa.table(batch).to_batches(tile_rows):
                    matches = _search_tile(sample, pa.table(rows), k)
                    cells = rows["cell"].take(
                        pc.index_in(matches["vec_id"], rows["id"])
                    )
                    yield from matches.append_column("cell", cells).to_batches()

        matches = self.rows.toDF("id", "vector", "cell").mapInArrow(
            search_rows, f"{MATCH_SCHEMA}, cell int"
        )
        nearest = _top_k_matches(matches, k).select("query_id", "cell").toArrow()
        if not len(nearest):
            return [1.0] * max(len(nonempty_cells), 1)
        cell_ranks = self.router.ranked_cells(
            sample["vector"].combine_chunks(), nonempty_cells
        ).argsort(axis=1)
        query_idx = pc.index_in(nearest["query_id"], sample["id"]).to_numpy()
        probe_ranks = cell_ranks[
            query_idx, np.searchsorted(nonempty_cells, nearest["cell"].to_numpy())
        ]
        return (
            np.cumsum(np.bincount(probe_ranks, minlength=len(nonempty_cells)))
            / len(nearest)
        ).tolist()

    def _best_matches(
        self, queries: DataFrame, rows: DataFrame, cell_sizes: np.ndarray, k: int
    ) -> DataFrame:
        """Return the top ``k`` rows in each query's ``cells``.

        Consecutive cells are grouped into buckets (the ``shelf`` column) and tiled together.
        """
        buckets = _assign_cell_buckets(cell_sizes, self.settings.tile_rows)
        probed_buckets = F.array_distinct(
            F.transform("cells", lambda cell: _int_array_literal(buckets)[cell])
        )
        queries = queries.withColumn("shelf", F.explode(probed_buckets))
        n_queries = np.zeros(buckets.max() + 1)
        for bucket, count in queries.groupBy("shelf").count().collect():
            n_queries[bucket] = count
        query_blocks = _bucket_block_count(n_queries, self.settings.tile_queries)
        row_blocks = _bucket_block_count(
            np.bincount(buckets, cell_sizes), self.settings.tile_rows
        )
        rows = rows.withColumn("shelf", _int_array_literal(buckets)[F.col("cell")])
        matches = (
            _group_by_tile(
                queries, "query_block", query_blocks, "row_block", row_blocks
            )
            .cogroup(
                _group_by_tile(
                    rows, "row_block", row_blocks, "query_block", query_blocks
                )
            )
            .applyInArrow(
                lambda query_table, row_table: _search_tile(query_table, row_table, k),
                MATCH_SCHEMA,
            )
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by ``vec_id``, keeping the greatest valid ``embedding``.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite
    component. Other columns are ignored. Ids are counted first so that only vectors with duplicate
    ids need to be grouped.
    """
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).dropna(subset=["vec_id"])
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid = vectors.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    duplicate_ids, n_duplicates = materialize_and_count(
        vectors.groupBy("vec_id").count().filter(F.col("count") > 1)
    )
    if not n_duplicates:
        discard(duplicate_ids)
        return valid
    unique, duplicates = (
        lookup_join(valid, duplicate_ids, "vec_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.groupBy("vec_id").agg(F.max("embedding")))


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> NeighborIndex:
    """Index the output of ``clean_vectors``. An empty table gives an index that returns no matches.

    Vectors may differ in length, and missing components are treated as zeros. A very long vector is truncated
    for routing but scored in full, and does not increase the padding of other vectors.
    """
    valid = clean_vectors(vectors)
    n_rows, median_length = valid.agg(
        F.count("*"), F.ceil(F.median(F.size("embedding")))
    ).first()
    dimensions = min(median_length or 1, settings.max_routed_dimensions)
    truncated = valid.withColumn("embedding", F.slice("embedding", 1, dimensions))
    sample = bounded_sample(
        truncated, settings.sample_size, "vec_id", n_rows=n_rows
    ).toArrow()
    part_router = fit_router(
        _to_matrix(sample["embedding"].combine_chunks(), dimensions),
        settings.n_parts,
        settings,
    )
    router = Router(
        part_router,
        _fit_cell_routers(truncated, n_rows, part_router, settings),
        dimensions,
    )
    cell_col = _apply_nondeterministic_udf(
        lambda batches: (pa.array(router.homes(batch)) for batch in batches), "int"
    )
    rows = materialize(valid.withColumn("cell", cell_col))
    cell_sizes = np.zeros(settings.n_parts * settings.cells_per_part, np.int64)
    for cell, size in rows.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    return NeighborIndex(rows, router, cell_sizes, settings)


def _fit_cell_routers(
    vectors: DataFrame,
    n_rows: int,
    part_router: SoftmaxNetwork,
    settings: IndexSettings,
) -> list[SoftmaxNetwork]:
    """Fit one cell router per part on the executors. Only the weights and biases are collected."""
    dimensions = len(part_router.weights[0])

    def predict_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                part_router.logits(
                    _normalize_rows(_to_matrix(batch, dimensions))
                ).argmax(axis=1)
            )

    def fit(sample: pa.Table) -> pa.Table:
        points = _to_matrix(sample["embedding"].combine_chunks(), dimensions)
        network = fit_router(points, settings.cells_per_part, settings)
        return pa.table(
            {
                "part": sample["part"][:1],
                "arrays": [pickle.dumps((network.weights, network.biases))],
            }
        )

    sample_key = uniform_hash("vec_id", F.lit("cells"))
    sampled = vectors.filter(
        sample_key * n_rows < 2 * settings.n_parts * settings.cell_sample_size
    )
    labeled = sampled.withColumn(
        "part", _apply_nondeterministic_udf(predict_parts, "long")
    )
    by_part = labeled.repartition(
        min(settings.n_parts, compute_bound_partition_count(vectors.sparkSession)),
        "part",
    )
    samples = top_per_group(
        by_part, "part", [sample_key], settings.cell_sample_size
    ).groupBy("part")
    networks = [
        fit_router(np.zeros((0, dimensions)), settings.cells_per_part, settings)
    ] * settings.n_parts
    for part, pickled_params in samples.applyInArrow(
        fit, "part long, arrays binary"
    ).collect():
        networks[part] = SoftmaxNetwork(*pickle.loads(pickled_params))
    return networks


def fit_router(
    sample: np.ndarray, n_parts: int, settings: IndexSettings
) -> SoftmaxNetwork:
    """Partition the sample's k-NN graph and train a network to predict the parts of each point and its neighbours.

    Rows are indexed by the network's predictions, so it is refitted with those predictions as labels.
    Duplicate vectors cannot be separated and count once. An empty sample is treated as one point at the origin.
    """
    sample = (
        np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
    )
    neighbors = build_knn_graph(
        sample, min(settings.graph_degree, max(len(sample) - 1, 1))
    )
    parts = balanced_partition(neighbors, n_parts, settings.imbalance)
    features = _normalize_rows(sample)
    mean = features.mean(axis=0)
    scale = features.var(axis=0).mean() ** 0.5 + 1e-3
    for _ in range(ROUTER_FITS):
        labels = np.column_stack([parts, parts[neighbors]])
        targets = (
            _count_node_parts(
                np.repeat(np.arange(len(sample)), labels.shape[1]),
                labels.ravel(),
                n_parts,
            )
            / labels.shape[1]
        )
        network = SoftmaxNetwork.fit(
            (features - mean) / scale, targets, settings.router_layers, 200, rate=0.01
        )
        network.weights[0] /= scale
        network.biases[0] -= mean @ network.weights[0]
        network.biases[-1] += fit_balancing_biases(
            network.logits(features), settings.imbalance
        )
        parts = network.logits(features).argmax(axis=1)
    return network


def fit_balancing_biases(
    logits: np.ndarray, imbalance: float, steps: int = 60
) -> np.ndarray:
    """Fit a logit bias for each part so that points are assigned roughly evenly across parts."""
    n_points, n_parts = logits.shape
    biases = np.zeros(n_parts, np.float32)
    for step in range(steps):
        loads = (
            np.bincount((logits + biases).argmax(axis=1), minlength=n_parts) + 1
        ) / (n_points / n_parts + 1)
        if np.abs(loads - 1).max() <= imbalance:
            break
        biases -= 0.3 * (1 - step / steps) * np.log(loads)
    return biases


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the row indices of each point's ``degree`` nearest neighbours, excluding itself."""
    points = (points / (np.abs(points).max() or 1)).astype(np.float32)
    neighbors = []
    for start in range(0, len(points), QUERY_BATCH_SIZE):
        scores = points[start : start + QUERY_BATCH_SIZE] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbors.append(np.argpartition(scores, -degree, axis=1)[:, -degree:].copy())
    return np.concatenate(neighbors)


def balanced_partition(
    neighbors: np.ndarray, n_parts: int, imbalance: float, n_iterations: int = 40
) -> np.ndarray:
    """Assign each node to a part, keeping the edge cut small and part sizes within ``imbalance`` of the mean.

    Recursive bisection along diffusion coordinates gives equal-sized parts. Size-constrained label propagation
    (Ugander and Backstrom 2013) then moves nodes to the part that holds most of their neighbours.
    """
    n_nodes, degree = neighbors.shape
    rng = np.random.default_rng(0)
    src = np.repeat(np.arange(n_nodes), degree)
    dst = neighbors.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])

    coordinates = rng.normal(size=(n_nodes, 64)).astype(np.float32)
    for _ in range(8):
        coordinates = (coordinates + 3 * coordinates[neighbors].mean(axis=1)) / 4
    parts = np.empty(n_nodes, np.int64)
    for part, nodes in enumerate(
        _bisect_recursively(coordinates, np.arange(n_nodes), n_parts)
    ):
        parts[nodes] = part

    max_size = math.ceil((1 + imbalance) * n_nodes / n_parts)
    min_size = int((1 - imbalance) * n_nodes / n_parts)
    for _ in range(n_iterations):
        neighbor_counts = _count_node_parts(src, parts[dst], n_parts)
        gains = neighbor_counts.max(axis=1) - neighbor_counts[np.arange(n_nodes), parts]
        # Move only a random half per iteration to keep neighbours from oscillating between parts.
        candidates = np.flatnonzero((gains > 0) & (rng.random(n_nodes) < 0.5))
        sizes = np.bincount(parts, minlength=n_parts)
        for node in candidates[np.argsort(-gains[candidates], kind="stable")]:
            source = parts[node]
            target = neighbor_counts[node].argmax()
            if sizes[target] < max_size and sizes[source] > min_size:
                parts[node] = target
                sizes[source] -= 1
                sizes[target] += 1
    return parts


def _bisect_recursively(
    coordinates: np.ndarray, nodes: np.ndarray, n_parts: int
) -> Iterator[np.ndarray]:
    if n_parts == 1 or len(nodes) < 2:
        yield nodes
        return
    centred = coordinates[nodes] - coordinates[nodes].mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    ordered = nodes[np.argsort(centred @ principal_axis, kind="stable")]
    split = len(nodes) * (n_parts // 2) // n_parts
    yield from _bisect_recursively(coordinates, ordered[:split], n_parts // 2)
    yield from _bisect_recursively(coordinates, ordered[split:], n_parts - n_parts // 2)


def _count_node_parts(nodes: np.ndarray, parts: np.ndarray, n_parts: int) -> np.ndarray:
    """Count the occurrences of each (node, part) pair."""
    return np.bincount(
        nodes * n_parts + parts, minlength=(nodes.max() + 1) * n_parts
    ).reshape(-1, n_parts)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``dimensions``."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit root mean square, avoiding overflow."""
    tiny = np.finfo(float).tiny
    matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), tiny)
    return (
        matrix
        / np.sqrt(np.maximum((matrix * matrix).mean(axis=1, keepdims=True), tiny))
    ).astype(np.float32)


def _apply_nondeterministic_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Column:
    """Apply ``func`` to ``embedding`` as an Arrow UDF.

    The UDF is marked nondeterministic so that the optimizer does not evaluate it again for a filter.
    """

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    return F.arrow_udf(apply_to_batches, return_type).asNondeterministic()("embedding")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each query, with their ``rank``."""
    return top_per_group(matches, "query_id", [F.desc("score"), "vec_id"], k)


def _int_array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.astype(int).tolist())), "array<int>")


def _assign_cell_buckets(cell_sizes: np.ndarray, tile_rows: int) -> np.ndarray:
    """Assign cells to buckets in order, starting a new bucket when the current one would exceed ``tile_rows``."""
    buckets = np.empty(len(cell_sizes), np.int64)
    bucket = 0
    bucket_size = 0
    for cell, size in enumerate(cell_sizes):
        if bucket_size and bucket_size + size > tile_rows:
            bucket, bucket_size = bucket + 1, 0
        buckets[cell], bucket_size = bucket, bucket_size + size
    return buckets


def _bucket_block_count(counts: np.ndarray, block_size: int) -> Column:
    """Return a column with the number of blocks that each row's bucket is split into."""
    return _int_array_literal(np.maximum(np.ceil(counts / block_size), 1))[
        F.col("shelf")
    ]


def _group_by_tile(
    df: DataFrame,
    own_axis: str,
    own_blocks: Column,
    other_axis: str,
    other_blocks: Column,
) -> GroupedData:
    """Group by tile, hashing each row to one block on its own axis and replicating it across the other axis."""
    tile_keys = ("tile_shelf", "query_block", "row_block")
    replicated = df.select(
        F.col("shelf").alias("tile_shelf"),
        F.pmod(F.xxhash64("vec_id"), own_blocks).cast("int").alias(own_axis),
        F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(other_axis),
        F.col("vec_id").alias("id"),
        F.col("embedding").alias("vector"),
        *df.drop("shelf", "vec_id", "embedding").columns,
    )
    return replicated.repartition(
        compute_bound_partition_count(df.sparkSession), *tile_keys
    ).groupBy(*tile_keys)


def _search_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return at least the top ``k`` rows for each query in a tile. Queries without ``cells`` probe every cell."""
    pairs = product(_group_by_length(queries), _group_by_length(rows))
    return pa.concat_tables(
        [
            MATCH_ARROW_SCHEMA.empty_table(),
            *(matches for pair in pairs for matches in _search(*pair, k)),
        ]
    )


def _group_by_length(vectors: pa.Table) -> list[pa.Table]:
    """Split vectors into groups whose lengths differ by less than a factor of two, to limit padding."""
    log_lengths = np.ceil(np.log2(pc.list_value_length(vectors["vector"]).to_numpy()))
    return [
        vectors.filter(log_lengths == log_length).combine_chunks()
        for log_length in np.unique(log_lengths)
    ]


def _search(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[pa.Table]:
    dimensions = min(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, rows)
    )
    row_ids = rows["id"].to_numpy()
    cells = rows["cell"].to_numpy()
    row_vecs = _to_matrix(rows["vector"].combine_chunks(), dimensions)
    keep_idx = _limit_duplicates(row_ids, np.column_stack([row_vecs, cells]), k + 1)
    keep_idx = keep_idx[np.argsort(cells[keep_idx], kind="stable")]
    row_ids, cells, row_vecs = row_ids[keep_idx], cells[keep_idx], row_vecs[keep_idx]
    for batch in queries.to_batches(QUERY_BATCH_SIZE):
        query_ids, query_vecs = batch["id"].to_numpy(), _to_matrix(
            batch["vector"], dimensions
        )
        approx_scores = (
            _score_probed_cells(query_vecs, batch["cells"], row_vecs, cells)
            if "cells" in batch.schema.names
            else query_vecs @ row_vecs.T
        )
        query_idx, row_idx = _select_candidates(
            approx_scores,
            np.abs(query_vecs).sum(axis=1) * np.abs(row_vecs).max() * dimensions,
            k + 1,
        )
        is_not_self = query_ids[query_idx] != row_ids[row_idx]
        query_idx, row_idx = query_idx[is_not_self], row_idx[is_not_self]
        # Sum in a fixed order so that identical vectors get identical scores regardless of tile or position.
        scores = sum(
            left[query_idx] * right[row_idx]
            for left, right in zip(query_vecs.T, row_vecs.T)
        )
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield pa.table(
            [query_ids[query_idx[top_k]], row_ids[row_idx[top_k]], scores[top_k]],
            schema=MATCH_ARROW_SCHEMA,
        )


def _limit_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the row indices of the ``max_copies`` smallest ids for each distinct vector.

    Duplicates with larger ids would always lose the tie-break to these rows.
    """
    group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    return order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_copies
    ]


def _score_probed_cells(
    query_vecs: np.ndarray, probes: pa.Array, row_vecs: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Score each query against the rows in its probed cells by matrix multiplication.

    Rows must be sorted by cell. Rows in unprobed cells score negative infinity.
    """
    scores = np.full((len(query_vecs), len(row_vecs)), -np.inf)
    tile_cells, starts, counts = np.unique(cells, return_index=True, return_counts=True)
    probed_cells = probes.flatten().to_numpy()
    query_idx = np.repeat(np.arange(len(query_vecs)), probes.value_lengths().to_numpy())
    in_tile = np.isin(probed_cells, tile_cells)
    probe_mask = np.zeros((len(tile_cells), len(query_vecs)), bool)
    probe_mask[
        np.searchsorted(tile_cells, probed_cells[in_tile]), query_idx[in_tile]
    ] = True
    for query_mask, start, end in zip(probe_mask, starts, starts + counts):
        scores[query_mask, start:end] = query_vecs[query_mask] @ row_vecs[start:end].T
    return scores


def _select_candidates(
    scores: np.ndarray, magnitudes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of possible top ``k`` matches, ordered by query.

    The threshold allows for floating-point rounding error in the matrix multiplication.
    """
    kth = max(scores.shape[1] - k, 0)
    thresholds = (
        np.partition(scores, kth, axis=1)[:, kth] - 4 * np.finfo(float).eps * magnitudes
    )
    return np.nonzero(~(scores < np.maximum(thresholds, np.finfo(float).min)[:, None]))
