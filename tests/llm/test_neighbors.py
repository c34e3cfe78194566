"""Tests for nearest neighbour search against a brute-force reference, using stored and synthetic vectors."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrate.llm import neighbors
from kinrate.llm.neighbors import IndexSettings, build_index
from kinrate.llm.queries import nearest_neighbors
from kinrate.llm.tables import SCHEMAS
from tests.llm.corpus import get_dataset_dir, read_dataset_table, write_corpus
from tests.support import assert_same_rows, create_dataframe


def reference_nearest_neighbors(vectors, query_ids, k):
    def get_top_k(query_id):
        scores = (
            (-math.fsum(np.float64(vectors[query_id]) * candidate), i)
            for i, candidate in vectors.items()
            if i != query_id
        )
        return [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]

    return [row for query_id in query_ids for row in get_top_k(query_id)]


def generate_clustered_vectors(n_points, n_clusters=16):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(n_clusters, 12))[np.arange(n_points) % n_clusters]
    points += 0.15 * rng.normal(size=points.shape)
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def frame(spark, vectors):
    return create_dataframe(
        spark,
        [(i, vector.tolist()) for i, vector in vectors.items()],
        SCHEMAS["embeddings"],
    )


def test_recall_and_scores_on_stored_vectors(spark):
    vectors = dict(
        read_dataset_table("embeddings")[["vec_id", "embedding"]].itertuples(
            index=False
        )
    )
    expected = reference_nearest_neighbors(
        vectors, [i for i in vectors if i % 20 == 0], 20
    )
    actual = sorted(nearest_neighbors(spark, get_dataset_dir()).collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    exact_scores = [
        np.float64(vectors[row.query_id]) @ np.float64(vectors[row.vec_id])
        for row in actual
    ]
    np.testing.assert_allclose([row.score for row in actual], exact_scores, rtol=1e-13)


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = neighbors.build_knn_graph(generate_clustered_vectors(1600), 10)
    partition_ids = neighbors.balanced_partition(graph, 8, imbalance=0.1)
    assert (
        180 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 221
    )
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_router_distributes_unseen_rows_evenly():
    points = np.random.default_rng(3).normal(size=(20_000, 32)).astype(np.float32)
    sample_with_duplicates = np.concatenate(
        [points[:4000], points[:1].repeat(2000, axis=0)]
    )
    router = neighbors.fit_router(sample_with_duplicates, 16, IndexSettings())
    sizes = np.bincount(
        router.logits(neighbors._normalize_rows(points[4000:])).argmax(axis=1),
        minlength=16,
    )
    assert 750 < sizes.min() and sizes.max() < 1250


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(generate_clustered_vectors(1600)))
    index = build_index(
        frame(spark, vectors),
        IndexSettings(n_parts=16, cells_per_part=1, sample_size=800),
    )
    queries_df = frame(spark, vectors).filter("vec_id % 33 = 0")
    assert index.rows.count() == len(vectors)
    expected = {
        row[::2] for row in reference_nearest_neighbors(vectors, range(0, 1600, 33), 5)
    }
    recall = len(
        {row[::2] for row in index.search(queries_df, 5, probes=2).collect()} & expected
    ) / len(expected)
    assert recall == index.recall_curve(queries_df, 5)[1] > 0.95


def test_duplicate_heavy_cell_is_tiled_and_ties_break_by_smallest_id(cramped):
    points = generate_clustered_vectors(240)
    points[::3] = points[0]
    vectors = dict(zip(np.random.default_rng(2).permutation(240).tolist(), points))
    embeddings_df = frame(cramped, vectors).withColumns(
        {"part": F.lit("mine"), "score": F.lit("mine")}
    )
    index = build_index(
        embeddings_df,
        IndexSettings(n_parts=4, tile_rows=25, tile_queries=7, target_recall=1.0),
    )
    assert_same_rows(
        index.search(embeddings_df.filter("vec_id % 10 = 0"), 6),
        reference_nearest_neighbors(vectors, range(0, 240, 10), 6),
    )


def test_recall_curve_matches_search_recall_at_same_probe_count(cramped):
    vectors = dict(
        enumerate(np.random.default_rng(4).normal(size=(400, 8)).astype(np.float32))
    )
    index = build_index(
        frame(cramped, vectors).repartition(3), IndexSettings(3, 2, tile_rows=50)
    )
    queries_df = frame(cramped, vectors).filter("vec_id % 10 = 0")
    expected = reference_nearest_neighbors(vectors, range(0, 400, 10), 5)
    assert_same_rows(index.exact_search(queries_df, 5), expected)
    curve = index.recall_curve(queries_df, 5)
    for probes in (1, 3):
        actual = {row[::2] for row in index.search(queries_df, 5, probes).collect()}
        assert curve[probes - 1] == len(actual & {row[::2] for row in expected}) / len(
            expected
        )
    assert curve[0] < curve[2] <= curve[-1] == 1


def test_duplicate_id_keeps_max_valid_vector(cramped):
    rows = [
        (1, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [math.inf, 0.0]),
        (2, [0.5]),
        (3, None),
        (3, [0.0]),
        (None, [1.0]),
    ]
    valid_df = neighbors.clean_vectors(
        create_dataframe(cramped, rows, SCHEMAS["embeddings"])
    )
    assert (
        dict(valid_df.collect()) == {1: [2.0, 0.0], 2: [0.5]} and valid_df.count() == 2
    )


def test_invalid_vectors_are_excluded(spark, tmp_path):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0, 0.0]),
        (2, [-1.0, -1.0]),
        (3, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = (
        valid_rows
        + [(None, [9.0, 9.0])]
        + [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    )
    neighbors_df = nearest_neighbors(spark, write_corpus(tmp_path, embeddings=rows))
    assert_same_rows(neighbors_df, [(0, 1, 1, 3.0), (0, 2, 3, 3.0), (0, 3, 2, -3.0)])


def test_default_index_reaches_high_recall_scanning_small_fraction_of_clustered_rows(
    compiled,
):
    points = generate_clustered_vectors(20_000, n_clusters=300)
    embeddings_df = frame(compiled, dict(enumerate(points)))
    index = build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert len(index.sizes) == 1024 and np.count_nonzero(index.sizes) > 900

    scores = np.float64(points[::20]) @ points.T
    scores[np.arange(len(scores)), np.arange(0, len(points), 20)] = -np.inf
    expected = {
        (20 * n, int(i))
        for n, top_ids in enumerate(np.argpartition(-scores, 20)[:, :20])
        for i in top_ids
    }
    probes = next(
        n
        for n, recall in enumerate(index.recall_curve(queries_df, 20), 1)
        if recall >= 0.95
    )
    assert len(
        {row[::2] for row in index.search(queries_df, 20, probes).collect()} & expected
    ) > 0.9 * len(expected)
    n_scored = [
        index.sizes[row.cells].sum()
        for row in index.route(queries_df, probes).collect()
    ]
    assert np.mean(n_scored) < 0.05 * len(points)


def test_oversized_vector_is_fully_scored_without_padding_other_vectors(spark):
    vectors = dict(enumerate(generate_clustered_vectors(2000)))
    vectors |= {
        0: np.full(20_000, 0.5, np.float32),
        1: np.append(np.zeros(9000), np.ones(50)).astype(np.float32),
    }
    embeddings_df = frame(spark, vectors)
    tracemalloc.start()
    index = build_index(embeddings_df, IndexSettings(4, 2, target_recall=1.0))
    tile = index.rows.toDF("id", "vector", "cell").toArrow()
    neighbors._search_tile(tile, tile, 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert index.router.dimensions == 12 and peak_bytes < 40e6
    assert_same_rows(
        index.search(embeddings_df.filter("vec_id = 0"), 1), [(0, 1, 1, 25.0)]
    )


def test_partition_count_is_independent_of_table_size_and_requires_sufficient_sample_size(
    spark,
):
    index = build_index(
        frame(spark, dict(enumerate(generate_clustered_vectors(30)))),
        IndexSettings(100, 2),
    )
    assert (
        len(index.sizes) == 200
        and index.sizes.sum() == 30
        and np.count_nonzero(index.sizes) > 4
    )
    with pytest.raises(ValueError, match="at least 122880"):
        IndexSettings(n_parts=4096)
