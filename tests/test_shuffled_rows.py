"""Tests for the data shuffled by the large jobs. All ratings and profiles are synthetic."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from kinrate.jobs import similar_pairs
from kinrate.models.biases import BiasModel
from kinrate.models.factors import FactorModel
from kinrate.models.features import Profiles
from kinrate.models.neighborhood import ItemNeighborhood
from kinrate.operators import sets
from kinrate.operators.matrix import build_rating_matrix
from kinrate.operators.set_join import SimilarityCriteria, exact_pairs
from kinrate.runtime.settings import HOT_KEY_ROWS, SHARD_SIZE, TASK_ROWS
from kinrate.sources.tables import SCHEMAS
from tests.plain import ReferenceItemModel
from tests.support import (
    brute_force_jaccard,
    assert_same_rows,
    create_dataframe,
    recording_writes,
    create_session,
    get_shuffle_schemas,
)

rng = random.Random(1)
PAIRS = [(f"u{rng.randrange(90)}", f"b{rng.randrange(40)}") for _ in range(400)]
PAIRS += [
    (f"u{user}", hot_key)
    for hot_key in ("hot", "hot too")
    for user in rng.choices(range(90), k=200)
]
RATINGS = [(*pair, rng.choice([1, 2, 3, 4.5, 5])) for pair in PAIRS]
REFERENCE_MODEL = ReferenceItemModel(RATINGS)
SIMILARITIES = brute_force_jaccard(
    {business: set(raters) for business, raters in REFERENCE_MODEL.raters.items()}
)


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings with two hot business keys, in a session with small blocks and auto-broadcast disabled."""
    settings = {
        HOT_KEY_ROWS: "70",
        TASK_ROWS: "50",
        SHARD_SIZE: "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_dataframe(
        create_session(spark, settings),
        [(seq, *row) for seq, row in enumerate(RATINGS)],
        SCHEMAS["ratings"],
    )


def filter_shuffles_by_columns(shuffle_schemas, *column_names):
    return [schema for schema in shuffle_schemas if set(column_names) <= schema.keys()]


def test_rating_matrix_shuffles_user_and_business_ids_together_only_once(ratings):
    with recording_writes() as written_dfs:
        matrix = build_rating_matrix(ratings)
    assert (
        len(
            filter_shuffles_by_columns(
                get_shuffle_schemas(*written_dfs), "user_id", "business_id"
            )
        )
        == 1
    )
    cells_df = matrix.members.decode(
        matrix.owners.decode(matrix.cells, business="owner"), user="member"
    )
    expected = [
        (
            user,
            business,
            float(stars),
            len(REFERENCE_MODEL.raters[business]),
            len(user_ratings),
            float(REFERENCE_MODEL.means[business]),
        )
        for user, user_ratings in REFERENCE_MODEL.histories.items()
        for business, stars in user_ratings.items()
    ]
    assert_same_rows(
        cells_df.select("user", "business", "stars", "size", "reach", "mean"), expected
    )


def few_tokens(name):
    return F.pmod(F.xxhash64(name), F.lit(23))


def get_similar_pairs(threshold):
    return [
        (*pair, similarity)
        for pair, similarity in SIMILARITIES.items()
        if similarity >= threshold
    ]


def test_exact_pairs_joins_on_tokens_and_handles_hash_collisions(ratings):
    with patch.object(sets, "token", few_tokens), recording_writes() as written_dfs:
        pairs_df = exact_pairs(sets.to_audience_links(ratings), SimilarityCriteria(0.2))
    ranked_schemas = [
        schema
        for schema in get_shuffle_schemas(pairs_df, *written_dfs)
        if schema.keys() & {"reach", "remaining"}
    ]
    assert ranked_schemas and not any(
        "string" in schema.values() for schema in ranked_schemas
    )
    assert_same_rows(pairs_df.drop("n_common", "n_union"), get_similar_pairs(0.2))


def test_pair_store_writes_each_link_table_once_and_joins_on_tokens(ratings, tmp_path):
    store = similar_pairs.SimilarPairStore(ratings.sparkSession, str(tmp_path), 0.25)
    with recording_writes() as written_dfs:
        store.rebuild(ratings.where("seq % 8 > 0"))
    assert (
        sum({"owner", "member", "_version"} <= set(df.columns) for df in written_dfs)
        == 2
    )
    with patch.object(
        similar_pairs, "token", few_tokens
    ), recording_writes() as written_dfs:
        store.add(ratings.where("seq % 8 = 0"))
    assert {
        schema["member"]
        for schema in filter_shuffles_by_columns(
            get_shuffle_schemas(*written_dfs), "member", "parity_1"
        )
    } == {"bigint"}
    assert_same_rows(store.pairs(), get_similar_pairs(0.25))


def test_bias_solver_iterations_shuffle_only_vector_blocks(ratings):
    matrix = build_rating_matrix(ratings)
    with recording_writes() as written_dfs:
        model = BiasModel.fit(matrix)
    iteration_schemas = get_shuffle_schemas(
        *(df for df in written_dfs if "image" in df.columns)
    )
    assert iteration_schemas and all(
        schema.keys() == {"block", "strip", "values"} for schema in iteration_schemas
    )
    errors_pdf = (
        model.attach(matrix.cells)
        .selectExpr("owner", "member", "stars - baseline AS error")
        .toPandas()
    )
    for key_col, biases_df in (
        ("owner", model.owner_biases),
        ("member", model.member_biases),
    ):
        assert dict(biases_df.collect()) == pytest.approx(
            (errors_pdf.groupby(key_col).error.sum() / 5).to_dict(), abs=1e-7
        )


def test_factor_model_joins_bias_and_index_in_one_shuffle_per_side(ratings):
    with recording_writes() as written_dfs:
        FactorModel.fit(ratings.where("business_id = 'hot'"))
    (residuals_df,) = (
        df for df in written_dfs if {"owner_number", "residual"} <= set(df.columns)
    )
    assert (
        len(filter_shuffles_by_columns(get_shuffle_schemas(residuals_df), "stars")) == 2
    )


def test_serving_does_not_shuffle_stored_sums(ratings):
    request_pairs = [
        (f"u{user}", business)
        for user in range(0, 90, 3)
        for business in ("hot", f"b{user % 40}")
    ]
    model = ItemNeighborhood.fit(ratings).for_serving()
    with recording_writes() as written_dfs:
        predictions_df = model.predict(
            create_dataframe(
                ratings.sparkSession,
                request_pairs,
                "user_id string, business_id string",
            )
        )
    assert not filter_shuffles_by_columns(
        get_shuffle_schemas(predictions_df, *written_dfs), "sum_xy"
    )
    assert_same_rows(
        predictions_df.drop("basis"),
        [(*pair, *REFERENCE_MODEL.answer(*pair)) for pair in request_pairs],
    )


def test_weights_are_aggregated_and_decoded_in_blocks(ratings):
    weights_df = ItemNeighborhood.fit(ratings).weights()
    assert not filter_shuffles_by_columns(get_shuffle_schemas(weights_df), "weight")
    assert_same_rows(weights_df, REFERENCE_MODEL.weights())
    unskewed_weights_df = ItemNeighborhood.fit(
        ratings.where("business_id LIKE 'b%'")
    ).weights()
    assert all(
        "parcel" in schema for schema in get_shuffle_schemas(unskewed_weights_df)
    )


def test_neighbor_ranking_uses_range_partitioning_only_for_skewed_requests(ratings):
    model = ItemNeighborhood.fit(ratings)
    request_pairs = [(f"u{user}", f"b{user}") for user in range(12)]
    results = []
    for n_duplicates, expect_range_partitioning in ((0, False), (70, True)):
        requests_df = create_dataframe(
            ratings.sparkSession,
            request_pairs + request_pairs[:1] * n_duplicates,
            "user_id string, business_id string",
        )
        with recording_writes() as written_dfs:
            results.append(model.explain(requests_df).distinct().collect())
        assert (
            any("_range" in df.columns for df in written_dfs)
            == expect_range_partitioning
        )
    assert_same_rows(*results)
    assert len(results[0]) == sum(
        REFERENCE_MODEL.answer(*pair)[0] for pair in request_pairs
    )


def test_training_row_joins_do_not_shuffle_user_features_with_ratings(ratings):
    users_df = create_dataframe(
        ratings.sparkSession, [(0, "u1", 1, 2, 3, 4, 4.5)], SCHEMAS["user_profiles"]
    )
    businesses_df = create_dataframe(
        ratings.sparkSession, [(0, "hot", 6, 3.5)], SCHEMAS["business_profiles"]
    )
    training_df = Profiles.build(users_df, businesses_df).training_rows(ratings)
    assert not filter_shuffles_by_columns(
        get_shuffle_schemas(training_df), "stars", "fans"
    )
    assert_same_rows(
        training_df,
        [
            (1, 2, 3, 4, 4.5, 6, 3.5, row[2])
            for row in RATINGS
            if row[:2] == ("u1", "hot")
        ],
    )
