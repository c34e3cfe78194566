"""Test collaborative filtering on synthetic data, including small examples that can be verified by hand."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrate.jobs.loading import PAIR_SCHEMA
from kinrate.models import prolific
from kinrate.models.neighborhood import ItemNeighborhood, UserNeighborhood
from kinrate.models.prolific import TARGET_CLASS, HeavyRequesters
from kinrate.models.weighting import Weighting
from kinrate.operators import correlation
from kinrate.operators.partner_filter import may_be_partner, build_partner_filters
from kinrate.sources.tables import SCHEMAS
from tests.plain import ReferenceItemModel
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_executed_plan,
    create_session,
)

RATINGS_BY_USER = {
    "u1": {"A": 5, "B": 4, "C": 1},
    "u2": {"A": 3, "B": 1, "C": 4, "D": 3},
    "u3": {"A": 1, "B": 2, "C": 5},
    "u4": {"B": 5, "C": 2, "D": 3, "E": 2},
    "u5": {"C": 3},
    "u6": {"A": 5},
    "u7": {"E": 1, "F": 4},
}
EXAMPLE_RATINGS = [
    (user, business, stars)
    for user, ratings in RATINGS_BY_USER.items()
    for business, stars in ratings.items()
]

# Columns: user ID, business ID, prediction basis, CORRELATION prediction, ONE_STAR prediction.
EXPECTED_PREDICTIONS = [
    ("u4", "A", "neighbors", 3.449138, 3.6875),
    ("u7", "A", "neighbors", 3.013699, 3.013699),
    ("u1", "A", "neighbors", 4.591693, 4.5),
    ("u6", "B", "neighbors", 5.0, 5.0),
    ("u6", "B", "neighbors", 5.0, 5.0),
    ("u5", "A", "business_mean", 3.5, 3.5),
    ("u9", "A", "business_mean", 3.5, 3.5),
    (None, "A", "business_mean", 3.5, 3.5),
    ("u1", "Z", "user_mean", 3.333333, 3.333333),
    ("u9", "Z", "none", None, None),
]


def fit(spark, ratings, weighting=Weighting.CORRELATION):
    rows = [(seq, *rating) for seq, rating in enumerate(ratings)]
    return ItemNeighborhood.fit(
        create_dataframe(spark, rows, SCHEMAS["ratings"]), weighting
    )


@pytest.mark.parametrize(
    ("weighting", "column"), [(Weighting.CORRELATION, 3), (Weighting.ONE_STAR, 4)]
)
def test_predictions_match_worked_example(spark, weighting, column):
    requests = create_dataframe(
        spark,
        [row[:2] for row in EXPECTED_PREDICTIONS],
        "user_id string, business_id string",
    )
    predictions = fit(spark, EXAMPLE_RATINGS, weighting).predict(requests)
    rounded = predictions.selectExpr(
        "user_id", "business_id", "basis", "round(prediction, 6)"
    )
    assert_same_rows(rounded, [(*row[:3], row[column]) for row in EXPECTED_PREDICTIONS])


def test_weights_detect_zero_covariance_and_variance_despite_rounding_error(
    spark, tmp_path
):
    def make_ratings(business, user_prefix, stars):
        return [(f"{user_prefix}{i}", business, value) for i, value in enumerate(stars)]

    uncorrelated = make_ratings("X", "a", [1.1, 1.2, 1.3]) + make_ratings(
        "Y", "a", [4.7, 1.3, 4.7]
    )
    zero_variance = make_ratings("P", "b", [3.3, 3.3, 3.3]) + make_ratings(
        "Q", "b", [1, 5, 2]
    )
    one_common_rater = make_ratings("S", "c", [1, 5]) + [
        ("c0", "T", 5),
        ("other", "T", 1),
    ]
    weights = fit(
        spark, uncorrelated + zero_variance + one_common_rater
    ).export_weights(str(tmp_path / "weights"))
    assert sorted(map(tuple, weights.collect())) == [
        ("P", "Q", 3, 1.0),
        ("S", "T", 1, -1.0),
        ("X", "Y", 3, 0.0),
    ]


def test_means_include_duplicate_ratings_and_neighbors_use_latest(spark):
    requests = create_dataframe(
        spark,
        [("u", "A"), ("new", "A"), ("u", "new")],
        "user_id string, business_id string",
    )
    predictions = fit(spark, [("u", "A", 2), ("u", "A", 4), ("u", "A", 45)]).predict(
        requests
    )
    assert_same_rows(
        predictions.drop("basis"),
        [("u", "A", 1, 4.0), ("new", "A", 0, 3.0), ("u", "new", 0, 3.0)],
    )


def test_user_model_with_two_hot_businesses_matches_full_pair_expansion(spark, cramped):
    rng = random.Random(1)
    pairs = [
        (user, hot_key)
        for hot_key in ("hot", "hot too")
        for user in rng.sample(range(30), 24)
    ]
    pairs += [
        ((start + step) % 30, f"b{start}") for start in range(30) for step in range(4)
    ]
    rows = [
        (seq, f"u{user}", business, rng.randint(1, 5))
        for seq, (user, business) in enumerate(pairs)
    ]
    baseline_df, hot_key_df = (
        create_dataframe(session, rows, SCHEMAS["ratings"])
        for session in (spark, cramped)
    )
    expected = UserNeighborhood.fit(baseline_df).predict(baseline_df).collect()
    assert any(row.n_neighbors > 1 for row in expected)
    assert_same_rows(UserNeighborhood.fit(hot_key_df).predict(hot_key_df), expected)


def test_avoids_pair_explosion_when_user_rates_all_businesses(compiled):
    ratings = compiled.range(100_000).selectExpr(
        "id as seq",
        "explode(array('all', string(id))) as user_id",
        "string(id) as business_id",
        "id % 5 + 1D as stars",
    )
    requests = compiled.range(99_999).selectExpr(
        "string(id) as user_id", "string(id + 1) as business_id"
    )
    predictions = ItemNeighborhood.fit(ratings).predict(requests)
    assert (
        predictions.filter(
            "basis = 'neighbors' and prediction = int(user_id) % 5 + 1"
        ).count()
        == 99_999
    )


def test_avoids_pair_explosion_for_heavy_requester(compiled):
    group_size = 10_000
    businesses = compiled.range(10 * group_size).selectExpr(
        "id seq", "string(id) business_id", "id % 5 + 1D stars"
    )
    ratings = businesses.selectExpr(
        "*", f"if(seq < {5 * group_size}, 'half', business_id) as user_id"
    )
    predictions = ItemNeighborhood.fit(ratings).predict(
        businesses.selectExpr("*", "'half' as user_id")
    )
    scale = np.arange(1.0, 6.0)
    weighted_means = [
        np.average(scale, weights=np.minimum(scale / mean, mean / scale))
        for mean in scale
    ]
    assert_same_rows(
        predictions.selectExpr("n_neighbors", "round(prediction, 10) as stars")
        .groupBy("n_neighbors", "stars")
        .count(),
        [(5 * group_size, 3.0, 5 * group_size)]
        + [(5 * group_size, stars, group_size) for stars in weighted_means],
    )


def test_top_k_avoids_pair_explosion_for_heavy_requester(compiled):
    group_size = 6000
    businesses = compiled.range(10 * group_size).selectExpr(
        "id seq", "lpad(id, 5, 0) business_id", "id % 5 + 1D stars"
    )
    ratings = businesses.selectExpr(
        "*", f"if(seq < {5 * group_size}, 'half', business_id) as user_id"
    )
    predictions = ItemNeighborhood.fit(ratings).predict(
        businesses.selectExpr("*", "'half' as user_id"), top_k=10
    )
    expected_condition = (
        f"n_neighbors = 10 and prediction = if(seq < {5 * group_size}, 3, stars)"
    )
    assert predictions.filter(expected_condition).count() == 10 * group_size


@pytest.mark.parametrize("weighting", [Weighting.CORRELATION, Weighting.ONE_STAR])
def test_top_k_for_heavy_requester_matches_full_pair_expansion(
    spark, cramped, weighting
):
    rng = random.Random(2)
    stars = [1, 1, 2, 3, 3.000000000003, 3.000000000006, 4, 5]
    pairs = [("critic", business) for business in rng.sample(range(120), 70)]
    pairs += [
        (f"u{rng.randrange(110)}", business)
        for business in [*range(120), *rng.choices(range(120), k=40)]
    ]
    ratings = [(user, f"b{business}", rng.choice(stars)) for user, business in pairs]
    requests = [("critic", f"b{business}") for business in range(120)]
    expected, actual = (
        fit(session, ratings, weighting).predict_at_cutoffs(
            create_dataframe(session, requests, PAIR_SCHEMA), [1, 3]
        )
        for session in (spark, cramped)
    )
    assert_same_rows(actual, expected.collect())


def test_user_model_with_four_hot_businesses_matches_full_pair_expansion(
    spark, cramped
):
    rng = random.Random(3)
    pairs = [(user, f"hot{i}") for i in range(4) for user in rng.sample(range(40), 33)]
    pairs += [
        (rng.randrange(40), f"b{business}") for business in range(30) for _ in range(3)
    ]
    rows = [
        (seq, f"u{user}", business, rng.randint(1, 5))
        for seq, (user, business) in enumerate(pairs)
    ]
    requests = [
        (f"u{user}", f"b{rng.randrange(30)}" if user % 4 else "hot0")
        for user in range(40)
    ]

    def collect_predictions(session):
        model = UserNeighborhood.fit(
            create_dataframe(session, rows, SCHEMAS["ratings"])
        )
        return model.predict(create_dataframe(session, requests, PAIR_SCHEMA)).collect()

    assert_same_rows(collect_predictions(cramped), collect_predictions(spark))


def test_user_model_avoids_pair_explosion_with_four_hot_businesses(compiled):
    n = 50_000
    users = compiled.range(n).selectExpr("id", "string(id) as user_id")
    business_expr = "explode(array('h1', 'h2', 'h3', 'h4', string(id))) as business_id"
    ratings = users.selectExpr(
        "id as seq", "user_id", business_expr, "id % 5 + 1D as stars"
    )
    requests = users.selectExpr("user_id", f"string((id + 1) % {n}) as business_id")
    predictions = UserNeighborhood.fit(ratings).predict(requests)
    assert (
        predictions.filter(
            "n_neighbors = 1 and prediction = int(business_id) % 5 + 1"
        ).count()
        == n
    )


def test_pair_sums_cover_requested_pairs_with_few_false_positives(spark):
    matrix = fit(spark, [("u", f"b{i}", 1 + i % 5) for i in range(60)]).matrix
    codes = sorted(row.code for row in matrix.owners.table.collect())
    pairs = list(zip(codes, codes[1:]))
    requested = create_dataframe(
        spark,
        [(*pair, 1, 1) for pair in pairs],
        "owner_1 long, owner_2 long, size_1 long, size_2 long",
    )
    pair_sums = correlation.requested_pair_sums(
        matrix, requested, F.col("owner_1") < F.col("owner_2")
    ).collect()
    assert {row[:2] for row in pair_sums} >= set(pairs) and len(pair_sums) < 1.1 * len(
        pairs
    )


def test_partner_filter_has_few_false_positives_at_any_size(compiled):
    owners = create_dataframe(
        compiled, [(n,) for n in (1, 30, 500, 5000)], "owner long"
    )
    filters = build_partner_filters(
        owners.selectExpr("owner", "explode(sequence(1L, owner)) AS partner")
    )
    matches = filters.selectExpr("*", "explode(sequence(1L, 25000L)) AS other").filter(
        may_be_partner("other")
    )
    counts = matches.groupBy("owner").agg(
        F.count_if(F.expr("other <= owner")), F.count_if(F.expr("other > owner"))
    )
    assert [
        (owner, n_partners, n_false_positives < 400)
        for owner, n_partners, n_false_positives in sorted(counts.collect())
    ] == [(n, n, True) for n in (1, 30, 500, 5000)]


def test_pair_sums_have_few_false_positives_with_many_partners_per_business(compiled):
    rng = random.Random(4)
    ratings = [
        (f"u{user}", f"b{n}", 1 + n % 5)
        for user in range(60)
        for n in rng.sample(range(2000), 150)
    ]
    matrix = fit(compiled, ratings).matrix
    sides = (
        matrix.owners.table.selectExpr(
            "code % 2 half", f"code owner_{n}", f"degree size_{n}"
        )
        for n in (1, 2)
    )
    is_ordered = F.col("owner_1") < F.col("owner_2")
    pair_sums = correlation.requested_pair_sums(
        matrix, next(sides).join(next(sides), "half").filter(is_ordered), is_ordered
    )
    is_requested = F.expr("owner_1 % 2 = owner_2 % 2")
    filtered_counts, co_rated_counts = (
        dict(pairs.groupBy(is_requested).count().collect())
        for pairs in (pair_sums, correlation.all_pair_sums(matrix, is_ordered))
    )
    assert (
        filtered_counts[True] == co_rated_counts[True]
        and filtered_counts[False] < 0.02 * co_rated_counts[False]
    )


def test_requests_use_bucketed_join_with_user_histories(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    predictions = fit(session, EXAMPLE_RATINGS).predict(
        create_dataframe(
            session, [row[:2] for row in EXPECTED_PREDICTIONS], PAIR_SCHEMA
        )
    )
    plan = get_executed_plan(predictions)
    assert (
        "Bucketed: true" in plan
        and "hashpartitioning(user_id" not in plan
        and plan.count("Exchange") == 6
    )
    rounded = predictions.selectExpr(
        "user_id", "business_id", "basis", "round(prediction, 6)"
    )
    assert_same_rows(rounded, [row[:4] for row in EXPECTED_PREDICTIONS])
    assert not session.catalog.listTables()


@pytest.mark.parametrize(
    ("weighting", "max_hubs"),
    [*((scheme, 63) for scheme in Weighting), (Weighting.CORRELATION, 2)],
)
def test_heavy_requesters_with_overlapping_histories_match_brute_force(
    cramped, weighting, max_hubs
):
    rng = random.Random(5)
    pairs = [(user, business) for user in ("first", "second") for business in range(40)]
    pairs += [("third", business) for business in range(15, 55)]
    pairs += [
        (f"u{rng.randrange(50)}", business)
        for business in [*range(60), *rng.choices(range(60), k=25)]
    ]
    ratings = [
        (user, f"b{business}", rng.choice([1, 1, 2, 3, 4, 5]))
        for user, business in pairs
    ]
    requests = [
        (user, f"b{business}") for user in ("first", "second") for business in range(60)
    ]
    model = fit(cramped, ratings, weighting)
    reference_model = ReferenceItemModel(ratings, weighting)
    with patch.object(prolific, "MAX_HUBS", max_hubs):
        for top_k in (None, 3):
            predictions = model.predict(
                create_dataframe(cramped, requests, PAIR_SCHEMA), top_k
            ).drop("basis")
            assert_same_rows(
                predictions,
                [
                    (*request, *reference_model.answer(*request, top_k))
                    for request in requests
                ],
            )


def test_heavy_requesters_who_rated_same_businesses_are_paired_by_target_class(
    compiled,
):
    n = 20_000
    ratings_expr = "inline(array(struct('first' user_id, id % 5 + 1D stars), struct('second' user_id, id % 4 + 1D stars)))"
    ratings = compiled.range(n).selectExpr(
        "id AS seq", "string(id) AS business_id", ratings_expr
    )
    with patch.object(
        HeavyRequesters, "scores", autospec=True, side_effect=HeavyRequesters.scores
    ) as scores_spy:
        predictions = ItemNeighborhood.fit(ratings).predict(ratings)
    (requesters,) = scores_spy.call_args.args
    assert (
        requesters.linked.count() == 2 * n
        and requesters.targets.select(*TARGET_CLASS).distinct().count() == 2 * 3
    )

    first_period = [
        (user, str(b), b % m + 1)
        for b in range(20)
        for user, m in (("first", 5), ("second", 4))
    ]
    reference_model = ReferenceItemModel(first_period)
    expected = [
        (user, int(b), *reference_model.answer(user, b)) for user, b, _ in first_period
    ]
    grouped = predictions.groupBy(
        "user_id", F.col("seq") % 20, F.expr(f"n_neighbors div {n // 20}")
    )
    assert_same_rows(
        grouped.agg(F.min("prediction"), F.max("prediction")),
        [(*row, row[-1]) for row in expected],
    )
