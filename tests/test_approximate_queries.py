"""Test sketch-based queries against brute-force results over the full rater sets."""

from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import numpy as np
import pytest

from kinrate.plans.history import approx_audience_sizes
from kinrate.plans.similarity import (
    estimated_similar_businesses,
    lsh_band_tuning,
    lsh_buckets,
    lsh_candidate_pairs,
    minhash_signatures,
)
from tests.support import (
    brute_force_jaccard,
    assert_same_rows,
    get_raters_by_business,
    parametrize_datasets,
)


def get_signatures(dataset, query=minhash_signatures):
    return dataset.frame(query).set_index("business_id").signature.to_dict()


def build_lsh_buckets(signatures, n_bands):
    buckets = defaultdict(list)
    for business in sorted(signatures):
        for band, key in enumerate(signatures[business].reshape(n_bands, -1).tolist()):
            buckets[band, tuple(key)].append(business)
    return buckets


def count_shared_bands(signatures, n_bands):
    return Counter(
        pair
        for bucket in build_lsh_buckets(signatures, n_bands).values()
        for pair in combinations(bucket, 2)
    )


def assert_signatures_approximate_jaccard(signatures, raters):
    assert signatures.keys() == raters.keys()
    errors = []
    for (left, right), similarity in brute_force_jaccard(raters).items():
        if raters[left] <= raters[right]:
            assert (signatures[right] <= signatures[left]).all()
        if similarity >= 0.2:
            errors.append(
                abs(np.mean(signatures[left] == signatures[right]) - similarity)
            )
    assert sum(error > 0.2 for error in errors) <= ceil(len(errors) / 100)


@parametrize_datasets(minhash_signatures)
def test_minhash_signatures_approximate_jaccard_similarity(dataset):
    raters = get_raters_by_business(dataset.table("ratings"))
    result = dataset.frame(minhash_signatures)
    assert dict(zip(result.business_id, result.n_raters)) == {
        key: len(users) for key, users in raters.items()
    }
    assert {len(signature) for signature in result.signature} == {100}
    assert_signatures_approximate_jaccard(get_signatures(dataset), raters)


@parametrize_datasets(minhash_signatures, lsh_buckets)
def test_lsh_buckets_group_businesses_by_band_key(dataset):
    expected = [
        (band, business, list(key), len(bucket))
        for (band, key), bucket in build_lsh_buckets(
            get_signatures(dataset), 50
        ).items()
        for business in bucket
        if len(bucket) > 1
    ]
    assert_same_rows(
        [row.values() for row in dataset.run(lsh_buckets).to_pylist()], expected
    )


@parametrize_datasets(minhash_signatures, lsh_candidate_pairs)
def test_lsh_candidates_are_colliding_pairs_with_exact_similarity(dataset):
    similarities = brute_force_jaccard(get_raters_by_business(dataset.table("ratings")))
    expected = [
        (*pair, n, similarities[pair])
        for pair, n in count_shared_bands(get_signatures(dataset), 50).items()
    ]
    assert_same_rows(
        dataset.frame(lsh_candidate_pairs).itertuples(index=False), expected
    )
    predicted_count = sum(
        1 - (1 - similarity**2) ** 50 for similarity in similarities.values()
    )
    assert predicted_count / 2 <= len(expected) <= predicted_count * 2


@parametrize_datasets(minhash_signatures, estimated_similar_businesses)
def test_returns_all_pairs_with_estimated_similarity_of_at_least_half(dataset):
    signatures = get_signatures(dataset)
    overlapping_pairs = brute_force_jaccard(
        get_raters_by_business(dataset.table("ratings"))
    )
    estimates = (
        (left, right, np.mean(signatures[left] == signatures[right]))
        for left, right in overlapping_pairs
    )
    result = dataset.frame(estimated_similar_businesses)
    assert_same_rows(
        result.itertuples(index=False), [row for row in estimates if row[2] >= 0.5]
    )


@parametrize_datasets(minhash_signatures, lsh_band_tuning)
def test_band_tuning_reports_exact_candidate_counts_and_recall(dataset):
    similarities = brute_force_jaccard(get_raters_by_business(dataset.table("ratings")))
    similar_pairs = {
        pair for pair, similarity in similarities.items() if similarity >= 0.5
    }
    expected = []
    for n_bands in (50, 25, 20, 10):
        candidates = count_shared_bands(get_signatures(dataset), n_bands).keys()
        n_found = len(candidates & similar_pairs)
        expected.append(
            (
                n_bands,
                100 // n_bands,
                len(candidates),
                len(similar_pairs),
                n_found,
                n_found / len(similar_pairs),
            )
        )
    assert_same_rows(dataset.frame(lsh_band_tuning).itertuples(index=False), expected)


@parametrize_datasets(approx_audience_sizes)
def test_approx_distinct_rater_counts_are_within_tolerance(dataset):
    raters = get_raters_by_business(
        dataset.table("ratings"), dataset.table("rating_feed")
    )
    estimates = dict(dataset.frame(approx_audience_sizes).itertuples(index=False))
    assert estimates == pytest.approx(
        {business: len(users) for business, users in raters.items()}, rel=0.03
    )


@parametrize_datasets(lsh_band_tuning, on=["empty"])
def test_band_tuning_returns_null_recall_for_empty_input(dataset):
    rows = [row.values() for row in dataset.run(lsh_band_tuning).to_pylist()]
    assert_same_rows(
        rows, [(n_bands, 100 // n_bands, 0, 0, 0, None) for n_bands in (50, 25, 20, 10)]
    )
