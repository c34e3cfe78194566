"""Test counts of pairs that share a bucket against brute-force results on synthetic data."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from kinrate.operators import bucket_mates
from kinrate.operators.lsh import compare_band_layouts
from kinrate.operators.sets import signatures
from kinrate.runtime.settings import GROUP_LIMIT
from tests.support import assert_same_rows, create_dataframe, create_session


@pytest.mark.parametrize("limit", ["1", "25", "512"])
def test_weighted_pair_counts_are_independent_of_bucket_size_limit(spark, limit):
    rng = random.Random(1)

    def generate_buckets(label):
        return [
            1000 * label + n
            for n in {*rng.choices(range(10), k=rng.randrange(6)), rng.randrange(200)}
        ]

    owners = [
        (label, owner, rng.choice([1, 1, 2, 1000]), generate_buckets(label))
        for label in (1, 2)
        for owner in range(300)
    ]
    colliding_pairs = [
        (a, b) for a, b in combinations(owners, 2) if not set(a[3]).isdisjoint(b[3])
    ]
    expected = [
        (label, sum(a[2] * b[2] for a, b in colliding_pairs if a[0] == label))
        for label in (1, 2)
    ]
    schema = "label int, owner long, n_copies long, buckets array<long>"
    df = create_dataframe(create_session(spark, {GROUP_LIMIT: limit}), owners, schema)
    with patch.multiple(bucket_mates, BITSET_LENGTH=7, TILE_FACTOR=20):
        assert_same_rows(
            bucket_mates.count_colliding_pairs(df, "label")
            .groupBy("label")
            .sum("n_pairs"),
            expected,
        )


def test_band_layout_comparison_is_exact_when_one_user_rates_everything(compiled):
    n = 5000
    memberships_df = compiled.range(n).selectExpr(
        "string(id) AS owner", "explode(array('all', string(id))) AS member"
    )
    signature_matrix = np.stack(signatures(memberships_df).toPandas().signature)
    hot_key_signature = (
        signatures(
            create_dataframe(compiled, [("only", "all")], "owner string, member string")
        )
        .first()
        .signature
    )

    def count_candidates(n_bands):
        in_hot_bucket = (
            (signature_matrix == hot_key_signature)
            .reshape(n, n_bands, -1)
            .all(axis=2)
            .astype(np.float32)
        )
        return int(np.count_nonzero(np.triu(in_hot_bucket @ in_hot_bucket.T, 1)))

    result_df = compare_band_layouts(memberships_df, [50, 20, 10]).select(
        "n_bands", "n_candidates", "n_true"
    )
    assert_same_rows(
        result_df, [(n_bands, count_candidates(n_bands), 0) for n_bands in (50, 20, 10)]
    )
    assert count_candidates(50) > 0.9 * n * (n - 1) / 2
