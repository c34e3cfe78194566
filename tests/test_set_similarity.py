"""Test set similarity joins and overlaps against brute force, using synthetic data with hot keys and duplicates."""

import random

import pytest

from kinrate.functions.minhash import MinHash
from kinrate.operators.grouping import similar_groups
from kinrate.operators.lsh import similar_pairs
from kinrate.operators.matrix import build_link_matrix
from kinrate.operators.set_join import (
    SimilarityCriteria,
    exact_pairs,
    prefix_candidates,
)
from kinrate.operators.sets import SetFamily, signatures
from kinrate.runtime.settings import GROUP_LIMIT
from tests.support import (
    brute_force_jaccard,
    assert_same_rows,
    create_dataframe,
    create_session,
    group_members_by_owner,
)

LINK_SCHEMA = "owner string, member string"


def generate_mutated_sets(seed):
    rng = random.Random(seed)
    links = []
    for base_id in range(10):
        base = rng.sample(range(150), rng.choice([1, 2, 3, 5, 10, 30, 100]))
        for variant in range(6):
            members = [m for m in base if rng.random() > variant / 12] + rng.sample(
                range(150), variant // 2
            )
            links += [
                (f"s{base_id}.{variant}", f"m{member}")
                for member in members + ["hot"] * rng.randrange(3)
            ]
    return links


@pytest.mark.parametrize(
    ("threshold", "min_common"), [(0.1, 2), (1 / 3, 1), (0.7, 3), (1.0, 1)]
)
def test_exact_pairs_match_brute_force_at_any_threshold(cramped, threshold, min_common):
    links = generate_mutated_sets(seed=min_common)
    sets = group_members_by_owner(links)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]), similarity)
        for (a, b), similarity in brute_force_jaccard(sets).items()
        if similarity >= threshold and len(sets[a] & sets[b]) >= min_common
    ]
    assert expected
    assert_same_rows(
        exact_pairs(
            create_dataframe(cramped, links, LINK_SCHEMA),
            SimilarityCriteria(threshold, min_common),
        ),
        expected,
    )


def test_member_shared_by_all_sets_generates_no_candidate_pairs(compiled):
    links = compiled.range(20_000).selectExpr(
        "string(id) as owner", "explode(array('hot', string(id))) as member"
    )
    family = SetFamily.build(links)
    assert prefix_candidates(
        family, family.copies.table, SimilarityCriteria()
    ).isEmpty()
    assert similar_pairs(links).isEmpty()


def test_lsh_results_are_independent_of_group_limit(spark):
    links = generate_mutated_sets(seed=4)
    lsh_params = {"threshold": 0.3, "minhash": MinHash(4), "n_bands": 2}
    expected, actual = (
        similar_pairs(
            create_dataframe(
                create_session(spark, {GROUP_LIMIT: limit}), links, LINK_SCHEMA
            ),
            **lsh_params,
        ).collect()
        for limit in ("512", "1")
    )
    assert (
        0
        < len(expected)
        < sum(
            similarity >= 0.3
            for similarity in brute_force_jaccard(
                group_members_by_owner(links)
            ).values()
        )
    )
    assert_same_rows(actual, expected)


def test_groups_duplicate_sets_without_pair_explosion(compiled):
    links = compiled.range(50_000).selectExpr(
        "string(id) as owner", "explode(array('a', 'b')) as member"
    )
    groups = (
        similar_groups(links).groupBy("group_id", "group_size", "group_members").count()
    )
    assert_same_rows(groups, [("0", 50_000, 2, 50_000)])


def test_light_degree_threshold_includes_members_that_add_few_pairs(cramped):
    degrees = {**{f"ordinary{n}": 5 for n in range(20)}, "keen": 9, "giant": 90}
    links = [(user, f"b{n}") for user, degree in degrees.items() for n in range(degree)]
    members = build_link_matrix(
        create_dataframe(cramped, links, "user_id string, business_id string")
    ).members
    assert (members.light_degree, members.has_heavy) == (9, True)


def test_large_sets_are_split_into_bounded_shards(cramped):
    shards = SetFamily.build(
        cramped.range(400).selectExpr("'hot' as owner", "string(id) as member")
    ).shards.collect()
    assert sorted(int(member) for shard in shards for member in shard.members) == list(
        range(400)
    )
    assert max(len(shard.members) for shard in shards) <= 20


def test_signatures_depend_on_seed_but_not_order_or_sharding(spark, cramped):
    links = generate_mutated_sets(seed=3)
    baseline = signatures(
        create_dataframe(spark, links, LINK_SCHEMA), MinHash(8)
    ).collect()
    assert_same_rows(
        signatures(create_dataframe(cramped, links[::-1] * 2, LINK_SCHEMA), MinHash(8)),
        baseline,
    )
    assert sorted(
        signatures(
            create_dataframe(spark, links, LINK_SCHEMA), MinHash(8, seed=1)
        ).collect()
    ) != sorted(baseline)


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="equal bands"):
        MinHash(100).band_size(30)
    with pytest.raises(ValueError, match="threshold"):
        SimilarityCriteria(threshold=0)
