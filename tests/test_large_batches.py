"""Test the pair store and similarity search on synthetic links that exceed the per-task row limit."""

import random
from collections import defaultdict

import pytest

from kinrate.jobs.similar_pairs import SimilarPairStore
from kinrate.operators.set_join import SimilarityCriteria, exact_pairs
from kinrate.operators.sets import to_audience_links
from kinrate.runtime.settings import GROUP_LIMIT, HOT_KEY_ROWS, SHARD_SIZE, TASK_ROWS
from tests.support import (
    brute_force_jaccard,
    assert_same_rows,
    create_dataframe,
    recording_writes,
    create_session,
    get_shuffle_schemas,
    stopping_at,
)

rng = random.Random(2)
HISTORY = [
    (f"u{group * 3 + rng.randrange(6)}", f"b{group}-{n % 3}")
    for group in range(60)
    for n in range(15)
]
HISTORY += [
    (f"u{user}", hot_key)
    for hot_key in ("hot", "hot too")
    for user in rng.sample(range(200), 160)
]
HISTORY += [("busy", f"b{group}-0") for group in range(30)]
BATCH = [
    (f"u{group * 3 + rng.randrange(9)}", f"b{group}-{n % 4}")
    for group in range(70)
    for n in range(8)
] * 2
BATCH += [(None, "hot"), ("u1", None)]


def compute_similar_pairs(links):
    users_by_business = defaultdict(set)
    for user, business in filter(all, links):
        users_by_business[business].add(user)
    return {
        pair: similarity
        for pair, similarity in brute_force_jaccard(users_by_business).items()
        if similarity >= 0.5
    }


def to_rows(similarities):
    return [(*pair, similarity) for pair, similarity in similarities.items()]


@pytest.fixture(scope="module")
def table(spark):
    """Return a ratings DataFrame factory for a session with two hot businesses, a high-degree user and small blocks."""
    limits = {
        HOT_KEY_ROWS: "150",
        TASK_ROWS: "100",
        SHARD_SIZE: "64",
        GROUP_LIMIT: "12",
    }
    session = create_session(
        spark, limits | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    return lambda pairs: create_dataframe(
        session, pairs, "user_id string, business_id string"
    )


def test_large_search_ranks_links_without_per_link_shuffle(table):
    non_hot_links = [
        (user, business) for user, business in HISTORY if not business.startswith("hot")
    ]
    with recording_writes() as written_dfs:
        pairs = exact_pairs(
            to_audience_links(table(non_hot_links)), SimilarityCriteria()
        )
    assert not any(
        schema.keys() & {"tokens", "reach"}
        for schema in get_shuffle_schemas(pairs, *written_dfs)
    )
    assert_same_rows(
        pairs.drop("n_common", "n_union"), to_rows(compute_similar_pairs(non_hot_links))
    )


def test_large_batch_joins_stored_links_in_one_shuffle_and_recovers_from_failure(
    table, tmp_path
):
    before = compute_similar_pairs(HISTORY)
    after = compute_similar_pairs(HISTORY + BATCH)
    assert before.keys() - after.keys() and after.keys() - before.keys()
    history, batch = table(HISTORY), table(BATCH)
    store = SimilarPairStore(history.sparkSession, str(tmp_path))
    with recording_writes() as written_dfs:
        store.rebuild(history)
    assert not any(
        "_deleted" in schema and "member" in schema
        for schema in get_shuffle_schemas(*written_dfs)
    )
    with stopping_at(store.links):
        store.add(batch)
    with recording_writes() as written_dfs:
        store.add(batch)
    assert (
        sum(
            schema.get("member") == "string"
            for schema in get_shuffle_schemas(*written_dfs)
        )
        <= 2
    )
    store.add(batch)
    assert store.links.version() == 1
    assert_same_rows(store.pairs(), to_rows(after))
    assert_same_rows(
        store.links.read().select("member", "owner"), set(filter(all, HISTORY + BATCH))
    )
