"""Tests for the prefix trie against a brute-force reference implementation. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from kinrate.llm.conversations import TrieSettings, build_trie, number_turns
from kinrate.llm.tables import SCHEMAS
from tests.llm.plain import reference_conversations, reference_trie, sha256
from tests.support import assert_same_rows, create_dataframe

EDGE_CASE_TURNS = [
    (-1, None, None, None),
    (-1, None, "user", "b"),
    (-1, None, "user", "a b c"),
    (-2, 5, "", ""),
    (-2, 9, "user", "a b c"),
    (-2, 9, "user", "a b c"),
    (-3, 0, "us", "er:hello"),
    (-4, 0, "us:er", "hello"),
    (-5, 0, "user", "word " * 100_000),
    (-6, 7, "user", "word " * 100_000),
    (None, 0, "user", "hello"),
]


def generate_turns():
    """Generate turns for conversations that branch at random depths. A third of the conversations are duplicates."""
    rng, conversations = random.Random(1), [["hello", "good day"]]
    for _ in range(80):
        prefix = rng.choice(conversations)[: rng.randrange(12)]
        conversations.append(
            prefix
            + rng.choices(
                ["yes", "no thanks", "tell\tme\nmore", ""], k=rng.randrange(5)
            )
        )
    conversations += [conversations[0]] * 40
    ids = rng.sample(range(2000), len(conversations))
    return [
        (n, turn, "user", text)
        for n, texts in zip(ids, conversations)
        for turn, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def turns(cramped):
    df = create_dataframe(
        cramped, generate_turns() + EDGE_CASE_TURNS, SCHEMAS["conversations"]
    ).repartition(3)
    return number_turns(
        df.withColumns(
            dict.fromkeys(["depth", "digest", "place", "ties"], F.lit("mine"))
        )
    )


@pytest.mark.parametrize(
    "settings",
    [TrieSettings(), TrieSettings(7, 256), TrieSettings(5, 2), TrieSettings(1, 3)],
)
def test_trie_is_independent_of_shard_and_segment_size(cramped, turns, settings):
    trie = build_trie(
        turns,
        create_dataframe(
            cramped, [(-1,), (10_000,), (9_999,), (None,)], "conv_id long"
        ),
        settings,
    )
    conversations = reference_conversations(generate_turns() + EDGE_CASE_TURNS) | {
        9_999: [],
        10_000: [],
    }
    assert_same_rows(trie.with_end_digests(), reference_trie(conversations))
    pages = [row.conv_ids for row in trie.ends.collect()]
    assert sorted(conv_id for page in pages for conv_id in page) == sorted(
        conversations
    )
    assert max(map(len, pages)) <= settings.shard_size


def test_long_conversations_are_processed_in_segments(compiled):
    n = 30_000
    text_expr = f"if(id < {n} - 1, 'two words', string(conv_id)) AS text"
    df = compiled.range(n).selectExpr("id", "explode(array(1, 2)) AS conv_id")
    nodes = build_trie(
        number_turns(
            df.selectExpr("conv_id", "id AS turn", "'user' AS role", text_expr)
        )
    ).nodes
    shared_nodes = nodes.filter(
        f"n_convs = 2 AND n_leaves = 2 AND saved_tokens = 2 * ({n} - greatest(depth, 1))"
    )
    assert (shared_nodes.count(), nodes.count()) == (n, n + 2)


def test_empty_input_has_no_nodes_and_empty_conversation_has_only_root(spark):
    turns = number_turns(create_dataframe(spark, [], SCHEMAS["conversations"]))
    assert build_trie(turns).with_end_digests().isEmpty()
    root_only_df = build_trie(
        turns, create_dataframe(spark, [(4,)], "conv_id int")
    ).with_end_digests()
    assert_same_rows(root_only_df, [(4, 0, None, 1, 0, 1, 0, sha256("4"))])


def test_coverage_keeps_one_conversation_per_leaf(cramped, turns):
    trie = build_trie(
        turns, create_dataframe(cramped, [(9_999,)], "conv_id long"), TrieSettings(5, 2)
    )
    conversations = reference_conversations(generate_turns() + EDGE_CASE_TURNS) | {
        9_999: []
    }

    def get_status(conv_id, conv):
        if any(
            len(other) > len(conv) and other[: len(conv)] == conv
            for other in conversations.values()
        ):
            return "opening"
        return (
            "copy"
            if any(n < conv_id and other == conv for n, other in conversations.items())
            else "kept"
        )

    expected = [
        (conv_id, len(conv), get_status(conv_id, conv))
        for conv_id, conv in conversations.items()
    ]
    assert {row[2] for row in expected} == {"opening", "copy", "kept"}
    assert_same_rows(trie.coverage(), expected)


def test_turns_after_shared_prefixes_cover_each_node_once(cramped, turns):
    trie = build_trie(
        turns, create_dataframe(cramped, [(9_999,)], "conv_id long"), TrieSettings(5, 2)
    )
    conversations = reference_conversations(generate_turns() + EDGE_CASE_TURNS) | {
        9_999: []
    }

    def find_shared_prefix(conv_id, conv):
        for depth in range(len(conv), 0, -1):
            if earlier_ids := [
                n
                for n, other in conversations.items()
                if n < conv_id and other[:depth] == conv[:depth]
            ]:
                return depth, min(earlier_ids)
        return 0, None

    prefixes = trie.shared_turns().collect()
    assert_same_rows(
        prefixes,
        [
            (conv_id, len(conv), *find_shared_prefix(conv_id, conv))
            for conv_id, conv in conversations.items()
        ],
    )
    assert (
        sum(row.n_turns - row.n_shared for row in prefixes)
        == len(reference_trie(conversations)) - 1
    )
