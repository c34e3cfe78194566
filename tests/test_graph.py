"""Test connected components and k-cores, including long chains where naive iteration converges slowly."""

import random
from itertools import combinations, pairwise

from kinrate.operators import graph
from tests.support import assert_same_rows, create_dataframe

EDGE_SCHEMA = "a int, b int"


def test_connected_components_of_long_chain_star_and_cycle(cramped):
    chain = random.Random(1).sample(range(300), 300)
    star = [(450, leaf) for leaf in range(400, 500)]
    cycle = [(601, 602), (602, 600), (600, 601), (601, 600)]
    components = graph.connected_components(
        create_dataframe(
            cramped, [*pairwise(chain), *star, *cycle, (700, 700)], EDGE_SCHEMA
        )
    )
    expected = [
        (node, nodes.start)
        for nodes in (range(300), range(400, 500), range(600, 603))
        for node in nodes
    ]
    assert_same_rows(components, expected)


def test_k_core_prunes_long_chain_in_few_passes(spark, monkeypatch):
    passes = []
    original_fn = graph.materialize_observed
    monkeypatch.setattr(
        graph,
        "materialize_observed",
        lambda *args, **kw: passes.append(1) or original_fn(*args, **kw),
    )
    cycle = [(node, (node + 1) % 50) for node in range(50)]
    chain = list(pairwise([0, *range(100, 1100)]))
    assert_same_rows(
        graph.k_core(create_dataframe(spark, cycle + chain, EDGE_SCHEMA), 2),
        zip(range(50)),
    )
    assert len(passes) < 30


def test_k_core_of_clique_keeps_all_or_no_nodes(spark):
    clique = create_dataframe(spark, combinations(range(4), 2), EDGE_SCHEMA)
    assert graph.k_core(clique, 3).count() == 4
    assert graph.k_core(clique, 4).isEmpty()
