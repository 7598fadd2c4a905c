import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.components import connected_components, find_local_components
from riskframe.sources.scratch import Scratch
from tests.llm.support import create_df, reference_connected_components


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_local_component_root_is_smallest_reachable_node(edges):
    nodes, roots = find_local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_long_chain_and_star_graph_converge_across_partitions(spark, like_a_cluster):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(1000, 1200)),
        (500, 501),
        (501, 500),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Scratch(spark) as scratch:
        edges_df = create_df(
            spark, [*edges, (7000, 7000), (None, 7001)], "a bigint, b bigint"
        )
        actual = connected_components(edges_df, scratch).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
