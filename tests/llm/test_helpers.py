import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from replaylake.llm.components import connected_components, spanning_edges
from replaylake.llm.rows import zip_with_index
from replaylake.llm.words import Words
from tests.compare import assert_rows_equal
from tests.llm.corpus import brute_force_components


@given(
    st.lists(st.text("ab \t\x00é", max_size=40) | st.text("a", max_size=30), min_size=1)
)
def test_fingerprints_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    fingerprints = words.fingerprints().tolist()
    assert (
        len(set(zip(tokens, fingerprints)))
        == len(set(tokens))
        == len(set(fingerprints))
    )


@given(st.sets(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_spanning_edges_point_to_smallest_node_in_component(edges):
    nodes, roots = spanning_edges(*np.array(sorted(edges), int).reshape(-1, 2).T)
    expected = brute_force_components(
        list(range(20)), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert roots.tolist() == [expected[node][1] for node in nodes]


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(60), range(1, 60)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(200, 300)),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (7, 7), (500, 500)], "item long, other long")
    )
    nodes_by_root = {
        0: range(1, 60),
        100: range(101, 160),
        200: [*range(201, 300), 999],
    }
    assert_rows_equal(
        components_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )


def test_zip_with_index_preserves_order_across_partitions(spark):
    indexed_df, row_count = zip_with_index(
        spark.range(0, 300, numPartitions=7).filter("id % 3 = 0")
    )
    assert row_count == 100
    assert_rows_equal(
        indexed_df.select("row.id", "number"), [(3 * i, i) for i in range(100)]
    )
