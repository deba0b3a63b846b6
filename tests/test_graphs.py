import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from offerlake.operators import graphs
from offerlake.operators.identity import build_identity_clusters
from tests.support import (
    make_feed_rows,
    create_dataframe,
    read_rows,
    collect_sorted_tuples,
)


class DenseGraph:
    """An undirected weighted graph stored as a dense adjacency matrix."""

    def __init__(self, edge_weights: dict[tuple, int]):
        self.nodes = sorted({node for edge in edge_weights for node in edge})
        node_index = {node: i for i, node in enumerate(self.nodes)}
        self.matrix = np.zeros((len(node_index), len(node_index)))
        for (source, target), weight in edge_weights.items():
            self.matrix[node_index[source], node_index[target]] = self.matrix[
                node_index[target], node_index[source]
            ] = weight

    def links(self, spark):
        rows = [
            (self.nodes[i], self.nodes[j], int(self.matrix[i, j]))
            for i, j in zip(*self.matrix.nonzero())
        ]
        return create_dataframe(
            spark, "source string, target string, weight bigint", rows
        )

    def check_page_rank(self, ranks_df) -> None:
        num_nodes = len(self.nodes)
        weighted_degrees = self.matrix.sum(0)
        expected_ranks = np.linalg.solve(
            np.eye(num_nodes) - 0.85 * self.matrix / weighted_degrees,
            np.full(num_nodes, 0.15 / num_nodes),
        )
        rows = collect_sorted_tuples(ranks_df)
        assert [row[:3] for row in rows] == list(
            zip(self.nodes, (self.matrix > 0).sum(0), weighted_degrees)
        )
        assert [row[3] for row in rows] == pytest.approx(expected_ranks, rel=0.001)

    def modularity(self, community_by_node: dict) -> tuple[float, float]:
        """Return the modularity of a community assignment and the maximum gain from merging two communities."""
        _, labels = np.unique(
            [community_by_node[node] for node in self.nodes], return_inverse=True
        )
        membership = np.eye(labels.max() + 1)[labels]
        mixing_matrix = membership.T @ self.matrix @ membership / self.matrix.sum()
        modularity_matrix = mixing_matrix - np.outer(
            mixing_matrix.sum(0), mixing_matrix.sum(0)
        )
        return (
            np.trace(modularity_matrix),
            2 * (modularity_matrix - np.diag(np.diag(modularity_matrix))).max(),
        )


@pytest.fixture(scope="module")
def stored(data_dir) -> list[dict]:
    return read_rows(data_dir, "stored_offers")


def test_page_rank_converges_on_slow_mixing_components(spark):
    star_edges = {("hub", f"leaf {i}"): 1000 for i in range(30)}
    path_edges = {(f"step {i}", f"step {i + 1}"): 1 + i for i in range(20)}
    graph = DenseGraph(star_edges | path_edges | {("left", "right"): 1})
    graph.check_page_rank(graphs.page_rank(graph.links(spark)))


def test_community_detection_separates_loosely_connected_cliques(spark):
    clique_edges = {
        (f"{clique}{i}", f"{clique}{j}"): 1
        for clique in "abcd"
        for i, j in combinations(range(6), 2)
    }
    graph = DenseGraph(
        clique_edges
        | {("a0", "b0"): 1, ("b1", "c1"): 1, ("c2", "d2"): 1, ("x0", "x1"): 1}
    )
    actual = collect_sorted_tuples(
        graphs.detect_communities(graph.links(spark)), "node", "community"
    )
    assert actual == [(node, node[0] + "0") for node in graph.nodes]


def test_community_detection_handles_synchronous_update_oscillation(spark):
    graph = DenseGraph({(f"l{i}", f"r{j}"): 1 for i in range(5) for j in range(5)})
    modularity, max_merge_gain = graph.modularity(
        dict(
            collect_sorted_tuples(
                graphs.detect_communities(graph.links(spark)), "node", "community"
            )
        )
    )
    assert modularity > -1e-9 and max_merge_gain <= 0.01


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(6).sample(range(10_000), 900)
    chains = [nodes[:600], nodes[600:898], nodes[898:]]
    edges_df = create_dataframe(
        spark,
        "source bigint, target bigint",
        [edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_tuples(graphs.connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, chains))


def test_identity_clusters_do_not_match_on_null_locations_or_empty_links(spark):
    rows = make_feed_rows(
        {"title": "A", "link": "x"},
        {"title": "B", "link": "x"},
        {"title": "B", "link": "y"},
        {"title": "C", "link": "y", "location": None},
        {"title": "C", "link": "", "location": None},
        {"title": "D", "link": ""},
        {"title": "D", "link": "x", "source": None},
    )
    expected = [
        *[(arrival_id, 1, 4, 3) for arrival_id in (1, 2, 3, 4)],
        (5, 5, 1, 1),
        (6, 6, 1, 1),
    ]
    assert (
        collect_sorted_tuples(
            build_identity_clusters(create_dataframe(spark, "offer_feed", rows))
        )
        == expected
    )
