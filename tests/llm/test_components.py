import random

from reachwise.llm.components import connected_components
from tests.helpers import frame


def find_roots_by_label_propagation(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return {node: root for node, root in roots.items() if node != root}


def test_handles_paths_stars_self_loops_and_duplicate_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 24)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (900, 900),
    ]
    edges += [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(40)
    ] * 2
    actual = connected_components(frame(spark, "a long, b long", edges)).collect()
    assert sorted(actual) == sorted(find_roots_by_label_propagation(edges).items())


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(frame(spark, "a long, b long", [])).collect() == []
