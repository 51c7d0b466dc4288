from collections import defaultdict
from random import Random

import pytest

from loanlake.networks import graphs
from loanlake.scale.stored import store
from loanlake.storage import files
from loanlake.storage.parquet import replace_table
from tests.books import frame
from tests.compare import assert_same_rows

CHAIN_LENGTH = 1000


def make_adversarial_edges() -> list[tuple[int, int]]:
    """Build an edge list covering difficult graph shapes.

    Includes long directed and bidirectional chains, leaf nodes, cycles, a hub, self-loops,
    duplicate edges and a random subgraph.
    """
    rng = Random(0)
    chain = [(n, n + 1) for n in range(CHAIN_LENGTH)] + [(10, 400), (380, 900)]
    leaves = [(-n, n) for n in range(1, CHAIN_LENGTH, 3)]
    cycles = [(2000 + n, 2000 + (n + 1) % 7) for n in range(7)] + [
        (2010, 2011),
        (2011, 2010),
    ]
    hub = [(3000 + n, 2999) for n in range(200)]
    random_edges = [
        (4000 + rng.randrange(300), 4000 + rng.randrange(300)) for _ in range(400)
    ]
    random_edges += [(b, a) for a, b in random_edges[:150]] + random_edges[:50]
    bidirectional = [
        edge
        for n in range(7000, 7000 + CHAIN_LENGTH)
        for edge in ((n, n + 1), (n + 1, n))
    ]
    return (
        chain
        + leaves
        + cycles
        + [(2003, 700), (5000, 5000)]
        + hub
        + random_edges
        + bidirectional
    )


@pytest.fixture
def stored_tables(monkeypatch) -> list:
    """Record the path of every table that an algorithm writes."""
    paths = []

    def record_write(df, path):
        paths.append(path)
        return replace_table(df, path)

    monkeypatch.setattr("loanlake.scale.stored.replace_table", record_write)
    return paths


def breadth_first_search(edges, sources) -> dict[int, tuple[int, int]]:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in visited:
                visited[neighbour] = (visited[node][0] + 1, visited[node][1])
                queue.append(neighbour)
    return visited


def test_connected_components_match_bfs_in_few_iterations(
    spark, stored_tables, as_if_large
):
    edges = make_adversarial_edges()
    labels = dict(
        graphs.connected_components(frame(spark, edges, "a long, b long")).collect()
    )
    components = defaultdict(set)
    for node in {node for edge in edges for node in edge}:
        components[labels.get(node, node)].add(node)
    undirected = edges + [(b, a) for a, b in edges]
    assert components == {
        root: set(breadth_first_search(undirected, [root])) for root in components
    }
    assert len(stored_tables) < 50
    assert sum(files.exists(spark, path) for path in stored_tables) == 1


def test_nearest_sources_match_bfs_in_few_iterations(spark, stored_tables):
    edges = make_adversarial_edges()
    sources = [0, 3005, 3002, *range(4000, 4300, 25), 6000, 7100, 7600]
    result = graphs.nearest_sources(
        frame(spark, edges, "via long, node long"),
        store(frame(spark, zip(sources), "node long")),
    )
    expected = [
        (node, *nearest)
        for node, nearest in breadth_first_search(edges, sources).items()
    ]
    assert_same_rows(result, expected)
    assert len(stored_tables) < 50


def test_ancestor_lists_stop_at_root_or_cycle(spark):
    parents = {n: n - 1 for n in range(1, 40)} | {
        0: 5,
        50: 50,
        51: 50,
        60: None,
        61: 99,
        62: 61,
    }

    def get_ancestors(node: int) -> list[int]:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        return path[1:]

    result = graphs.ancestor_lists(
        frame(spark, parents.items(), "node long, parent long")
    )
    assert dict(result.collect()) == {node: get_ancestors(node) for node in parents}
