"""Graph algorithms implemented as iterative joins and aggregations.

Each algorithm runs to convergence, with no iteration limit. Every iteration is checkpointed to
shared storage, which truncates lineage and survives executor loss. High-degree nodes do not cause
skew, because rows are partially aggregated before the shuffle and all joins use ``lookup_join``.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.scale import settings
from loanlake.scale.joins import lookup_join
from loanlake.scale.stored import Stored, store, stored_result

# Number of leader pointers a node follows in one contraction.
_POINTER_JUMPS = 3

# Number of edge blocks a task processes at a time: about a million edges by default.
_BLOCKS_PER_CHUNK = 128


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its component's ``leader``.

    The leader is an arbitrary node of the component. A node without a row is its own leader.

    Each iteration merges every node into the lowest-hash node that any task finds it connected
    to. This contraction shrinks the graph by a constant factor, so the number of iterations is
    logarithmic even on long chains (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    remaining_edges = store(_to_simple_graph(edges))
    leader_maps: list[Stored] = []
    while remaining_edges.row_count:
        leader_maps.append(
            _choose_leaders(remaining_edges.frame, seed=len(leader_maps))
        )
        contracted = _replace_with_leaders(
            _replace_with_leaders(remaining_edges.frame, "a", leader_maps[-1]),
            "b",
            leader_maps[-1],
        )
        remaining_edges = store(
            _to_simple_graph(contracted), replacing=[remaining_edges]
        )
    if not leader_maps:
        return remaining_edges.frame.toDF("node", "leader")

    remaining_edges.release()
    labels = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        labels = store(
            _replace_with_leaders(leader_map.frame, "leader", labels),
            replacing=[leader_map, labels],
        )
    return labels.frame


def min_node_per_component(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node id in each node's component, given 2 x N edges and 0-based ids."""
    labels = np.arange(num_nodes)
    while not np.array_equal(*(roots := labels[endpoints])):
        # Union-find: attach each edge's higher root to its lower root, then compress paths.
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def nearest_sources(edges: DataFrame, sources: Stored) -> DataFrame:
    """Return each reachable ``node`` with the ``distance`` from its nearest ``source``.

    Edges are ``(via, node)``. Ties go to the smallest source. ``sources`` lists each ``node`` once.

    This is a breadth-first search that also contracts nodes with only one viable incoming path.
    Every chain, one-way or bidirectional, halves in each iteration, so a long chain does not need
    one iteration per edge. The state is a table of paths, each of length ``steps``, to an unsettled
    node from a source or from another unsettled node. It shrinks as settled nodes are removed.
    """
    source_flags = sources.narrowed_to(
        sources.frame.select(F.col("node").alias("via"), F.lit(True).alias("is_source"))
    )
    incoming_edges = lookup_join(
        edges.where(F.col("via") != F.col("node")), sources, ["node"], "anti"
    )
    paths = lookup_join(incoming_edges, source_flags, ["via"], "left").select(
        "node",
        "via",
        F.isnotnull("is_source").alias("is_source"),
        F.lit(1).alias("steps"),
    )
    iteration_results, path_checkpoints = [], []
    while True:
        shortest_paths = paths.groupBy("node", "via", "is_source").agg(
            F.min("steps").alias("steps")
        )
        path_checkpoints = [store(shortest_paths, replacing=path_checkpoints)]
        paths = path_checkpoints[0].frame
        min_distance = paths.where("is_source").agg(F.min("steps")).first()[0]
        if min_distance is None:
            break
        iteration_results.append(store(_select_shortest_paths(paths, min_distance)))
        paths = _extend_paths(paths, iteration_results[-1])

    source_distances = sources.frame.select(
        "node", F.lit(0).alias("distance"), F.col("node").alias("source")
    )
    if not iteration_results:
        return source_distances
    node_states = edges.sparkSession.read.parquet(
        *(result.path for result in iteration_results)
    )
    return source_distances.union(
        node_states.where("is_settled").select("node", "best.steps", "best.via")
    )


def ancestor_lists(parents: DataFrame) -> DataFrame:
    """Return each ``node`` of a ``(node, parent)`` table with an array of its ``ancestors``.

    Traversal stops at a null parent, an unknown id or a cycle. Each iteration appends the list of
    a node's last known ancestor to its own, which doubles the depth covered (pointer jumping).
    """
    known_nodes = parents.select(
        F.col("node").alias("parent"), F.lit(True).alias("is_known")
    )
    has_parent = F.isnotnull("is_known") & (F.col("parent") != F.col("node"))
    ancestry = store(
        lookup_join(parents, known_nodes, ["parent"], "left").select(
            "node",
            F.when(has_parent, F.array("parent"))
            .otherwise(F.array())
            .alias("ancestors"),
            F.when(has_parent, F.col("parent")).alias("next"),
        )
    )
    while not ancestry.frame.where(F.isnotnull("next")).isEmpty():
        ancestor_lookup = ancestry.narrowed_to(
            ancestry.frame.toDF("next", "further", "next_after")
        )
        extended_path = F.concat("ancestors", F.coalesce("further", F.array()))
        ancestors = F.array_except(extended_path, F.array("node"))
        is_acyclic = F.size(ancestors) == F.size(extended_path)
        ancestry = store(
            lookup_join(ancestry.frame, ancestor_lookup, ["next"], "left").select(
                "node",
                ancestors.alias("ancestors"),
                F.when(is_acyclic, F.col("next_after")).alias("next"),
            )
        )
    return ancestry.frame.drop("next")


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return (
        without_self_loops.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
        .distinct()
    )


@stored_result
def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map every node to a connected node whose hash is no higher than any neighbour's."""
    chunk_rows = _BLOCKS_PER_CHUNK * settings.block_rows(edges.sparkSession)

    def find_chunk_leaders(chunk: pa.Table) -> pa.RecordBatch:
        a, b, a_hash, b_hash = (column.to_numpy() for column in chunk.columns)
        # Index nodes in hash order. Distinct longs have distinct hashes, so none collide.
        hashes, first_indices, endpoints = np.unique(
            np.append(a_hash, b_hash), return_index=True, return_inverse=True
        )
        nodes = np.append(a, b)[first_indices]
        leader_indices = min_node_per_component(endpoints.reshape(2, -1), len(nodes))
        return pa.record_batch(
            {
                "node": nodes,
                "leader": nodes[leader_indices],
                "hash": hashes[leader_indices],
            }
        )

    def find_candidate_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            next_batches = islice(batches, chunk_rows // len(first_batch))
            yield find_chunk_leaders(
                pa.Table.from_batches([first_batch, *next_batches])
            )

    hashed_edges = edges.withColumns(
        {f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    initial_leaders = store(
        hashed_edges.mapInArrow(
            find_candidate_leaders, "node bigint, leader bigint, hash bigint"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "hash").alias("leader"))
    )
    leaders = initial_leaders.frame
    for _ in range(_POINTER_JUMPS - 1):
        leaders = _replace_with_leaders(leaders, "leader", initial_leaders)
    return leaders


def _replace_with_leaders(df: DataFrame, column: str, leaders: Stored) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.narrowed_to(
        leaders.frame.select("node", "leader").toDF(column, "_leader")
    )
    joined = lookup_join(df, leader_lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def _select_shortest_paths(paths: DataFrame, min_distance: int) -> DataFrame:
    """Select each node's ``best`` path from a source, and mark it settled if that path is optimal.

    No unsettled node is closer than ``min_distance``, which gives a lower bound for any path
    through one. A node with at most two paths also lists them all in ``few_routes``.
    """
    path = F.struct("steps", "via", "is_source")
    is_source = F.col("is_source")
    best, other = F.col("best"), F.col("other")
    return (
        paths.groupBy("node")
        .agg(
            F.min(F.when(is_source, path)).alias("best"),
            F.min(F.when(~is_source, path)).alias("other"),
            F.when(F.count("*") <= 2, F.array(F.min(path), F.max(path))).alias(
                "few_routes"
            ),
        )
        .withColumn(
            "is_settled",
            best.isNotNull()
            & (other.isNull() | (best.steps < min_distance + other.steps)),
        )
    )


def _extend_paths(paths: DataFrame, node_states: Stored) -> DataFrame:
    """Extend paths to unsettled nodes backwards through nodes whose incoming path is determined.

    A path through a node with no incoming path cannot reach a source and is dropped.
    """
    settled = node_states.frame.where("is_settled")

    def extend(
        df: DataFrame, predecessors: DataFrame, incoming_path: Column, how: str
    ) -> DataFrame:
        via_lookup = predecessors.select(
            F.col("node").alias("via"), "best", "few_routes"
        )
        joined = lookup_join(
            df, node_states.narrowed_to(via_lookup), ["via"], how
        ).withColumn("way_in", incoming_path)
        return joined.select(
            "node",
            F.coalesce("way_in.via", "via").alias("via"),
            F.coalesce("way_in.is_source", "is_source").alias("is_source"),
            (F.col("steps") + F.zeroifnull("way_in.steps")).alias("steps"),
        )

    # An incoming path that starts at the destination forms a cycle, so no shortest path uses it.
    viable_paths = F.array_distinct(
        F.filter("few_routes", lambda path: path.via != F.col("node"))
    )
    only_viable_path = F.when(F.size(viable_paths) == 1, F.get(viable_paths, 0))
    unresolved_paths = lookup_join(
        paths.where(~F.col("is_source")),
        node_states.narrowed_to(settled),
        ["node"],
        "anti",
    )
    contracted = extend(unresolved_paths, node_states.frame, only_viable_path, "inner")
    extended = extend(contracted, settled, F.col("best"), "left")
    tentative_paths = node_states.frame.where(
        "best IS NOT NULL AND NOT is_settled"
    ).select("node", "best.*")
    return extended.where(F.col("via") != F.col("node")).unionByName(tentative_paths)
