"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.joins import lookup_join_materialized, salted_join
from caudal.session import pickle_module_by_value, write_out

pickle_module_by_value(__name__)

_EDGES_PER_BATCH = 1_000_000


def resolve_chain_roots(pointers_df: DataFrame) -> DataFrame:
    """Resolve (name, target) pointers, one per name, to their roots using pointer jumping.

    A root has no pointer or points to itself. Returns `name`, `end` and `hops`; the last two are
    null for a name that is in a cycle or leads into one. Each iteration doubles the distance that
    a pointer covers.
    """
    is_self_loop = F.col("name") == F.col("target")
    paths_df = write_out(
        pointers_df.select(
            "name",
            "target",
            (~is_self_loop).cast("long").alias("hops"),
            F.when(is_self_loop, 0).alias("ended_in"),
        )
    )
    is_unresolved = F.col("ended_in").isNull()
    for step in count(1):
        next_hop_df = paths_df.toDF(
            "target", "next_target", "next_hops", "next_ended_in"
        )
        advanced_df = lookup_join_materialized(
            paths_df.filter(is_unresolved), next_hop_df, ["target"]
        ).selectExpr(
            "name",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            f"if(next_hops IS NULL OR next_ended_in IS NOT NULL, {step}, NULL) AS ended_in",
        )
        paths_df = write_out(paths_df.filter(~is_unresolved).unionByName(advanced_df))
        unresolved_count, newly_resolved_count = paths_df.agg(
            F.count_if(is_unresolved), F.count_if(F.col("ended_in") == step)
        ).first()
        # The unresolved path closest to a root always resolves, so if none did, only cycles remain.
        if not unresolved_count or not newly_resolved_count:
            break
    return paths_df.select(
        "name",
        F.when(~is_unresolved, F.col("target")).alias("end"),
        F.when(~is_unresolved, F.col("hops")).alias("hops"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in bigint (a, b) edges, identified by a member node.

    Each iteration contracts nodes that are connected within a partition into a root node, then
    continues with the remaining edges between roots. Roots are chosen at random, so the graph
    shrinks by a constant factor regardless of its shape (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    root_mappings = []
    edges_df = write_out(edges_df.select("a", "b"))
    for step in count():
        hashed_df = edges_df.select(
            "a", "b", F.xxhash64("a", F.lit(step)), F.xxhash64("b", F.lit(step))
        )
        roots_df = write_out(
            hashed_df.toDF("a", "b", "lot_a", "lot_b")
            .mapInArrow(_find_partition_roots, "node long, leader long, lot long")
            .groupBy("node")
            .agg(F.min_by("leader", "lot").alias("leader"))
        )
        root_mappings.append(roots_df)
        with_root_a_df = lookup_join_materialized(
            edges_df, roots_df.toDF("a", "leader_a"), ["a"], "inner"
        )
        edges_df = write_out(
            lookup_join_materialized(
                with_root_a_df,
                roots_df.toDF("b", "leader_b"),
                ["b"],
                "inner",
                keys_like=edges_df,
            )
            .filter("leader_a != leader_b")
            .selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .distinct()
        )
        if edges_df.isEmpty():
            break

    components_df = root_mappings.pop().toDF("node", "component")
    for roots_df in reversed(root_mappings):
        joined_df = salted_join(
            roots_df, components_df.toDF("leader", "component"), ["leader"], "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components_df


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _EDGES_PER_BATCH:
            yield _find_component_roots(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _find_component_roots(pa.Table.from_batches(buffer))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the lowest hash in its connected component of `edges`."""
    a, b, hash_a, hash_b = (col.to_numpy() for col in edges.columns)
    nodes, first_indices, endpoints = np.unique(
        np.r_[a, b], return_index=True, return_inverse=True
    )
    hashes = np.r_[hash_a, hash_b][first_indices]
    order = np.argsort(hashes)
    nodes = nodes[order]
    hashes = hashes[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)

    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "lot": hashes[parent]}
    )
