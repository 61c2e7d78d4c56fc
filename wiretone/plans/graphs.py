"""Connected components and shortest paths on an undirected graph, given as a DataFrame of edges between `a` and `b`.

Every iteration is checkpointed to shared storage, so the lineage stays short and a lost executor costs at most one
iteration. Only the latest checkpoint is retained.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
)

from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import IterationCheckpointer, staged

# Approximate limit on the number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots themselves are omitted.

    This is the large-star, small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond".
    Between shuffles, each task also contracts the edges in its own partition, which eliminates most iterations.
    """
    stars = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    checkpointer = IterationCheckpointer("components")
    while True:
        stars = checkpointer.save(
            stars.distinct().mapInArrow(_contract_edges, stars.schema)
        )
        if _are_disjoint_stars(stars):
            return stars.distinct()
        stars = _small_star(_large_star(stars))


def _smallest_neighbours(stars: DataFrame, of: str) -> DataFrame:
    return stars.groupBy(col("node").alias(of)).agg(F.min("root").alias("smallest"))


def _large_star(stars: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = lookup_join(
        stars,
        _smallest_neighbours(stars, of="root"),
        ["root"],
        spread_by=["node"],
        salts=4,
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        stars,
        _smallest_neighbours(stars, of="node"),
        ["node"],
        spread_by=["root"],
        salts=4,
    )
    relinked = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(relinked.alias("node"), col("smallest").alias("root"))


def _are_disjoint_stars(stars: DataFrame) -> bool:
    memberships = stars.union(stars.select("root", "root"))
    return (
        memberships.groupBy("node")
        .agg((F.min("root") != F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with star graphs that have the same connected components."""
    for chunk in _chunk_batches(batches):
        node_ids = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
        ).sort()
        left, right = (
            pc.index_in(chunk[endpoint], node_ids).to_numpy()
            for endpoint in ("node", "root")
        )
        roots = np.arange(len(node_ids))
        while not np.array_equal(roots[left], roots[right]):
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
        leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(leaves), "root": node_ids.take(roots[leaves])}
        )


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest `origin` and its distance in `hops` for each reachable `node`. Ties go to the smallest origin.

    Each iteration joins the frontier (the nodes whose path has just improved) to its outgoing arcs. Unbranched chains
    are compressed into single arcs, so only the junctions along a path cost an iteration each.
    """
    arcs = _compress_chains(edges, origins)
    checkpointer = IterationCheckpointer("distances")
    paths = origins.select(
        "node",
        lit(0).alias("hops"),
        col("node").alias("origin"),
        lit(True).alias("is_new"),
    )
    while True:
        # On a tie, keep the existing path so that the node leaves the frontier.
        shortest = paths.groupBy("node").agg(
            F.min(struct("hops", "origin", "is_new")).alias("route")
        )
        paths = checkpointer.save(shortest.select("node", "route.*"))
        frontier = paths.filter("is_new").withColumnRenamed("node", "source")
        if frontier.isEmpty():
            return paths.drop("is_new")
        frontier_arcs = lookup_join(
            arcs, frontier, ["source"], spread_by=["target"], salts=4
        ).filter("is_new")
        candidates = frontier_arcs.select(
            "target", col("hops") + col("length"), "origin", "is_new"
        )
        paths = paths.withColumn("is_new", lit(False)).union(candidates)


def _compress_chains(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Follow each edge of each `target` to the nearest junction, leaf or origin (`source`), `length` hops away.

    While the source is an interior node of a chain, `beyond` is its other neighbour. Pointer jumping doubles the length
    on each iteration.
    """
    pairs = edges.filter("a != b").select("a", "b")
    arcs = pairs.union(pairs.select("b", "a")).distinct().toDF("source", "target")
    neighbour_pair = array(F.min("target"), F.max("target")).alias("sides")
    neighbours = arcs.groupBy("source").agg(neighbour_pair, count("*").alias("n"))
    interior = neighbours.filter("n = 2").join(
        origins.select(col("node").alias("source")), "source", "left_anti"
    )
    next_node = get(array_remove("sides", col("target")), 0).alias("beyond")
    checkpointer = IterationCheckpointer("arcs")
    prev_pending_count = None
    with staged(interior, "chain-links") as interior_nodes:
        arcs = lookup_join(
            arcs, interior_nodes, ["source"], spread_by=["target"], salts=4
        )
        arcs = arcs.select(
            "target",
            col("source").alias("via"),
            "source",
            lit(1).alias("length"),
            next_node,
        )
        arcs = checkpointer.save(arcs)
    while True:
        pending = arcs.filter("beyond IS NOT NULL")
        # Arcs that never resolve lie on a cycle that is unreachable from any origin.
        if (pending_count := pending.count()) in (0, prev_pending_count):
            return arcs.filter("beyond IS NULL").select("source", "target", "length")
        next_arcs = arcs.select(
            col("target").alias("source"),
            col("via").alias("beyond"),
            struct("*").alias("next"),
        )
        extended = pending.join(next_arcs, ["source", "beyond"])
        extended = extended.select(
            "target",
            "via",
            "next.source",
            col("length") + col("next.length"),
            "next.beyond",
        )
        arcs = checkpointer.save(arcs.filter("beyond IS NULL").union(extended))
        prev_pending_count = pending_count


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= EDGES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
