"""Connected components over DataFrames, and linking records through shared values.

Records that share a value are linked as a star (each member to the group's
smallest member) instead of as all pairs, so a value shared by a third of all
rows yields a third of the rows as edges, never their square.

Components use the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum and a join, converging in O(log^2 n) rounds. The edge set is
checkpointed each round to keep the lineage short.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(df: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Edges (src, dst) linking every ``node`` that shares all ``keys`` to the
    smallest node of that key group. Rows with a NULL key are skipped."""
    present = df.select(node, *keys).where(F.col(node).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    present = present.distinct()
    root = present.groupBy(*keys).agg(F.min(node).alias("__root"))
    return (present.join(root, list(keys))
                   .where(F.col(node) != F.col("__root"))
                   .select(F.col(node).alias("src"), F.col("__root").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.min("dst").alias("__m"))
    return (both.join(mins, "src")
                .where(F.col("dst") > F.col("src"))
                .select(F.col("dst").alias("src"), F.least("src", "__m").alias("dst"))
                .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    norm = (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                 .where(F.col("u") != F.col("v")))
    mins = norm.groupBy("u").agg(F.min("v").alias("__m"))
    spokes = norm.join(mins, "u").select(F.col("v").alias("src"), F.col("__m").alias("dst"))
    hubs = mins.select(F.col("u").alias("src"), F.col("__m").alias("dst"))
    return spokes.unionByName(hubs).where(F.col("src") != F.col("dst")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Order-free fingerprint of an edge set (count and two hash sums), one aggregate.
    Equal fingerprints of consecutive rounds mean the edge set stopped changing."""
    h = F.xxhash64("src", "dst")
    row = edges.agg(F.count("*"), F.sum(h.cast("decimal(38,0)")),
                    F.sum(F.hash("dst", "src").cast("decimal(38,0)"))).first()
    return tuple(row)


def _numbered(nodes: DataFrame) -> DataFrame:
    """(node, nid): every distinct node with a 64-bit id in the nodes' sort order,
    so the smallest id of a group is its smallest node. The sort is range
    partitioned; the numbering is checkpointed so every later join sees the same ids."""
    numbered = (nodes.where(F.col("node").isNotNull()).distinct().orderBy("node")
                .withColumn("nid", F.monotonically_increasing_id()))
    return numbered.checkpoint(eager=True)


def _component_ids(current: DataFrame, max_rounds: int) -> DataFrame:
    """Large-star / small-star rounds over (src, dst) long ids until the edge set
    stops changing; returns the converged star edges (node -> smallest id)."""
    current = current.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    signature = _signature(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        nxt_signature = _signature(nxt)
        current = nxt
        if nxt_signature == signature:
            return current
        signature = nxt_signature
    raise RuntimeError("connected components did not converge")


def _label(numbered: DataFrame, id_edges: DataFrame, max_rounds: int) -> DataFrame:
    """(node, component) from numbered nodes and edges between their ids."""
    stars = _component_ids(id_edges, max_rounds)
    labels = stars.groupBy(F.col("src").alias("nid")).agg(F.min("dst").alias("cid"))
    names = numbered.select(F.col("nid").alias("cid"), F.col("node").alias("component"))
    with_label = (numbered.join(labels, "nid", "left")
                  .select("node", F.coalesce("cid", "nid").alias("cid")))
    return with_label.join(names, "cid").select("node", "component")


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst) and ``vertices``
    (column ``node``): component is the smallest node reachable from it.

    Nodes are numbered once (order-preserving), so every round groups and
    shuffles 64-bit ids with hash aggregates instead of strings.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    if vertices is not None:
        nodes = nodes.unionByName(vertices.select("node"))
    numbered = _numbered(nodes)
    ids = numbered.select(F.col("node").alias("__n"), F.col("nid").alias("__id"))
    id_edges = (edges.join(ids.withColumnRenamed("__n", "src"), "src")
                     .select(F.col("__id").alias("src"), "dst")
                     .join(ids.withColumnRenamed("__n", "dst"), "dst")
                     .select("src", F.col("__id").alias("dst")))
    return _label(numbered, id_edges, max_rounds)


def link_by_shared_values(df: DataFrame, node: str, key_sets: Iterable[Sequence[str]],
                          max_rounds: int = 60) -> DataFrame:
    """(node, component, size): nodes linked when they share every column of any
    one key set, taken transitively; ``size`` counts the component's nodes.

    Records are numbered once; each key set then links every member of a key
    group to the group's smallest id (a star, never all pairs).
    """
    numbered = _numbered(df.select(F.col(node).alias("node")))
    keyed = df.withColumnRenamed(node, "node").join(numbered, "node")
    edges = None
    for keys in key_sets:
        part = star_edges(keyed, "nid", keys)
        edges = part if edges is None else edges.unionByName(part)
    comps = _label(numbered, edges, max_rounds)
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias(node), "component", "size")
