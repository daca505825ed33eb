"""Iterative graph algorithms on DataFrames: connected components by
contraction into stars and weighted PageRank.

Each iteration is a join of the edge list with per-node values and a
grouped aggregate.  The lineage is cut with files under
``spark.checkpoint.dir`` every round or every few rounds, so a lost
executor recomputes at most those.  Only one scalar per
iteration (the change) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.session import saved

CHECKPOINT_EVERY = 5


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge (src, dst[, weight])."""
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                       *[c for c in edges.columns if c not in ("src", "dst")])
    return edges.unionByName(rev)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``id``) with the least node id of its
    connected component (``component``).  ``edges`` has src and dst.

    The edges of each partition are first reduced to stars around their
    least node.  While stars of different partitions still touch, every node
    links its larger neighbours to its least neighbour, then its smaller
    neighbours and itself to the least of those.  A long chain roughly halves
    in every round, so the loop needs no cap."""
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()
    links = _contracted(links)
    while not _settled(links):
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(least, "u").select(
            F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        near = large.join(root, "hi")
        small = near.select("hi", F.col("m").alias("lo")).union(
            near.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        links = _contracted(small.distinct())
    return nodes.select("id").join(links.select(F.col("hi").alias("id"), "lo"), "id", "left").select(
        "id", F.coalesce("lo", "id").alias("component"))


def _contracted(links: DataFrame) -> DataFrame:
    """Links of each partition replaced by stars that connect the same nodes."""
    def stars(frames):
        parent = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for frame in frames:
            for a, b in zip(frame["hi"].tolist(), frame["lo"].tolist()):
                a, b = root(a), root(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        out = [(x, root(x)) for x in list(parent) if parent[x] != x]
        yield pd.DataFrame(out, columns=["hi", "lo"])

    return saved(links.mapInPandas(stars, links.schema), "component-links")


def _settled(links: DataFrame) -> bool:
    """Whether every node points at one root that points nowhere itself."""
    ends = links.select(F.col("hi").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("root")).union(
        links.select("lo", F.lit(0), F.lit(1)))
    open_ends = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("root").alias("root")).where(
        F.col("up") + F.col("root") > 1)
    return open_ends.isEmpty()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 200) -> DataFrame:
    """Weighted PageRank over an undirected graph.

    ``nodes`` has ``id``; ``edges`` has src, dst and a positive ``weight``,
    one row per unordered pair.  A node passes its rank to neighbours in
    proportion to edge weight; nodes without edges spread theirs evenly
    over all nodes.  Iterates to the fixed point (scores sum to 1)."""
    both = _undirected(edges.select("src", "dst", "weight")).persist()

    def received(given: DataFrame) -> DataFrame:
        return both.join(given.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("weight") * F.col("part")).alias("_in"))

    ranks = _fixed_point(nodes, both.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("_w")), received,
                         damping, tol, max_iter)
    both.unpersist()
    return ranks


def pagerank_of_members(nodes: DataFrame, members: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                        max_iter: int = 200) -> DataFrame:
    """:func:`pagerank` of the graph whose edge weights count the groups that two nodes share.

    ``members`` has distinct rows of ``group`` and ``id``.  The edges are never
    made, since their number grows with the square of a group's size: what a node
    receives through a group is the sum of what all its members give, less its own part."""
    group = Window.partitionBy("group")
    sized = members.select("group", "id", (F.count("*").over(group) - 1).alias("others")).where("others > 0")
    sized = saved(sized, "group-members").repartition("group").sortWithinPartitions("group").persist()

    def received(given: DataFrame) -> DataFrame:
        return sized.join(given, "id").select("id", (F.sum("part").over(group) - F.col("part")).alias("_in")).groupBy(
            "id").agg(F.sum("_in").alias("_in"))

    ranks = _fixed_point(nodes, sized.groupBy("id").agg(F.sum("others").alias("_w")), received, damping, tol, max_iter)
    sized.unpersist()
    return ranks


def _fixed_point(nodes: DataFrame, weights: DataFrame, received: Callable[[DataFrame], DataFrame], damping: float,
                 tol: float, max_iter: int) -> DataFrame:
    """Ranks that no longer change.  ``weights`` has the total edge weight ``_w`` of
    each node with edges; ``received`` turns the rank that each node gives for a unit
    of weight (``part``) into what each node gets (``_in``).  Each
    iteration runs one job, which also returns the change and the rank
    held by nodes without edges for the next iteration."""
    n = nodes.count()
    flagged = nodes.select("id").join(weights, "id", "left").persist()
    ranks = flagged.select("id", "_w", F.lit(1.0 / n).alias("rank")).persist()
    lost = flagged.where("_w IS NULL").count() / n
    for i in range(max_iter):
        flow = received(ranks.where("_w IS NOT NULL").select("id", (F.col("rank") / F.col("_w")).alias("part")))
        base = (1.0 - damping) / n + damping * lost / n
        new = flagged.join(flow, "id", "left").select(
            "id", "_w", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        new = new.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else new.persist()
        stats = new.join(ranks.select("id", F.col("rank").alias("_old")), "id").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("_w").isNull(), F.col("rank")).otherwise(0.0)).alias("lost")).first()
        ranks.unpersist()
        ranks, lost = new, stats["lost"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']:.3g} after {max_iter} iterations")
    flagged.unpersist()
    return ranks.select("id", "rank")
