"""Community graph jobs: communities linked through shared authors.

The capture log is first reduced to distinct (author, community) rows, so
however many posts an author has, they contribute at most one row per community.
The pairs of an author's communities grow with the square of their number and
are not all made: ranks are passed on through the authors themselves, and
components count pairs only between communities that a cheaper
look at the authors' largest communities has not connected yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.operators import captures as C
from postlake.operators.graph import connected_components, pagerank_of_members
from postlake.session import saved
from postlake.sources import tables


def author_communities(captures: DataFrame) -> DataFrame:
    """Distinct (author, community) of posts with a named author."""
    latest = C.latest_appearance(captures, ["author", "community"])
    return latest.where(F.col("author.name").isNotNull()).select(
        F.col("author.name").alias("author"), "community").distinct()


def hub_edges(members: DataFrame) -> DataFrame:
    """Each author's communities paired with the largest of them (src), with the number of such authors.

    That is at most the number of authors posting in both, from one row for each member."""
    sizes = members.groupBy("community").agg(F.count("*").alias("size"))
    hub = F.max(F.struct("size", "community")).over(Window.partitionBy("author"))["community"]
    pairs = members.join(sizes, "community").select(hub.alias("src"), F.col("community").alias("dst"))
    return pairs.where("src <> dst").groupBy("src", "dst").agg(F.count("*").alias("weight"))


def shared_author_edges(members: DataFrame) -> DataFrame:
    """Community pairs (src < dst) of different ``component`` with the number of authors posting in both."""
    author = Window.partitionBy("author")
    split = saved(members.withColumn("_least", F.min("component").over(author)).withColumn(
        "_most", F.max("component").over(author)).where("_least <> _most").drop("_least", "_most"), "split-authors")
    a, b = split.alias("a"), split.alias("b")
    pairs = a.join(b, "author").where("a.community < b.community AND a.component <> b.component")
    return pairs.groupBy(F.col("a.community").alias("src"), F.col("b.community").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def linked_communities(nodes: DataFrame, members: DataFrame, min_authors: int) -> DataFrame:
    """Components of communities (``id``) that share at least ``min_authors`` authors, from
    distinct rows of author and community."""
    enough = F.col("weight") >= min_authors
    links = saved(hub_edges(members).where(enough).select("src", "dst"), "hub-links")
    near = connected_components(nodes, links).withColumnRenamed("id", "community")
    rest = shared_author_edges(members.join(near, "community")).where(enough)
    return connected_components(nodes, links.union(rest.select("src", "dst")))


def _nodes(captures: DataFrame) -> DataFrame:
    return captures.select(F.col("community").alias("id")).distinct()


def community_author_components(spark: SparkSession, base_dir: str, min_authors: int = 3) -> DataFrame:
    """Connected clusters of communities linked by at least ``min_authors`` shared authors."""
    cap = tables.captures(spark, base_dir)
    nodes = saved(_nodes(cap), "communities")
    labels = linked_communities(nodes, saved(author_communities(cap), "author-communities"), min_authors)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("community"), "component", "size")


def community_author_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of communities over the shared-author graph."""
    cap = tables.captures(spark, base_dir)
    members = author_communities(cap).select(F.col("author").alias("group"), F.col("community").alias("id"))
    ranks = pagerank_of_members(_nodes(cap), members)
    return ranks.select(F.col("id").alias("community"), "rank")


COMMUNITY_AUTHOR_COMPONENTS_SQL = """
WITH RECURSIVE ac AS (
  SELECT DISTINCT author.name AS author, community FROM listing_captures WHERE author.name IS NOT NULL),
e AS (SELECT a.community AS s, b.community AS d FROM ac a JOIN ac b USING (author)
      WHERE a.community <> b.community GROUP BY ALL HAVING count(*) >= 3),
n AS (SELECT DISTINCT community FROM listing_captures),
r(c, x) AS (SELECT community, community FROM n UNION SELECT r.c, e.d FROM r JOIN e ON r.x = e.s),
comp AS (SELECT c AS community, min(x) AS component FROM r GROUP BY c)
SELECT community, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
