"""Connected components of a graph whose edges are a DataFrame.

Alternates two steps that hang every node's neighbours on the smallest of
them, until each component is a star around its smallest node. Edges stay
distributed and every round is a written table, so lost executors cost no
more than a round, and a node with very many neighbours is never gathered
in one place: minima are aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.operators.materialize import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a, b); ``component`` is its smallest reachable node.

    Loops, repeated edges and edges in both directions are fine; edges with a
    null end are ignored, and a node whose only edge is a loop is left out.
    """
    star = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    star, before = materialize(star, "edges"), None
    while (now := _state(star)) != before:
        before = now
        both = star.union(star.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = materialize(small.union(low).distinct(), "edges")
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(star.select("b", "b").distinct())


def label_members(members: DataFrame, edges: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to rows that each stand at a ``node``, and drop the node.

    ``component_id`` is the smallest id over all rows of all nodes connected
    by ``edges`` (a, b). ``links`` (node, links) counts the rows at other
    nodes a node is linked with directly; rows at the same node are linked
    too. A row whose node is null stands alone.
    """
    roots = connected_components(edges)
    whole = members.join(roots, "node", "left").withColumn("root", F.coalesce("component", "node")).drop("component")
    names = whole.where("root IS NOT NULL").groupBy("root").agg(F.min(id_column).alias("component_id"))
    counts = members.where("node IS NOT NULL").groupBy("node").agg((F.count("*") - 1).alias("copies"))
    links = counts.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    links = links.select("node", (F.col("copies") + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"))
    return whole.join(names, "root", "left").join(links, "node", "left").select(
        *[c for c in members.columns if c != "node"],
        F.coalesce("component_id", id_column).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
