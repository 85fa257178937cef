"""Near-duplicate vectors by navigable small-world graphs, one per shard.

Vectors are dealt into shards; every shard's graph is built once, stored,
and searched with every vector. Linked vectors' cosine is checked in double
precision. A search returns how many vectors it found and one link to each
local component among them, so a large group of near copies costs as many
links as it has members, not as many as it has pairs.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm.components import label_members
from topiclens.llm.small_world import SmallWorld
from topiclens.operators.materialize import materialize
from topiclens.plans.inputs import table

COSINE = 0.9
MIN_SHARDS = 6
SHARD_ROWS = 50_000  # a task holds one shard's graph, and so does a row
QUERY_ROWS = 50_000  # that one task searches in one shard; each such block gets its own copy of the graph
SHARED_ROWS = 1024  # of all shards, on which every graph tests its recall


def _unit(values: list | None) -> bytes | None:
    """The vector's direction in double precision; none for a null or zero vector or one with odd components."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector /= largest
    return (vector / np.sqrt(vector @ vector)).tobytes()


def _units(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch[0], pa.array(map(_unit, batch[1].to_pylist()), pa.binary())], names=[id_column, "unit"])

    id_type = vectors.schema[id_column].dataType.simpleString()
    found = vectors.select(id_column, column).mapInArrow(run, f"{id_column} {id_type}, unit binary")
    return found.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))


def _stacked(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _build(shard: pd.DataFrame, shared: dict[int, bytes]) -> pd.DataFrame:
    """The shard's graph, and the smallest member of each node's component within the shard.

    ``shared`` has some vectors of all shards by node.
    """
    units = _stacked(shard["unit"])
    own = set(shard["node"])
    others = [np.frombuffer(u) for node, u in shared.items() if node not in own and len(u) == shard["dims"][0]]
    graph, root = SmallWorld(units, COSINE, np.stack(others) if others else None), np.arange(len(units))
    for i, found in graph.within(units):
        roots = np.unique(root[np.append(found, i)])
        if len(roots) > 1:
            root[np.isin(root, roots[1:])] = roots[0]
    stored = pickle.dumps((graph, shard["node"].to_numpy(), shard["copies"].to_numpy(), root))
    return pd.DataFrame({"dims": shard["dims"][:1], "shard": shard["shard"][:1], "graph": [stored]})


def _search(queries: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
    rows = []
    if len(queries) and len(graphs):
        graph, nodes, copies, root = pickle.loads(graphs["graph"][0])
        own = queries["node"].to_numpy()
        for i, found in graph.within(_stacked(queries["unit"])):
            found = found[nodes[found] != own[i]]
            if len(found):
                ends = np.unique(root[found])
                rows += [(own[i], nodes[e], int(copies[found].sum()) if k == 0 else 0) for k, e in enumerate(ends.tolist())]
    return pd.DataFrame(rows, columns=["node", "linked", "links"]).astype("int64")


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``(id_column, n_links, component_id, kept)`` for each row of ``vectors``.

    Rows link when their vectors' cosine is at least ``COSINE``; ``kept``
    marks the row with the smallest id of each component. Null and zero
    vectors, and those with null or non-finite components, link with
    nothing; vectors of different lengths don't link. Repeated rows count as
    copies, and a row without an id isn't kept.
    """
    members = materialize(_units(vectors, id_column, column), "units")
    distinct = members.where("node IS NOT NULL").groupBy("node").agg(F.first("unit").alias("unit"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("dims", F.octet_length("unit")), "vectors")
    n = distinct.count()
    shards, blocks = max(MIN_SHARDS, -(-n // SHARD_ROWS)), max(1, -(-n // QUERY_ROWS))
    dealt = distinct.withColumn("shard", F.pmod("node", F.lit(shards)).cast("int"))
    sample = distinct.select("node", "unit").orderBy("node").limit(SHARED_ROWS).collect()
    shared = vectors.sparkSession.sparkContext.broadcast({r.node: bytes(r.unit) for r in sample})
    graphs = dealt.groupBy("dims", "shard").applyInPandas(lambda shard: _build(shard, shared.value), "dims int, shard int, graph binary")
    graphs = materialize(graphs, "graphs")

    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    queries = distinct.select("dims", "node", "unit", every_shard.alias("shard"), F.pmod(F.hash("node"), F.lit(blocks)).alias("block"))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["dims", "shard", "block"]
    found = queries.groupBy(*key).cogroup(graphs.groupBy(*key)).applyInPandas(_search, "node long, linked long, links long")
    found = materialize(found, "links")

    labelled = label_members(members.select(id_column, "node"), found.selectExpr("node AS a", "linked AS b"), found.select("node", "links"), id_column)
    kept = F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))
    return labelled.select(id_column, "n_links", "component_id", kept.alias("kept"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings."""
    return link_vectors(table(spark, data_dir, "embeddings"))
