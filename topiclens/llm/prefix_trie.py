"""The trie of shared conversation beginnings, with totals over its subtrees.

Conversations that start with the same turns share nodes, so the trie tells
how much text a training set could store or compute once. A node is named by
its smallest conversation and its depth.

Totals over subtrees come from splitting the trie at centroids. Subtrees of
bounded size are taken off the trie and each is worked on in one task: its
centroid, the deepest node with at least half of the nodes at or below it, is
removed, what lies at or below it is added up and the sum added to the nodes
from there to the top, and the parts that remain are split in the same way.
So a node is visited about log2(size) times, whatever the tree's shape. The
subtrees' own totals then count for the nodes they hung on, and the next
round takes bounded subtrees off what is left.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclens.operators.materialize import materialize
from topiclens.plans.inputs import table

SUBTREE = 10_000  # turns of distinct conversations in a subtree that one task takes
ID_BLOCK = 1 << 16  # conversation ids listed in one piece of text

WORD = r"[^\x20\x09-\x0D]+"


def centroid_totals(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each node's sum of ``values`` over its subtree.

    Nodes are in an order that puts parents first; ``parent`` is the parent's
    place, and the top's is -1.
    """
    totals = np.zeros_like(values)
    up, parts = parent.tolist(), [list(range(len(parent)))] if len(parent) else []
    while parts:
        part = parts.pop()
        size, inside = dict.fromkeys(part, 1), set(part)
        for v in reversed(part):
            if up[v] in inside:
                size[up[v]] += size[v]
        centroid = next(v for v in reversed(part) if 2 * size[v] >= len(part))
        piece = {centroid: []}  # by the node under the centroid that leads to them
        lead, above = {}, []
        for v in part:
            if v == centroid:
                continue
            top = v if up[v] == centroid else lead.get(up[v])
            if top is None:
                above.append(v)
            else:
                lead[v] = top
                piece.setdefault(top, []).append(v)
        total = values[[centroid, *lead]].sum(axis=0)
        v = centroid
        while v in inside:
            totals[v] += total
            v = up[v]
        del piece[centroid]
        parts += [p for p in (above, *piece.values()) if p]
    return totals


def _totals_in_task(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("depth")
    names = list(zip(nodes["node"].to_pylist(), nodes["depth"].to_pylist(), strict=True))
    place = {name: i for i, name in enumerate(names)}
    parent = [place.get((p, d - 1), -1) for p, (_, d) in zip(nodes["parent"].to_pylist(), names, strict=True)]
    values = np.stack([nodes["n_leaves"].to_numpy(), nodes["saved_tokens"].to_numpy()], 1)
    totals = centroid_totals(np.array(parent), values)
    columns = [nodes["node"], nodes["depth"], nodes["parent"], pa.array(np.array(parent) < 0), pa.array(totals[:, 0]), pa.array(totals[:, 1])]
    return pa.table(columns, names=["node", "depth", "parent", "is_top", "n_leaves", "saved_tokens"])


def subtree_totals(paths: DataFrame, nodes: DataFrame, most: int = SUBTREE) -> DataFrame:
    """``(node, depth, n_leaves, saved_tokens)``, both summed over each node's subtree.

    ``nodes`` has each node's own values and its ``parent``; ``paths`` (path,
    depth, node) the nodes on the way to each one that is its path's last.
    """
    done = None
    while True:
        to_end = Window.partitionBy("path").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
        turns = paths.withColumn("below", F.count("*").over(to_end)).groupBy("node", "depth").agg(F.sum("below").alias("below"))
        small = F.min(F.when(F.col("below") <= most, F.struct("depth", "node"))).over(Window.partitionBy("path"))
        paths = materialize(paths.join(turns, ["node", "depth"]).withColumn("subtree", small), "trie-paths")
        within = F.col("below") <= most
        own = paths.where(within & (F.col("node") == F.col("path"))).select("node", "depth", "subtree").join(nodes, ["node", "depth"])
        schema = "node long, depth long, parent long, is_top boolean, n_leaves long, saved_tokens long"
        taken = materialize(own.groupBy("subtree").applyInArrow(_totals_in_task, schema), "subtrees")
        done = taken if done is None else done.union(taken)
        paths = paths.where(~within).select("path", "depth", "node")
        if paths.isEmpty():
            return done.select("node", "depth", "n_leaves", "saved_tokens")
        # of the paths that now end at the same node, the one that names it goes on
        last = Window.partitionBy("path").orderBy(F.desc("depth"))
        ends = paths.withColumn("end", F.first("node").over(last))
        paths = ends.where("end = path").drop("end")
        hung = taken.where("is_top").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth"))
        hung = hung.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        rest = nodes.join(taken.select("node", "depth"), ["node", "depth"], "left_anti").join(hung, ["node", "depth"], "left")
        nodes = materialize(
            rest.select(
                "node", "depth", "parent",
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            ),
            "trie-nodes",
        )


def id_digests(ends: DataFrame) -> DataFrame:
    """``(node, depth, ends_sha256)``: SHA-256 of the ids in ``ends`` (node, depth, conv_id), ascending, comma-joined.

    Ids are listed in blocks and the blocks hashed one after another, so a
    node at which very many conversations end is never held in memory whole.
    """
    blocks = ends.groupBy("node", "depth", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def run(batches):
        name, state = None, None
        for batch in batches:
            found = []
            for node, depth, ids in zip(*(batch[c].to_pylist() for c in ("node", "depth", "ids")), strict=True):
                if name == (node, depth):
                    state.update(b"," + ids.encode())
                    continue
                if name:
                    found.append((*name, state.hexdigest()))
                name, state = (node, depth), sha256(ids.encode())
            yield _digests(found)
        yield _digests([(*name, state.hexdigest())] if name else [])

    ordered = blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "block").select("node", "depth", "ids")
    return ordered.mapInArrow(run, "node long, depth long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["node", "depth", "ends_sha256"])


def build_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has (conv_id, place, role, text), ``place`` being anything that
    orders a conversation's turns; ``conversations`` every conv_id once, those
    without turns too. Columns: conv_id and depth name the node;
    parent_conv_id; n_convs that begin so; n_children; n_leaves below;
    saved_tokens, the words of the subtree's last turns that all but one of
    their conversations repeat; ends_sha256 over the ids that end here.
    Nodes are told apart by 128-bit hashes of their turns.
    """
    along = Window.partitionBy("conv_id").orderBy("place")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.select("conv_id", "place", "role", "text", F.row_number().over(along).cast("long").alias("depth"))
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far) for seed in (1, 2)]
    members = placed.select("conv_id", "depth", F.regexp_count("text", F.lit(WORD)).alias("words"), hashes[0].alias("h1"), hashes[1].alias("h2"))
    zero = F.lit(0).cast("long")
    start = conversations.select("conv_id", zero.alias("depth"), F.lit(0).alias("words"), zero.alias("h1"), zero.alias("h2"))
    members = materialize(members.union(start), "beginnings")
    named = members.groupBy("depth", "h1", "h2").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    along = Window.partitionBy("conv_id").orderBy("depth")
    members = members.join(named, ["depth", "h1", "h2"]).select(
        "conv_id", "depth", "node", "n_convs", "words",
        F.lag("node").over(along).alias("parent"), F.lead("node").over(along).isNull().alias("is_end"),
    )
    members = materialize(members, "members")
    own = members.where("node = conv_id").select("node", "depth", "parent", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    children = own.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    own = materialize(own.join(children, ["node", "depth"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-nodes")
    values = own.select("node", "depth", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_tokens")
    distinct = members.where("is_end AND node = conv_id").select("conv_id")
    paths = members.join(distinct, "conv_id", "left_semi").select(F.col("conv_id").alias("path"), "depth", "node")
    totals = subtree_totals(paths, values)
    digests = id_digests(members.where("is_end").select("node", "depth", "conv_id"))
    return own.drop("saved_tokens").join(totals, ["node", "depth"]).join(digests, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def _branched(turns: DataFrame, group: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Turns in which each conversation begins as the first of its ``group`` ids does, for 0 to ``most`` turns."""
    text: list[Column] = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    own = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *text).withColumn("n", F.row_number().over(order)).drop("turn")
    own = materialize(own, "turns")
    shared = F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    conversations = own.where("n = 1").select("conv_id")
    first = own.where((F.col("n") <= most) & (F.pmod("conv_id", F.lit(group)) == 0)).withColumnRenamed("conv_id", "first_id")
    begins = conversations.withColumn("first_id", F.col("conv_id") - F.pmod("conv_id", F.lit(group))).join(first, "first_id")
    begins = begins.where(F.col("n") <= shared)
    columns = ["conv_id", F.col("n").alias("place"), "role", "text"]
    return begins.select(*columns).union(own.where(F.col("n") > shared).select(*columns)), conversations


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of a data folder's conversations, each rebuilt to branch off the first of its twenty."""
    return build_trie(*_branched(table(spark, data_dir, "conversations"), 20, 3))
