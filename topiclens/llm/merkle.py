"""A manifest of a dataset as a hash tree, and proofs that show any change.

Each document is a leaf. The leaves of a partition (a language, say) are in
id order; every ``FAN`` neighbouring nodes become their parent's digest
until one is left, and the partitions' digests become the root in the same
way. A document's proof is the digests beside its path to the root.

The tree is never held whole. Aligned blocks of ``FAN ** BLOCK_LEVELS``
nodes are hashed in one task each; the blocks' digests are the nodes that the
next pass deals into blocks again. A changed leaf copies only its path: its
version of the tree holds new digests for its ancestors and shares every
other node with the original.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from topiclens.operators.materialize import materialize
from topiclens.plans.inputs import table

FAN = 8
BLOCK_LEVELS = 4


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 in lowercase hex over the fields: each ``-`` if null, else its UTF-8 byte count, a colon and its value."""
    texts = [c.cast("string") for c in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: list[str], block: int) -> list[list[str]]:
    """A block's nodes and those above them, up to the block's own digest.

    Only a partition's first block can be its only one, where the tree ends as soon as one node is left.
    """
    levels = [nodes]
    while len(levels) <= BLOCK_LEVELS and (block > 0 or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([_digest(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def _beside(levels: list[list[str]], at: int) -> list[tuple[int, list[str]]]:
    """For each level under the top: the place of node ``at``'s ancestor in its run, and the run's other digests."""
    path = []
    for nodes in levels[:-1]:
        run = at - at % FAN
        path.append((at - run, nodes[run:at] + nodes[at + 1 : run + FAN]))
        at //= FAN
    return path


def _copy_path(leaf: str, path: list[tuple[int, list[str]]]) -> str:
    """The top digest of the version in which only this leaf differs."""
    for place, others in path:
        leaf = _digest([*others[:place], leaf, *others[place:]])
    return leaf


def _in_order(leaves: DataFrame) -> DataFrame:
    """Add ``at``, each leaf's place in its partition by id, from 0.

    A distributed sort is written once; the rows before each written part
    and before each partition then give every place.
    """
    place = F.monotonically_increasing_id()
    ordered = leaves.orderBy("part", "doc_id", "leaf").select("*", F.shiftright(place, 33).alias("file"), place.bitwiseAND((1 << 33) - 1).alias("row"))
    ordered = materialize(ordered, "leaves")
    # one row per written part and partition, not per leaf
    runs = ordered.groupBy("part", "file").agg(F.count("*").alias("n"), F.min("row").alias("start"))
    before = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return ordered.join(
        runs.select(F.col("part").alias("p"), F.col("file").alias("f"), "before", "start"), F.col("part").eqNullSafe(F.col("p")) & (F.col("file") == F.col("f"))
    ).select(*leaves.columns, (F.col("before") + F.col("row") - F.col("start")).alias("at"))


_PATH = "array<struct<place: int, others: array<string>>>"
_PATH_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))]))


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("part", F.expr(f"at div {FAN**BLOCK_LEVELS}").alias("block"))


def _passes(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (part, at, digest), their blocks' digests, the digests of blocks of these, and so on to one for each part."""

    def run(key, block):
        part, number = (k.as_py() for k in key)
        top = _levels(block.sort_by("at")["digest"].to_pylist(), number)[-1]
        return pa.table({"part": pa.array([part], pa.string()), "at": pa.array([number], pa.int64()), "digest": top})

    passes = [nodes]
    while len(passes) == 1 or not passes[-1].where("at > 0").isEmpty():
        passes.append(materialize(_blocks(passes[-1]).applyInArrow(run, "part string, at long, digest string"), "tree-nodes"))
    return passes


def _paths(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(part, at, path)`` of the lowest of ``passes``, given the paths (part, at, path) above the highest."""

    def run(key, block, above):
        block = block.sort_by("at")
        levels, rest = _levels(block["digest"].to_pylist(), key[1].as_py()), above["path"][0].as_py()
        paths = [[{"place": p, "others": o} for p, o in _beside(levels, i)] + rest for i in range(block.num_rows)]
        return pa.table([block["part"], block["at"], pa.array(paths, _PATH_TYPE)], names=["part", "at", "path"])

    for nodes in reversed(passes[:-1]):
        tops = _blocks(nodes).cogroup(tops.groupBy("part", "at")).applyInArrow(run, f"part string, at long, path {_PATH}")
    return tops


def prove(docs: DataFrame, partition: str, leaf: Column, changed: Column) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` of every row.

    ``leaf`` is a row's digest, ``changed`` the digest that it has in a
    version to be checked, or null to check the original. ``subroot`` is the
    digest of the row's ``partition``, null being one of its own and first;
    ``proof_sha256`` the digest over all digests beside its path.
    ``folded_root`` is the root of the version in which only that leaf is
    changed. Rows with the same id are ordered by their digests; rows without
    one come first. An empty table gives no rows.
    """
    leaves = _in_order(docs.select(F.col(partition).cast("string").alias("part"), "doc_id", leaf.alias("leaf"), changed.alias("changed")))
    passes = _passes(leaves.select("part", "at", F.col("leaf").alias("digest")))
    # the partitions' digests are the nodes of one last tree
    by_name = Window.orderBy(F.col("part").asc_nulls_first())  # one row per partition
    subroots = materialize(passes[-1].select("part", "digest", (F.row_number().over(by_name) - 1).cast("long").alias("at")), "partitions")
    upper = _passes(subroots.withColumn("part", F.lit("")).select("part", "at", "digest"))
    top = upper[-1].first()
    empty = F.array().cast(_PATH).alias("path")
    paths = _paths(upper, upper[-1].select("part", "at", empty)).select("at", "path").join(subroots, "at")
    named = subroots.select(F.col("part").alias("name"), F.col("digest").alias("subroot"))
    paths = _paths(passes[1:], paths.select("part", F.lit(0).cast("long").alias("at"), "path"))
    paths = paths.join(named, F.col("part").eqNullSafe(F.col("name"))).drop("name")
    return _check(leaves, materialize(paths, "paths"), top.digest if top else "")


def _check(leaves: DataFrame, tops: DataFrame, root: str) -> DataFrame:
    """Every leaf's proof, and the root of its version; ``tops`` has the blocks' paths (part, at, path, subroot)."""

    def run(key, block, top):
        block = block.sort_by("at")
        digests = block["leaf"].to_pylist()
        levels = _levels(digests, key[1].as_py())
        above = [(step["place"], step["others"]) for step in top["path"][0].as_py()]
        paths = [_beside(levels, i) + above for i in range(len(digests))]
        proofs = [_digest([d for _, others in path for d in others]) for path in paths]
        versions = [_copy_path(new or old, path) for new, old, path in zip(block["changed"].to_pylist(), digests, paths, strict=True)]
        same = [[top["subroot"][0].as_py()] * len(digests), [root] * len(digests)]
        columns = [block["doc_id"], block["leaf"], *map(pa.array, [*same, proofs, versions, [v == root for v in versions]])]
        return pa.table(columns, names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    kind = leaves.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _blocks(leaves).cogroup(tops.groupBy("part", "at")).applyInArrow(run, schema)


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's answer for every document, where in each third id the text's capital letters have been changed to small ones."""
    fields = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(fields | {"text": small}))
    return prove(table(spark, data_dir, "documents"), "lang", leaf_digest(fields), tampered)
