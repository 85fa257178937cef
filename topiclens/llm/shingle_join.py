"""Exact n-gram Jaccard join by PartEnum signatures.

Two sets of sizes s <= r with Jaccard similarity of at least J differ in at
most 2r(1 - J) / (1 + J) elements, and s >= J * r. So sets are dealt into size bands,
the element domain into groups of three parts each, and every group gives
three signatures, each leaving one part out. With more groups than half the
differences a band allows, some group of two similar sets differs in one
part at most, and leaving that part out gives both the same signature.

Signatures over very few elements would bring unrelated texts together. A
band has some more groups than needed, so such light signatures can be left
out; a set with too many of them is dealt again by another hash. No similar
pair is lost.

Sets that share signatures, directly or through others, form a candidate
group. A set goes by its smallest signature there, so most near copies have
one name, and the many signatures they share link nothing twice. Passages that many documents share can make a group of most of them,
so groups are split first: with shingles ranked from rare to frequent, two
similar sets have one of their rarest shingles in common, while unrelated
texts with the same passage have not. What stays together is compared
exactly, in blocks. Equal sets count as one throughout, and a block returns
a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm.components import connected_components, label_members
from topiclens.llm.words import Words, buffers, find_words, mix, steps, windows
from topiclens.operators.materialize import materialize
from topiclens.plans.inputs import table

SHINGLE = 4  # words, unless the caller says otherwise
PERCENT = 85  # least similarity, likewise
MIN_ELEMENTS = 2  # of a signature, unless nothing else is left; 1 below ``PERCENT``, where more groups share the elements
DEALS = 5
TASK_SHINGLES = 2_000_000  # whose signatures one task links
HELD_SIGNATURES = 500_000  # that a task gathers before it links them and sends them on
BLOCK_ELEMENTS = 400_000  # shingles in a block of sets that are compared with one another
BROADCAST_ROWS = 4_000_000
COUNTERS = 1 << 20  # that shingles share by hash when their frequencies are ranked
COUNTER_PARTS = 64
KEY_BYTES = 5  # of a key that are sent; the rest picks the task, and a chance match only adds a comparison

_GOLD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, end to end, and each text's bounds.

    A text with fewer words than a shingle has its whole sequence as one;
    one without words has none.
    """
    data, bounds = buffers(texts)
    words = find_words(data, bounds, lower=True)
    shingles, at = windows(words, shingle)
    text = np.searchsorted(words.first, at, "right") - 1
    short = np.flatnonzero((words.per_text > 0) & (words.per_text < shingle))
    if len(short):
        single = np.array([_sequence(words, i) for i in short.tolist()], np.uint64)
        shingles, text = np.concatenate([shingles, single]), np.concatenate([text, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sequence(words: Words, i: int) -> int:
    h = int(words.per_text[i])
    for x in words.hash[words.first[i] : words.first[i + 1]].tolist():
        h = (h * int(_GOLD) + x + 1) % (1 << 64)
    return h


def set_hashes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One signed 64-bit hash per set, equal for equal sets only (up to hash collisions)."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets ^ _GOLD), dtype=np.uint64)))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _bands(size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The band of each size, and where bands start; similar sets are in the same or in neighbouring bands."""
    edges = [1]
    while edges[-1] <= size.max(initial=1):
        edges.append(-(-edges[-1] * 100 // percent))
    band = np.searchsorted(np.array(edges), size, "right") - 1
    return band, np.array([*edges, -(-edges[-1] * 100 // percent)])


def signatures(sets: np.ndarray, bounds: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of some sets, and the index of the set each belongs to.

    A set signs in its own band and in the one below, where it meets smaller
    sets. Bands whose sets can't differ and still be similar need none.
    """
    size = np.diff(bounds)
    own, edges = _bands(size, percent)
    found, owners = [], []
    for below in (0, 1):
        band = own - below
        # the largest set of this band and the largest that meets it here set the number of differences to allow for
        differ = (100 - percent) * (edges[band + 1] + edges[band + 2] - 2) // (100 + percent)
        left = np.flatnonzero((band >= 0) & (differ > 0) & (size > 0))
        for deal in range(DEALS):
            if not len(left):
                break
            needed = differ[left] // 2 + 1
            spare = (needed + 4) // 10
            groups = needed + spare
            n = size[left]
            first = np.cumsum(groups * 3) - groups * 3
            of = np.repeat(np.arange(len(left)), n)
            element = sets[np.repeat(bounds[left] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            dealt = mix(element + np.uint64((deal + 1) * int(_GOLD) % (1 << 64)))
            part = ((dealt >> np.uint64(40)) * (groups[of] * 3).astype(np.uint64) >> np.uint64(24)).astype(np.int64) + first[of]
            total, count = np.zeros(groups.sum() * 3, np.uint64), np.bincount(part, minlength=groups.sum() * 3)
            np.add.at(total, part, mix(dealt))
            total, count = total.reshape(-1, 3), count.reshape(-1, 3)
            rest, many = total.sum(1, dtype=np.uint64)[:, None] - total, count.sum(1)[:, None] - count
            group_of = np.repeat(np.arange(len(left)), groups)
            place = (np.arange(len(total)) - (first // 3)[group_of]).astype(np.uint64)
            tag = ((band[left] * DEALS + deal)[group_of].astype(np.uint64) << np.uint64(32)) + place
            signature = mix(rest + mix(tag[:, None] * np.uint64(4) + np.arange(3, dtype=np.uint64)))
            heavy = many >= (MIN_ELEMENTS if percent >= PERCENT else 1)
            light = np.bincount(group_of, ~heavy.all(1), len(left)) > spare
            if deal == DEALS - 1:
                heavy[:] = True
            found.append(signature[heavy])
            owners.append(np.broadcast_to(left[group_of][:, None], heavy.shape)[heavy])
            left = left[light]
    return np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64), np.concatenate([np.zeros(0, np.int64), *owners])


def _stars(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key with its smallest node, and the links from its other nodes to that one."""
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    head = np.ones(len(key), bool)
    head[1:] = key[1:] != key[:-1]
    low = node[head][np.cumsum(head) - 1] if len(key) else node
    link = node != low
    a, b = node[link], low[link]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return key[head], node[head], a[new], b[new]


def _names(key: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The smallest key of each of ``n`` sets, as it is sent; -1 for a set without keys."""
    none = 1 << 8 * KEY_BYTES
    names = np.full(n, none)
    np.minimum.at(names, owner, key & (none - 1))
    return np.where(names < none, names, -1)


def _named(names: np.ndarray) -> pa.Array:
    return pa.array(names, mask=names < 0)


def _pack(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    part = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, KEY_BYTES)
    whole = np.zeros((len(part), 8), np.uint8)
    whole[:, :KEY_BYTES] = part
    return whole.view(np.int64).ravel()


_SIGNED = ["bucket", "keys", "nodes", "counts", "linked"]


def _deal(key: np.ndarray, node: np.ndarray, a: np.ndarray, b: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with its signatures, each set named once, and the links found already.

    A row for each signature would take twice the room.
    """
    bucket = ((key.view(np.uint64) >> np.uint64(8 * KEY_BYTES)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((node, bucket))
    key, node, bucket = key[order], node[order], bucket[order]
    run = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (node[1:] != node[:-1])]))
    count = np.diff(np.append(run, len(key))).astype(np.int32)
    begin = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    end = np.append(begin[1:], len(key))
    first, last = np.searchsorted(run, begin), np.searchsorted(run, end)
    spans = list(zip(begin.tolist(), end.tolist(), first.tolist(), last.tolist(), strict=True))
    links = np.array_split(np.stack([a, b], 1), len(spans))  # any bucket will do, so all get the same share
    columns = [
        pa.array(bucket[begin], pa.int64()),
        pa.array([_pack(key[i:j]) for i, j, _, _ in spans], pa.binary()),
        pa.array([_pack(node[run[i:j]]) for _, _, i, j in spans], pa.binary()),
        pa.array([count[i:j].tobytes() for _, _, i, j in spans], pa.binary()),
        pa.array([part.tobytes() for part in links], pa.binary()),
    ]
    return pa.record_batch(columns, names=_SIGNED)


def _shared_keys(docs: DataFrame, n_keys: int, shingle: int, keys: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links ``(a, b)`` between the names of sets that share a key: each with the smallest name of that key.

    ``keys`` takes a batch, its sets and their bounds, and returns all keys
    and the index of the set each belongs to. Sets that meet in one task are
    linked there and send the key on once, so a key that very many texts
    share doesn't travel with them. ``n_keys`` sets the number of partitions,
    so that what a task holds doesn't grow with the corpus.
    """
    buckets = n_keys // TASK_SHINGLES + 1

    def sign(batches):
        held, size = [], 0
        for batch in steps(batches):
            sets, bounds = shingle_sets(batch["text"], shingle)
            key, owner = keys(batch, sets, bounds)
            held.append((key, _names(key, owner, len(batch))[owner]))
            size += len(key)
            if size > HELD_SIGNATURES:
                yield merged(held)
                held, size = [], 0
        if size:
            yield merged(held)

    def merged(held):
        return _deal(*_stars(*map(np.concatenate, zip(*held, strict=True))), buckets)

    def link(batches):
        held = {name: [] for name in _SIGNED}
        for batch in batches:
            for name in _SIGNED[1:]:
                held[name] += batch[name].to_pylist()
        key, node, links = _unpack(held["keys"]), _unpack(held["nodes"]), np.frombuffer(b"".join(held["linked"]), np.int64)
        node = np.repeat(node, np.frombuffer(b"".join(held["counts"]), np.int32))
        _, _, a, b = _stars(key, node)
        yield pa.record_batch([pa.array(np.concatenate(x)) for x in ((a, links[::2]), (b, links[1::2]))], names=["a", "b"])

    signed = docs.mapInArrow(sign, "bucket long, keys binary, nodes binary, counts binary, linked binary")
    return signed.repartition(buckets, "bucket").mapInArrow(link, "a long, b long")


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Replace the ``name`` of ``sets`` by their ``candidate`` group over ``links``; sets that are alone in theirs are left out."""
    groups = connected_components(links).withColumnRenamed("node", "name")
    sets = sets.join(groups, "name", "left").withColumn("candidate", F.coalesce("component", "name")).drop("name", "component")
    several = sets.groupBy("candidate").agg(F.count("*").alias("sets")).where("sets > 1")
    return materialize(sets.join(several, "candidate", "left_semi"), "candidates")


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _frequency_ranks(docs: DataFrame, shingle: int) -> np.ndarray:
    """The rank of each counter when all are ordered by how many shingles of all texts fall on them.

    A shingle stands out when it occurs more often than a few times the root
    of its counter's average, so a fixed 4 MB are enough at any size. Ranks
    only decide how well groups split, never which sets are found similar.
    """

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in steps(batches):
            total += np.bincount(_counter(shingle_sets(batch["text"], shingle)[0]), minlength=COUNTERS)
        yield packed(dict(enumerate(total.reshape(COUNTER_PARTS, -1))))

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield packed(totals)

    def packed(totals):
        columns = [pa.array(totals.keys(), pa.int64()), pa.array([c.tobytes() for c in totals.values()], pa.binary())]
        return pa.record_batch(columns, names=["part", "counts"])

    rows = docs.select("text").mapInArrow(count, "part long, counts binary")
    total = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.int64)
    for row in rows.repartition(COUNTER_PARTS, "part").mapInArrow(add, rows.schema).collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    ranks = np.empty(COUNTERS, np.int32)
    ranks[np.argsort(total.ravel(), kind="stable")] = np.arange(COUNTERS, dtype=np.int32)
    return ranks


def rarest(sets: np.ndarray, bounds: np.ndarray, percent: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, and the index of the set each belongs to.

    Similar sets share ``percent`` of either one's shingles, so they can't
    differ in all of a set's others and one more, taken in the same order.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((sets, ranks[_counter(sets)], owner))
    place = np.arange(len(sets)) - np.repeat(bounds[:-1], size)
    chosen = order[place <= (size - -(-percent * size // 100))[owner]]
    return sets[chosen], owner[chosen]


def _compare(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Compare one block of sets exactly, or two blocks with each other.

    Returns ``(node, root, links)``: the smallest set each is connected with
    in here, and how many documents have a set similar to it.
    """
    _, at = np.unique(rows["node"].to_numpy(), return_index=True)
    node, side, copies = (rows[c].to_numpy()[at] for c in ("node", "side", "copies"))
    sets = [np.frombuffer(b, np.uint64) for b in rows["elements"].take(pa.array(at)).to_pylist()]
    size = np.array([len(s) for s in sets])
    _, element, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    column = np.cumsum(often > 1) - 1  # an element of one set is in no intersection
    shared = often[element] > 1
    owner, element = owner[shared], column[element[shared]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    for begin in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, (begin, begin + width))
        member = np.zeros((len(sets), width), np.float32)
        member[owner[a:b], element[a:b] - begin] = 1
        both += member @ member.T
    similar = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(similar, False)
    if side.any():
        similar &= side[:, None] != side[None, :]
    root, before = np.arange(len(sets)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(similar, root[None, :], len(sets)).min(1))
        root = root[root]
    return pa.record_batch([pa.array(node), pa.array(node[root]), pa.array(similar @ copies)], names=["node", "root", "links"])


def _compare_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare each group of rows with the same ``unit``; groups come one after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        unit = batch["unit"].to_numpy()
        cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1).tolist(), len(unit)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and a < b and held[-1]["unit"][0].as_py() != unit[a]:
                yield _compare(pa.Table.from_batches(held), percent)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield _compare(pa.Table.from_batches(held), percent)


def _with_elements(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Replace texts by their sets; drop a row whose text isn't the one its ``node`` stands for."""
    for batch in steps(batches):
        sets, bounds = shingle_sets(batch["text"], shingle)
        right = pa.array(set_hashes(sets, bounds) == batch["node"].to_numpy())
        elements = pa.array([sets[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary())
        kept = [batch[c] for c in ("node", "candidate", "blocks", "copies")]
        yield pa.record_batch([*kept, elements], names=["node", "candidate", "blocks", "copies", "elements"]).filter(right)


def join_similar(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between
    documents whose sets of ``shingle``-word sequences have a similarity of at
    least ``percent``; ``n_links`` counts the rows linked directly. Texts without words link with nothing. Rows
    without a doc_id aren't searched; they get the component of a document
    with an equal set, or none. Repeated rows count as copies.
    """
    docs = docs.select("doc_id", "text")

    def describe(batches):
        for batch in steps(batches):
            sets, bounds = shingle_sets(batch["text"], shingle)
            names = _names(*signatures(sets, bounds, percent), len(batch))
            columns = [batch[0], pa.array(np.diff(bounds)), pa.array(set_hashes(sets, bounds)), _named(names)]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "node", "name"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(docs.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, node long, name long"), "sets")
    known = docs.where(F.col("doc_id").isNotNull())

    # one document for each distinct set that shares a signature
    n_shingles = found.agg(F.sum("n_shingles")).first()[0] or 0
    signed = _shared_keys(known.select("text"), n_shingles, shingle, lambda batch, sets, bounds: signatures(sets, bounds, percent))
    near = found.groupBy("node", "n_shingles", "name").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    near = _grouped(near.where("doc_id IS NOT NULL AND name IS NOT NULL"), signed)

    def texts_of(sets: DataFrame) -> DataFrame:
        return known.join(F.broadcast(sets) if sets.count() <= BROADCAST_ROWS else sets, "doc_id").drop("doc_id")

    # split candidate groups by the rarest shingles, and see how many blocks the rest of each makes
    grouped = texts_of(near.select("doc_id", "node", "candidate"))
    ranks = _frequency_ranks(grouped, shingle)

    def rarest_in_group(batch, sets, bounds):
        rare, owner = rarest(sets, bounds, percent, ranks)
        return mix(rare ^ mix(batch["candidate"].to_numpy().view(np.uint64))[owner]).view(np.int64), owner

    def name(batches):
        for batch in steps(batches):
            sets, bounds = shingle_sets(batch["text"], shingle)
            names = _named(_names(*rarest_in_group(batch, sets, bounds), len(batch)))
            right = pa.array(set_hashes(sets, bounds) == batch["node"].to_numpy())
            yield pa.record_batch([batch["node"], names], names=["node", "name"]).filter(right)

    named = near.drop("candidate").join(grouped.mapInArrow(name, "node long, name long").distinct(), "node")
    near = _grouped(named, _shared_keys(grouped, n_shingles * (100 - percent) // 100, shingle, rarest_in_group))
    weight = F.sum(F.greatest("n_shingles", F.lit(200)))
    blocks = near.groupBy("candidate").agg(F.ceil(weight / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    near = near.join(blocks, "candidate").select("doc_id", "node", "candidate", "blocks", "copies")
    sets = texts_of(near).mapInArrow(lambda batches: _with_elements(batches, shingle), "node long, candidate long, blocks int, copies long, elements binary")

    # every pair of blocks of one candidate group is a unit of comparison
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    units = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    units = units.select(
        F.xxhash64("candidate", low, high).alias("unit"), "node", (F.col("block") > F.col("other")).cast("int").alias("side"), "copies", "elements"
    )
    compared = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(lambda batches: _compare_groups(batches, percent), "node long, root long, links long")
    compared = materialize(compared, "links")

    members = found.drop("name").withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")))
    edges = compared.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return label_members(members, edges, compared.select("node", "links"), "doc_id")


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return join_similar(table(spark, data_dir, "documents"))
