"""Cutting passages that an earlier document already holds.

A byte goes when it lies in a string of ``SIZE`` bytes that also starts in
a document with a smaller id. Positions are ranked by a short prefix, then
by a long one, and leave as soon as their rank is unique:

1. In every string of ``SIZE`` bytes one position, its anchor, is chosen by
   the string's bytes alone, so equal strings have their anchors in the same
   place. Neighbouring strings mostly share an anchor, which leaves about one
   position in fifteen to rank. Anchors are ranked by their first ``PREFIX``
   bytes.
2. Anchors whose rank occurs in several documents are ranked again by the
   whole run of bytes that their strings cover. If an earlier document has
   the same run, all of its strings are repeats.
3. What is left are the edges of repeated passages. There, every single
   string is ranked.

Documents are dealt into groups by id, and each round sends a rank at most
once per group, with the group's first document, so a passage that a third
of all documents share weighs no more than any other. Ranks are 64-bit
hashes; texts are shuffled once and used by all rounds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm.words import buffers, release_memory, running_hash, span_hash
from topiclens.plans.inputs import table

SIZE = 50
PREFIX = 20
GROUP_BYTES = 12 << 20  # text in a group of documents, and so in one step of a task
_PIECE = (1 << 20) - SIZE  # strings hashed at once

_SENT = "bucket int, grp int, rank binary, run binary, doc binary"
_ANSWER = "grp int, kind int, found binary"
_SHARED, _REPEATED, _EDGE, _STRING = range(4)


class Group(NamedTuple):
    """Documents of one group in id order, their bytes end to end, and the runs of strings that share an anchor.

    Run ``i`` holds the strings that start at ``first[i]`` to ``last[i]``.
    """

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray
    rank: np.ndarray
    run: np.ndarray

    def doc_at(self, place: np.ndarray) -> np.ndarray:
        """The id of the document at each byte position."""
        return self.ids[np.searchsorted(self.bounds, place, "right") - 1]


def _runs(data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last string, prefix hash and whole hash of each run; ``left`` counts the bytes to the text's end."""
    starts = len(data) - SIZE + 1
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    running, at = running_hash(data), np.arange(len(data) - PREFIX + 1)
    prefix = span_hash(running, at, at + PREFIX)
    low = (prefix & ~np.uint64((1 << 20) - 1)) | at.astype(np.uint64)  # the leftmost position wins a tie
    width, reach = SIZE - PREFIX + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[: len(low) - step], low[step:])
        reach += step
    whole = np.flatnonzero(left[:starts] >= SIZE)
    anchor = (low[whole] & np.uint64((1 << 20) - 1)).astype(np.int64)
    if not len(whole):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(whole) > 1)]))
    first, last = whole[new], whole[np.concatenate([new[1:], [len(whole)]]) - 1]
    place = (anchor[new] - first).astype(np.uint64)
    return first, last, prefix[anchor[new]], span_hash(running, first, last + SIZE) + place


def _group(docs: pa.Table) -> Group:
    release_memory()
    docs = docs.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = docs["text"].chunk(0) if docs.num_rows else pa.array([], pa.string())
    data, bounds = buffers(texts)
    found = []
    for at in range(0, len(data), _PIECE):
        stop = min(at + _PIECE + SIZE - 1, len(data))
        end = bounds[np.searchsorted(bounds, np.arange(at, stop), "right")]
        first, last, rank, run = _runs(data[at:stop], end - np.arange(at, stop))
        found.append((first + at, last + at, rank, run))
    parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else list(_runs(data, data))
    return Group(docs["doc_id"].to_numpy(), data, bounds, *parts)


def _earliest(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key's smallest document, and for every entry its key's place among them."""
    keys, place = np.unique(key, return_inverse=True)
    low = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(low, place, doc)
    return low, place


def _send(group: int, buckets: int, deal: np.ndarray, rank: np.ndarray, run: np.ndarray, doc: np.ndarray) -> pa.Table:
    """One row per bucket with everything that goes there."""
    bucket = (deal % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(bucket[order]) > 0])) if len(order) else order
    spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=True)) if len(order) else []
    packed = [[x[order[a:b]].tobytes() if len(x) else b"" for a, b in spans] for x in (rank, run, doc)]
    return pa.table(
        [pa.array(bucket[order[cuts]], pa.int32()), pa.array([group] * len(spans), pa.int32()), *(pa.array(x, pa.binary()) for x in packed)],
        names=["bucket", "grp", "rank", "run", "doc"],
    )


def _unpack(sent: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(sent[column].to_pylist()), kind)


def _answers(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """One row per kind and group: ``found`` has the kind, the groups and their keys."""
    rows = []
    for kind, group, key in found:
        order = np.argsort(group, kind="stable")
        groups, cuts = np.unique(group[order], return_index=True)
        ends = [*cuts[1:].tolist(), len(order)]
        rows += [(g, kind, key[order[a:b]].tobytes()) for g, a, b in zip(groups.tolist(), cuts.tolist(), ends, strict=False)]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()), strict=True)], names=["grp", "kind", "found"])


def _answered(answers: pa.Table, kind: int, of: type = np.uint64) -> np.ndarray:
    return _unpack(answers.filter(pc.equal(answers["kind"], kind)), "found", of)


def _edges(group: Group, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and document of every string at the edge of a repeated passage."""
    edge = np.flatnonzero(np.isin(group.run, _answered(answers, _EDGE)))
    count = group.last[edge] - group.first[edge] + 1
    start = np.repeat(group.first[edge] - np.cumsum(count) + count, count) + np.arange(count.sum())
    key, piece = np.zeros(len(start), np.uint64), start // _PIECE
    for p in np.unique(piece):
        at, here = int(p) * _PIECE, piece == p
        running = running_hash(group.data[at : at + _PIECE + SIZE - 1])
        key[here] = span_hash(running, start[here] - at, start[here] - at + SIZE)
    return start, key, group.doc_at(start)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, kept, spans)`` of documents (doc_id, text) with integer ids.

    ``kept`` holds the bytes that stay, which may start or end inside a
    character; ``spans`` the start and end of each removed run of bytes. A
    null text counts as empty. Rows with the same id never shorten each
    other. A row without an id stays whole and shortens no other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // GROUP_BYTES) + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.where("doc_id IS NOT NULL").withColumn("grp", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")).groupBy("grp")

    def send_prefixes(key, texts):
        rank = np.unique(_group(texts).rank)
        return _send(key[0].as_py(), n, rank, (rank // np.uint64(n)).astype(np.uint32), rank[:0], rank[:0])

    def shared_prefixes(sent):
        rank, group = _unpack(sent, "rank", np.uint32), np.repeat(sent["grp"].to_numpy(), pc.binary_length(sent["rank"]).to_numpy() // 4)
        _, place, count = np.unique(rank, return_inverse=True, return_counts=True)
        many = count[place] > 1
        bucket = np.uint64(sent["bucket"][0].as_py())
        # a 32-bit rank tells apart what one bucket holds; the rare accident only costs another look
        return _answers([(_SHARED, group[many], (rank[many].astype(np.uint64) << np.uint64(32)) | bucket)])

    def send_runs(key, texts, answers):
        group = _group(texts)
        doc = group.doc_at(group.first)
        low, place = _earliest(group.rank, doc)
        here = doc > low[place]
        n_ = np.uint64(n)
        short = ((group.rank // n_).astype(np.uint32).astype(np.uint64) << np.uint64(32)) | (group.rank % n_)
        shared = np.isin(short, _answered(answers, _SHARED)) | np.isin(group.rank, group.rank[here])
        rank, run, doc = group.rank[shared], group.run[shared], doc[shared]
        low, place = _earliest(run, doc)
        _, one = np.unique(run, return_index=True)
        return _send(key[0].as_py(), n, rank[one], rank[one], run[one], low)

    def repeated_runs(sent):
        rank, run, doc = _unpack(sent, "rank", np.uint64), _unpack(sent, "run", np.uint64), _unpack(sent, "doc", np.int64)
        group = np.repeat(sent["grp"].to_numpy(), pc.binary_length(sent["run"]).to_numpy() // 8)
        low, place = _earliest(run, doc)
        repeated = doc > low[place]
        ranks, of = np.unique(rank[~repeated], return_inverse=True)
        edge = np.bincount(of, minlength=len(ranks))[of] > 1
        return _answers([(_REPEATED, group[repeated], run[repeated]), (_EDGE, group[~repeated][edge], run[~repeated][edge])])

    def send_strings(key, texts, answers):
        _, string, doc = _edges(_group(texts), answers)
        low, _ = _earliest(string, doc)
        string, one = np.unique(string, return_index=True)
        order = np.argsort(one)  # in text order equal ids stand together, which compresses well
        return _send(key[0].as_py(), n, string[order], string[order], string[:0], low[order])

    def repeated_strings(sent):
        string, doc = _unpack(sent, "rank", np.uint64), _unpack(sent, "doc", np.int64)
        group = np.repeat(sent["grp"].to_numpy(), pc.binary_length(sent["rank"]).to_numpy() // 8)
        low, place = _earliest(string, doc)
        return _answers([(_STRING, group[doc > low[place]], string[doc > low[place]])])

    def cut(texts, answers):
        group = _group(texts)
        doc = group.doc_at(group.first)
        low, place = _earliest(group.run, doc)
        run = np.isin(group.run, _answered(answers, _REPEATED)) | (doc > low[place])
        start, string, doc = _edges(group, answers)
        low, place = _earliest(string, doc)
        single = np.isin(string, _answered(answers, _STRING)) | (doc > low[place])
        begin = np.concatenate([group.first[run], start[single]])
        end = np.concatenate([group.last[run], start[single]]) + SIZE
        order = np.argsort(begin, kind="stable")
        begin, reach = begin[order], np.maximum.accumulate(end[order])
        text = np.searchsorted(group.bounds, begin, "right")
        new = np.flatnonzero(np.concatenate([[True], (begin[1:] > reach[:-1]) | (np.diff(text) > 0)])) if len(begin) else order
        begin, end = begin[new], reach[np.concatenate([new[1:], [len(reach)]]).astype(np.int64) - 1] if len(new) else begin
        first = np.searchsorted(begin, group.bounds)
        kept, spans, whole = [], [], memoryview(group.data)
        for i, (a, b) in enumerate(zip(group.bounds[:-1].tolist(), group.bounds[1:].tolist(), strict=True)):
            gone = slice(first[i], first[i + 1])
            cuts = [a, *np.stack([begin[gone], end[gone]], 1).ravel().tolist(), b]
            kept.append(b"".join(whole[x:y] for x, y in zip(cuts[::2], cuts[1::2], strict=True)))
            spans.append([{"start": x - a, "end": y - a} for x, y in zip(cuts[1:-1:2], cuts[2:-1:2], strict=True)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            [pa.array(group.ids), pa.array(np.diff(group.bounds)), pa.array(kept, pa.binary()), pa.array(spans, kind)],
            names=["doc_id", "n_bytes", "kept", "spans"],
        )

    shared = grouped.applyInArrow(send_prefixes, _SENT).groupBy("bucket").applyInArrow(shared_prefixes, _ANSWER)
    runs = grouped.cogroup(shared.groupBy("grp")).applyInArrow(send_runs, _SENT).groupBy("bucket").applyInArrow(repeated_runs, _ANSWER)
    strings = grouped.cogroup(runs.groupBy("grp")).applyInArrow(send_strings, _SENT).groupBy("bucket").applyInArrow(repeated_strings, _ANSWER)
    schema = "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
    result = grouped.cogroup(runs.union(strings).groupBy("grp")).applyInArrow(cut, schema)
    text = F.encode("text", "UTF-8")
    nameless = rows.where("doc_id IS NULL").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), text.alias("kept"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    return result.union(nameless)


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document of a data folder once passages of earlier ones are cut."""
    return cut_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
