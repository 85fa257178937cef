"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, pieces, and attention cost (the sum
of squared piece lengths, what attention within pieces costs). Pieces go in
by falling length, each into the open sequence that holds it under every
capacity and is left with the smallest weighted residual norm; one that fits
nowhere opens a new sequence. Groups of pieces are packed side by side; what
a group can lose against packing all at once is a part of one sequence.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topiclens.llm.token_cache import encoder, tokenizer_file
from topiclens.llm.words import steps
from topiclens.operators.materialize import materialize
from topiclens.plans.inputs import table


@dataclass(frozen=True)
class Capacities:
    """What one sequence holds. The defaults let the token count alone bind."""

    tokens: int = 2048
    pieces: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def cut_into_pieces(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, ids)`` of documents, ``end_id`` closing each.

    A document longer than ``size`` is cut into pieces of that size; what
    is left over makes its first piece shorter. Null and empty texts are
    their end id alone. Leave out ``ids`` where only places matter.
    """

    def run(batches):
        for batch in steps(batches):
            ids, bounds = encoder(vocabulary).encode(batch["text"])
            ids = np.insert(ids.astype("<i4"), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            total = np.diff(bounds)
            pieces = -(-total // size)
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = total[doc] - (pieces[doc] - 1 - piece) * size
            start = np.maximum(stop - size, 0)
            edges = np.append(bounds[doc] + start, bounds[-1])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            yield pa.record_batch(
                [
                    batch[0].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start),
                    pa.array(sums, pa.int64()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids)),
                ],
                names=schema.names,
            )

    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, caps: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece."""
    capacity = np.array([caps.tokens, caps.pieces, caps.attention], np.float64)
    weight = np.array(caps.weights)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], 1)
    if len(need) and (need > capacity).any():
        raise ValueError("a piece is larger than an empty sequence")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, name, n_open, made = np.zeros((1024, 3)), np.zeros(1024, np.int64), 0, 0
    smallest = need.min(0) if len(need) else capacity
    for i in np.argsort(-lengths, kind="stable"):
        rest = left[:n_open] - need[i]
        fits = np.flatnonzero((rest >= 0).all(1))
        if len(fits):
            at = fits[np.argmin(((rest[fits] / capacity) ** 2) @ weight)]
        else:
            if n_open == len(left):
                left, name = np.concatenate([left, np.zeros_like(left)]), np.concatenate([name, np.zeros_like(name)])
            at, n_open, made = n_open, n_open + 1, made + 1
            left[at], name[at] = capacity, made - 1
        sequence[i], offset[i] = name[at], caps.tokens - left[at, 0]
        left[at] -= need[i]
        if (left[at] < smallest).any():  # no piece fits any more: the last open one takes its place
            n_open -= 1
            left[at], name[at] = left[n_open], name[n_open]
    return sequence, offset


def pack(pieces: DataFrame, caps: Capacities = Capacities(), group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Pieces are dealt evenly to tasks of about ``group_rows`` each, whatever
    their documents, and every row keeps its other columns. ``pieces`` should
    be a stored table, since it is counted first.
    """
    groups = max(1, round(pieces.count() / group_rows))

    def run(batches):
        if not (batches := list(batches)):
            return
        rows = pa.Table.from_batches(batches)
        sequence, offset = best_fit(rows["length"].to_numpy(), caps)
        sequence += TaskContext.get().partitionId() << 32
        packed = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from packed.to_batches()

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return pieces.repartition(groups).mapInArrow(run, T.StructType([*pieces.schema.fields, *added]))


def pack_corpus(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every piece of every document with its place in a packed sequence."""
    return pack(materialize(cut_into_pieces(docs, vocabulary).drop("ids"), "pieces"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_corpus(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
