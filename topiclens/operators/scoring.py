"""Summing a message's word weights to one score per topic.

The word lookup makes a row for each word of a message, holding the weights
of many topics. These rows are summed as arrays, batch by batch, so a task
needs memory for one batch of messages, however many it works through, and
no (message, topic) pair is shuffled or spilled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# (message, topic) sums held at once.
CELLS = 1 << 21

# Weights are summed in two halves, each exact in double precision.
_HALF = 27

_ABSENT = np.iinfo(np.int64).min

# Messages (a row each), their sums by topic, and which topics they share a word with.
_Sums = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def _sums(batch: pa.RecordBatch, n_topics: int) -> Iterator[_Sums]:
    """The sums of each run of rows with the same id."""
    ends = pc.run_end_encode(batch[0]).run_ends.to_numpy()
    starts = np.append(0, ends[:-1])
    size = max(1, CELLS // max(n_topics, 1))
    for a in range(0, len(ends), size):
        first, last = starts[a : a + size], ends[a : a + size]
        part = batch.slice(first[0], last[-1] - first[0])
        n_entries = pc.fill_null(pc.list_value_length(part["topic_ids"]), 0).to_numpy()
        message = np.repeat(np.arange(len(first)), last - first)
        cell = np.repeat(message * n_topics, n_entries) + part["topic_ids"].flatten().to_numpy()
        weight = part["weights"].flatten().to_numpy()
        count = lambda values: np.bincount(cell, values, len(first) * n_topics).reshape(len(first), n_topics).astype(np.int64)
        sums = (count(weight >> _HALF) << _HALF) + count(weight & ((1 << _HALF) - 1))
        yield part.select([0, 1]).take(pa.array(first - first[0])), sums, count(None) > 0


def _whole_messages(batches: Iterator[pa.RecordBatch], n_topics: int) -> Iterator[_Sums]:
    """The sums of each message, also of those whose rows lie in several batches."""
    held = None
    for batch in batches:
        for messages, sums, found in _sums(batch, n_topics) if batch.num_rows else ():
            if held and held[0][0].equals(messages[0][:1]):
                sums[0] += held[1][0]
                found[0] |= held[2][0]
            elif held:
                yield held
            yield messages[:-1], sums[:-1], found[:-1]
            held = messages[-1:], sums[-1:], found[-1:]
    if held:
        yield held


def _best(sums: np.ndarray, found: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Message, topic and rank of the ``best`` highest sums of each message, the first topic where they are equal."""
    left, rows, picked = np.where(found, sums, _ABSENT), np.arange(len(sums)), []
    for rank in range(1, min(best, sums.shape[1]) + 1):
        topic = left.argmax(1)
        some = found[rows, topic] & (left[rows, topic] > _ABSENT)
        picked.append((rows[some], topic[some], np.full(some.sum(), rank)))
        left[rows, topic] = _ABSENT
    return tuple(np.concatenate(c) for c in zip(*picked)) if picked else (rows[:0],) * 3


def sum_scores(hits: DataFrame, n_topics: int, best: int | None = None) -> DataFrame:
    """(id, has_words, topic_id, score_fp, rank) from the looked-up words of messages.

    ``hits`` has (id, has_words, topic_ids, weights), the rows of each id one
    after another. Every topic found is returned, without a rank, or with
    ``best`` only so many of each message: the highest scores, ties by topic
    id. A message without any topic gives one row with a null topic.
    """

    def run(batches):
        for messages, sums, found in _whole_messages(batches, n_topics):
            if best is None:
                row, topic = np.nonzero(found)
                rank = pa.nulls(len(row), pa.int32())
            else:
                row, topic, rank = _best(sums, found, best)
            none = np.flatnonzero(~found.any(1))
            columns = [pa.array(topic, pa.int64()), pa.array(sums[row, topic], pa.int64()), pa.array(rank, pa.int32())]
            columns = [pa.concat_arrays([c, pa.nulls(len(none), c.type)]) for c in columns]
            named = messages.take(pa.array(np.concatenate([row, none])))
            yield pa.record_batch([*named.columns, *columns], names=names)

    id_field = hits.schema[0]
    names = [id_field.name, "has_words", "topic_id", "score_fp", "rank"]
    schema = f"`{id_field.name}` {id_field.dataType.simpleString()}, has_words boolean, topic_id long, score_fp long, rank int"
    return hits.select(id_field.name, "has_words", "topic_ids", "weights").mapInArrow(run, schema)
