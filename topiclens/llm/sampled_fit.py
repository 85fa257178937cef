"""Fitting a model on a bounded sample inside one Spark task.

The sample and the optimizer's arrays stay on an executor; only the finished
model comes back, so the driver's memory doesn't depend on the training.
A task that is lost with its executor runs again.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.words import release_memory

Model = TypeVar("Model")


def passage(size: int) -> Column:
    """Column ``text``, or a passage of at most ``size`` bytes, which the text's hash picks, where it is longer."""
    chars = size // 4  # a character has four bytes at most
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    return F.when(F.octet_length("text") > size, F.substring("text", begin, F.lit(chars))).otherwise(F.col("text"))


def hashed_sample(rows: DataFrame, kind: Column, size: int) -> DataFrame:
    """Of the distinct texts for which ``kind`` holds, a row for each of the ``size`` with the smallest hashes, or for all if there are fewer.

    The hashes alone are ranked first, so only the chosen texts leave their
    partitions, however many partitions there are. The second pass tests ``kind``, which
    may be costly, only on rows that pass by their hash.
    """
    by_hash = F.xxhash64("text")
    last = rows.where(kind).select(by_hash.alias("hash")).distinct().orderBy("hash").limit(size).agg(F.max("hash")).first()[0]
    chosen = rows.where((by_hash <= F.lit(last).cast("long")) & kind).dropDuplicates(["text"])
    return chosen.orderBy(by_hash, "text").limit(size)


def fit_in_task(samples: list[DataFrame], train: Callable[[pa.RecordBatch], Model]) -> Model:
    """What ``train`` makes of all rows of ``samples``, one after another.

    Each sample must be bounded by its own limit, and all have the same
    columns. Without any row, ``train`` gets a batch of no rows.
    """
    rows = samples[0]
    for more in samples[1:]:
        rows = rows.union(more)

    def run(batches):
        release_memory()
        if batches := list(batches):
            model = train(_one_batch(pa.Table.from_batches(batches)))
            yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    found = rows.coalesce(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else train(_one_batch(rows.limit(0).toArrow()))


def _one_batch(whole: pa.Table) -> pa.RecordBatch:
    columns = [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in whole.columns]
    return pa.record_batch(columns, schema=whole.schema)
