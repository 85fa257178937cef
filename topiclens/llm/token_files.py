"""Token ids of a corpus as ORC files in document order.

Each file holds one range of document ids. ORC writes the ids as run-length
encoded integers in stripes, with row indexes and Bloom filters on the
document id, so readers split files by stripe and skip the stripes and row
groups that can't hold a wanted document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclens.llm.token_cache import encoder, tokenizer_file
from topiclens.llm.words import steps
from topiclens.plans.inputs import table
from topiclens.session import fresh_path

END_OF_DOCUMENT = 2

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _stored(id_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("part", T.IntegerType()),
            T.StructField("first", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    A null or empty text is stored as its end id alone. Repeated ids are
    ordered by a hash of their text; null ids come first. ``part`` numbers
    the range a file holds and ``first`` counts the ids before a document in
    its range, so a reader finds places without reading any ids.
    """

    def run(batches):
        part, first = TaskContext.get().partitionId(), 0
        for batch in steps(batches):
            ids, bounds = encoder(vocabulary).encode(batch["text"])
            ids = np.insert(ids.astype(np.int32), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            numbers = [pa.array(np.full(len(batch), part, np.int32)), pa.array(first + bounds[:-1]), pa.array(np.diff(bounds))]
            yield pa.record_batch([batch[0], *numbers, lists], names=["doc_id", "part", "first", "n_tokens", "ids"])
            first += int(bounds[-1])

    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, _stored(docs.schema["doc_id"].dataType)).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, id_type: T.DataType | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of stored documents; ``start`` counts the ids of all earlier ones.

    Filters on ``doc_id`` reach the files' statistics and Bloom filters.
    """
    stored = spark.read.schema(_stored(id_type or T.LongType())).orc(path)
    # one row per written range, so the running total and the broadcast are as small as the list of files
    ranges = stored.groupBy("part").agg(F.sum("n_tokens").alias("in_range"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("part", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before_range"))
    return stored.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before_range") + F.col("first")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def run(batches):
        for batch in batches:
            ids = batch["ids"]
            values, bounds = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*batch.schema.names[:-1], "ids_crc32"])

    kept = [f for f in tokens.schema.fields if f.name != "ids"]
    schema = T.StructType([*kept, T.StructField("ids_crc32", T.LongType())])
    return tokens.select(*[f.name for f in kept], "ids").mapInArrow(run, schema)


def store_documents_as_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to ORC files, read the files back and return each document's place and checksum."""
    docs, path = table(spark, data_dir, "documents"), fresh_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return with_checksums(read_token_files(spark, path, docs.schema["doc_id"].dataType))
