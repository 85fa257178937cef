"""Quality rules: plain text statistics, and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed character n-grams are counted from the corpus:
one from all documents, one from documents trusted to be good. A text's mean
log ratio per n-gram says how much likelier its characters are in trusted
text; every text gets the same fixed threshold, so the verdict on a document
depends on nothing but the counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclens.llm.labels import join_labels
from topiclens.llm.words import _SPACE, buffers, count_per_text, find_words, hash_spans, mix, steps, windows
from topiclens.plans.inputs import table

BUCKETS = 1 << 16
GRAM_BYTES = 4
MIN_LOG_RATIO = -0.25  # mean per n-gram; texts below it are rejected
SMOOTHING = 20  # added to each bucket's raw count
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _gram_buckets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte's n-gram bucket; ``BUCKETS`` where the n-gram would leave its text."""
    code = np.zeros(len(data), np.uint32)
    for k in range(min(GRAM_BYTES, len(data))):
        code[: len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    bucket = ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    for k in range(1, GRAM_BYTES):
        ends = bounds[1:] - k
        bucket[ends[ends >= bounds[:-1]]] = BUCKETS
    return bucket


def count_grams(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts of all texts and of the trusted ones (label ``quality`` 1).

    Every task counts its own texts, so what is shuffled and brought to the
    driver is bounded by the number of buckets, not by the corpus.
    """

    def run(batches):
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in steps(batches):
            trusted = batch["quality"].fill_null(0).to_numpy(zero_copy_only=False) == 1
            for row, texts in enumerate((batch["text"].filter(pa.array(~trusted)), batch["text"].filter(pa.array(trusted)))):
                counts[row] += np.bincount(_gram_buckets(*buffers(texts)), minlength=BUCKETS + 1)
        seen = np.flatnonzero(counts[:, :BUCKETS].any(0))
        yield pa.record_batch([pa.array(seen), pa.array(counts[:, seen].sum(0)), pa.array(counts[1, seen])], names=["bucket", "raw", "trusted"])

    known = join_labels(docs.select("doc_id", "text"), labels, "quality").select("text", "quality")
    rows = known.mapInArrow(run, "bucket long, raw long, trusted long")
    rows = rows.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toArrow()
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[rows["bucket"].to_numpy()], trusted[rows["bucket"].to_numpy()] = rows["raw"].to_numpy(), rows["trusted"].to_numpy()
    return raw, trusted


def log_ratios(raw: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """What an n-gram of each bucket adds to a text's log ratio; smoothed in
    proportion to both totals, so that n-grams seen a few times say little.

    Without any trusted text there is nothing to compare with: all are 0.
    """
    if not trusted.sum():
        return np.zeros(BUCKETS + 1, np.float32)
    share = trusted.sum() / raw.sum()
    ratio = np.log((trusted + SMOOTHING * share) / (raw + SMOOTHING) / share)
    return np.append(ratio, 0).astype(np.float32)


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words in repeated 5-word windows."""
    words = find_words(data, bounds)
    solid = ~_SPACE[data]
    heads = solid & ((data & 0xC0) != 0x80)  # a code point's first byte

    # lines run from a text's start or a line feed to the next line feed or the text's end
    n = len(bounds) - 1
    feeds = np.flatnonzero(data == 0x0A)
    of_feed = np.searchsorted(bounds, feeds, "right") - 1
    place = np.searchsorted(feeds, bounds[:-1])
    start = np.insert(feeds + 1, place, bounds[:-1])
    text = np.insert(of_feed, place, np.arange(n))
    end = np.insert(feeds, np.searchsorted(feeds, bounds[1:]), bounds[1:])
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[worded], end[worded], text[worded]
    key = mix(hash_spans(data, start, end) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    new = np.zeros(len(key), bool)
    new[np.unique(key, return_index=True)[1]] = True

    run, at = windows(words, WINDOW)
    of = words.text_of()
    key = mix(run + of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edge = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(edge, at[again], 1)
    np.add.at(edge, at[again] + WINDOW, -1)
    repeated = np.cumsum(edge)[:-1] > 0
    return {
        "n_words": words.per_text,
        "word_chars": count_per_text(heads, bounds),
        "n_symbols": count_per_text(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(text[~new], minlength=n),
        "n_repeat_words": np.bincount(of[repeated], minlength=n),
    }


def judge(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add the statistics, ``log_ratio``, ``base_failed`` and ``kept`` to ``docs``, replacing columns of these names.

    A text fails the base rules with fewer than ``MIN_WORDS`` words, or with
    over a fifth of its words in windows that it repeats; null and empty
    texts therefore fail. Others are kept if their mean log ratio reaches
    ``MIN_LOG_RATIO``.
    """
    added = [*STATISTICS, "log_ratio", "base_failed", "kept"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches):
        for batch in steps(batches):
            data, bounds = buffers(batch["text"])
            found = text_statistics(data, bounds)
            full, total = bounds[1:] > bounds[:-1], np.zeros(len(batch))
            if full.any():
                total[full] = np.add.reduceat(shared.value[_gram_buckets(data, bounds)], bounds[:-1][full], dtype=np.float64)
            ratio = total / np.maximum(np.diff(bounds) - GRAM_BYTES + 1, 1)
            failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
            columns = [*(pa.array(found[s].astype(np.int64)) for s in STATISTICS), pa.array(ratio), pa.array(failed), pa.array(~failed & (ratio >= MIN_LOG_RATIO))]
            yield pa.record_batch([*batch.columns, *columns], names=names)

    names = [*docs.columns, *added]
    types = [T.LongType()] * len(STATISTICS) + [T.DoubleType(), T.BooleanType(), T.BooleanType()]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *map(T.StructField, added, types)]))


def judge_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the corpus, then judge each of its documents."""
    return judge(docs, log_ratios(*count_grams(docs, labels)))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the statistics behind it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_corpus(docs, table(spark, data_dir, "labels")).drop("text")
