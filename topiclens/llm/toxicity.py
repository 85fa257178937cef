"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word's vector is the mean of its character n-gram vectors, so a misspelt
or inflected word keeps most of a known one's vector. Word vectors are
averaged over a few neighbouring words and go into a two-class softmax; a
text scores as its most toxic passage, which keeps one insult in a long text
visible. Vectors and softmax are trained together, in numpy, on a bounded
sample of labelled texts; every text is then scored as a whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclens.llm.labels import join_labels
from topiclens.llm.sampled_fit import fit_in_task, hashed_sample, passage
from topiclens.llm.words import _LOWER, _SPACE, Words, buffers, find_words, steps
from topiclens.plans.inputs import table

BUCKETS = 1 << 17  # of hashed n-grams
GRAMS = (3, 4, 5)  # bytes, the spaces around a word included
PASSAGE = 8  # words that are averaged
SAMPLE = 3000  # training texts of each class at most
SAMPLE_BYTES = 1 << 16  # of a training text; a longer one is learned from by a passage, but scored as a whole
THRESHOLD = 0.3
TOXIC_WEIGHT = 0.25


class Model(NamedTuple):
    """``value[b]``: what n-gram ``b``'s vector adds to the toxic class's margin; ``bias``: the margin's constant."""

    value: np.ndarray
    bias: float


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Bytes with a space around each text, its new bounds, and per n-gram size the buckets and which are within a word."""
    padded = np.insert(_LOWER[data], bounds, 0x20)
    bounds = bounds + np.arange(len(bounds))
    padded = np.concatenate([padded, np.full(max(GRAMS), 0x20, np.uint8)])
    n = len(padded) - max(GRAMS)
    inside, code, found = ~_SPACE[padded], padded[:n].astype(np.uint64), []
    valid = np.ones(n, bool)
    for k in range(1, max(GRAMS)):
        code = (code << np.uint64(8)) | padded[k : n + k]
        if k >= 2:
            valid = valid & inside[k - 1 : n + k - 1]
        if k + 1 in GRAMS:
            found.append((((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int32), valid))
    return padded[:n], bounds, found


def _word_grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of each word, word after word, and how many each has."""
    _, bounds, found = _grams(*buffers(vocabulary.cast(pa.string())))
    owner = np.concatenate([np.searchsorted(bounds, np.flatnonzero(v), "right").astype(np.int32) - 1 for _, v in found])
    gram = np.concatenate([bucket[valid] for bucket, valid in found])
    return gram[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(vocabulary))


def _fresh(words: Words) -> np.ndarray:
    """Which words differ from the one before; a word said over and over counts once."""
    fresh = np.ones(len(words.hash), bool)
    fresh[1:] = words.hash[1:] != words.hash[:-1]
    return fresh


def _passage_means(values: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means over every run of ``PASSAGE`` words (a shorter text is one run), each text's first run, and run lengths by text."""
    per_text = np.diff(first_word)
    length = np.minimum(per_text, PASSAGE)
    runs = np.where(per_text > 0, per_text - length + 1, 0)
    text = np.repeat(np.arange(len(runs)), runs)
    first = np.cumsum(runs) - runs
    start = np.arange(len(text)) - first[text] + first_word[text]
    total = np.concatenate(([0.0], np.cumsum(values)))
    return (total[start + length[text]] - total[start]) / length[text], first, length


def _top_passages(values: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest passage mean and the first such passage's first word; texts without words get zeros."""
    full = np.diff(first_word) > 0
    top, start = np.zeros(len(full)), np.zeros(len(full), np.int64)
    if full.any():
        mean, first, _ = _passage_means(values, first_word - first_word[0])
        first = first[full]
        top[full] = np.maximum.reduceat(mean, first)
        best = np.flatnonzero(mean == np.repeat(top[full], np.diff(np.append(first, len(mean)))))
        of = np.searchsorted(first, best, "right") - 1
        start[full] = best[np.unique(of, return_index=True)[1]] - first + first_word[:-1][full]
    return top, start


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 150, size: int = 8, seed: int = 11) -> Model:
    """Fit n-gram vectors and the softmax by full-batch Adam.

    The first third of the rounds averages whole texts, to find toxic words
    at all; the rest average each text's most toxic passage. ``TOXIC_WEIGHT``
    is the toxic class's share of the loss, however many texts it has. The sum
    of both classes' softmax gradients is zero, so one margin vector stands for the two rows of the softmax. Without a word
    or a toxic text to learn from, the model calls nothing toxic.
    """
    data, bounds = buffers(texts)
    words = find_words(data, bounds, lower=True)
    if not len(words.hash) or not toxic.any():
        return Model(np.zeros(BUCKETS, np.float32), -30.0)
    keys = np.unique(words.hash)
    ids, at = np.searchsorted(keys, words.hash).astype(np.int32), np.zeros(len(keys), np.int32)
    at[ids[::-1]] = np.arange(len(ids), dtype=np.int32)[::-1]  # where each distinct word comes first
    text, fresh, first, per_text = words.text_of().astype(np.int32), _fresh(words), words.first, words.per_text
    parts = [slice(a, a + (1 << 16)) for a in range(0, len(at), 1 << 16)]  # distinct words that are worked on at once
    whole, spans = memoryview(data), [(words.start[at[p]].tolist(), words.end[at[p]].tolist()) for p in parts]
    found = [_word_grams(pa.array([bytes(whole[a:b]) for a, b in zip(*span, strict=True)], pa.binary())) for span in spans]
    gram, grams = (np.concatenate(arrays) for arrays in zip(*found, strict=True))
    begin = np.cumsum(grams) - grams
    del data, words, keys, whole, spans, found
    blocks = [slice(a, min(a + 512, len(per_text))) for a in range(0, len(per_text), 512)]  # and texts

    full = per_text > 0
    y = toxic.astype(np.float64)
    weight = np.where(y == 1, TOXIC_WEIGHT / max(y[full].sum(), 1), (1 - TOXIC_WEIGHT) / max((1 - y[full]).sum(), 1)) * full
    rng = np.random.default_rng(seed)
    parameters = [rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 1, size), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, rounds + 1):
        vector, margin, bias = parameters
        value = (vector * margin).sum(1)
        by_word = np.concatenate([np.add.reduceat(value[_grams_of(gram, begin, grams, p)], begin[p] - begin[p][0]) for p in parts]) / grams
        if step <= rounds // 3:
            mean = np.bincount(text, by_word[ids], len(y)) / np.maximum(per_text, 1)
            slope = _slope(mean + bias, y, weight)
            on_word = np.bincount(ids, (slope / np.maximum(per_text, 1))[text], len(at))
        else:
            top, start = np.zeros(len(y)), np.zeros(len(y), np.int64)
            for block in blocks:
                own = slice(first[block.start], first[block.stop])
                top[block], start[block] = _top_passages(by_word[ids[own]] * fresh[own], first[block.start : block.stop + 1])
            slope, length = _slope(top + bias, y, weight)[full], np.minimum(per_text, PASSAGE)[full]
            member = np.repeat(start[full], length) + np.concatenate([np.arange(n) for n in length])
            on_word = np.bincount(ids[member], np.repeat(slope / length, length) * fresh[member], len(at))
        on_gram = sum(np.bincount(_grams_of(gram, begin, grams, p), np.repeat((on_word / grams)[p], grams[p]), BUCKETS) for p in parts)
        slopes = [on_gram[:, None] * margin, (on_gram[:, None] * vector).sum(0), np.array([slope.sum()])]
        for p, (m, v), g in zip(parameters, moments, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model((parameters[0] * parameters[1]).sum(1).astype(np.float32), float(parameters[2][0]))


def _grams_of(gram: np.ndarray, begin: np.ndarray, grams: np.ndarray, words: slice) -> np.ndarray:
    """The n-grams of some distinct words."""
    return gram[begin[words][0] : begin[words][-1] + grams[words][-1]]


def _slope(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * weight


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability of the toxic class for each text; a text without words gets the bias alone."""
    data, bounds = buffers(texts)
    words = find_words(data, bounds, lower=True)
    _, _, found = _grams(data, bounds)
    total, count = np.zeros(len(data) + len(bounds), np.float32), np.zeros(len(data) + len(bounds), np.uint8)
    for bucket, valid in found:
        total += np.where(valid, model.value[bucket], 0)
        count += valid
    margin = np.zeros(len(texts))
    if len(words.start):
        before = words.start + words.text_of()  # the space before the word, in the padded bytes
        by_word = np.add.reduceat(total, before, dtype=np.float64) / np.maximum(np.add.reduceat(count, before, dtype=np.int64), 1)
        mean, first, _ = _passage_means(by_word * _fresh(words), words.first)
        full = words.per_text > 0
        margin[full] = np.maximum.reduceat(mean, first[full])
    return 1 / (1 + np.exp(-np.clip(margin + model.bias, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most ``SAMPLE`` toxic and as many other labelled texts, picked by a hash of the text."""
    known = join_labels(docs.select("doc_id", "text"), labels, "toxic", "inner")
    known = known.select(passage(SAMPLE_BYTES).alias("text"), "toxic").where("text != ''")
    picks = [hashed_sample(known, F.col("toxic") == c, SAMPLE) for c in (0, 1)]
    return fit_in_task(picks, lambda sample: train(sample["text"], sample["toxic"].to_numpy()))


def score_texts(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add each text's toxicity to ``docs``, replacing a column of that name; null texts score as empty ones."""
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in steps(batches):
            yield pa.record_batch([*batch.columns, pa.array(score(batch["text"], shared.value))], names=names)

    names = [*docs.columns, column]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of the three quarters that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out), table(spark, data_dir, "labels"))
    scored = score_texts(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
