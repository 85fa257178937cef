"""Secrets in texts: exact patterns, and a linear-chain conditional random field.

Patterns find assignments, access keys and long hex strings; their matches
always count. The field tags every white-space token as the begin of a
secret, inside one or outside, from the token's shape, its neighbours and
what kind of file the text looks like. It learns from a bounded sample of
texts whose tokens the patterns have tagged, and finds secrets in other
wording. Tags are decoded by Viterbi over whole texts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclens.llm.sampled_fit import fit_in_task, hashed_sample, passage
from topiclens.llm.words import Words, buffers, count_per_text, find_words, mix, steps
from topiclens.plans.inputs import table

PATTERNS = {
    "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
# a text without a match of this has none of the patterns above
_ANY = r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"
KINDS = [*PATTERNS, "context"]  # "context": found by the field alone
MIN_VALUE = 8

OUT, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 16
SAMPLE = 4000  # texts with pattern matches, and as many without, that the field learns from at most
SAMPLE_BYTES = 1 << 15  # of a training text; the field learns from a passage of a longer one
CAUTION = 2.0  # added to the score of "outside" when tagging
AROUND = "\"'`,;()[]{}<>"  # may stand around a secret in its token
CHAIN = 32  # tokens of a training sequence
CHAINS = 2048  # training sequences whose gradient is taken at once

_CLASS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "digit": b"0123456789", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "sign": b":=\"'_/+-",
}.items()}


class Field(NamedTuple):
    """``weight[bucket, tag]`` of token features, and ``step[tag, next tag]``."""

    weight: np.ndarray
    step: np.ndarray


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches, in order; ends are exclusive."""
    found = []
    for kind, pattern in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if kind or len(match[2]) >= MIN_VALUE:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def _features(data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
    """Feature buckets of each token: shape, word, neighbours, and shape within the kind of file."""
    edges = np.stack([words.start, words.end], 1).ravel()
    padded = np.append(data, np.uint8(0x20))
    length = words.end - words.start
    shape = np.minimum(length, 63).astype(np.uint64)
    for mask in _CLASS.values():
        share = np.add.reduceat(mask[padded], edges, dtype=np.int64)[::2] if len(edges) else length
        shape = shape * np.uint64(5) + (4 * share // np.maximum(length, 1)).astype(np.uint64)
    text = words.text_of()
    size = np.maximum(np.diff(bounds), 1)
    signs = np.minimum(100 * count_per_text(_CLASS["sign"][data], bounds) // size, 7)
    digits = np.minimum(50 * count_per_text(_CLASS["digit"][data], bounds) // size, 7)
    file_kind = (8 * signs + digits).astype(np.uint64)[text]
    before, after = np.zeros_like(words.hash), np.zeros_like(words.hash)
    before[1:], after[:-1] = words.hash[:-1], words.hash[1:]
    before[words.first[:-1][words.per_text > 0]] = 1
    after[words.first[1:][words.per_text > 0] - 1] = 2
    values = [shape, words.hash, before, after, shape * np.uint64(64) + file_kind]
    return np.stack([(mix(v + np.uint64(i << 40)) >> np.uint64(48)).astype(np.int32) for i, v in enumerate(values)], 1)


def _tags(words: Words, bounds: np.ndarray, texts: list[str]) -> np.ndarray:
    """The tag that the patterns give each token."""
    tags = np.zeros(len(words.hash), np.int64)
    for i, text in enumerate(texts):
        for start, _, end in pattern_spans(text):
            a, b = (bounds[i] + len(text[:x].encode()) for x in (start, end))
            first, last = np.searchsorted(words.end, a, "right"), np.searchsorted(words.start, b)
            tags[first:last] = INSIDE
            tags[first] = BEGIN
    return tags


def _chains(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of every token in whole chains, read a step at a time."""
    features, tags = [np.zeros((0, 5), np.uint16)], [np.zeros(0, np.int8)]
    for batch in steps(iter([pa.record_batch([texts], names=["text"])])):
        data, bounds = buffers(batch["text"])
        words = find_words(data, bounds, lower=True)
        features.append(_features(data, bounds, words).astype(np.uint16))
        tags.append(_tags(words, bounds, batch["text"].to_pylist()).astype(np.int8))
    x, y = np.concatenate(features), np.concatenate(tags)
    n = len(y) // CHAIN * CHAIN
    return x[:n].reshape(-1, CHAIN, 5), y[:n].reshape(-1, CHAIN)


def _gradient(weight: np.ndarray, step: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What some chains add to the gradients of both parameters."""
    score, move = weight[x].sum(2), np.exp(step)
    local = np.exp(score - score.max(2, keepdims=True))
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, CHAIN):
        ahead[:, t] = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    for t in range(CHAIN - 2, -1, -1):
        back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ move.T
        back[:, t] /= back[:, t].sum(1, keepdims=True)
    belief = ahead * back
    belief /= belief.sum(2, keepdims=True)
    joint = ahead[:, :-1, :, None] * move * (local * back)[:, 1:, None, :]
    joint /= joint.sum((2, 3), keepdims=True)
    error = (belief - np.eye(3)[y]).reshape(-1, 3)
    on_weight = np.stack([np.bincount(x.ravel(), np.repeat(error[:, s], x.shape[2]), BUCKETS) for s in range(3)], 1)
    return on_weight, joint.sum((0, 1))


def train(texts: pa.Array, rounds: int = 60) -> Field:
    """Maximise the conditional likelihood of the patterns' tags by full-batch Adam.

    The gradient is summed over blocks of chains, so memory is a few bytes a token.
    """
    parameters = [np.zeros((BUCKETS, 3)), np.zeros((3, 3))]
    x, y = _chains(texts)
    if not y.any():
        parameters[0][:, OUT] = 1.0
        return Field(parameters[0].astype(np.float32), parameters[1])
    tagged = y.any(1)
    chosen = tagged | (np.arange(len(y)) % max(1, len(y) // (4 * tagged.sum() + 1)) == 0)
    x, y = x[chosen], y[chosen]
    pairs = np.zeros((3, 3))
    np.add.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for k in range(1, rounds + 1):
        on_weight, on_step = 0.01 * parameters[0], -pairs
        for begin in range(0, len(y), CHAINS):
            more = _gradient(*parameters, x[begin : begin + CHAINS], y[begin : begin + CHAINS])
            on_weight += more[0]
            on_step += more[1]
        for p, (m, v), g in zip(parameters, moments, (on_weight, on_step), strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.1 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return Field(parameters[0].astype(np.float32), parameters[1])


def decode(score: np.ndarray, first: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The best tags of several chains; ``first`` says where each starts and the last one ends.

    Where "outside" beats the other tags by more than any transitions can
    win back, every best path goes through it. Only the tokens between such
    places are searched, runs of equal length together.
    """
    tags = np.zeros(len(score), np.int64)
    open_ = score[:, OUT] - np.maximum(score[:, BEGIN], score[:, INSIDE]) <= 2 * np.ptp(step)
    starts = open_.copy()
    starts[1:] &= ~open_[:-1]
    heads = first[:-1][first[1:] > first[:-1]]
    starts[heads] = open_[heads]
    begin = np.flatnonzero(starts)
    stops = np.flatnonzero(~open_)
    end = np.minimum(np.append(stops, len(score))[np.searchsorted(stops, begin)], np.append(begin[1:], len(score)))
    chain_start = np.isin(begin, heads)
    chain_end = np.isin(end, first[1:])
    for n in np.unique(end - begin).tolist():
        runs = np.flatnonzero(end - begin == n)
        at = begin[runs]
        best = score[at] + np.where(chain_start[runs, None], 0, step[OUT])
        source = np.zeros((n, len(runs), 3), np.int8)
        for t in range(1, n):
            path = best[:, :, None] + step
            source[t] = path.argmax(1)
            best = path.max(1) + score[at + t]
        tag = (best + np.where(chain_end[runs, None], 0, step[:, OUT])).argmax(1)
        for t in range(n - 1, -1, -1):
            tags[at + t] = tag
            tag = source[t][np.arange(len(runs)), tag]
    return tags


def find_spans(texts: pa.Array, field: Field) -> list[tuple[list, list]]:
    """Per text the patterns' spans, and all spans: the field's are added unless they lie within a pattern's, quotes and brackets aside."""
    texts = pc.fill_null(texts, "")
    data, bounds = buffers(texts)
    words = find_words(data, bounds, lower=True)
    base = {i: pattern_spans(texts[i].as_py()) for i in np.flatnonzero(pc.match_substring_regex(texts, _ANY)).tolist()}
    features = _features(data, bounds, words)
    score = sum(field.weight[features[:, i]] for i in range(features.shape[1]))
    tags = decode(score + np.array([CAUTION, 0, 0], np.float32), words.first, field.step)
    more: dict[int, list] = {}
    secret = np.flatnonzero(tags)
    text = np.searchsorted(words.first, secret, "right") - 1
    for i, k in zip(text.tolist(), secret.tolist(), strict=True):
        spans = more.setdefault(i, [])
        if tags[k] == INSIDE and spans and spans[-1][2] == k - 1:
            spans[-1][2] = k
        else:
            spans.append([k, 0, k])
    found = []
    for i in range(len(texts)):
        known = base.get(i, [])
        reach = list(accumulate((e for _, _, e in known), max))  # how far the first spans extend
        added, byte, start = [], bounds[i], 0
        for a, _, b in more.get(i, []):
            start += np.count_nonzero(data[byte : words.start[a]] & 0xC0 != 0x80)  # bytes that begin a code point
            byte = words.start[a]
            span = data[words.start[a] : words.end[b]].tobytes().decode()
            end = start + len(span)
            first, last = end - len(span.lstrip(AROUND)), start + len(span.rstrip(AROUND))
            before = bisect_right(known, first, key=lambda s: s[0])
            if end - start >= MIN_VALUE and not (before and last <= reach[before - 1]):
                added.append((int(start), len(PATTERNS), int(end)))
        found.append((known, sorted(known + added) if added else known))
    return found


def fit(docs: DataFrame) -> Field:
    """Train the field on at most ``SAMPLE`` texts with pattern matches and as many without, picked by a hash."""
    texts = docs.select(passage(SAMPLE_BYTES).alias("text")).where("text != ''")
    hit = F.col("text").rlike(_ANY)
    picked = [hashed_sample(texts, c, SAMPLE) for c in (hit, ~hit)]
    return fit_in_task(picked, lambda sample: train(sample["text"]))


def scan(docs: DataFrame, field: Field) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``docs``, replacing columns of these names.

    Both hold arrays of (start, kind, end) in code points, ends exclusive,
    in order; ``kind`` is a place in ``KINDS``. Null texts have none.
    """
    docs = docs.drop("base_spans", "spans")
    shared, names = docs.sparkSession.sparkContext.broadcast(field), [*docs.columns, "base_spans", "spans"]

    def run(batches):
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in steps(batches):
            base, spans = zip(*find_spans(batch["text"], shared.value), strict=True)
            as_rows = [pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in t] for t in c], kind) for c in (base, spans)]
            yield pa.record_batch([*batch.columns, *as_rows], names=names)

    span = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "kind", "end")]))
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("base_spans", span), T.StructField("spans", span)]))


def written(column: str):
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def mask(docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text``; overlapping spans are masked as one. Other columns stay as they are."""

    def run(batches):
        for batch in batches:
            texts = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                parts, at = [], 0
                for span in spans:
                    if span["end"] > at:
                        parts += [text[at : span["start"]], replacement] if span["start"] >= at else []
                        at = span["end"]
                texts.append("".join([*parts, text[at:]]) if spans else text)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))

    return docs.mapInArrow(run, docs.schema)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the patterns' spans, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, fit(docs))
    counts = [F.size(F.expr(f"filter(base_spans, s -> s.kind = {i})")).cast("long").alias(f"n_{k}") for i, k in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(written("base_spans"), 256).alias("base_sha256"), written("spans").alias("spans"))
