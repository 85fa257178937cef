"""Training the topic model: per-topic token totals and word weights.

The model scores a word ``w`` for a topic ``t`` as ``tf(w,t) * itf(w)``:

* ``tf(w,t) = n(w,t) / total(t)``: the word's share of the topic's tokens;
* ``itf(w) = ln(N / topics containing w)``: natural log, no smoothing, with
  ``N`` counting every topic, empty ones included.

A corpus is a DataFrame ``(topic, body)``. Training tokenizes each document
once: tokens are exploded and counted per (word, topic) with map-side
partial aggregation, so a hot topic or a hot word never lands whole in one
task. The counts are the only large intermediate and are written once;
totals, frequencies and ranks are derived from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.text import StopWords, add_document_tokens, exploded_tokens
from topiclens.operators.materialize import materialize

# Each tf*itf term is rounded to 1e-15 and carried as an integer, so sums
# are exact and ranking never depends on the order of float additions.
SCORE_SCALE = 10**15

# Broadcast bounds for the model's two tables, checked on the written
# tables before any broadcast is planned.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
BROADCAST_MAX_ROWS = 5_000_000

# Topics whose weights for a word share a row of the packed lookup.
PACKED_TOPICS = 256


@dataclass(frozen=True)
class TopicModel:
    """A trained or stored model.

    ``totals``: (topic, word_count), one row per known topic, zeros kept.
    ``weights``: (word, topic, tf, itf, weight_fp), one row per word in topic.
    ``topics``: (topic_id, topic, word_count), every topic of the totals or
    the weights; ids count from 0 in topic-name order, so ordering
    by id is ordering by name; ``word_count`` is null for a topic the
    totals lack.
    ``lookup``: (word, topic_id, weight_fp), the weights keyed narrowly for
    the classifier's hot path.
    ``n_topics``: N, the rows of ``totals``.
    ``min_topic_words``: floor of the mean total, the default size threshold.
    ``broadcast_weights`` / ``broadcast_totals``: whether the lookup and the
    topics table passed their size checks and may be broadcast to every
    task.
    """

    totals: DataFrame
    weights: DataFrame
    topics: DataFrame
    lookup: DataFrame
    n_topics: int
    min_topic_words: int
    broadcast_weights: bool
    broadcast_totals: bool

    @cached_property
    def packed(self) -> DataFrame:
        """(word, topic_ids, weights): the lookup with the topics of a word in
        arrays of at most ``PACKED_TOPICS``, written at its first use."""
        entry = F.struct(F.col("topic_id").cast("int").alias("topic_id"), F.coalesce("weight_fp", F.lit(0)).alias("weight_fp"))
        block = F.floor(F.col("topic_id") / PACKED_TOPICS).alias("block")
        entries = self.lookup.groupBy("word", block).agg(F.collect_list(entry).alias("entries"))
        columns = [F.col("entries.topic_id").alias("topic_ids"), F.col("entries.weight_fp").alias("weights")]
        return materialize(entries.select("word", *columns), "packed-lookup")

    @cached_property
    def n_ids(self) -> int:
        """The number of topic ids."""
        return self.topics.count()


def corpus_from(df: DataFrame, topic_col: str = "subreddit", text_col: str = "body") -> DataFrame:
    """Project a labelled table to the corpus ``(topic, body)``.

    Rows without a topic cannot train anything and are dropped; a null body
    stays and simply holds no tokens.
    """
    return df.where(F.col(topic_col).isNotNull()).select(
        F.col(topic_col).alias("topic"), F.col(text_col).alias("body")
    )


def counts_with_topics(corpus: DataFrame, stop_words: StopWords, by: tuple[str, ...] = ()) -> DataFrame:
    """(word, topic, n) counts plus one (null, topic, 0) row per topic.

    Each document adds a null word to its tokens, so topics whose documents
    hold no tokens survive into the totals and the corpus is read once.
    ``by`` names extra corpus columns (a dump name, say) that split the
    counts into separate corpora.
    """
    tokens = exploded_tokens(corpus, "body", stop_words, [*by, "topic"], mark_rows=True)
    return tokens.groupBy(*by, "word", "topic").agg(F.count("word").alias("n"))


def word_topic_counts(corpus: DataFrame, stop_words: StopWords) -> DataFrame:
    """Occurrences of each word in each topic: (word, topic, n)."""
    return (
        exploded_tokens(corpus, "body", stop_words, ["topic"])
        .groupBy("word", "topic")
        .agg(F.count("*").alias("n"))
    )


def topic_totals_from_counts(counts_and_topics: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(topic, word_count) from the output of ``counts_with_topics``."""
    return counts_and_topics.groupBy(*by, "topic").agg(F.sum("n").cast("long").alias("word_count"))


def topic_token_totals(corpus: DataFrame, stop_words: StopWords) -> DataFrame:
    """Non-stop tokens per topic, zeros kept: (topic, word_count)."""
    return topic_totals_from_counts(counts_with_topics(corpus, stop_words))


def document_token_counts(corpus_rows: DataFrame, stop_words: StopWords, text_col: str = "body") -> DataFrame:
    """Adds ``n_tokens``, the non-stop token count of each row's text."""
    counted = add_document_tokens(corpus_rows, "n_tokens", text_col, stop_words)
    return counted.withColumn("n_tokens", F.size("n_tokens").cast("long"))


def document_word_counts(rows: DataFrame, stop_words: StopWords, keep: list[str], text_col: str = "body") -> DataFrame:
    """Occurrences of each distinct token within each row: ``keep`` + (word, n).

    Rows carry no unique id (identical rows must stay apart), so each row
    first gets a position-based id; it is only a grouping key and never
    leaves this function.
    """
    with_id = rows.withColumn("_row", F.monotonically_increasing_id())
    return (
        exploded_tokens(with_id, text_col, stop_words, ["_row", *keep])
        .groupBy("_row", *keep, "word")
        .agg(F.count("*").alias("n"))
        .drop("_row")
    )


def attach_topic_totals(counts: DataFrame, totals: DataFrame, broadcast_totals: bool = False) -> DataFrame:
    """Give each (word, topic, n) its topic's total as ``word_count``."""
    right = F.broadcast(totals) if broadcast_totals else totals
    return counts.join(right, "topic").select("word", "topic", "n", "word_count")


def term_frequency(with_totals: DataFrame) -> DataFrame:
    """Adds ``tf = n / word_count``, or 0 where the total is 0."""
    return with_totals.withColumn(
        "tf", F.coalesce(F.try_divide(F.col("n").cast("double"), F.col("word_count")), F.lit(0.0))
    )


def _by_word():
    return Window.partitionBy("word")


def _by_word_ranked():
    return Window.partitionBy("word").orderBy(F.desc("n"), F.asc("topic"))


def inverse_topic_frequency(counts: DataFrame, n_topics: int) -> DataFrame:
    """(word, n_topics, itf) with ``itf = ln(N / topics containing the word)``."""
    return (
        counts.groupBy("word")
        .agg(F.count("*").alias("n_topics"))
        .withColumn("itf", F.log(F.lit(float(n_topics)) / F.col("n_topics")))
    )


def rank_topics_per_word(counts: DataFrame) -> DataFrame:
    """Adds ``word_rank``: place among the word's topics by n desc, topic asc."""
    return counts.withColumn("word_rank", F.row_number().over(_by_word_ranked()).cast("int"))


def weight_fp(tf: str = "tf", itf: str = "itf"):
    """The scaled integer weight of one (word, topic) entry."""
    return F.round(F.col(tf) * F.col(itf) * F.lit(float(SCORE_SCALE))).cast("long")


def _size_ok(df: DataFrame, key_cols: list[str]) -> bool:
    """Whether a written table is small enough to broadcast.

    Counts rows and key bytes in one pass over the (already written) table.
    """
    width = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in key_cols)
    row = df.agg(F.count("*").alias("rows"), F.sum(width + F.lit(24)).alias("bytes")).first()
    return _fits(row["rows"], row["bytes"] or 0)


def _fits(rows: int, size: int) -> bool:
    return rows <= BROADCAST_MAX_ROWS and size <= BROADCAST_MAX_BYTES


@dataclass(frozen=True)
class TotalsStats:
    """N, W and the broadcast check of a totals table, read in one pass."""

    n_topics: int
    min_topic_words: int
    small: bool


def totals_stats(totals: DataFrame) -> TotalsStats:
    """One aggregation over the totals: row count, token sum, key bytes."""
    row = totals.agg(
        F.count("*").alias("n"),
        F.sum("word_count").cast("long").alias("s"),
        F.sum(F.coalesce(F.octet_length("topic"), F.lit(0)) + F.lit(24)).alias("bytes"),
    ).first()
    n, s = row["n"], row["s"] or 0
    return TotalsStats(n, s // n if n else 0, _fits(n, row["bytes"] or 0))


def scalars_from_totals(totals: DataFrame) -> tuple[int, int]:
    """N (rows of the totals) and W (floor of their mean word_count)."""
    row = totals.agg(
        F.count("*").alias("n"), F.sum("word_count").cast("long").alias("s")
    ).first()
    n, s = row["n"], row["s"] or 0
    return n, (s // n if n else 0)


def without_gaps(numbered: DataFrame) -> DataFrame:
    """A written table whose ``topic_id`` is ``monotonically_increasing_id``, with ids that count from 0.

    Such an id holds its partition above 33 bits for the place in it, so the
    sizes of the partitions before give the rest.
    """
    partition = F.shiftright("topic_id", 33).cast("int")
    sizes = {r.partition: r.n for r in numbered.groupBy(partition.alias("partition")).agg(F.count("*").alias("n")).collect()}
    before = accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0)
    start = F.get(F.array(*[F.lit(n).cast("long") for n in before]), partition)
    return numbered.withColumn("topic_id", start + F.col("topic_id").bitwiseAND((1 << 33) - 1))


def topic_ids(totals: DataFrame, weights: DataFrame) -> DataFrame:
    """(topic_id, topic, word_count) for every topic of either table.

    The names are range-partitioned by a distributed sort, and each row's
    id is built from its partition index and its place in the partition, so
    ids increase in name order without sending the topics to one task.
    """
    names = weights.select("topic").unionByName(totals.select("topic")).distinct()
    ids = names.orderBy("topic").select(F.monotonically_increasing_id().alias("topic_id"), "topic")
    return ids.join(totals.select("topic", "word_count"), "topic", "left").select(
        "topic_id", "topic", "word_count"
    )


def model_from_tables(totals: DataFrame, weights: DataFrame, stats: TotalsStats | None = None) -> TopicModel:
    """Wrap written totals and weights: read N, W and the size checks once,
    and write the topic ids and the narrow lookup table."""
    stats = stats or totals_stats(totals)
    topics = without_gaps(materialize(topic_ids(totals, weights), "topic-ids"))
    topics_small = _size_ok(topics, ["topic"])
    ids = topics.select("topic", "topic_id")
    lookup = weights.join(F.broadcast(ids) if topics_small else ids, "topic").select(
        "word", "topic_id", "weight_fp"
    )
    lookup = materialize(lookup, "word-lookup")
    return TopicModel(
        totals=totals,
        weights=weights,
        topics=topics,
        lookup=lookup,
        n_topics=stats.n_topics,
        min_topic_words=stats.min_topic_words,
        broadcast_weights=_size_ok(lookup, ["word"]),
        broadcast_totals=topics_small,
    )


def build_topic_model(corpus: DataFrame, stop_words: StopWords) -> TopicModel:
    """Train a model from a corpus ``(topic, body)``: one tokenizing pass with
    partial aggregation to (word, topic) counts, written once, and
    ``model_from_counts``."""
    return model_from_counts(materialize(counts_with_topics(corpus, stop_words), "word-topic-counts"))


def model_from_counts(counts_all: DataFrame) -> TopicModel:
    """A model from the written output of ``counts_with_topics``.

    Plan: totals from the counts, numbered in topic-name order as they are
    written; one shuffle by word to compute each word's topic count and topic
    order. The weights carry the topic ids, so the classifier's narrow lookup
    is a column-pruned read of the weights.
    """
    totals = materialize(
        topic_totals_from_counts(counts_all)
        .orderBy("topic")
        .select("topic", "word_count", F.monotonically_increasing_id().alias("topic_id")),
        "topic-totals",
    )
    totals = without_gaps(totals)
    stats = totals_stats(totals)
    n_topics, totals_small = stats.n_topics, stats.small
    counts = counts_all.where(F.col("word").isNotNull())
    right = F.broadcast(totals) if totals_small else totals
    weights = (
        term_frequency(counts.join(right, "topic"))
        .withColumn("n_topics", F.count("*").over(_by_word()))
        .withColumn("itf", F.log(F.lit(float(n_topics)) / F.col("n_topics")))
        .withColumn("word_rank", F.row_number().over(_by_word_ranked()).cast("int"))
        .withColumn("weight_fp", weight_fp())
        .select("word", "topic", "n", "tf", "itf", "word_rank", "weight_fp", "topic_id")
    )
    weights = materialize(weights, "word-weights")
    return TopicModel(
        totals=totals.select("topic", "word_count"),
        weights=weights,
        topics=totals.select("topic_id", "topic", "word_count"),
        lookup=weights.select("word", "topic_id", "weight_fp"),
        n_topics=n_topics,
        min_topic_words=stats.min_topic_words,
        broadcast_weights=_size_ok(weights, ["word"]),
        broadcast_totals=totals_small,
    )
