"""Counting classified messages into topic leaderboards.

Every count is a combinable aggregate (partial counts per task, then a
shuffle of at most one row per key and task), so a topic or author holding
a large share of the messages never lands whole in one task. Leaderboards
take the top rows with a global ``orderBy(...).limit(n)``, which keeps ``n``
rows per task before merging; ranks are numbered only on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.operators.classify import STATUSES

DEFAULT_TOP_N = 10
DEFAULT_SKIP = 1
DEFAULT_TOP_AUTHORS = 5

# Name of the live board that the dashboard reads.
LIVE_BOARD = "tweet_count_web"


def _board_order():
    return [F.desc("n_messages"), F.asc("topic")]


def outcome_counts(classified: DataFrame) -> DataFrame:
    """(status, n_messages): messages per outcome, all four present."""
    spark = classified.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = classified.groupBy("status").agg(F.count("*").alias("n_messages"))
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages")
    )


def topic_message_counts(classified: DataFrame) -> DataFrame:
    """(topic, n_messages): matched messages per topic, repeats each time."""
    return (
        classified.where(F.col("status") == "matched")
        .groupBy("topic")
        .agg(F.count("*").alias("n_messages"))
    )


def zero_fill_topics(topics: DataFrame, counts: DataFrame) -> DataFrame:
    """Every topic of ``topics`` with its count, 0 where none matched."""
    return topics.select("topic").join(counts, "topic", "left").select(
        "topic", F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages")
    )


def rank_board(top: DataFrame) -> DataFrame:
    """Number a short board (already cut to a few rows) by count, then topic."""
    order = Window.orderBy(*_board_order())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "topic", "n_messages"
    )


def top_n_topics(counts: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """(rank, topic, n_messages): the ``top_n`` topics by count, ties by topic."""
    return rank_board(counts.orderBy(*_board_order()).limit(top_n))


def trending_topics(board: DataFrame, skip: int = DEFAULT_SKIP) -> DataFrame:
    """Drop the first ``skip`` rows of a ranked board and renumber from 1."""
    return board.where(F.col("rank") > skip).select(
        (F.col("rank") - skip).cast("int").alias("rank"), "topic", "n_messages"
    )


def topic_top_authors(classified: DataFrame, k: int = DEFAULT_TOP_AUTHORS) -> DataFrame:
    """(topic, author_rank, author, n_messages): the ``k`` most active authors.

    Counts are partial-aggregated per (topic, author); the rank filter lets
    Spark keep ``k`` rows per topic in each task before the shuffle by topic.
    """
    counts = (
        classified.where((F.col("status") == "matched") & F.col("author").isNotNull())
        .groupBy("topic", "author")
        .agg(F.count("*").alias("n_messages"))
    )
    return top_authors_from_counts(counts, k)


def top_authors_from_counts(counts: DataFrame, k: int = DEFAULT_TOP_AUTHORS) -> DataFrame:
    """Rank (topic, author, n_messages) counts within each topic and keep ``k``."""
    order = Window.partitionBy("topic").orderBy(F.desc("n_messages"), F.asc("author"))
    return (
        counts.withColumn("author_rank", F.row_number().over(order).cast("int"))
        .where(F.col("author_rank") <= k)
        .select("topic", "author_rank", "author", "n_messages")
    )


def approx_distinct_authors(classified: DataFrame, precision: int = 14) -> DataFrame:
    """(topic, n_authors): HyperLogLog estimate of distinct accounts per topic.

    Sketches merge across tasks, so the cost per topic is a fixed-size
    register array (2**precision registers) however many messages the topic
    holds; small topics are counted almost exactly.
    """
    return (
        classified.where(F.col("status") == "matched")
        .groupBy("topic")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("n_authors"))
    )
