"""The stored tables: topic totals, word model and leaderboard.

Stored forms (the exchange forms the classifier and dashboard read):

* totals: ``(subreddit string, word_count long)``, keyed by subreddit;
* word model: ``(word string, counts string)``, keyed by word, ``counts``
  a JSON object from topic to frequency in raw-count order;
* leaderboard: ``(category string, content string)``, keyed by category,
  ``content`` a JSON object from topic to message count, largest first.

Upserts follow key-value store semantics: a new row replaces the stored row
with the same key and every other stored row stays. They are anti joins
plus unions, written to a new location; a table is never overwritten by a
plan that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclens.functions.codec import decode_word_model, encode_word_model
from topiclens.operators.materialize import materialize
from topiclens.operators.model import TopicModel, model_from_tables, totals_stats, weight_fp


def totals_to_stored(totals: DataFrame) -> DataFrame:
    """(topic, word_count) to the stored form (subreddit, word_count)."""
    return totals.select(F.col("topic").alias("subreddit"), F.col("word_count").cast("long"))


def totals_from_stored(stored: DataFrame) -> DataFrame:
    """The stored totals as (topic, word_count)."""
    return stored.select(F.col("subreddit").alias("topic"), F.col("word_count").cast("long"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new location and return it as read back."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_model(model: TopicModel, totals_path: str, word_model_path: str) -> tuple[DataFrame, DataFrame]:
    """Write a trained model as the stored totals and word model tables."""
    totals = write_table(totals_to_stored(model.totals), totals_path)
    words = write_table(encode_word_model(model.weights), word_model_path)
    return totals, words


def load_stored_model(stored_totals: DataFrame, stored_words: DataFrame) -> TopicModel:
    """A model snapshot from the stored tables.

    ``N`` is the number of stored totals rows and a word's ``itf`` is
    ``ln(N / keys in its counts)``. The decoded weights are written once, so
    a run uses one snapshot however often the stored tables change.
    """
    totals = materialize(totals_from_stored(stored_totals), "stored-totals")
    stats = totals_stats(totals)
    n_topics = stats.n_topics
    decoded = decode_word_model(stored_words).withColumn(
        "n_keys", F.count("*").over(Window.partitionBy("word"))
    )
    weights = decoded.select(
        "word",
        "topic",
        "tf",
        F.log(F.lit(float(n_topics)) / F.col("n_keys")).alias("itf"),
        "position",
    ).withColumn("weight_fp", weight_fp())
    return model_from_tables(totals, materialize(weights, "stored-weights"), stats)


def upsert_topic_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored (subreddit, word_count) rows with ``new`` rows replacing by key."""
    kept = stored.join(new.select("subreddit"), "subreddit", "left_anti")
    return kept.unionByName(new.select("subreddit", "word_count"))


def upsert_word_model(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored (word, counts) rows with ``new`` rows replacing whole words."""
    kept = stored.join(new.select("word"), "word", "left_anti")
    return kept.unionByName(new.select("word", "counts"))


def upsert_board(board: DataFrame, rows: DataFrame) -> DataFrame:
    """Leaderboard rows with ``rows`` replacing by category."""
    kept = board.join(rows.select("category"), "category", "left_anti")
    return kept.unionByName(rows.select("category", "content"))


def board_row(board: DataFrame, category: str) -> DataFrame:
    """The leaderboard row of one category (exact match)."""
    return board.where(F.col("category") == F.lit(category))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table written by this module."""
    return spark.read.parquet(path)
