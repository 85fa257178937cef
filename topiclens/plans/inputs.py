"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``messages.parquet``,
``comments.parquet`` and so on). Readers select only the columns a job
uses, so the scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import StopWords, load_stop_words
from topiclens.operators.model import corpus_from


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """The normalized stop-word list of a data folder."""
    return load_stop_words(table(spark, data_dir, "stop_words"))


def comments_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled comments as a corpus ``(topic, body)``, unlabelled rows dropped."""
    comments = spark.read.schema("subreddit string, body string").parquet(f"{data_dir.rstrip('/')}/comments.parquet")
    return corpus_from(comments)


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message feed reduced to what classification reads.

    (record_id, message_id, author, user_id, text); ``author`` is the
    display name, ``user_id`` the account.
    """
    return table(spark, data_dir, "messages").select(
        "record_id",
        "message_id",
        F.col("user.name").alias("author"),
        F.col("user.id").alias("user_id"),
        "text",
    )
