"""JSON exchange forms of the stored word model and leaderboard.

The stored word model keeps one row per word whose ``counts`` column is a
JSON object from topic to frequency, keys in raw-count order. A leaderboard
row keeps a JSON object from topic to message count, largest first. Spark
keeps the insertion order of map entries when writing and reading JSON, so
both orders survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_MODEL_JSON = "map<string,double>"
LEADERBOARD_JSON = "map<string,bigint>"


def encode_word_model(weights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(word, topic, tf, word_rank) rows to (word, counts) rows, plus ``keep``
    columns, which must hold one value per word.

    A word's group holds one entry per topic it occurs in, so it is bounded
    by the number of topics, not by the corpus.
    """
    entries = F.sort_array(F.collect_list(F.struct("word_rank", "topic", "tf")))
    return weights.groupBy("word", *keep).agg(
        F.to_json(
            F.map_from_entries(F.transform(entries, lambda e: F.struct(e["topic"], e["tf"])))
        ).alias("counts")
    )


def decode_word_model(encoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(word, counts) rows to (word, topic, tf, position) rows, plus ``keep``.

    ``position`` is the 1-based place of the key in the JSON object.
    Exponent notation and integer zeros parse as doubles.
    """
    return encoded.select(
        "word",
        *keep,
        F.posexplode(F.from_json("counts", WORD_MODEL_JSON)).alias("pos", "topic", "tf"),
    ).select("word", "topic", "tf", (F.col("pos") + 1).cast("int").alias("position"), *keep)


def encode_leaderboard(ranked: DataFrame, category: str) -> DataFrame:
    """(rank, topic, n_messages) rows to one (category, content) row.

    The input is the top of a board, a handful of rows; an empty input
    gives the content ``{}``.
    """
    entries = F.sort_array(F.collect_list(F.struct("rank", "topic", "n_messages")))
    return ranked.agg(
        F.to_json(
            F.map_from_entries(
                F.transform(entries, lambda e: F.struct(e["topic"], e["n_messages"]))
            )
        ).alias("content")
    ).select(F.lit(category).alias("category"), "content")


def decode_leaderboard(board: DataFrame) -> DataFrame:
    """(category, content) rows to (category, position, topic, n_messages)."""
    return board.select(
        "category",
        F.posexplode(F.from_json("content", LEADERBOARD_JSON)).alias("pos", "topic", "n_messages"),
    ).select(
        "category",
        (F.col("pos") + 1).cast("int").alias("position"),
        "topic",
        F.col("n_messages").cast("long").alias("n_messages"),
    )
