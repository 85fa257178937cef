"""Reach of topics: accounts reached together, automated accounts, and topics with the same words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.operators.materialize import materialize

DEFAULT_BIDS = 10
AUTOMATED_MESSAGES = 20
AUTOMATED_SAMENESS = 0.3
DEFAULT_SIMILAR = 5


def choose_bids(audience: DataFrame, k: int = DEFAULT_BIDS) -> DataFrame:
    """(bid_rank, topic, n_audience, n_new, n_reached): up to ``k`` topics, each adding the most accounts not reached yet.

    ``audience`` has distinct (topic, user_id). A chosen topic's accounts are
    taken out of all audiences before the next choice, so every step works
    on fewer rows and only counts per topic are compared.
    """
    spark, left, chosen, reached = audience.sparkSession, materialize(audience, "audience"), [], 0
    sizes = left.groupBy("topic").agg(F.count("*").alias("n_audience"))
    while len(chosen) < k:
        best = left.groupBy("topic").agg(F.count("*").alias("n_new")).orderBy(F.desc("n_new"), "topic").first()
        if best is None:
            break
        reached += best.n_new
        chosen.append((len(chosen) + 1, best.topic, best.n_new, reached))
        covered = left.where(F.col("topic") == F.lit(best.topic)).select("user_id")
        left = materialize(left.join(covered, "user_id", "left_anti"), "audience")
    bids = spark.createDataFrame(chosen, "bid_rank int, topic string, n_new long, n_reached long")
    return sizes.join(F.broadcast(bids), "topic").select("bid_rank", "topic", "n_audience", "n_new", "n_reached")


def automated_accounts(messages: DataFrame) -> DataFrame:
    """(user_id) of accounts that keep writing the same words, from messages (user_id, message_id, text, words).

    An account's sameness is the mean number of words that two of its
    different messages share, over their mean number of words. A word in
    ``f`` messages is shared by ``f * (f - 1) / 2`` pairs, so no pair is
    ever formed. Repeated deliveries of a message count once.
    """
    own = messages.where("user_id IS NOT NULL").dropDuplicates(["user_id", "message_id", "text"])
    sizes = own.groupBy("user_id").agg(F.count("*").alias("m")).where(F.col("m") >= AUTOMATED_MESSAGES)
    uses = own.select("user_id", F.explode("words").alias("word")).groupBy("user_id", "word").agg(F.count("*").cast("double").alias("f"))
    shared = uses.groupBy("user_id").agg(F.sum(F.col("f") * (F.col("f") - 1)).alias("shared"), F.sum("f").alias("words"))
    sameness = (F.col("shared") / (F.col("m") * (F.col("m") - 1))) / (F.col("words") / F.col("m"))
    return sizes.join(shared, "user_id").where(sameness >= AUTOMATED_SAMENESS).select("user_id")


def similar_topics(weights: DataFrame, k: int = DEFAULT_SIMILAR) -> DataFrame:
    """(topic, similar_rank, similar_topic, similarity): the ``k`` topics whose word weights point most the same way.

    ``weights`` has (word, topic, weight). Words of weight 0 add nothing to a
    cosine, which leaves out the most common ones; products are summed before
    the shuffle, to one row per pair of topics and task.
    """
    used = weights.where("weight <> 0")
    norms = used.groupBy("topic").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    other = used.select("word", F.col("topic").alias("similar_topic"), F.col("weight").alias("other"))
    products = used.join(other, "word").where("topic < similar_topic").groupBy("topic", "similar_topic")
    half = products.agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
    half = half.join(norms, "topic").join(norms.select(F.col("topic").alias("similar_topic"), F.col("norm").alias("other")), "similar_topic")
    half = materialize(half.select("topic", "similar_topic", F.round(F.col("product") / F.col("norm") / F.col("other"), 9).alias("similarity")), "similarity")
    both = half.union(half.select("similar_topic", "topic", "similarity")).where("similarity > 0")
    order = Window.partitionBy("topic").orderBy(F.desc("similarity"), "similar_topic")
    ranked = both.withColumn("similar_rank", F.row_number().over(order).cast("int")).where(F.col("similar_rank") <= k)
    return ranked.select("topic", "similar_rank", "similar_topic", "similarity")
