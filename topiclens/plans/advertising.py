"""Choosing where to advertise: topics that reach most people, are written by people, or resemble one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclens.functions.text import add_message_words
from topiclens.operators import reach
from topiclens.operators.classify import classify
from topiclens.operators.materialize import materialize
from topiclens.plans.classification import CLASSIFIED_CTES, STORED_MODEL_CTES, stored_model
from topiclens.plans.inputs import feed_messages, stop_words
from topiclens.plans.training import TRAINED_MODEL_CTES, trained_model


def plan_topic_bids(spark: SparkSession, data_dir: str, k: int = reach.DEFAULT_BIDS) -> DataFrame:
    """(bid_rank, topic, n_audience, n_new, n_reached): topics that together reach the most accounts."""
    model, stops = trained_model(spark, data_dir)
    matched = classify(feed_messages(spark, data_dir), model, stops, keep=["user_id"]).where("status = 'matched' AND user_id IS NOT NULL")
    return reach.choose_bids(matched.select("topic", "user_id").distinct(), k)


def discount_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, n_messages, n_automated, people_rank): topics ranked by the matched messages that people wrote."""
    model, stops = trained_model(spark, data_dir)
    messages = feed_messages(spark, data_dir)
    words = add_message_words(messages.select("user_id", "message_id", "text"), "words", "text", stops)
    automated = reach.automated_accounts(words).withColumn("automated", F.lit(1).cast("long"))
    matched = classify(messages, model, stops, keep=["user_id"]).where("status = 'matched'")
    # counted per account first, so that a busy account is one row of the join
    counts = matched.groupBy("topic", "user_id").agg(F.count("*").alias("n")).join(automated, "user_id", "left")
    counts = counts.groupBy("topic").agg(F.sum("n").alias("n_messages"), F.sum(F.when(F.col("automated") == 1, F.col("n"))).alias("n_automated"))
    none = F.lit(0).cast("long")
    filled = model.totals.select("topic").join(counts, "topic", "left").select(
        "topic", F.coalesce("n_messages", none).alias("n_messages"), F.coalesce("n_automated", none).alias("n_automated")
    )
    order = Window.orderBy(F.desc(F.col("n_messages") - F.col("n_automated")), "topic")  # one row per topic
    return filled.withColumn("people_rank", F.row_number().over(order).cast("int"))


def similar_topics(spark: SparkSession, data_dir: str, k: int = reach.DEFAULT_SIMILAR) -> DataFrame:
    """(topic, similar_rank, similar_topic, similarity): topics that talk about the same things."""
    model, _ = trained_model(spark, data_dir)
    return reach.similar_topics(model.weights.select("word", "topic", (F.col("tf") * F.col("itf")).alias("weight")), k)


def compare_models_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stored_label, trained_label, n_messages): how a newly trained model would move the feed's messages."""
    messages = feed_messages(spark, data_dir).select("record_id", "text")
    model, stops = trained_model(spark, data_dir)
    stored = classify(messages, stored_model(spark, data_dir), stop_words(spark, data_dir)).select("record_id", F.col("label").alias("stored_label"))
    # stored, so that only one of the two classifications runs at a time
    stored = materialize(stored, "stored-labels")
    trained = classify(messages, model, stops).select("record_id", F.col("label").alias("trained_label"))
    return stored.join(trained, "record_id").groupBy("stored_label", "trained_label").agg(F.count("*").alias("n_messages"))


DISCOUNT_AUTOMATED_ACCOUNTS_SQL = "WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """,
own AS (
    SELECT struct_extract("user", 'id') AS user_id, message_id, text, min(record_id) AS record_id FROM messages
    WHERE struct_extract("user", 'id') IS NOT NULL GROUP BY ALL
),
sizes AS (SELECT user_id, count(*) AS m FROM own GROUP BY user_id HAVING count(*) >= 20),
uses AS (SELECT o.user_id, w.word, count(*)::DOUBLE AS f FROM own o JOIN msg_words w USING (record_id) GROUP BY ALL),
automated AS (
    SELECT s.user_id FROM sizes s JOIN uses u ON u.user_id = s.user_id GROUP BY s.user_id, s.m
    HAVING (sum(f * (f - 1)) / (m * (m - 1))) / (sum(f) / m) >= 0.3
)
SELECT t.topic, count(l.record_id)::BIGINT AS n_messages, count(a.user_id)::BIGINT AS n_automated,
       (row_number() OVER (ORDER BY count(l.record_id) - count(a.user_id) DESC, t.topic))::INTEGER AS people_rank
FROM totals t LEFT JOIN labelled l ON l.topic = t.topic AND l.status = 'matched' LEFT JOIN automated a ON a.user_id = l.user_id
GROUP BY t.topic"""

SIMILAR_TOPICS_SQL = "WITH " + TRAINED_MODEL_CTES + """,
weights AS (SELECT word, topic, tf * itf AS weight FROM model),
norms AS (SELECT topic, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY topic),
pairs AS (
    SELECT a.topic, b.topic AS similar_topic, round(sum(a.weight * b.weight) / any_value(n.norm) / any_value(o.norm), 9) AS similarity
    FROM weights a JOIN weights b ON b.word = a.word AND b.topic <> a.topic
    JOIN norms n ON n.topic = a.topic AND n.norm > 0 JOIN norms o ON o.topic = b.topic AND o.norm > 0
    GROUP BY a.topic, b.topic
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY similarity DESC, similar_topic))::INTEGER AS similar_rank, similar_topic, similarity
FROM pairs WHERE similarity > 0 QUALIFY similar_rank <= 5"""

COMPARE_MODELS_ON_FEED_SQL = (
    "WITH stored AS (WITH " + STORED_MODEL_CTES + "," + CLASSIFIED_CTES + " SELECT record_id, label FROM labelled),\n"
    "trained AS (WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """ SELECT record_id, label FROM labelled)
SELECT s.label AS stored_label, t.label AS trained_label, count(*)::BIGINT AS n_messages
FROM stored s JOIN trained t USING (record_id) GROUP BY ALL"""
)
