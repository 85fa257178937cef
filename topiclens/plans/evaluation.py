"""Judging classifiers on labelled comments that took no part in training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import classify as C
from topiclens.operators import evidence
from topiclens.operators.materialize import materialize
from topiclens.operators.model import corpus_from
from topiclens.plans.classification import MESSAGE_WORDS_CTE, trained_and_held_out
from topiclens.plans.inputs import table
from topiclens.plans.training import trained_model_ctes
from topiclens.session import fresh_path

TOP_KS = [1, 3, 5, 10]
SIZE_PERCENTS = [0, 25, 50, 100]


def choose_classifier_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(top_k, size_percent, min_topic_words, n_docs, n_matched, n_correct): the effect of each pair of settings."""
    model, stops, held = trained_and_held_out(spark, data_dir)
    words = C.message_words(held, stops, "row_id")
    return C.judge_settings(words, held.select("row_id", "true_topic"), model, TOP_KS, SIZE_PERCENTS, "row_id")


def learned_topic_classifier(spark: SparkSession, data_dir: str, folds: int = 7) -> DataFrame:
    """(comment_id, dump, topic, predicted): held-out comments and what a classifier learned from the others says.

    The trained classifier is stored, and the predictions come from what was stored.
    """
    labelled = table(spark, data_dir, "comments").where("subreddit IS NOT NULL")
    held_mask = F.col("comment_id") % folds == 0
    path = fresh_path(spark, "classifier")
    evidence.train(corpus_from(labelled.where(~held_mask)), path)
    held = labelled.where(held_mask).groupBy("comment_id", "dump").agg(F.min(F.struct("subreddit", "body")).alias("row"))
    held = materialize(
        held.select(F.monotonically_increasing_id().alias("row_id"), "comment_id", "dump", F.col("row.subreddit").alias("topic"), F.col("row.body").alias("text")),
        "held-out",
    )
    found = evidence.predict(spark, path, held.select("row_id", "comment_id", "dump", F.col("topic").alias("true_topic"), "text"), "row_id", "text", ["comment_id", "dump", "true_topic"])
    return found.select("comment_id", "dump", F.col("true_topic").alias("topic"), "predicted")


CHOOSE_CLASSIFIER_SETTINGS_SQL = "WITH " + trained_model_ctes("comment_id % 7 <> 0") + """,
messages AS (
    SELECT row_number() OVER (ORDER BY comment_id, dump, body) AS record_id, body AS text, subreddit AS true_topic
    FROM comments WHERE subreddit IS NOT NULL AND comment_id % 7 = 0
),""" + MESSAGE_WORDS_CTE + """,
scores AS (
    SELECT m.record_id, d.topic, sum(d.weight_fp)::BIGINT AS score_fp
    FROM msg_words m JOIN model d ON d.word = m.word GROUP BY m.record_id, d.topic
),
ranked AS (
    SELECT record_id, topic, row_number() OVER (PARTITION BY record_id ORDER BY score_fp DESC, topic) AS place FROM scores
),
settings AS (
    SELECT k.top_k, p.size_percent,
           (SELECT coalesce(sum(word_count)::BIGINT * p.size_percent // (100 * count(*)), 0) FROM totals)::BIGINT AS floor_
    FROM (VALUES (1), (3), (5), (10)) k(top_k), (VALUES (0), (25), (50), (100)) p(size_percent)
),
first_ AS (
    SELECT s.top_k, s.size_percent, r.record_id, arg_min(r.topic, r.place) AS topic
    FROM settings s JOIN ranked r ON r.place <= s.top_k JOIN totals t ON t.topic = r.topic AND t.word_count > s.floor_
    GROUP BY ALL
)
SELECT s.top_k, s.size_percent, s.floor_ AS min_topic_words, count(*)::BIGINT AS n_docs,
       count(f.topic)::BIGINT AS n_matched, count(*) FILTER (WHERE f.topic = m.true_topic)::BIGINT AS n_correct
FROM settings s CROSS JOIN messages m
LEFT JOIN first_ f ON f.record_id = m.record_id AND f.top_k = s.top_k AND f.size_percent = s.size_percent
GROUP BY ALL"""
