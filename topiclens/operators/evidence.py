"""A supervised topic classifier from log likelihood ratios.

A word speaks for a topic by how much likelier it is there than in the whole
corpus: ``ln(P(word | topic) / P(word))``, with a little mass added to every
count. Words that are less likely than usual say nothing. A text goes to the
topic for which its distinct words speak most in sum; ties go to the first
topic by name, and texts without a telling word to the largest topic.

The weights have the form of the topic model's, so texts are scored by the
same plan, with its size checks and its split of frequent words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import strip_non_printable
from topiclens.operators.classify import classify
from topiclens.operators.materialize import materialize
from topiclens.operators.model import counts_with_topics, model_from_tables, topic_totals_from_counts

SMOOTHING = 0.1
# Weights are summed as integers, so results don't depend on the order of additions.
EVIDENCE_SCALE = 10**9


def train(corpus: DataFrame, path: str, smoothing: float = SMOOTHING) -> None:
    """Train on a corpus (topic, body) and store the classifier's two tables under ``path``."""
    clean = corpus.withColumn("body", strip_non_printable("body"))
    counts_all = materialize(counts_with_topics(clean, []), "evidence-counts")
    totals = topic_totals_from_counts(counts_all)
    totals.write.parquet(f"{path}/topics")
    counts = counts_all.where("word IS NOT NULL")
    words = counts.groupBy("word").agg(F.sum("n").alias("everywhere"))
    size = words.agg(F.count("*").alias("words"), F.sum("everywhere").alias("tokens")).first()
    added = smoothing * size["words"]
    here = (F.col("n") + smoothing) / (F.col("word_count") + added)
    usual = (F.col("everywhere") + smoothing) / F.lit(float((size["tokens"] or 0) + added))
    weights = counts.join(totals, "topic").join(words, "word").select(
        "word", "topic", F.round(F.log(here / usual) * EVIDENCE_SCALE).cast("long").alias("weight_fp")
    )
    weights.where("weight_fp > 0").write.parquet(f"{path}/evidence")


def predict(spark: SparkSession, path: str, texts: DataFrame, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """``id_col``, ``keep`` and ``predicted``, the topic that the classifier stored under ``path`` gives each text.

    ``id_col`` must be unique and not null. Without any training topic, ``predicted`` is null.
    """
    totals = spark.read.parquet(f"{path}/topics")
    model = model_from_tables(totals, spark.read.parquet(f"{path}/evidence"))
    largest = totals.orderBy(F.desc("word_count"), "topic").first()
    found = classify(texts, model, [], top_k=1, min_topic_words=-1, id_col=id_col, text_col=text_col, keep=keep)
    return found.select(id_col, *keep, F.coalesce("topic", F.lit(largest and largest.topic)).alias("predicted"))
