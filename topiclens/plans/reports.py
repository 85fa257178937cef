"""Trend reports: counts, leaderboards and author rankings over the feed.

Each function takes ``(spark, data_dir)``. Counts are over every feed
record classified with the model trained on the comments; topics are those
of that model's totals, empty ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.operators import trends as R
from topiclens.operators.classify import classify
from topiclens.plans.classification import CLASSIFIED_CTES, classify_feed
from topiclens.plans.inputs import feed_messages, table
from topiclens.plans.ingest import KEPT_ARCHIVE_MESSAGES_CTES as _KEPT_ARCHIVE_CTES
from topiclens.plans.training import TRAINED_MODEL_CTES, trained_model
from topiclens.sources.archive import kept_messages


def _classified_and_topics(spark: SparkSession, data_dir: str):
    model, stops = trained_model(spark, data_dir)
    classified = classify_feed(feed_messages(spark, data_dir), model, stops)
    return classified, model.totals.select("topic")


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, n_messages) for topics with at least one matched message."""
    classified, _ = _classified_and_topics(spark, data_dir)
    return R.topic_message_counts(classified)


def zero_fill_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, n_messages) for every known topic, zeros included."""
    classified, topics = _classified_and_topics(spark, data_dir)
    return R.zero_fill_topics(topics, R.topic_message_counts(classified))


def top_n_topics(spark: SparkSession, data_dir: str, top_n: int = R.DEFAULT_TOP_N) -> DataFrame:
    """(rank, topic, n_messages): the leaderboard of the ``top_n`` topics."""
    return R.top_n_topics(zero_fill_topics(spark, data_dir), top_n)


def trending_after_leader(spark: SparkSession, data_dir: str, skip: int = R.DEFAULT_SKIP) -> DataFrame:
    """(rank, topic, n_messages): the leaderboard without its first ``skip`` rows."""
    return R.trending_topics(top_n_topics(spark, data_dir), skip)


def trending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole product from raw tables: train, classify, count, rank, drop the leader."""
    return trending_after_leader(spark, data_dir)


def topic_top_authors(spark: SparkSession, data_dir: str, k: int = R.DEFAULT_TOP_AUTHORS) -> DataFrame:
    """(topic, author_rank, author, n_messages): each topic's most active names."""
    classified, _ = _classified_and_topics(spark, data_dir)
    return R.topic_top_authors(classified, k)


def approx_distinct_authors_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, n_authors): estimated distinct accounts among a topic's matches."""
    classified, _ = _classified_and_topics(spark, data_dir)
    return R.approx_distinct_authors(classified)


def archive_replay_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, n_messages): the English archive classified and counted per topic."""
    model, stops = trained_model(spark, data_dir)
    kept = kept_messages(table(spark, data_dir, "archive_lines"))
    classified = classify(kept, model, stops, id_col="line_id")
    return R.zero_fill_topics(model.totals.select("topic"), R.topic_message_counts(classified))


# Equivalent SQL (DuckDB) for the reports, over the input tables registered
# as views under their names.

_COUNTS_CTES = "WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """,
matched AS (
    SELECT topic, count(*)::BIGINT AS n_messages FROM labelled WHERE status = 'matched' GROUP BY topic
),
filled AS (
    SELECT t.topic, coalesce(m.n_messages, 0)::BIGINT AS n_messages
    FROM totals t LEFT JOIN matched m ON m.topic = t.topic
),
board AS (
    SELECT (row_number() OVER (ORDER BY n_messages DESC, topic))::INTEGER AS rank, topic, n_messages
    FROM filled ORDER BY n_messages DESC, topic LIMIT 10
)"""

TOPIC_MESSAGE_COUNTS_SQL = _COUNTS_CTES + """
SELECT topic, n_messages FROM matched"""

ZERO_FILL_TOPICS_SQL = _COUNTS_CTES + """
SELECT topic, n_messages FROM filled"""

TOP_N_TOPICS_SQL = _COUNTS_CTES + """
SELECT rank, topic, n_messages FROM board"""

TRENDING_AFTER_LEADER_SQL = _COUNTS_CTES + """
SELECT (rank - 1)::INTEGER AS rank, topic, n_messages FROM board WHERE rank > 1"""

TRENDING_REPORT_SQL = TRENDING_AFTER_LEADER_SQL

TOPIC_TOP_AUTHORS_SQL = _COUNTS_CTES + """
SELECT topic, author_rank::INTEGER AS author_rank, author, n_messages FROM (
    SELECT topic, author, count(*)::BIGINT AS n_messages,
           row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, author) AS author_rank
    FROM labelled WHERE status = 'matched' AND author IS NOT NULL
    GROUP BY topic, author
) WHERE author_rank <= 5"""

ARCHIVE_REPLAY_TOPIC_COUNTS_SQL = "WITH " + TRAINED_MODEL_CTES + "," + _KEPT_ARCHIVE_CTES + "," + CLASSIFIED_CTES + """,
matched AS (
    SELECT topic, count(*)::BIGINT AS n_messages FROM labelled WHERE status = 'matched' GROUP BY topic
)
SELECT t.topic, coalesce(m.n_messages, 0)::BIGINT AS n_messages
FROM totals t LEFT JOIN matched m ON m.topic = t.topic"""
