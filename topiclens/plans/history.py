"""Trends over days and hours: rising topics, and a history from the message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclens.operators.classify import classify
from topiclens.operators.materialize import materialize
from topiclens.plans.classification import CLASSIFIED_CTES, STORED_MODEL_CTES, stored_model
from topiclens.plans.ingest import KEPT_ARCHIVE_MESSAGES_CTES
from topiclens.plans.inputs import stop_words, table
from topiclens.session import fresh_path
from topiclens.sources import archive
from topiclens.sources.tables import totals_from_stored
from topiclens.streaming.trends import count_windows


def rising_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, topic, n_messages, n_before, change, rise_rank): how each topic's share of matches changed from the day before.

    Every stored topic has a row for every day whose day before has matches as well.
    """
    messages = table(spark, data_dir, "messages").select("record_id", "text", F.to_date("received_at").alias("day"))
    matched = classify(messages, stored_model(spark, data_dir), stop_words(spark, data_dir), keep=["day"]).where("status = 'matched' AND day IS NOT NULL")
    counts = materialize(matched.groupBy("day", "topic").agg(F.count("*").alias("n")), "daily-counts")
    days = counts.groupBy("day").agg(F.sum("n").alias("total"))
    before = days.select(F.date_add("day", 1).alias("day"), F.col("total").alias("total_before"))
    topics = totals_from_stored(table(spark, data_dir, "topic_totals")).agg(F.collect_set("topic").alias("topics"))
    # one row with all topics; the grid has days times topics rows, neither of which grows with the messages
    grid = days.join(before, "day").join(F.broadcast(topics)).select("day", "total", "total_before", F.explode("topics").alias("topic"))
    earlier = counts.select(F.date_add("day", 1).alias("day"), "topic", F.col("n").alias("n_earlier"))
    whole = grid.join(counts, ["day", "topic"], "left").join(earlier, ["day", "topic"], "left").select(
        "day", "topic", "total", "total_before", F.coalesce("n", F.lit(0)).alias("n_messages"), F.coalesce("n_earlier", F.lit(0)).alias("n_before"),
    )
    change = F.round(F.col("n_messages") / F.col("total") - F.col("n_before") / F.col("total_before"), 9)
    order = Window.partitionBy("day").orderBy(F.desc("change"), "topic")
    return whole.withColumn("change", change).select(
        "day", "topic", "n_messages", "n_before", "change", F.row_number().over(order).cast("int").alias("rise_rank")
    )


def store_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Classify the archive and store its hourly topic counts under ``path``, partitioned by archive file.

    Running it again, for all files or only some, replaces those files' part
    of the history and leaves the rest.
    """
    lines = table(spark, data_dir, "archive_lines")
    dated = archive.dated_messages(lines)
    matched = classify(dated, stored_model(spark, data_dir), stop_words(spark, data_dir), id_col="line_id", keep=["archive", "posted_at"]).where("status = 'matched'")
    rows = count_windows(matched, "posted_at", by=("archive", "topic")).select("window_start", "window_end", "topic", "n_messages", "archive")
    # a row without a topic, so that a file is replaced even if nothing in it matches any more
    none = [F.lit(None).alias(c) for c in ("window_start", "window_end", "topic")]
    files = lines.select("archive").distinct().select(*none, F.lit(0).alias("n_messages"), "archive")
    rows.union(files).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("archive").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """(window_start, window_end, topic, n_messages) over all stored archive files."""
    stored = spark.read.schema("window_start timestamp, window_end timestamp, topic string, n_messages long, archive string").parquet(path)
    return stored.where("topic IS NOT NULL").groupBy("window_start", "window_end", "topic").agg(F.sum("n_messages").alias("n_messages"))


def backfill_topic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_start, window_end, topic, n_messages): the archive's matched messages per hour of posting and topic.

    Messages without a readable time are counted in a window that is null.
    """
    path = fresh_path(spark, "topic-history")
    store_history(spark, data_dir, path)
    return read_history(spark, path)


RISING_TOPICS_SQL = "WITH " + STORED_MODEL_CTES + "," + CLASSIFIED_CTES + """,
counts AS (
    SELECT m.received_at::DATE AS day, l.topic, count(*) AS n
    FROM labelled l JOIN messages m ON m.record_id = l.record_id WHERE l.status = 'matched' GROUP BY ALL
),
days AS (SELECT day, sum(n) AS total FROM counts GROUP BY day),
grid AS (
    SELECT d.day, t.topic, coalesce(c.n, 0)::BIGINT AS n_messages, coalesce(b.n, 0)::BIGINT AS n_before,
           round(coalesce(c.n, 0) / d.total - coalesce(b.n, 0) / e.total, 9) AS change
    FROM days d JOIN days e ON e.day = d.day - 1 CROSS JOIN totals t
    LEFT JOIN counts c ON c.day = d.day AND c.topic = t.topic
    LEFT JOIN counts b ON b.day = e.day AND b.topic = t.topic
)
SELECT *, (row_number() OVER (PARTITION BY day ORDER BY change DESC, topic))::INTEGER AS rise_rank FROM grid"""

BACKFILL_TOPIC_HISTORY_SQL = "WITH " + STORED_MODEL_CTES + "," + KEPT_ARCHIVE_MESSAGES_CTES + "," + CLASSIFIED_CTES + """,
posted AS (
    SELECT l.topic, date_trunc('hour', try_strptime(o.j->>'created_at', '%a %b %d %H:%M:%S %z %Y')) AS window_start
    FROM labelled l JOIN objects o ON o.line_id = l.record_id WHERE l.status = 'matched'
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, topic, count(*)::BIGINT AS n_messages FROM posted GROUP BY ALL"""
