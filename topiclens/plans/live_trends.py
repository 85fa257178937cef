"""Live trend jobs over a data folder's message feed: what changes over time, not totals since start-up.

As in ``plans.live``, the ``messages`` table is published as a feed, read in
several micro-batches until it is drained, and the stored result returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.plans.classification import CLASSIFIED_CTES, STORED_MODEL_CTES
from topiclens.plans.live import DRAIN, drain, live_classifier, message_stream
from topiclens.session import fresh_path
from topiclens.streaming import trends as T


def windowed_topic_counts(spark: SparkSession, data_dir: str, seconds: int = T.HOUR, lateness: int = T.LATENESS) -> DataFrame:
    """(window_start, window_end, topic, n_messages): matched messages per hour of arrival and topic."""
    stream = message_stream(spark, data_dir).select("record_id", "text", "received_at")
    sink, checkpoint = fresh_path(spark, "window-counts"), fresh_path(spark, "checkpoint")
    drain(T.stream_window_counts(stream, live_classifier(spark, data_dir), sink, checkpoint, seconds, lateness, DRAIN))
    return T.window_counts(spark, sink)


def stream_unique_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, n_records, n_messages): matched records of each stored topic, and messages without their repeats."""
    stream = message_stream(spark, data_dir).select("record_id", "text", "message_id")
    live, sink = live_classifier(spark, data_dir), fresh_path(spark, "unique-counts")
    drain(T.stream_unique_counts(stream, live, sink, fresh_path(spark, "checkpoint"), DRAIN))
    return T.unique_counts(spark, sink)


def stream_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, tag, n_uses): tags that make up at least a thousandth of a day's tag uses."""
    stream, sink = message_stream(spark, data_dir).select("received_at", "text"), fresh_path(spark, "tag-counts")
    drain(T.stream_tag_counts(stream, sink, fresh_path(spark, "checkpoint"), trigger=DRAIN))
    return T.top_tags(spark, sink)


WINDOWED_TOPIC_COUNTS_SQL = "WITH " + STORED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT date_trunc('hour', m.received_at)::TIMESTAMPTZ AS window_start,
       (date_trunc('hour', m.received_at) + INTERVAL 1 HOUR)::TIMESTAMPTZ AS window_end,
       l.topic, count(*)::BIGINT AS n_messages
FROM labelled l JOIN messages m ON m.record_id = l.record_id
WHERE l.status = 'matched' GROUP BY ALL"""

STREAM_UNIQUE_MESSAGE_COUNTS_SQL = "WITH " + STORED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT t.topic, count(l.record_id)::BIGINT AS n_records, count(DISTINCT l.message_id)::BIGINT AS n_messages
FROM totals t LEFT JOIN labelled l ON l.topic = t.topic AND l.status = 'matched'
GROUP BY t.topic"""

# Exact counts, which the job gives as well while a day has fewer tags than counters.
STREAM_TOP_TAGS_SQL = r"""
WITH tags AS (
    SELECT received_at::DATE AS day,
           unnest(regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 1)) AS tag
    FROM messages
)
SELECT day, tag, count(*)::DOUBLE AS n_uses FROM tags GROUP BY day, tag
QUALIFY count(*) >= (0.001 - 1 / 20000) * sum(count(*)) OVER (PARTITION BY day)"""
