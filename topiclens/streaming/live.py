"""The live classifier: Structured Streaming over the message feed.

Ranking windows cannot run on a streaming DataFrame, so each micro-batch is
classified by the batch classifier inside ``foreachBatch``; batch and
stream share one implementation. Every sink is written idempotently per
batch id: a batch's own output folder ``batch_id=<id>`` is overwritten,
never appended to, so a batch that is retried after a failure replaces its
earlier partial output instead of counting twice. Together with the
checkpoint, which records the feed offsets of each batch before it runs,
this gives exactly-once results across stops and restarts.

Running counts and the live leaderboard are kept as one small snapshot per
batch: the state after batch ``n`` is the state after batch ``n-1`` plus
batch ``n``'s counts, so each batch reads one snapshot of at most one row
per topic, however long the stream has run. Old snapshots are removed.

The model snapshot is read once when a run starts; a change to the stored
model takes effect at the next restart.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topiclens.functions.codec import decode_leaderboard, encode_leaderboard
from topiclens.functions.text import StopWords
from topiclens.operators import classify as C
from topiclens.operators import trends as R
from topiclens.operators.model import TopicModel
from topiclens.sources.tables import upsert_board
from topiclens.streaming.snapshots import Snapshots, batch_path, latest_snapshot

FEED_COLUMNS = ["record_id", "message_id", "author", "user_id", "text"]


def feed_columns(messages: DataFrame) -> DataFrame:
    """Reduce a streamed messages table to what classification reads."""
    return messages.select(
        "record_id",
        "message_id",
        F.col("user.name").alias("author"),
        F.col("user.id").alias("user_id"),
        "text",
    )


def messages_from_records(records: DataFrame) -> DataFrame:
    """Feed columns from Kafka records whose value is a message JSON object.

    The record id is built from the Kafka partition and offset, which is
    unique and stable across replays of the topic.
    """
    schema = "id long, text string, user struct<id: long, name: string>"
    msg = F.from_json(F.col("value").cast("string"), schema)
    return records.select(
        (F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")).alias("record_id"),
        msg.alias("m"),
    ).select(
        "record_id",
        F.col("m.id").alias("message_id"),
        F.col("m.user.name").alias("author"),
        F.col("m.user.id").alias("user_id"),
        F.col("m.text").alias("text"),
    )


@dataclass(frozen=True)
class LiveClassifier:
    """What every micro-batch needs: one model snapshot and the stop words."""

    model: TopicModel
    stop_words: StopWords
    top_k: int = C.DEFAULT_TOP_K

    def classify(self, batch: DataFrame, keep: tuple[str, ...] = ("message_id", "author", "user_id")) -> DataFrame:
        """Classify one micro-batch, its fan-out spread once over the
        cluster's cores (a micro-batch is small next to a batch job)."""
        return C.classify(
            batch, self.model, self.stop_words, self.top_k,
            keep=list(keep),
            partitions=batch.sparkSession.sparkContext.defaultParallelism,
        )


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_sink(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Everything a per-batch sink holds, with its ``batch_id`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a checkpoint.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger``, for
    example ``{"processingTime": "5 seconds"}`` (the default) or
    ``{"availableNow": True}`` to drain what is there and stop.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def stream_classify(stream: DataFrame, live: LiveClassifier, sink: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Classify each micro-batch and write it to ``sink/batch_id=<id>``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(live.classify(batch), sink, batch_id)

    return start(stream, handle, checkpoint, trigger)


_COUNTS_SCHEMA = "topic string, n_messages long"


def running_counts(previous: DataFrame | None, batch_counts: DataFrame) -> DataFrame:
    """The state after a batch: the previous snapshot plus this batch's counts."""
    merged = batch_counts if previous is None else previous.unionByName(batch_counts)
    return merged.groupBy("topic").agg(F.sum("n_messages").cast("long").alias("n_messages"))


def stream_topic_counts(stream: DataFrame, live: LiveClassifier, state: str, checkpoint: str,
                        trigger: dict | None = None,
                        on_state: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the running matched count per topic since start-up.

    After each batch the snapshot ``state/batch_id=<id>`` holds every topic
    of the model's totals with its count so far, zeros included.
    ``on_state`` is called with each new snapshot (the leaderboard uses it).
    """
    topics = live.model.totals.select("topic")
    snapshots = Snapshots(stream.sparkSession, state, _COUNTS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = R.zero_fill_topics(topics, R.topic_message_counts(live.classify(batch, keep=())))
        stored = snapshots.write(running_counts(snapshots.before(batch_id), counts), batch_id)
        if on_state is not None:
            on_state(stored, batch_id)

    return start(stream, handle, checkpoint, trigger)


def stream_leaderboard(stream: DataFrame, live: LiveClassifier, board: DataFrame, state: str,
                       boards: str, checkpoint: str, top_n: int = R.DEFAULT_TOP_N,
                       category: str = R.LIVE_BOARD,
                       trigger: dict | None = None) -> StreamingQuery:
    """Republish the live board after every micro-batch.

    ``board`` is the leaderboard table as it stood before the run. After
    batch ``n`` the table version ``boards/batch_id=<n>`` equals the version
    of batch ``n-1`` with the ``category`` row replaced by the top ``top_n``
    topics of the running counts; other boards are carried over unchanged.
    """
    spark = stream.sparkSession
    initial = f"{boards}_initial"
    # Kept from the first run: a restart finds it and must not replace it.
    board.select("category", "content").write.mode("ignore").parquet(initial)
    versions = Snapshots(spark, boards, "category string, content string")

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        prev = versions.before(batch_id)
        if prev is None:
            prev = spark.read.parquet(initial)
        row = encode_leaderboard(R.top_n_topics(snapshot, top_n), category)
        versions.write(upsert_board(prev, row), batch_id)

    return stream_topic_counts(stream, live, state, checkpoint, trigger, on_state=publish)


def live_board(spark: SparkSession, boards: str, category: str = R.LIVE_BOARD) -> DataFrame:
    """(rank, topic, n_messages) of the latest published version of a board."""
    latest = latest_snapshot(spark, boards)
    entries = decode_leaderboard(latest.where(F.col("category") == F.lit(category)))
    return R.rank_board(entries.select("topic", "n_messages"))


def stream_author_counts(stream: DataFrame, live: LiveClassifier, sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's matched (topic, author) counts to ``sink/batch_id=<id>``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = live.classify(batch).where(
            (F.col("status") == "matched") & F.col("author").isNotNull()
        )
        counts = classified.groupBy("topic", "author").agg(F.count("*").alias("n_messages"))
        _write_batch(counts, sink, batch_id)

    return start(stream, handle, checkpoint, trigger)


def top_authors(spark: SparkSession, sink: str, k: int = R.DEFAULT_TOP_AUTHORS) -> DataFrame:
    """The current top authors per topic from the per-batch author counts."""
    counts = read_sink(spark, sink, "topic string, author string, n_messages long, batch_id long")
    totals = counts.groupBy("topic", "author").agg(F.sum("n_messages").cast("long").alias("n_messages"))
    return R.top_authors_from_counts(totals, k)


def stream_batch_counts(stream: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write the number of records of each micro-batch to ``sink/batch_id=<id>``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.agg(F.count("*").cast("long").alias("n_messages")), sink, batch_id)

    return start(stream, handle, checkpoint, trigger)


def stream_to_files(stream: DataFrame, sink: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Deliver a stream's rows to a Parquet file sink, exactly once.

    The file sink commits each batch in its own metadata log, so a retried
    batch never leaves duplicate files visible to readers.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
