"""Live trends: counts per time window, counts without repeats, and the most used tags.

Each function starts a query whose state is a stored table per micro-batch
(``streaming.snapshots``), so results are the same for every order of
arrival, batch size, stop and restart, and for a batch that runs twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topiclens.streaming.live import LiveClassifier, start
from topiclens.streaming.snapshots import Snapshots, batch_path, latest_batch, latest_snapshot

HOUR = 3600
LATENESS = 2 * 24 * HOUR

# Tags counted per day. A count is short by at most one part in this many of the day's tag uses.
TAG_COUNTERS = 20_000
FREQUENT = 0.001  # share of a day's tag uses from which a tag is surely reported
TAG_PATTERN = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"

_WINDOWS = "window_start timestamp, window_end timestamp, topic string, n_messages long, seen timestamp"
_UNIQUE = "topic string, n_records long, n_messages long"
_TAGS = "day date, tag string, n_uses long"


def window_start(time: str, seconds: int = HOUR) -> Column:
    """The start of the window that holds ``time``; windows are aligned to whole hours in UTC. Null stays null."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def count_windows(matched: DataFrame, time: str, seconds: int = HOUR, by: tuple[str, ...] = ("topic",)) -> DataFrame:
    """(window_start, ``by``, n_messages, window_end) of matched messages; those without a time are counted in a null window."""
    counts = matched.groupBy(window_start(time, seconds).alias("window_start"), *by).agg(F.count("*").alias("n_messages"))
    return counts.withColumn("window_end", F.timestamp_seconds(F.unix_seconds("window_start") + seconds))


def stream_window_counts(stream: DataFrame, live: LiveClassifier, sink: str, checkpoint: str, seconds: int = HOUR,
                         lateness: int = LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Count matched messages per window of ``received_at`` and topic; read the result with ``window_counts``.

    A window closes once a message is ``lateness`` seconds newer than its
    end. ``sink/open`` holds the windows that are still open, and so stays
    small; a batch in which windows close adds their counts to
    ``sink/closed``. Later messages of a closed window are added there too.
    """
    snapshots = Snapshots(stream.sparkSession, f"{sink}/open", _WINDOWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, snapshots.before(batch_id)
        newest = batch.agg(F.max("received_at").alias("seen"))
        counts = count_windows(live.classify(batch, ("received_at",)).where("status = 'matched'"), "received_at", seconds)
        if before is not None:
            newest = newest.union(before.select("seen")).agg(F.max("seen").alias("seen"))
            counts = counts.unionByName(before.where("topic IS NOT NULL").drop("seen"))
        seen = newest.first()["seen"]
        merged = counts.groupBy("window_start", "window_end", "topic").agg(F.sum("n_messages").alias("n_messages"))
        merged = merged.withColumn("seen", F.lit(seen).cast("timestamp")).select("window_start", "window_end", "topic", "n_messages", "seen").persist()
        is_closed = F.coalesce(F.unix_seconds("window_end") + lateness <= F.unix_seconds("seen"), F.lit(False))
        closed = merged.where(is_closed)
        if batch_id == 0 or not closed.isEmpty():
            closed.drop("seen").write.mode("overwrite").parquet(batch_path(f"{sink}/closed", batch_id))
        # a row without a topic keeps the newest time when no window is open
        newest_row = spark.range(1).select(*[F.lit(None).alias(c) for c in ("window_start", "window_end", "topic")], F.lit(0).alias("n_messages"), F.lit(seen).alias("seen"))
        snapshots.write(merged.where(~is_closed).union(newest_row), batch_id)
        merged.unpersist()

    return start(stream, handle, checkpoint, trigger)


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """(window_start, window_end, topic, n_messages) as counted so far."""
    latest = latest_batch(spark, f"{sink}/open")
    counts = latest_snapshot(spark, f"{sink}/open", _WINDOWS).where("topic IS NOT NULL").drop("seen")
    if latest is not None:
        closed = spark.read.schema(f"{_WINDOWS}, batch_id long").parquet(f"{sink}/closed")
        # what a batch has closed counts from when its open windows are stored too
        counts = counts.union(closed.where(F.col("batch_id") <= latest).drop("seen", "batch_id"))
    return counts.groupBy("window_start", "window_end", "topic").agg(F.sum("n_messages").alias("n_messages"))


def stream_unique_counts(stream: DataFrame, live: LiveClassifier, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count each topic's matched records and distinct messages; ``unique_counts`` reads them.

    Messages already counted are kept in ``sink/seen``, partitioned by the
    high bits of their id. Ids grow with time, so a batch looks up its
    messages in the few partitions that hold ids as old as its own. Records
    without an id count as one message.
    """
    topics = live.model.totals.select("topic")
    snapshots = Snapshots(stream.sparkSession, f"{sink}/counts", _UNIQUE)
    seen_schema = "message_id long, topic string, batch_id long, id_range long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, snapshots.before(batch_id)
        matched = live.classify(batch, ("message_id",)).where("status = 'matched'")
        records = matched.groupBy("message_id", "topic").agg(F.count("*").alias("n_records")).persist()
        fresh = records.select("message_id", "topic", F.coalesce(F.shiftright("message_id", 48), F.lit(-1)).cast("long").alias("id_range"))
        if batch_id > 0:
            seen = spark.read.schema(seen_schema).parquet(f"{sink}/seen").where(F.col("batch_id") < batch_id)
            same = fresh["message_id"].eqNullSafe(seen["message_id"]) & (fresh["topic"] == seen["topic"]) & (fresh["id_range"] == seen["id_range"])
            fresh = fresh.join(seen, same, "left_anti")
        path = batch_path(f"{sink}/seen", batch_id)
        fresh.write.mode("overwrite").partitionBy("id_range").parquet(path)
        none = F.lit(0).cast("long")
        parts = [
            topics.select("topic", none.alias("n_records"), none.alias("n_messages")),
            records.select("topic", "n_records", none.alias("n_messages")),
            spark.read.schema("message_id long, topic string, id_range long").parquet(path).select("topic", none.alias("n_records"), F.lit(1).cast("long").alias("n_messages")),
        ]
        total = parts[0].union(parts[1]).union(parts[2])
        total = total if before is None else total.union(before)
        snapshots.write(total.groupBy("topic").agg(F.sum("n_records").alias("n_records"), F.sum("n_messages").alias("n_messages")), batch_id)
        records.unpersist()

    return start(stream, handle, checkpoint, trigger)


def unique_counts(spark: SparkSession, sink: str) -> DataFrame:
    """(topic, n_records, n_messages) as counted so far, for every known topic."""
    return latest_snapshot(spark, f"{sink}/counts", _UNIQUE)


def tag_uses(messages: DataFrame, time: str = "received_at") -> DataFrame:
    """(day, tag, n_uses): exact uses of each tag per UTC day of ``time``."""
    tags = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TAG_PATTERN), 1)).alias("tag")
    return messages.select(F.to_date(time).alias("day"), tags).groupBy("day", "tag").agg(F.count("*").alias("n_uses"))


def merge_tag_counts(counts: DataFrame, counters: int = TAG_COUNTERS) -> DataFrame:
    """Add up (day, tag, n_uses) and keep at most ``counters`` tags a day.

    Where there are more, the largest count beyond the limit is taken off all
    of them and those left with nothing go. Every such cut takes
    ``counters + 1`` times as much off the day's sum as off any one tag, so no
    tag is ever short by more than the day's uses divided by that number, in
    however many steps counts are merged. The row without a tag holds the
    day's exact sum.
    """
    merged = counts.groupBy("day", "tag").agg(F.sum("n_uses").alias("n_uses"))
    tags = merged.where("tag IS NOT NULL")
    by_size = Window.partitionBy("day").orderBy(F.desc("n_uses"))
    # each task passes on its largest counters alone
    largest = tags.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= counters + 1)
    cut = largest.where(F.col("place") == counters + 1).select(F.col("day").alias("full"), F.col("n_uses").alias("cut"))
    left = largest.join(F.broadcast(cut), F.col("day").eqNullSafe(F.col("full")), "left").select(  # one row per day
        "day", "tag", (F.col("n_uses") - F.coalesce("cut", F.lit(0))).alias("n_uses")
    )
    return left.where("n_uses > 0").union(merged.where("tag IS NULL"))


def stream_tag_counts(stream: DataFrame, sink: str, checkpoint: str, counters: int = TAG_COUNTERS, trigger: dict | None = None) -> StreamingQuery:
    """Keep each day's most used tags of a stream of (received_at, text); ``top_tags`` reads them."""
    snapshots = Snapshots(stream.sparkSession, sink, _TAGS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        uses, before = tag_uses(batch).persist(), snapshots.before(batch_id)
        total = uses.groupBy("day").agg(F.sum("n_uses").alias("n_uses"))
        counts = uses.union(total.select("day", F.lit(None).alias("tag"), "n_uses"))
        snapshots.write(merge_tag_counts(counts if before is None else counts.union(before), counters), batch_id)
        uses.unpersist()

    return start(stream, handle, checkpoint, trigger)


def top_tags(spark: SparkSession, sink: str, frequent: float = FREQUENT, counters: int = TAG_COUNTERS) -> DataFrame:
    """(day, tag, n_uses): tags with at least a share ``frequent`` of their day's uses.

    Counts may be short by a share of ``1 / counters``, so tags down to that
    much below the limit are reported too.
    """
    counts = latest_snapshot(spark, sink, _TAGS)
    total = counts.where("tag IS NULL").select(F.col("day").alias("whole"), F.col("n_uses").alias("total"))
    tags = counts.where("tag IS NOT NULL").join(F.broadcast(total), F.col("day").eqNullSafe(F.col("whole")))  # one row per day
    return tags.where(F.col("n_uses") >= (frequent - 1 / counters) * F.col("total")).select("day", "tag", F.col("n_uses").cast("double").alias("n_uses"))
