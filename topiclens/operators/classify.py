"""Assigning messages to topics.

Each message gets its set of words (non-ASCII deleted, stop words dropped)
and a score for every topic that shares a word with it:
``score(m,t) = sum over shared words of tf(w,t) * itf(w)``. The ``top_k``
best topics (score descending, topic ascending) are the candidates, and the
message goes to the best-ranked candidate whose topic holds more than
``min_topic_words`` tokens. The size test comes after the cut, so small
topics can use up places.

Every message ends in exactly one outcome:

========================  ==========================================
status                    meaning
========================  ==========================================
``no_words``              nothing is left of the text after cleaning
``no_candidates``         none of its words is in the model
``matched``               a candidate passed the size test
``below_threshold``       no candidate passed the size test
========================  ==========================================

Physical plan. The messages' word sets are hash-partitioned by id and
sorted. When the lookup table passed its size check, it is broadcast, and
each word gets its topics' weights as arrays, which ``scoring`` sums and
cuts to the best topics one batch of messages after another. When the
lookup is too large, the word sets are stored once and joined by a shuffle
on the word, with the words that make the most matches split over several
tasks; the matches are then brought together by message id before scoring.
Only a message's few candidates go on from there. The ``keep`` columns of
the messages are shuffled by id on their own, a narrow one-row-per-message
exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.text import StopWords, add_message_words
from topiclens.operators.materialize import materialize
from topiclens.operators.model import SCORE_SCALE, TopicModel
from topiclens.operators.scoring import sum_scores

# Labels of the four outcomes in the classifier's original string form:
# the topic name itself when matched, else one of these sentences.
LABEL_NO_WORDS = "No matched reddit"
LABEL_NO_CANDIDATES = "No matched"
LABEL_BELOW_THRESHOLD = "No match the threshould constraints"

STATUSES = ["no_words", "no_candidates", "matched", "below_threshold"]

DEFAULT_TOP_K = 3


def fan_out_partitions(df: DataFrame) -> int:
    """Partitions for a shuffle whose output fans out many times over.

    The word sets are small and the lookup multiplies them by the number of
    topics per word, so sizing by the shuffled bytes (as adaptive
    coalescing does) would leave too few tasks. The session's shuffle
    partition count, set for the cluster, is used instead.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def report_score(score_fp: str = "score_fp"):
    """An integer score as a double rounded to 9 decimals."""
    return F.round(F.col(score_fp) / F.lit(float(SCORE_SCALE)), 9)


def message_words(messages: DataFrame, stop_words: StopWords, id_col: str = "record_id", text_col: str = "text") -> DataFrame:
    """(id, words): each message's sorted set of distinct non-stop words."""
    return add_message_words(messages.select(id_col, text_col), "words", text_col, stop_words).select(id_col, "words")


def _exploded(words: DataFrame, id_col: str) -> DataFrame:
    return words.select(id_col, F.explode("words").alias("word"))


def lookup_words(words: DataFrame, model: TopicModel, id_col: str = "record_id") -> DataFrame:
    """(id, word, topic, tf, weight_fp): model entries of each message's words.

    Unknown words drop out. The weights are broadcast only when their size
    check passed; otherwise this is a shuffle join on the word with heavy
    words split, and the result is partitioned by id.
    """
    weights, exploded = model.weights.select("word", "topic", "tf", "weight_fp"), _exploded(words, id_col)
    if model.broadcast_weights:
        return exploded.join(F.broadcast(weights), "word")
    hits = _shuffled_hits(materialize(exploded, "message-words"), weights, id_col, fan_out_partitions(words))
    return hits.where(F.col("topic").isNotNull()).drop("part")


def _scored(words: DataFrame, model: TopicModel, id_col: str, width: int, best: int | None) -> DataFrame:
    """(id, has_words, topic_id, score_fp, rank) of every message, as ``sum_scores`` returns it.

    A broadcast join keeps the order of the messages, a shuffle join doesn't.
    """
    dealt = words.repartition(width, id_col).sortWithinPartitions(id_col)
    exploded = dealt.select(id_col, (F.size("words") > 0).alias("has_words"), F.explode_outer("words").alias("word"))
    if model.broadcast_weights:
        hits = exploded.join(F.broadcast(model.packed), "word", "left")
    else:
        hits = _shuffled_hits(materialize(exploded, "message_words"), model.packed, id_col, width).sortWithinPartitions(id_col)
    return sum_scores(hits.select(id_col, "has_words", "topic_ids", "weights"), model.n_ids, best)


def topic_scores(words: DataFrame, model: TopicModel, id_col: str = "record_id", best: int | None = None) -> DataFrame:
    """(id, topic, score_fp): integer scores of every topic sharing a word.

    Zero scores (words found in every topic) are kept. With ``best``, only
    the rows that ``top_k_candidates`` needs for that many candidates.
    """
    scores = _scored(words, model, id_col, fan_out_partitions(words), best)
    names = model.topics.select("topic_id", "topic")
    return scores.join(F.broadcast(names) if model.broadcast_totals else names, "topic_id").select(id_col, "topic", "score_fp")


def top_k_candidates(scores: DataFrame, top_k: int = DEFAULT_TOP_K, id_col: str = "record_id") -> DataFrame:
    """(id, topic, candidate_rank, score_fp): the ``top_k`` best per message.

    The rank filter lets Spark keep only ``top_k`` rows per message before
    any shuffle (a partial window group limit).
    """
    order = Window.partitionBy(id_col).orderBy(F.desc("score_fp"), F.asc("topic"))
    return (
        scores.withColumn("candidate_rank", F.row_number().over(order).cast("int"))
        .where(F.col("candidate_rank") <= top_k)
    )


def size_floors(totals: DataFrame, percents: list[int]) -> list[int]:
    """``min_topic_words`` for each percentage of the mean topic total, rounded down."""
    row = totals.agg(F.count("*").alias("n"), F.sum("word_count").cast("long").alias("s")).first()
    return [(row["s"] or 0) * p // (100 * row["n"]) if row["n"] else 0 for p in percents]


def judge_settings(words: DataFrame, truth: DataFrame, model: TopicModel, top_ks: list[int], percents: list[int],
                   id_col: str = "record_id") -> DataFrame:
    """How well each pair of settings recovers known topics, from a single classification.

    ``words`` has (id, words), ``truth`` (id, true_topic), one row per text.
    Returns (top_k, size_percent, min_topic_words, n_docs, n_matched,
    n_correct) for all pairs. A text's best candidates are ranked once, as
    many as the largest ``top_k``; the first one above each size floor and
    its rank then decide the outcome for every smaller ``top_k``.
    """
    floors = size_floors(model.totals, percents)
    sized = attach_candidate_size(top_k_candidates(topic_scores(words, model, id_col, max(top_ks)), max(top_ks), id_col), model, 0)
    firsts = [F.min(F.when(F.col("word_count") > w, F.struct("candidate_rank", "topic"))).alias(f"first_{i}") for i, w in enumerate(floors)]
    judged = truth.join(sized.groupBy(id_col).agg(*firsts), id_col, "left")

    def outcome(i: int, k: int):
        rank = F.col(f"first_{i}.candidate_rank") <= k
        correct = rank & (F.col(f"first_{i}.topic") == F.col("true_topic"))
        return F.struct(
            F.lit(k).alias("top_k"), F.lit(percents[i]).alias("size_percent"), F.lit(floors[i]).cast("long").alias("min_topic_words"),
            F.count("*").alias("n_docs"), F.count_if(rank).alias("n_matched"), F.count_if(correct).alias("n_correct"),
        )

    results = F.array(*[outcome(i, k) for k in top_ks for i in range(len(percents))])
    return judged.agg(results.alias("results")).select(F.inline("results"))


def attach_candidate_size(candidates: DataFrame, model: TopicModel, min_topic_words: int) -> DataFrame:
    """Adds ``word_count`` (null for topics the totals lack) and ``eligible``.

    A topic missing from the totals never passes the size test.
    """
    totals = model.totals.select("topic", "word_count")
    if model.broadcast_totals:
        totals = F.broadcast(totals)
    return candidates.join(totals, "topic", "left").withColumn(
        "eligible", F.coalesce(F.col("word_count") > F.lit(min_topic_words), F.lit(False))
    )


def first_eligible_topic(sized: DataFrame, id_col: str = "record_id") -> DataFrame:
    """(id, topic, topic_rank, score_fp) for messages with an eligible candidate."""
    best = F.min(F.when(F.col("eligible"), F.struct("candidate_rank", "topic", "score_fp")))
    return (
        sized.groupBy(id_col)
        .agg(best.alias("best"))
        .where(F.col("best").isNotNull())
        .select(
            id_col,
            F.col("best.topic").alias("topic"),
            F.col("best.candidate_rank").alias("topic_rank"),
            F.col("best.score_fp").alias("score_fp"),
        )
    )


def heavy_words(exploded: DataFrame, lookup: DataFrame, parts: int) -> DataFrame:
    """(word, splits): words whose matches exceed one of ``parts`` equal shares.

    A word makes as many matches as messages with it times topics with it;
    ``splits`` is that number in shares, rounded up. Fewer than ``parts``
    words can exceed a share, so the result is always safe to broadcast.
    """
    messages = exploded.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n_messages"))
    topics = lookup.groupBy("word").agg(F.count("*").alias("n_topics"))
    matches = materialize(
        messages.join(topics, "word").select("word", (F.col("n_messages") * F.col("n_topics")).alias("matches")),
        "word_matches",
    )
    share = (matches.agg(F.sum("matches")).first()[0] or 0) / parts
    return matches.where(F.col("matches") > share).select(
        "word", F.ceil(F.col("matches") / F.lit(share)).cast("int").alias("splits")
    )


def _shuffled_hits(exploded: DataFrame, lookup: DataFrame, id_col: str, width: int) -> DataFrame:
    """The left join of message words with the lookup as a shuffle on the word.

    Heavy words are split: their message rows are dealt over several parts
    by id, and their lookup rows are repeated once per part. Rows without a
    word are dealt the same way, as they match nothing.
    """
    heavy = F.broadcast(heavy_words(exploded, lookup, width))
    splits = F.when(F.col("word").isNull(), F.lit(width)).otherwise(F.coalesce("splits", F.lit(1)))
    dealt = exploded.join(heavy, "word", "left").withColumn("part", F.pmod(F.xxhash64(id_col), splits).cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("splits", F.lit(1)) - 1))
    repeated = lookup.join(heavy, "word", "left").withColumn("part", parts).drop("splits")
    return dealt.drop("splits").join(repeated, ["word", "part"], "left").repartition(width, id_col)


def classify(
    messages: DataFrame,
    model: TopicModel,
    stop_words: StopWords,
    top_k: int = DEFAULT_TOP_K,
    min_topic_words: int | None = None,
    id_col: str = "record_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per message: ``id``, ``keep`` columns, status, topic, topic_rank,
    score, label.

    ``partitions`` sets the width of the fan-out stage; by default the
    session's shuffle partition count.

    ``messages`` must have a unique, non-null ``id_col`` (rows with a null
    id are left out). ``min_topic_words`` defaults to the model's floor of
    the mean topic total.

    The messages are tokenized once and their word sets shuffled once, by
    id. Every message flows through the lookup (``explode_outer`` and a left
    join keep those without words or without known words) and leaves it with
    its ``top_k`` best topics. Topic ids order like topic names, so ties
    break by name without touching strings. The ``keep`` columns are joined
    to the one row that is left of each message by id, so they never ride
    through the fan-out.
    """
    keep = keep or []
    threshold = model.min_topic_words if min_topic_words is None else min_topic_words
    width = partitions or fan_out_partitions(messages)
    identified = messages.where(F.col(id_col).isNotNull())
    ranked = _scored(message_words(identified, stop_words, id_col, text_col), model, id_col, width, top_k)
    ranked = ranked.withColumn("rank", F.coalesce("rank", F.lit(1)))
    topics = model.topics.select("topic_id", "topic", "word_count")
    if model.broadcast_totals:
        topics = F.broadcast(topics)
    sized = ranked.join(topics, "topic_id", "left").withColumn(
        "eligible", F.coalesce(F.col("word_count") > F.lit(threshold), F.lit(False))
    )
    first_ok = F.min(F.when(F.col("eligible"), F.col("rank"))).over(Window.partitionBy(id_col))
    outcome = sized.withColumn("first_ok", first_ok).where(
        (F.col("rank") == F.col("first_ok")) | (F.col("first_ok").isNull() & (F.col("rank") == 1))
    )
    if keep:
        outcome = messages.select(id_col, *keep).join(outcome, id_col)
    status = (
        F.when(~F.col("has_words"), F.lit("no_words"))
        .when(F.col("topic_id").isNull(), F.lit("no_candidates"))
        .when(F.col("first_ok").isNotNull(), F.lit("matched"))
        .otherwise(F.lit("below_threshold"))
    )
    matched = F.col("status") == "matched"
    label = (
        F.when(matched, F.col("topic"))
        .when(F.col("status") == "no_words", F.lit(LABEL_NO_WORDS))
        .when(F.col("status") == "no_candidates", F.lit(LABEL_NO_CANDIDATES))
        .otherwise(F.lit(LABEL_BELOW_THRESHOLD))
    )
    return outcome.withColumn("status", status).select(
        id_col,
        *keep,
        "status",
        F.when(matched, F.col("topic")).alias("topic"),
        F.when(matched, F.col("rank")).cast("int").alias("topic_rank"),
        F.when(matched, report_score()).alias("score"),
        label.alias("label"),
    )
