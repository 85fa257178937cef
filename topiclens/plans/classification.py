"""Classification jobs over a data folder's message feed.

Each function takes ``(spark, data_dir)`` and returns a DataFrame keyed by
the feed's unique ``record_id``. Replays of a message are separate records
and are classified, and counted, separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions import text as T
from topiclens.operators import classify as C
from topiclens.operators.model import TopicModel
from topiclens.plans.inputs import feed_messages, stop_words, table
from topiclens.operators import model as M
from topiclens.operators.materialize import materialize
from topiclens.plans.training import STOP_WORDS_CTE, TRAINED_MODEL_CTES, trained_model, trained_model_ctes
from topiclens.sources.tables import load_stored_model

CLASSIFIED_COLUMNS = [
    "record_id", "message_id", "author", "status", "topic", "topic_rank", "score", "label",
]


def stored_model(spark: SparkSession, data_dir: str) -> TopicModel:
    """A snapshot of the data folder's stored totals and word model."""
    return load_stored_model(table(spark, data_dir, "topic_totals"), table(spark, data_dir, "word_freq"))


def classify_feed(messages: DataFrame, model: TopicModel, stops: list[str]) -> DataFrame:
    """Classified feed rows: the classifier's columns plus ``user_id``."""
    return C.classify(messages, model, stops, keep=["message_id", "author", "user_id"])


def classified_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed classified with the model trained on the comments."""
    model, stops = trained_model(spark, data_dir)
    return classify_feed(feed_messages(spark, data_dir), model, stops)


def classified_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed classified with the stored model tables."""
    stops = stop_words(spark, data_dir)
    return classify_feed(feed_messages(spark, data_dir), stored_model(spark, data_dir), stops)


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed message with its topic or the reason it has none."""
    return classified_with_trained_model(spark, data_dir).select(*CLASSIFIED_COLUMNS)


def classify_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``classify_messages``, with the stored model instead of retraining."""
    return classified_with_stored_model(spark, data_dir).select(*CLASSIFIED_COLUMNS)


def classification_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(status, n_messages) over the four outcomes."""
    from topiclens.operators.trends import outcome_counts

    return outcome_counts(classified_with_trained_model(spark, data_dir))


def _trained_words(spark: SparkSession, data_dir: str):
    model, stops = trained_model(spark, data_dir)
    words = C.message_words(feed_messages(spark, data_dir), stops)
    return model, words


def topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, topic, score) for every topic sharing a word with a message."""
    model, words = _trained_words(spark, data_dir)
    return C.topic_scores(words, model).select(
        "record_id", "topic", C.report_score().alias("score")
    )


def _candidates(spark: SparkSession, data_dir: str):
    model, words = _trained_words(spark, data_dir)
    return model, C.top_k_candidates(C.topic_scores(words, model, best=C.DEFAULT_TOP_K))


def top_k_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, topic, candidate_rank, score): the three best per message."""
    _, candidates = _candidates(spark, data_dir)
    return candidates.select(
        "record_id", "topic", "candidate_rank", C.report_score().alias("score")
    )


def attach_candidate_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, topic, candidate_rank, word_count, eligible) per candidate."""
    model, candidates = _candidates(spark, data_dir)
    return C.attach_candidate_size(candidates, model, model.min_topic_words).select(
        "record_id", "topic", "candidate_rank", "word_count", "eligible"
    )


def first_eligible_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, topic, topic_rank): the best candidate large enough."""
    model, candidates = _candidates(spark, data_dir)
    sized = C.attach_candidate_size(candidates, model, model.min_topic_words)
    return C.first_eligible_topic(sized).select("record_id", "topic", "topic_rank")


def lookup_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, word, topic, tf): stored model entries of each message's words."""
    stops = stop_words(spark, data_dir)
    words = C.message_words(feed_messages(spark, data_dir), stops)
    return C.lookup_words(words, stored_model(spark, data_dir)).select(
        "record_id", "word", "topic", "tf"
    )


def message_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, words): each message's sorted set of non-stop ASCII words."""
    stops = stop_words(spark, data_dir)
    return C.message_words(feed_messages(spark, data_dir), stops)


def strip_non_printable(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, clean_text): message text with non-printable characters deleted."""
    return table(spark, data_dir, "messages").select(
        "record_id", T.strip_non_printable("text").alias("clean_text")
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, tokens): lower-cased Unicode word tokens of each message."""
    return table(spark, data_dir, "messages").select(
        "record_id", T.tokenize("text").alias("tokens")
    )


def project_author_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, author, text): display name and text of each message."""
    return table(spark, data_dir, "messages").select(
        "record_id", F.col("user.name").alias("author"), "text"
    )


def trained_and_held_out(spark: SparkSession, data_dir: str, folds: int = 7) -> tuple[TopicModel, T.StopWords, DataFrame]:
    """A model trained without the comments whose id is a multiple of ``folds``, the stop words, and those comments.

    Held-out comments come as (row_id, true_topic, text), repeated ones each time.
    """
    stops = stop_words(spark, data_dir)
    labelled = table(spark, data_dir, "comments").where(F.col("subreddit").isNotNull())
    held_mask = (F.col("comment_id") % folds) == 0
    model = M.build_topic_model(M.corpus_from(labelled.where(~held_mask)), stops)
    held = materialize(
        labelled.where(held_mask).select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("subreddit").alias("true_topic"),
            F.col("body").alias("text"),
        ),
        "held-out",
    )
    return model, stops, held


def holdout_topic_accuracy(spark: SparkSession, data_dir: str, folds: int = 7) -> DataFrame:
    """(topic, n_docs, n_matched, n_correct, accuracy) on held-out comments.

    Comments whose id is a multiple of ``folds`` are held out; the rest
    train the model. Each held-out comment is classified as a message and
    compared with its true topic.
    """
    model, stops, held = trained_and_held_out(spark, data_dir, folds)
    result = C.classify(held, model, stops, id_col="row_id", keep=["true_topic"])
    return (
        result.groupBy("true_topic")
        .agg(
            F.count("*").alias("n_docs"),
            F.count(F.when(F.col("status") == "matched", 1)).alias("n_matched"),
            F.count(F.when(F.col("topic") == F.col("true_topic"), 1)).alias("n_correct"),
        )
        .select(
            F.col("true_topic").alias("topic"),
            "n_docs",
            "n_matched",
            "n_correct",
            (F.col("n_correct") / F.col("n_docs")).alias("accuracy"),
        )
    )


# Equivalent SQL (DuckDB) for the classification queries, over the input
# tables registered as views under their names.

MESSAGE_WORDS_CTE = r"""
msg_words AS (
    SELECT DISTINCT record_id, word FROM (
        SELECT record_id,
               unnest(regexp_extract_all(
                   lower(regexp_replace(text, '[^\t\n\x0B\f\r\x20-\x7E]', '', 'g')),
                   '[\p{L}\p{N}_]+')) AS word
        FROM messages
    ) WHERE word NOT IN (SELECT w FROM stop)
)"""

CLASSIFIED_CTES = MESSAGE_WORDS_CTE + """,
scores AS (
    SELECT m.record_id, d.topic, sum(d.weight_fp)::BIGINT AS score_fp
    FROM msg_words m JOIN model d ON d.word = m.word
    GROUP BY m.record_id, d.topic
),
ranked AS (
    SELECT record_id, topic, score_fp,
           row_number() OVER (PARTITION BY record_id ORDER BY score_fp DESC, topic) AS candidate_rank
    FROM scores
    QUALIFY candidate_rank <= 3
),
threshold AS (SELECT sum(word_count) // count(*) AS w FROM totals),
sized AS (
    SELECT r.*, t.word_count, coalesce(t.word_count > (SELECT w FROM threshold), false) AS eligible
    FROM ranked r LEFT JOIN totals t ON t.topic = r.topic
),
best AS (
    SELECT record_id, min(candidate_rank) AS topic_rank FROM sized WHERE eligible GROUP BY record_id
),
classified AS (
    SELECT m.record_id, m.message_id, struct_extract(m."user", 'name') AS author,
           struct_extract(m."user", 'id') AS user_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM msg_words w WHERE w.record_id = m.record_id) THEN 'no_words'
                WHEN NOT EXISTS (SELECT 1 FROM ranked r WHERE r.record_id = m.record_id) THEN 'no_candidates'
                WHEN b.record_id IS NOT NULL THEN 'matched'
                ELSE 'below_threshold' END AS status,
           s.topic, b.topic_rank::INTEGER AS topic_rank, round(s.score_fp / 1e15, 9) AS score
    FROM messages m
    LEFT JOIN best b ON b.record_id = m.record_id
    LEFT JOIN sized s ON s.record_id = b.record_id AND s.candidate_rank = b.topic_rank
),
labelled AS (
    SELECT *, CASE status WHEN 'matched' THEN topic
                          WHEN 'no_words' THEN 'No matched reddit'
                          WHEN 'no_candidates' THEN 'No matched'
                          ELSE 'No match the threshould constraints' END AS label
    FROM classified
)"""

CLASSIFY_MESSAGES_SQL = "WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT record_id, message_id, author, status, topic, topic_rank, score, label FROM labelled"""

TOPIC_SCORES_SQL = "WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT record_id, topic, round(score_fp / 1e15, 9) AS score FROM scores"""

TOP_K_CANDIDATES_SQL = "WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT record_id, topic, candidate_rank::INTEGER AS candidate_rank, round(score_fp / 1e15, 9) AS score
FROM ranked"""

ATTACH_CANDIDATE_SIZE_SQL = "WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT record_id, topic, candidate_rank::INTEGER AS candidate_rank, word_count, eligible FROM sized"""

FIRST_ELIGIBLE_TOPIC_SQL = "WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT b.record_id, s.topic, b.topic_rank::INTEGER AS topic_rank
FROM best b JOIN sized s ON s.record_id = b.record_id AND s.candidate_rank = b.topic_rank"""

CLASSIFICATION_OUTCOME_COUNTS_SQL = "WITH " + TRAINED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT s.status, count(l.record_id)::BIGINT AS n_messages
FROM (VALUES ('no_words'), ('no_candidates'), ('matched'), ('below_threshold')) s(status)
LEFT JOIN labelled l ON l.status = s.status
GROUP BY s.status"""

# The stored model: decoded JSON entries, N = rows of the stored totals.
STORED_MODEL_CTES = STOP_WORDS_CTE + """,
totals AS (SELECT subreddit AS topic, word_count FROM topic_totals),
entries AS (
    SELECT f.word, e.key AS topic, e.value::DOUBLE AS tf
    FROM word_freq f, json_each(f.counts) e
),
model AS (
    SELECT word, topic, tf,
           ln((SELECT count(*) FROM totals) / count(*) OVER (PARTITION BY word)) AS itf,
           round(tf * ln((SELECT count(*) FROM totals) / count(*) OVER (PARTITION BY word)) * 1e15)::BIGINT AS weight_fp
    FROM entries
)"""

CLASSIFY_WITH_STORED_MODEL_SQL = "WITH " + STORED_MODEL_CTES + "," + CLASSIFIED_CTES + """
SELECT record_id, message_id, author, status, topic, topic_rank, score, label FROM labelled"""

LOOKUP_WORDS_SQL = "WITH " + STORED_MODEL_CTES + "," + MESSAGE_WORDS_CTE + """
SELECT m.record_id, m.word, d.topic, d.tf FROM msg_words m JOIN model d ON d.word = m.word"""

STRIP_NON_PRINTABLE_SQL = r"""
SELECT record_id, regexp_replace(text, '[^\t\n\x0B\f\r\x20-\x7E]', '', 'g') AS clean_text FROM messages"""

PROJECT_AUTHOR_TEXT_SQL = """
SELECT record_id, struct_extract("user", 'name') AS author, text FROM messages"""

HOLDOUT_TOPIC_ACCURACY_SQL = "WITH " + trained_model_ctes("comment_id % 7 <> 0") + """,
messages AS (
    SELECT row_number() OVER (ORDER BY comment_id, dump, body) AS record_id, NULL::BIGINT AS message_id,
           struct_pack(id := NULL::BIGINT, name := NULL::VARCHAR) AS "user", body AS text,
           subreddit AS true_topic
    FROM comments WHERE subreddit IS NOT NULL AND comment_id % 7 = 0
),""" + CLASSIFIED_CTES + """
SELECT m.true_topic AS topic, count(*)::BIGINT AS n_docs,
       count(*) FILTER (WHERE l.status = 'matched')::BIGINT AS n_matched,
       count(*) FILTER (WHERE l.topic = m.true_topic)::BIGINT AS n_correct,
       count(*) FILTER (WHERE l.topic = m.true_topic) / count(*) AS accuracy
FROM labelled l JOIN messages m ON m.record_id = l.record_id
GROUP BY m.true_topic"""

TOKENIZE_TEXT_SQL = r"""
SELECT record_id, coalesce(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), []::VARCHAR[]) AS tokens
FROM messages"""

MESSAGE_WORD_SET_SQL = "WITH " + STOP_WORDS_CTE + "," + MESSAGE_WORDS_CTE + """
SELECT m.record_id, coalesce(list(w.word ORDER BY w.word) FILTER (WHERE w.word IS NOT NULL), []::VARCHAR[]) AS words
FROM messages m LEFT JOIN msg_words w ON w.record_id = m.record_id
GROUP BY m.record_id"""
