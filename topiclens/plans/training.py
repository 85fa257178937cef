"""Training jobs over a data folder's comment corpus.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The
corpus is ``comments`` with a non-null ``subreddit`` (the topic, compared
as exact strings); every row counts, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclens.functions.codec import encode_word_model as encode_model
from topiclens.functions.text import StopWords, add_document_tokens
from topiclens.operators import model as M
from topiclens.operators.classify import report_score
from topiclens.operators.materialize import materialize
from topiclens.plans.inputs import comments_corpus, stop_words, table
from topiclens.session import fresh_path
from topiclens.sources.tables import store_model

MODEL_COLUMNS = ["word", "topic", "n", "tf", "itf", "word_rank"]


def trained_model(spark: SparkSession, data_dir: str) -> tuple[M.TopicModel, StopWords]:
    """The model trained on the data folder's comments, and the stop words."""
    stops = stop_words(spark, data_dir)
    return M.build_topic_model(comments_corpus(spark, data_dir), stops), stops


def train_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the comments and store totals and word model tables.

    Returns the model in long form: (word, topic, n, tf, itf, word_rank).
    """
    model, _ = trained_model(spark, data_dir)
    store_model(model, fresh_path(spark, "topic_totals"), fresh_path(spark, "word_freq"))
    return model.weights.select(*MODEL_COLUMNS)


def project_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(comment_id, topic, body): labelled comments, unlabelled dropped."""
    comments = table(spark, data_dir, "comments")
    return comments.where(F.col("subreddit").isNotNull()).select(
        "comment_id", F.col("subreddit").alias("topic"), "body"
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(comment_id, dump, tokens): each comment's non-stop tokens in order."""
    stops = stop_words(spark, data_dir)
    comments = table(spark, data_dir, "comments").select("comment_id", "dump", "body")
    return add_document_tokens(comments, "tokens", "body", stops).drop("body")


def document_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(comment_id, dump, subreddit, n_tokens) for every comments row."""
    stops = stop_words(spark, data_dir)
    rows = table(spark, data_dir, "comments").select("comment_id", "dump", "subreddit", "body")
    return M.document_token_counts(rows, stops).drop("body")


def topic_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subreddit, word_count): non-stop tokens per topic, zeros kept."""
    stops = stop_words(spark, data_dir)
    totals = M.topic_token_totals(comments_corpus(spark, data_dir), stops)
    return totals.select(F.col("topic").alias("subreddit"), "word_count")


def word_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, n): occurrences of each word in each topic."""
    stops = stop_words(spark, data_dir)
    return M.word_topic_counts(comments_corpus(spark, data_dir), stops)


def attach_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, n, word_count): counts with their topic's total."""
    stops = stop_words(spark, data_dir)
    corpus = comments_corpus(spark, data_dir)
    counts_all = materialize(M.counts_with_topics(corpus, stops), "word-topic-counts")
    totals = M.topic_totals_from_counts(counts_all)
    counts = counts_all.where(F.col("word").isNotNull())
    return M.attach_topic_totals(counts, totals)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, tf): each word's share of its topic's tokens."""
    model, _ = trained_model(spark, data_dir)
    return model.weights.select("word", "topic", "tf")


def inverse_topic_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n_topics, itf) with itf = ln(N / topics containing the word)."""
    stops = stop_words(spark, data_dir)
    corpus = comments_corpus(spark, data_dir)
    counts_all = materialize(M.counts_with_topics(corpus, stops), "word-topic-counts")
    n_topics = counts_all.select("topic").distinct().count()
    return M.inverse_topic_frequency(counts_all.where(F.col("word").isNotNull()), n_topics)


def topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_topics): distinct topics of the stored totals, empty ones included."""
    totals = table(spark, data_dir, "topic_totals")
    return totals.agg(F.countDistinct("subreddit").cast("long").alias("n_topics"))


def rank_topics_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, n, word_rank): a word's topics by raw count, then name."""
    stops = stop_words(spark, data_dir)
    counts = M.word_topic_counts(comments_corpus(spark, data_dir), stops)
    return M.rank_topics_per_word(counts)


def encode_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, counts): the trained model in its stored JSON form."""
    model, _ = trained_model(spark, data_dir)
    return encode_model(model.weights)


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(comment_id, dump, topic, word, n): word occurrences per corpus row."""
    stops = stop_words(spark, data_dir)
    rows = (
        table(spark, data_dir, "comments")
        .where(F.col("subreddit").isNotNull())
        .select("comment_id", "dump", F.col("subreddit").alias("topic"), "body")
    )
    return M.document_word_counts(rows, stops, ["comment_id", "dump", "topic"]).select(
        "comment_id", "dump", "topic", "word", "n"
    )


def word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n_docs, postings): per word, one (topic, n) per document.

    Documents are first folded into runs of equal (topic, n) with a
    combinable count, so the per-word group holds at most one entry per
    distinct (topic, n); the runs are expanded only in the final row.
    """
    per_doc = document_word_counts(spark, data_dir)
    runs = per_doc.groupBy("word", "topic", "n").agg(F.count("*").alias("docs"))
    grouped = runs.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("topic", "n", "docs"))).alias("runs"),
        F.sum("docs").cast("long").alias("n_docs"),
    )
    expanded = F.flatten(
        F.transform("runs", lambda r: F.array_repeat(F.struct(r["topic"].alias("topic"), r["n"].alias("n")), r["docs"].cast("int")))
    )
    return grouped.select("word", "n_docs", expanded.alias("postings"))


def topic_signature_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(topic, word_rank, word, weight): each topic's ``k`` most telling words.

    Words rank by tf*itf (as integers at 1e-15) descending, then word. The
    rank filter lets Spark keep ``k`` rows per topic in each task before the
    shuffle by topic, so a large topic never sorts its whole vocabulary in
    one task.
    """
    model, _ = trained_model(spark, data_dir)
    order = Window.partitionBy("topic").orderBy(F.desc("weight_fp"), F.asc("word"))
    return (
        model.weights.withColumn("word_rank", F.row_number().over(order).cast("int"))
        .where(F.col("word_rank") <= k)
        .select("topic", "word_rank", "word", report_score("weight_fp").alias("weight"))
    )


# Equivalent SQL (DuckDB) for the training queries, over the input tables
# registered as views under their names. It states the results
# independently of the Spark plans above, so tests can compare the two.

STOP_WORDS_CTE = r"""
stop AS (
    SELECT DISTINCT unnest(regexp_extract_all(lower(word), '[\p{L}\p{N}_]+')) AS w
    FROM stop_words
)"""



def trained_model_ctes(corpus_filter: str = "TRUE", corpus_sql: str | None = None) -> str:
    """CTEs stop, corpus, tokens, counts, totals and model, trained on the
    labelled comments that pass ``corpus_filter``, or on the (topic, body)
    rows of ``corpus_sql``."""
    corpus = corpus_sql or (
        "SELECT subreddit AS topic, body FROM comments WHERE subreddit IS NOT NULL AND ("
        + corpus_filter + ")"
    )
    return STOP_WORDS_CTE + ",\ncorpus AS (" + corpus + ")," + _MODEL_CTES


_MODEL_CTES = r"""
tokens AS (
    SELECT topic, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word FROM corpus
),
counts AS (
    SELECT word, topic, count(*)::BIGINT AS n
    FROM tokens WHERE word NOT IN (SELECT w FROM stop)
    GROUP BY word, topic
),
totals AS (
    SELECT c.topic, coalesce(sum(k.n), 0)::BIGINT AS word_count
    FROM (SELECT DISTINCT topic FROM corpus) c LEFT JOIN counts k ON k.topic = c.topic
    GROUP BY c.topic
),
model AS (
    SELECT k.word, k.topic, k.n, k.n / t.word_count AS tf,
           ln((SELECT count(*) FROM totals) / count(*) OVER (PARTITION BY k.word)) AS itf,
           count(*) OVER (PARTITION BY k.word) AS n_topics,
           row_number() OVER (PARTITION BY k.word ORDER BY k.n DESC, k.topic) AS word_rank,
           round(k.n / t.word_count * ln((SELECT count(*) FROM totals) / count(*) OVER (PARTITION BY k.word)) * 1e15)::BIGINT AS weight_fp
    FROM counts k JOIN totals t ON t.topic = k.topic
)"""

TRAINED_MODEL_CTES = trained_model_ctes()

TRAIN_TOPIC_MODEL_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT word, topic, n, tf, itf, word_rank::INTEGER AS word_rank FROM model"""

TOPIC_TOKEN_TOTALS_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT topic AS subreddit, word_count FROM totals"""

WORD_TOPIC_COUNTS_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT word, topic, n FROM counts"""

ATTACH_TOPIC_TOTALS_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT k.word, k.topic, k.n, t.word_count FROM counts k JOIN totals t ON t.topic = k.topic"""

TERM_FREQUENCY_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT word, topic, tf FROM model"""

INVERSE_TOPIC_FREQUENCY_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT DISTINCT word, n_topics::BIGINT AS n_topics, itf FROM model"""

RANK_TOPICS_PER_WORD_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT word, topic, n, word_rank::INTEGER AS word_rank FROM model"""

TOPIC_COUNT_SQL = """
SELECT count(DISTINCT subreddit)::BIGINT AS n_topics FROM topic_totals"""

PROJECT_CORPUS_SQL = """
SELECT comment_id, subreddit AS topic, body FROM comments WHERE subreddit IS NOT NULL"""

DOCUMENT_TOKEN_COUNT_SQL = "WITH " + STOP_WORDS_CTE + r""",
rows AS (SELECT row_number() OVER () AS rid, comment_id, dump, subreddit, body FROM comments),
toks AS (
    SELECT rid, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word FROM rows
),
per_row AS (
    SELECT rid, count(*) AS n FROM toks WHERE word NOT IN (SELECT w FROM stop) GROUP BY rid
)
SELECT r.comment_id, r.dump, r.subreddit, coalesce(p.n, 0)::BIGINT AS n_tokens
FROM rows r LEFT JOIN per_row p ON p.rid = r.rid"""

DOCUMENT_WORD_COUNTS_SQL = "WITH " + STOP_WORDS_CTE + r""",
rows AS (
    SELECT row_number() OVER () AS rid, comment_id, dump, subreddit AS topic, body
    FROM comments WHERE subreddit IS NOT NULL
),
toks AS (
    SELECT rid, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word FROM rows
)
SELECT r.comment_id, r.dump, r.topic, t.word, count(*)::BIGINT AS n
FROM toks t JOIN rows r ON r.rid = t.rid
WHERE t.word NOT IN (SELECT w FROM stop)
GROUP BY t.rid, r.comment_id, r.dump, r.topic, t.word"""

TOPIC_SIGNATURE_WORDS_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT topic, word_rank::INTEGER AS word_rank, word, round(weight_fp / 1e15, 9) AS weight FROM (
    SELECT topic, word, weight_fp,
           row_number() OVER (PARTITION BY topic ORDER BY weight_fp DESC, word) AS word_rank
    FROM model
) WHERE word_rank <= 10"""

REMOVE_STOPWORDS_SQL = "WITH " + STOP_WORDS_CTE + r""",
rows AS (SELECT row_number() OVER (ORDER BY comment_id, dump, body) AS rid, comment_id, dump, body FROM comments),
toks AS (
    SELECT rid, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word,
           generate_subscripts(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+'), 1) AS pos
    FROM rows
),
kept AS (
    SELECT rid, list(word ORDER BY pos) AS tokens FROM toks
    WHERE word NOT IN (SELECT w FROM stop) GROUP BY rid
)
SELECT r.comment_id, r.dump, coalesce(k.tokens, []::VARCHAR[]) AS tokens
FROM rows r LEFT JOIN kept k ON k.rid = r.rid"""

WORD_POSTINGS_SQL = "WITH " + STOP_WORDS_CTE + r""",
rows AS (
    SELECT row_number() OVER (ORDER BY comment_id, dump, body) AS rid, subreddit AS topic, body
    FROM comments WHERE subreddit IS NOT NULL
),
toks AS (
    SELECT rid, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word FROM rows
),
per_doc AS (
    SELECT t.word, r.topic, count(*)::BIGINT AS n
    FROM toks t JOIN rows r ON r.rid = t.rid
    WHERE t.word NOT IN (SELECT w FROM stop)
    GROUP BY t.rid, r.topic, t.word
)
SELECT word, count(*)::BIGINT AS n_docs, list({'topic': topic, 'n': n} ORDER BY topic, n) AS postings
FROM per_doc GROUP BY word"""
