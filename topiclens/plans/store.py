"""Jobs over the stored tables: the word model, topic totals and leaderboard.

Retraining upserts into the stored model with key-value semantics: a
retrained topic's total replaces the stored one; a retrained word's whole
topic map replaces the stored map (its old entries go, even for topics the
new corpus lacks); everything else keeps its stored row. Every upsert writes
a new table version and never overwrites a table that the same plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclens.functions.codec import decode_leaderboard, decode_word_model as decode_model
from topiclens.functions.codec import encode_leaderboard, encode_word_model
from topiclens.operators import dumps as D
from topiclens.operators import model as M
from topiclens.operators import trends as R
from topiclens.plans.classification import CLASSIFIED_CTES, STORED_MODEL_CTES, classified_with_stored_model
from topiclens.plans.training import MODEL_COLUMNS, STOP_WORDS_CTE as STOP_WORDS_CTE_REF, TRAINED_MODEL_CTES, trained_model_ctes
from topiclens.plans.inputs import comments_corpus, stop_words, table
from topiclens.operators.materialize import materialize
from topiclens.session import fresh_path
from topiclens.sources import tables as S
from topiclens.sources.corpus import ingest_corpus_dumps


def decode_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, tf, position): every entry of the stored word model."""
    return decode_model(table(spark, data_dir, "word_freq"))


def stored_model_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, tf): stored entries naming a topic the stored totals lack."""
    entries = decode_model(table(spark, data_dir, "word_freq"))
    known = table(spark, data_dir, "topic_totals").select(F.col("subreddit").alias("topic"))
    return entries.join(known, "topic", "left_anti").select("word", "topic", "tf")


def scan_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subreddit, word_count): the stored totals, unchanged and unfiltered."""
    return table(spark, data_dir, "topic_totals").select("subreddit", "word_count")


def preview_topic_totals(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` stored totals with the smallest topic names (binary order)."""
    return scan_topic_totals(spark, data_dir).orderBy("subreddit").limit(n)


def eligible_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topics with strictly more tokens than the floor of the mean."""
    totals = scan_topic_totals(spark, data_dir)
    _, threshold = M.scalars_from_totals(totals)
    return totals.where(F.col("word_count") > F.lit(threshold))


def _new_model(spark: SparkSession, data_dir: str) -> M.TopicModel:
    stops = stop_words(spark, data_dir)
    corpus = M.corpus_from(table(spark, data_dir, "comments"))
    return M.build_topic_model(corpus, stops)


def upsert_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals merged with totals retrained on the comments."""
    totals = M.topic_token_totals(comments_corpus(spark, data_dir), stop_words(spark, data_dir))
    new = materialize(S.totals_to_stored(totals), "new-totals")
    merged = S.upsert_topic_totals(table(spark, data_dir, "topic_totals"), new)
    return S.write_table(merged, fresh_path(spark, "topic_totals"))


def upsert_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, tf): stored word model merged with a retrained one.

    The merge is written in the stored exchange form and returned decoded.
    """
    new = encode_word_model(_new_model(spark, data_dir).weights)
    merged = S.upsert_word_model(table(spark, data_dir, "word_freq"), new)
    written = S.write_table(merged, fresh_path(spark, "word_freq"))
    return decode_model(written).select("word", "topic", "tf")


def retrain_and_upsert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, tf, is_new): both upserts of a retraining on the comments."""
    model = _new_model(spark, data_dir)
    totals = S.upsert_topic_totals(table(spark, data_dir, "topic_totals"), S.totals_to_stored(model.totals))
    S.write_table(totals, fresh_path(spark, "topic_totals"))
    new = encode_word_model(model.weights).withColumn("is_new", F.lit(True))
    stored = table(spark, data_dir, "word_freq").withColumn("is_new", F.lit(False))
    kept = stored.join(new.select("word"), "word", "left_anti")
    merged = S.write_table(kept.unionByName(new), fresh_path(spark, "word_freq"))
    return decode_model(merged, keep=("is_new",)).select("word", "topic", "tf", "is_new")


def sequential_retrain_by_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, tf, last_dump): the stored model after one retraining round per corpus dump, in name order.

    Each round trains on one dump's rows alone and upserts totals and word
    model into the state that the round before left. The texts are counted
    once for all rounds; a round reads its own dump's counts.
    """
    corpus = table(spark, data_dir, "comments").where("subreddit IS NOT NULL").select("dump", F.col("subreddit").alias("topic"), "body")
    path = fresh_path(spark, "dump-counts")
    D.store_dump_counts(corpus, stop_words(spark, data_dir), path)
    all_totals = table(spark, data_dir, "topic_totals").select("subreddit", "word_count")
    words = table(spark, data_dir, "word_freq").select("word", "counts", F.lit(None).cast("string").alias("last_dump"))
    for dump in D.stored_dumps(spark, path):
        counts = D.dump_counts(spark, path, dump)
        totals = M.topic_totals_from_counts(counts)
        all_totals = S.write_table(S.upsert_topic_totals(all_totals, S.totals_to_stored(totals)), fresh_path(spark, "topic_totals"))
        ranked = M.rank_topics_per_word(M.term_frequency(counts.where("word IS NOT NULL").join(totals, "topic")))
        new = encode_word_model(ranked).withColumn("last_dump", F.lit(dump))
        kept = words.join(new.select("word"), "word", "left_anti")
        words = S.write_table(kept.unionByName(new), fresh_path(spark, "word_freq"))
    return decode_model(words, keep=("last_dump",)).select("word", "topic", "tf", "last_dump")


def update_model_by_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, topic, n, tf, itf, word_rank): the model after adding all dumps one by one and withdrawing the first.

    The result is stored as totals and word model tables. No step reads
    another dump's texts or counts.
    """
    columns = ["dump", F.col("subreddit").alias("topic"), "body"]
    parsed = table(spark, data_dir, "comments").where("subreddit IS NOT NULL").select(*columns)
    raw = ingest_corpus_dumps(table(spark, data_dir, "comment_lines")).select(*columns)
    path = fresh_path(spark, "dump-counts")
    D.store_dump_counts(parsed.union(raw), stop_words(spark, data_dir), path)
    counts, names = None, D.stored_dumps(spark, path)
    for dump in names:
        counts = materialize(D.add_dump(counts, D.dump_counts(spark, path, dump)), "model-counts")
    if names:
        counts = materialize(D.withdraw_dump(counts, D.dump_counts(spark, path, names[0])), "model-counts")
    else:
        counts = spark.createDataFrame([], "word string, topic string, n long")
    model = M.model_from_counts(counts.select("word", "topic", "n"))
    S.store_model(model, fresh_path(spark, "topic_totals"), fresh_path(spark, "word_freq"))
    return model.weights.select(*MODEL_COLUMNS)


def read_leaderboard(spark: SparkSession, data_dir: str, category: str = R.LIVE_BOARD) -> DataFrame:
    """(position, topic, n_messages): the decoded entries of one board."""
    board = S.board_row(table(spark, data_dir, "leaderboard"), category)
    return decode_leaderboard(board).select("position", "topic", "n_messages")


def trending_topics(spark: SparkSession, data_dir: str, skip: int = R.DEFAULT_SKIP) -> DataFrame:
    """(rank, topic, n_messages): the stored live board without its leader."""
    entries = read_leaderboard(spark, data_dir)
    order = Window.orderBy(F.desc("n_messages"), F.asc("topic"))
    ranked = entries.select(F.row_number().over(order).cast("int").alias("rank"), "topic", "n_messages")
    return R.trending_topics(ranked, skip)


def stored_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, n_messages) over every stored topic, feed classified with the
    stored model; the batch form of the live running counts."""
    classified = classified_with_stored_model(spark, data_dir)
    topics = S.totals_from_stored(table(spark, data_dir, "topic_totals"))
    return R.zero_fill_topics(topics, R.topic_message_counts(classified))


def publish_leaderboard(spark: SparkSession, data_dir: str, top_n: int = R.DEFAULT_TOP_N) -> DataFrame:
    """(category, position, topic, n_messages): the leaderboard table after
    replacing the live board with the current top topics."""
    top = R.top_n_topics(stored_topic_counts(spark, data_dir), top_n)
    row = materialize(encode_leaderboard(top, R.LIVE_BOARD), "board-row")
    board = S.upsert_board(table(spark, data_dir, "leaderboard"), row)
    written = S.write_table(board, fresh_path(spark, "leaderboard"))
    return decode_leaderboard(written)


# Equivalent SQL (DuckDB) for the stored-table queries, over the input tables
# registered as views under their names.

_ENTRIES_CTE = """
entries AS (
    SELECT f.word, e.key AS topic, e.value::DOUBLE AS tf,
           (row_number() OVER (PARTITION BY f.word ORDER BY e.id))::INTEGER AS position
    FROM word_freq f, json_each(f.counts) e
)"""

DECODE_WORD_MODEL_SQL = "WITH " + _ENTRIES_CTE + """
SELECT word, topic, tf, position FROM entries"""

STORED_MODEL_CONSISTENCY_SQL = "WITH " + _ENTRIES_CTE + """
SELECT word, topic, tf FROM entries
WHERE topic NOT IN (SELECT subreddit FROM topic_totals)"""

SCAN_TOPIC_TOTALS_SQL = """
SELECT subreddit, word_count FROM topic_totals"""

PREVIEW_TOPIC_TOTALS_SQL = """
SELECT subreddit, word_count FROM topic_totals ORDER BY subreddit LIMIT 20"""

ELIGIBLE_TOPICS_SQL = """
SELECT subreddit, word_count FROM topic_totals
WHERE word_count > (SELECT sum(word_count) // count(*) FROM topic_totals)"""

_BOARD_CTE = """
live AS (
    SELECT e.key AS topic, e.value::BIGINT AS n_messages,
           (row_number() OVER (ORDER BY e.id))::INTEGER AS position
    FROM leaderboard b, json_each(b.content) e
    WHERE b.category = 'tweet_count_web'
)"""

READ_LEADERBOARD_SQL = "WITH " + _BOARD_CTE + """
SELECT position, topic, n_messages FROM live"""

TRENDING_TOPICS_SQL = "WITH " + _BOARD_CTE + """
SELECT (rank - 1)::INTEGER AS rank, topic, n_messages FROM (
    SELECT row_number() OVER (ORDER BY n_messages DESC, topic) AS rank, topic, n_messages FROM live
) WHERE rank > 1"""

UPSERT_TOPIC_TOTALS_SQL = "WITH " + TRAINED_MODEL_CTES + """
SELECT subreddit, word_count FROM topic_totals WHERE subreddit NOT IN (SELECT topic FROM totals)
UNION ALL
SELECT topic AS subreddit, word_count FROM totals"""

UPSERT_WORD_MODEL_SQL = "WITH " + TRAINED_MODEL_CTES + "," + _ENTRIES_CTE + """
SELECT word, topic, tf FROM entries WHERE word NOT IN (SELECT word FROM model)
UNION ALL
SELECT word, topic, tf FROM model"""

RETRAIN_AND_UPSERT_MODEL_SQL = "WITH " + TRAINED_MODEL_CTES + "," + _ENTRIES_CTE + """
SELECT word, topic, tf, false AS is_new FROM entries WHERE word NOT IN (SELECT word FROM model)
UNION ALL
SELECT word, topic, tf, true AS is_new FROM model"""

PUBLISH_LEADERBOARD_SQL = "WITH " + STORED_MODEL_CTES + "," + CLASSIFIED_CTES + """,
matched AS (
    SELECT topic, count(*)::BIGINT AS n_messages FROM labelled WHERE status = 'matched' GROUP BY topic
),
board AS (
    SELECT (row_number() OVER (ORDER BY n_messages DESC, topic))::INTEGER AS position, topic, n_messages
    FROM (
        SELECT t.topic, coalesce(m.n_messages, 0)::BIGINT AS n_messages
        FROM totals t LEFT JOIN matched m ON m.topic = t.topic
    ) ORDER BY n_messages DESC, topic LIMIT 10
),
others AS (
    SELECT b.category, (row_number() OVER (PARTITION BY b.category ORDER BY e.id))::INTEGER AS position,
           e.key AS topic, e.value::BIGINT AS n_messages
    FROM leaderboard b, json_each(b.content) e
    WHERE b.category <> 'tweet_count_web'
)
SELECT 'tweet_count_web' AS category, position, topic, n_messages FROM board
UNION ALL
SELECT category, position, topic, n_messages FROM others"""

# One retraining round per dump in name order leaves, for every word, the
# topic map of the last dump whose corpus holds it; stored words never
# retrained keep their entries.
SEQUENTIAL_RETRAIN_BY_DUMP_SQL = "WITH " + STOP_WORDS_CTE_REF + """,
corpus AS (SELECT dump, subreddit AS topic, body FROM comments WHERE subreddit IS NOT NULL),
tokens AS (
    SELECT dump, topic, unnest(regexp_extract_all(lower(body), '[\\p{L}\\p{N}_]+')) AS word FROM corpus
),
counts AS (
    SELECT dump, word, topic, count(*) AS n FROM tokens
    WHERE word NOT IN (SELECT w FROM stop) GROUP BY dump, word, topic
),
totals AS (
    SELECT c.dump, c.topic, coalesce(sum(k.n), 0) AS word_count
    FROM (SELECT DISTINCT dump, topic FROM corpus) c
    LEFT JOIN counts k ON k.dump = c.dump AND k.topic = c.topic
    GROUP BY c.dump, c.topic
),
last_dump AS (SELECT word, max(dump) AS dump FROM counts GROUP BY word),
retrained AS (
    SELECT k.word, k.topic, k.n / t.word_count AS tf, k.dump AS last_dump
    FROM counts k JOIN last_dump l ON l.word = k.word AND l.dump = k.dump
    JOIN totals t ON t.dump = k.dump AND t.topic = k.topic
),""" + _ENTRIES_CTE + """
SELECT word, topic, tf, NULL::VARCHAR AS last_dump FROM entries
WHERE word NOT IN (SELECT word FROM last_dump)
UNION ALL
SELECT word, topic, tf, last_dump FROM retrained"""

# All dumps but the first by name, trained on together.
UPDATE_MODEL_BY_DUMP_SQL = "WITH " + trained_model_ctes(corpus_sql="""
    WITH rows_ AS (
        SELECT dump, subreddit AS topic, body FROM comments
        UNION ALL
        SELECT dump, line::JSON->>'subreddit', line::JSON->>'body'
        FROM comment_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
    )
    SELECT topic, body FROM rows_ WHERE topic IS NOT NULL AND dump > (SELECT min(dump) FROM rows_ WHERE topic IS NOT NULL)""") + """
SELECT word, topic, n, tf, itf, word_rank::INTEGER AS word_rank FROM model"""
