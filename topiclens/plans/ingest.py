"""Ingest jobs: raw corpus dumps and the raw message archive.

Each function takes ``(spark, data_dir)``. Raw lines are parsed with
declared schemas; lines that are blank, cut short or not JSON objects are
dropped without failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import model as M
from topiclens.operators.materialize import materialize
from topiclens.plans.inputs import stop_words, table
from topiclens.plans.training import MODEL_COLUMNS, trained_model_ctes
from topiclens.session import fresh_path
from topiclens.sources import archive as A
from topiclens.sources import corpus as C
from topiclens.sources import feed as FD
from topiclens.sources.tables import store_model, write_table


def scan_json_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, subreddit, body): every dump line that is a JSON object."""
    lines = table(spark, data_dir, "comment_lines").select("line_id", "line")
    return C.parse_corpus_lines(lines)


def ingest_corpus_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, dump, subreddit, body): usable labelled dump rows, landed as a table."""
    rows = C.ingest_corpus_dumps(table(spark, data_dir, "comment_lines"))
    return write_table(rows, fresh_path(spark, "corpus_rows"))


def union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, topic, body): the parsed comments and the raw dumps together."""
    return C.union_corpora(table(spark, data_dir, "comments"), table(spark, data_dir, "comment_lines"))


def rebuild_model_all_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from scratch on every corpus source and store the model.

    Returns (word, topic, n, tf, itf, word_rank) over the combined corpus.
    """
    stops = stop_words(spark, data_dir)
    corpus = union_corpora(spark, data_dir).select("topic", "body")
    model = M.build_topic_model(corpus, stops)
    store_model(model, fresh_path(spark, "topic_totals"), fresh_path(spark, "word_freq"))
    return model.weights.select(*MODEL_COLUMNS)


def scan_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, archive, value): every archive line, white space stripped."""
    lines = table(spark, data_dir, "archive_lines").select("line_id", "archive", "line")
    return A.stripped_lines(lines)


def filter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, text, author): English archive messages with a text field."""
    return A.kept_messages(table(spark, data_dir, "archive_lines"))


def parse_message_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, message_id, text, lang, author) for every JSON-object line."""
    return A.parsed_messages(table(spark, data_dir, "archive_lines"))


def filter_archive_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, value): kept archive lines, each published once to the feed.

    The archive is read once: the kept lines are landed as a table, and
    both the feed write and the result read that table.
    """
    kept = materialize(A.kept_lines(table(spark, data_dir, "archive_lines")), "kept-lines")
    FD.publish(FD.feed_records(kept), fresh_path(spark, "feed"))
    return kept


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(key, value): the feed records read back after publishing the kept lines."""
    path = fresh_path(spark, "feed")
    FD.publish(FD.feed_records(A.kept_lines(table(spark, data_dir, "archive_lines"))), path)
    return FD.read_feed(spark, path)


# Equivalent SQL (DuckDB) for the ingest queries, over the input tables
# registered as views under their names. json_keys() is null for text that
# is not a JSON object, so it marks the lines that parse.

SCAN_JSON_CORPUS_SQL = """
SELECT line_id, line::JSON->>'subreddit' AS subreddit, line::JSON->>'body' AS body
FROM comment_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'"""

INGEST_CORPUS_DUMPS_SQL = """
SELECT * FROM (
    SELECT line_id, dump, line::JSON->>'subreddit' AS subreddit, line::JSON->>'body' AS body
    FROM comment_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
) WHERE subreddit IS NOT NULL"""

UNION_CORPORA_SQL = """
SELECT 'comments' AS source, subreddit AS topic, body FROM comments WHERE subreddit IS NOT NULL
UNION ALL
SELECT dump AS source, subreddit AS topic, body FROM (
    SELECT dump, line::JSON->>'subreddit' AS subreddit, line::JSON->>'body' AS body
    FROM comment_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
) WHERE subreddit IS NOT NULL"""

_STRIPPED_CTE = r"""
stripped AS (
    SELECT line_id, archive,
           regexp_replace(line, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+$', '', 'g') AS value
    FROM archive_lines
),
objects AS (
    SELECT line_id, value, value::JSON AS j FROM stripped
    WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
)"""

SCAN_MESSAGE_ARCHIVE_SQL = "WITH " + _STRIPPED_CTE + """
SELECT line_id, archive, value FROM stripped"""

FILTER_ARCHIVE_TO_FEED_SQL = "WITH " + _STRIPPED_CTE + """
SELECT line_id, value FROM objects
WHERE list_contains(json_keys(j), 'text') AND j->>'lang' = 'en'"""

FILTER_MESSAGES_SQL = "WITH " + _STRIPPED_CTE + """
SELECT line_id, j->>'text' AS text, j->'user'->>'name' AS author FROM objects
WHERE list_contains(json_keys(j), 'text') AND j->>'lang' = 'en'"""

PARSE_MESSAGE_JSON_SQL = "WITH " + _STRIPPED_CTE + """
SELECT line_id, TRY_CAST(j->>'id' AS BIGINT) AS message_id, j->>'text' AS text, j->>'lang' AS lang,
       j->'user'->>'name' AS author
FROM objects"""

# The kept archive lines in the shape of the messages table, for reusing
# the classification SQL over the archive.
KEPT_ARCHIVE_MESSAGES_CTES = _STRIPPED_CTE + """,
messages AS (
    SELECT line_id AS record_id, TRY_CAST(j->>'id' AS BIGINT) AS message_id, j->>'text' AS text,
           struct_pack(id := NULL::BIGINT, name := j->'user'->>'name') AS "user"
    FROM objects
    WHERE list_contains(json_keys(j), 'text') AND j->>'lang' = 'en'
)"""

REBUILD_MODEL_ALL_DUMPS_SQL = "WITH " + trained_model_ctes(
    corpus_sql="SELECT topic, body FROM (" + UNION_CORPORA_SQL + ")"
) + """
SELECT word, topic, n, tf, itf, word_rank::INTEGER AS word_rank FROM model"""
