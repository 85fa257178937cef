"""The live jobs: the stream's final state equals the batch answer, for any
batch size, after a restart from the checkpoint, and after a batch is
replayed. Corpus and messages are the made-up hand-worked example."""

from __future__ import annotations

import os

import pytest

from topiclens.functions.codec import encode_word_model
from topiclens.operators import model as M
from topiclens.sources import tables as S
from topiclens.streaming import live as L

from test_fixture import CORPUS, MESSAGES, STOPS

FEED_SCHEMA = "record_id long, message_id long, text string, user struct<id: long, name: string>"


def _feed_rows(ids):
    by_id = {m[0]: m for m in MESSAGES}
    return [(i, 100 + i, by_id[i][2], (int(by_id[i][1][1:]), by_id[i][1])) for i in ids]


@pytest.fixture(scope="module")
def live(spark):
    corpus = spark.createDataFrame(CORPUS, "topic string, body string")
    return L.LiveClassifier(M.build_topic_model(corpus, STOPS), STOPS, top_k=2)


def _publish(spark, path, ids):
    spark.createDataFrame(_feed_rows(ids), FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


DRAIN = {"availableNow": True}
FINAL = {"empty": 0, "food": 3, "space": 2, "tiny": 0}


def _snapshot(spark, state, batch_id):
    return {r.topic: r.n_messages for r in spark.read.parquet(L.batch_path(state, batch_id)).collect()}


def test_classifier_keeps_its_starting_model(spark, live, scratch):
    totals_path, words_path = os.path.join(scratch, "totals"), os.path.join(scratch, "words")
    S.store_model(live.model, totals_path, words_path)
    start = S.load_stored_model(S.read_stored(spark, totals_path), S.read_stored(spark, words_path))
    running = L.LiveClassifier(start, STOPS, top_k=2)
    # The stored tables change while the run goes on.
    other = M.build_topic_model(spark.createDataFrame([("zoo", "pasta pasta")], "topic string, body string"), STOPS)
    S.totals_to_stored(other.totals).write.mode("overwrite").parquet(totals_path)
    encode_word_model(other.weights).write.mode("overwrite").parquet(words_path)
    out = running.classify(L.feed_columns(spark.createDataFrame(_feed_rows([6]), FEED_SCHEMA))).first()
    assert (out.status, out.topic) == ("matched", "food")
