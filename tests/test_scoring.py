"""Sums of word weights: no pair of message and topic is shuffled, and messages may lie across batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topiclens.operators import classify as C
from topiclens.operators import model as M


@pytest.fixture(scope="module")
def scored(spark):
    # Made up for the test: messages with up to nine words, topics with equal weights.
    corpus = spark.createDataFrame([(f"t{t % 20:02d}", f"common w{t % 9} w{t % 4}") for t in range(90)], "topic string, body string")
    messages = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i % 10)) + " common") for i in range(40)], "record_id long, text string")
    return M.build_topic_model(corpus, []), C.message_words(messages, [])


def test_scores_leave_no_pairs_to_shuffle(scored):
    model, words = scored
    plan = C.topic_scores(words, model)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert plan.count("Exchange hashpartitioning(") == 1  # the word sets


def test_scores_are_the_sums_of_looked_up_weights(spark, scored):
    model, words = scored
    looked_up = C.lookup_words(words, model).groupBy("record_id", "topic")
    expected = sorted(map(tuple, looked_up.agg(F.sum("weight_fp")).collect()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert sorted(map(tuple, C.topic_scores(words, model).collect())) == expected
        best = C.top_k_candidates(C.topic_scores(words, model, best=3)).select("record_id", "topic", "candidate_rank").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    ranked = sorted(expected, key=lambda r: (r[0], -r[2], r[1]))
    first = {r[0]: i for i, r in reversed(list(enumerate(ranked)))}
    assert sorted(map(tuple, best)) == sorted((r[0], r[1], i - first[r[0]] + 1) for i, r in enumerate(ranked) if i - first[r[0]] < 3)
