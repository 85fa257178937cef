"""The hand-worked example: a six-document corpus, eight messages.

Every expected number below was worked out by hand from the model's
formulas (tf = n / topic total, itf = ln(N / topics holding the word),
score = sum of tf * itf over the message's distinct known words). The
corpus and messages are made up for the test.
"""

from __future__ import annotations

import dataclasses
import math

import pytest

from pyspark.sql import functions as F

from topiclens.functions.codec import encode_word_model
from topiclens.operators import classify as C
from topiclens.operators import model as M
from topiclens.operators import trends as R
from topiclens.sources import tables as S

STOPS = ["and", "of", "the", "to"]

CORPUS = [
    ("space", "Rocket launch to the moon, rocket orbit today"),
    ("space", "Moon crater"),
    ("food", "Pasta and sauce today"),
    ("food", "The pasta café launch"),
    ("tiny", "Rocket today"),
    ("empty", "the and of"),
]

MESSAGES = [
    (1, "u1", "Moon orbit MOON"),
    (2, "u2", "rocket"),
    (3, "u1", "the and \U0001F642"),
    (4, "u3", "zebra"),
    (5, "u3", "café"),
    (6, "u1", "pasta launch"),
    (7, "u2", "today"),
    (8, "u1", "sauce crater"),
]

LN4, LN2, LN43 = math.log(4), math.log(2), math.log(4 / 3)

EXPECTED_TF = {
    ("café", "food"): 1 / 6,
    ("crater", "space"): 1 / 8,
    ("launch", "food"): 1 / 6,
    ("launch", "space"): 1 / 8,
    ("moon", "space"): 2 / 8,
    ("orbit", "space"): 1 / 8,
    ("pasta", "food"): 2 / 6,
    ("rocket", "space"): 2 / 8,
    ("rocket", "tiny"): 1 / 2,
    ("sauce", "food"): 1 / 6,
    ("today", "food"): 1 / 6,
    ("today", "space"): 1 / 8,
    ("today", "tiny"): 1 / 2,
}
EXPECTED_ITF = {
    "café": LN4, "crater": LN4, "launch": LN2, "moon": LN4, "orbit": LN4,
    "pasta": LN4, "rocket": LN2, "sauce": LN4, "today": LN43,
}

EXPECTED_OUTCOMES = {
    1: ("matched", "space", 1, 0.519860385),
    2: ("matched", "space", 2, 0.173286795),
    3: ("no_words", None, None, None),
    4: ("no_candidates", None, None, None),
    5: ("no_candidates", None, None, None),
    6: ("matched", "food", 1, 0.577622650),
    7: ("matched", "food", 2, 0.047947012),
    8: ("matched", "food", 1, 0.231049060),
}


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(CORPUS, "topic string, body string")


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(MESSAGES, "message_id long, author string, text string")


@pytest.fixture(scope="module")
def model(corpus):
    return M.build_topic_model(corpus, STOPS)


def _classified(messages, model, **kw):
    out = C.classify(messages, model, STOPS, id_col="message_id", keep=["author"], **kw)
    return {r.message_id: r for r in out.collect()}


def test_totals_keep_empty_topics(model):
    totals = {r.topic: r.word_count for r in model.totals.collect()}
    assert totals == {"space": 8, "food": 6, "tiny": 2, "empty": 0}
    assert model.n_topics == 4
    assert model.min_topic_words == 4


def test_weights_match_the_formulas(model):
    rows = model.weights.collect()
    assert {(r.word, r.topic) for r in rows} == set(EXPECTED_TF)
    for r in rows:
        assert r.tf == pytest.approx(EXPECTED_TF[(r.word, r.topic)], abs=1e-15)
        assert r.itf == pytest.approx(EXPECTED_ITF[r.word], abs=1e-15)


def test_word_rank_orders_by_count_then_topic(model):
    ranks = {(r.word, r.topic): r.word_rank for r in model.weights.collect()}
    # launch: food 1 and space 1 tie on count, so food comes first.
    assert ranks[("launch", "food")] == 1 and ranks[("launch", "space")] == 2
    # today: food 1, space 1, tiny 1 all tie.
    assert [ranks[("today", t)] for t in ("food", "space", "tiny")] == [1, 2, 3]
    assert ranks[("rocket", "space")] == 1 and ranks[("rocket", "tiny")] == 2


def test_tf_sums_to_one_per_nonempty_topic(model):
    sums = {}
    for r in model.weights.collect():
        sums[r.topic] = sums.get(r.topic, 0.0) + r.tf
    assert set(sums) == {"space", "food", "tiny"}
    for total in sums.values():
        assert total == pytest.approx(1.0)


def test_classification_top2_min2(messages, model):
    got = _classified(messages, model, top_k=2, min_topic_words=2)
    assert set(got) == set(EXPECTED_OUTCOMES)
    for mid, (status, topic, rank, score) in EXPECTED_OUTCOMES.items():
        r = got[mid]
        assert (r.status, r.topic, r.topic_rank) == (status, topic, rank), mid
        if score is None:
            assert r.score is None
        else:
            assert r.score == pytest.approx(score, abs=1e-9)
        expected_label = {
            "matched": topic,
            "no_words": C.LABEL_NO_WORDS,
            "no_candidates": C.LABEL_NO_CANDIDATES,
        }[status]
        assert r.label == expected_label
    assert got[1].author == "u1" and got[7].author == "u2"


def test_top1_turns_ranked_matches_into_below_threshold(messages, model):
    got = _classified(messages, model, top_k=1, min_topic_words=2)
    assert got[2].status == "below_threshold" and got[2].topic is None
    assert got[2].label == C.LABEL_BELOW_THRESHOLD
    assert got[7].status == "below_threshold"
    assert got[1].status == "matched" and got[6].status == "matched"


def test_without_empty_topic_today_scores_zero_and_ties_by_name(spark, messages):
    corpus = spark.createDataFrame(CORPUS[:-1], "topic string, body string")
    model = M.build_topic_model(corpus, STOPS)
    assert model.n_topics == 3
    got = _classified(messages, model, top_k=2, min_topic_words=2)
    assert (got[7].status, got[7].topic, got[7].topic_rank) == ("matched", "food", 1)
    assert got[7].score == 0.0


def test_repeated_words_count_once(spark, model):
    once = spark.createDataFrame([(1, "x", "moon orbit")], "message_id long, author string, text string")
    many = spark.createDataFrame([(1, "x", "moon moon orbit orbit moon")], "message_id long, author string, text string")
    a = _classified(once, model, top_k=2, min_topic_words=2)[1]
    b = _classified(many, model, top_k=2, min_topic_words=2)[1]
    assert (a.status, a.topic, a.score) == (b.status, b.topic, b.score)


def test_same_text_twice_gives_two_rows(spark, model):
    msgs = spark.createDataFrame([(1, "a", "pasta"), (2, "b", "pasta")], "message_id long, author string, text string")
    got = _classified(msgs, model, top_k=2, min_topic_words=2)
    assert [got[i].topic for i in (1, 2)] == ["food", "food"]


def test_empty_model_gives_no_candidates(spark, messages):
    empty = spark.createDataFrame([], "topic string, body string")
    model = M.build_topic_model(empty, STOPS)
    assert model.n_topics == 0
    got = _classified(messages, model, top_k=2, min_topic_words=2)
    assert got[3].status == "no_words"
    assert {got[i].status for i in got if i != 3} == {"no_candidates"}


def test_trend_reports(spark, messages, model):
    classified = C.classify(messages, model, STOPS, top_k=2, min_topic_words=2, id_col="message_id", keep=["author"])
    topics = model.totals.select("topic")
    counts = R.zero_fill_topics(topics, R.topic_message_counts(classified))
    assert sorted((r.topic, r.n_messages) for r in counts.collect()) == [
        ("empty", 0), ("food", 3), ("space", 2), ("tiny", 0)
    ]
    top = R.top_n_topics(counts, 3)
    assert [(r.rank, r.topic, r.n_messages) for r in top.collect()] == [
        (1, "food", 3), (2, "space", 2), (3, "empty", 0)
    ]
    trending = R.trending_topics(top, 1).orderBy("rank")
    assert [(r.rank, r.topic, r.n_messages) for r in trending.collect()] == [
        (1, "space", 2), (2, "empty", 0)
    ]
    authors = R.topic_top_authors(classified, 5)
    assert sorted((r.topic, r.author_rank, r.author, r.n_messages) for r in authors.collect()) == [
        ("food", 1, "u1", 2), ("food", 2, "u2", 1), ("space", 1, "u1", 1), ("space", 2, "u2", 1)
    ]
    outcomes = {r.status: r.n_messages for r in R.outcome_counts(classified).collect()}
    assert outcomes == {"matched": 5, "no_words": 1, "no_candidates": 2, "below_threshold": 0}


def test_trending_of_tiny_boards_is_empty(spark):
    schema = "rank int, topic string, n_messages long"
    assert R.trending_topics(spark.createDataFrame([], schema), 1).count() == 0
    assert R.trending_topics(spark.createDataFrame([(1, "a", 5)], schema), 1).count() == 0


def test_retrain_upsert_replaces_whole_words(spark, corpus, model, scratch):
    totals, words = S.store_model(model, f"{scratch}/totals", f"{scratch}/words")
    second = M.build_topic_model(
        spark.createDataFrame([("space", "moon moon launch")], "topic string, body string"), STOPS
    )
    new_totals = S.totals_to_stored(second.totals)
    new_words = S.write_table(encode_word_model(second.weights), f"{scratch}/new-words")
    merged_totals = S.upsert_topic_totals(totals, new_totals)
    merged_words = S.upsert_word_model(words, new_words)
    t = {r.subreddit: r.word_count for r in merged_totals.collect()}
    assert t == {"space": 3, "food": 6, "tiny": 2, "empty": 0}
    reloaded = S.load_stored_model(merged_totals, merged_words)
    assert reloaded.n_topics == 4
    entries = {}
    for r in reloaded.weights.collect():
        entries.setdefault(r.word, {})[r.topic] = r.tf
    assert entries["moon"] == {"space": pytest.approx(2 / 3)}
    assert entries["launch"] == {"space": pytest.approx(1 / 3)}
    for word in ("café", "crater", "orbit", "pasta", "rocket", "sauce", "today"):
        assert set(entries[word]) == {t for (w, t) in EXPECTED_TF if w == word}


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_results_do_not_depend_on_partitioning(spark, messages, model, parts):
    spread = messages.repartition(parts)
    want = sorted(tuple(r) for r in C.classify(messages, model, STOPS, 2, 2, id_col="message_id").collect())
    got = sorted(tuple(r) for r in C.classify(spread, model, STOPS, 2, 2, id_col="message_id").collect())
    assert got == want


def test_one_row_per_message_and_counts_add_up(spark, messages, model):
    out = C.classify(messages, model, STOPS, 2, 2, id_col="message_id")
    assert out.count() == messages.count() == out.select("message_id").distinct().count()
    counts = R.topic_message_counts(out)
    assert sum(r.n_messages for r in counts.collect()) == out.where("status = 'matched'").count()


def test_shuffle_join_path_gives_the_same_outcomes(spark, messages, model):
    # The path taken when the lookup or the topics fail their size check.
    unbroadcast = dataclasses.replace(model, broadcast_weights=False, broadcast_totals=False)
    got = _classified(messages, unbroadcast, top_k=2, min_topic_words=2)
    for mid, (status, topic, rank, score) in EXPECTED_OUTCOMES.items():
        r = got[mid]
        assert (r.status, r.topic, r.topic_rank) == (status, topic, rank), mid
        if score is not None:
            assert r.score == pytest.approx(score, abs=1e-9)


def test_words_with_many_matches_are_split_over_tasks(spark):
    # One word is in every message and in many topics; the model joins by shuffle.
    rows = [(i, f"common rare{i % 7}") for i in range(400)]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    corpus = spark.createDataFrame(
        [(f"t{t:02d}", f"common rare{t % 7} filler{t}") for t in range(30)] + [("quiet", "nothing")], "topic string, body string"
    )
    model = M.build_topic_model(corpus, STOPS)
    big = dataclasses.replace(model, broadcast_weights=False, broadcast_totals=False)
    exploded = C.message_words(messages, STOPS, "message_id").select("message_id", F.explode("words").alias("word"))
    splits = {r.word: r.splits for r in C.heavy_words(exploded, model.lookup, 8).collect()}
    assert splits["common"] > 1 and len(splits) < 8
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = C.classify(messages, big, STOPS, 3, 0, id_col="message_id")
        plan = split._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [word" in plan or "ShuffledHashJoin [word" in plan
        got = sorted(tuple(r) for r in split.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == sorted(tuple(r) for r in C.classify(messages, model, STOPS, 3, 0, id_col="message_id").collect())
    assert len(got) == 400


def test_model_too_large_to_broadcast(spark, corpus, messages, monkeypatch):
    # A zero bound makes every size check fail, so training and
    # classification plan shuffle joins throughout.
    monkeypatch.setattr(M, "BROADCAST_MAX_ROWS", 0)
    big = M.build_topic_model(corpus, STOPS)
    assert not big.broadcast_weights and not big.broadcast_totals
    assert {r.topic: r.word_count for r in big.totals.collect()} == {"space": 8, "food": 6, "tiny": 2, "empty": 0}
    got = _classified(messages, big, top_k=2, min_topic_words=2)
    assert {m: (r.status, r.topic) for m, r in got.items()} == {
        m: (e[0], e[1]) for m, e in EXPECTED_OUTCOMES.items()
    }
