"""Influence, word pairs, the learned classifier and the stored history, on made-up rows and against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiclens.operators import evidence, influence
from topiclens.plans import classification, evaluation, history


def test_mentions(spark):
    rows = [("a", "@B hi @b_1!, x@c @@D, @é"), ("a", "RT @A: @b"), (None, "@a"), ("c", None)]
    found = influence.mentions(spark.createDataFrame(rows, "account string, text string")).collect()
    assert sorted(tuple(r) for r in found) == [("a", "b"), ("a", "b_1"), ("a", "d")]


def test_influence_equals_power_iteration(spark):
    rng = random.Random(3)
    names = [f"u{i}" for i in range(60)]
    edges = {(a, b) for a, b in ((rng.choice(names[:40]), rng.choice(names)) for _ in range(90)) if a != b}
    edges |= {(n, "hub") for n in names[:30]} | {("hub", n) for n in names} | {("x", "y"), ("y", "x")}
    names = sorted({*names, "hub", "x", "y", "alone"})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    passes = np.zeros((n, n))
    for a, b in edges:
        passes[place[b], place[a]] = 1
    silent = passes.sum(0) == 0
    passes[:, silent] = 1
    passes /= passes.sum(0)
    score = np.full(n, 1 / n)
    for _ in range(400):
        score = 0.15 / n + 0.85 * passes @ score
    accounts = spark.createDataFrame([(a,) for a in names], "account string")
    found = influence.account_influence(accounts, spark.createDataFrame(list(edges), "account string, mentioned string")).collect()
    assert len(found) == n and math.isclose(sum(r.influence for r in found), 1, abs_tol=1e-12)
    for r in found:
        assert math.isclose(r.influence, score[place[r.account]], rel_tol=1e-7)


def test_nobody_mentions_anybody(spark):
    nobody = spark.createDataFrame([], "account string, mentioned string")
    assert influence.account_influence(nobody, nobody).count() == 0


def test_learned_classifier_prefers_telling_words(spark, scratch):
    corpus = [("Food", "the pasta and the sauce and more"), ("food", "the rocket"), ("Food", None), ("space", "the rocket orbit")]
    evidence.train(spark.createDataFrame(corpus, "topic string, body string"), f"{scratch}/model")
    texts = spark.createDataFrame([(1, "orbit"), (2, None), (3, "zebra \U0001F642"), (4, "PASTA orbit more sauce"), (5, "PASTA orbit more sauce")], "id long, text string")
    found = evidence.predict(spark, f"{scratch}/model", texts, "id", "text", [])
    assert {r.id: r.predicted for r in found.collect()} == {1: "space", 2: "Food", 3: "Food", 4: "Food", 5: "Food"}


def test_learned_classifier_is_right_more_often(spark, sf01):
    learned = evaluation.learned_topic_classifier(spark, sf01)
    assert learned.where("predicted IS NULL").count() == 0
    right = learned.where("predicted = topic").count()
    assert right >= classification.holdout_topic_accuracy(spark, sf01).agg(F.sum("n_correct")).first()[0]


def test_backfill_twice_changes_nothing(spark, sf001, scratch):
    path = f"{scratch}/history"
    history.store_history(spark, sf001, path)
    once = sorted(history.read_history(spark, path).collect(), key=repr)
    history.store_history(spark, sf001, path)
    assert once and sorted(history.read_history(spark, path).collect(), key=repr) == once
