"""Tokenizing, cleaning and the raw sources, on small made-up lines."""

from __future__ import annotations

import bz2
import json
import os

import pytest

from topiclens.functions import text as T

STOPS = ["and", "isn", "of", "t", "the", "to"]


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr("s").alias("out")).first().out


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("Café x² a_b", ["café", "x²", "a_b"]),
        ("#Tag @bob http://t.co/x1", ["tag", "bob", "http", "t", "co", "x1"]),
        ("", []),
        (None, []),
        ("  ,,, !!", []),
    ],
)
def test_tokenize(spark, text, tokens):
    assert _one(spark, T.tokenize, text) == tokens


def test_stop_words_split_contractions(spark):
    assert _one(spark, lambda c: T.document_tokens(c, STOPS), "Moon isn't the moon") == ["moon", "moon"]


def test_message_word_set_deletes_non_ascii_and_dedups(spark):
    assert _one(spark, lambda c: T.message_word_set(c, STOPS), "naïve moon\U0001F642rock nave") == [
        "moonrock", "nave"
    ]


def test_strip_non_printable_keeps_controls(spark):
    assert _one(spark, T.strip_non_printable, "a\tb\ncéd\u0001e") == "a\tb\ncde"
    assert _one(spark, T.strip_non_printable, None) is None


def test_token_count(spark):
    assert _one(spark, lambda c: T.token_count(c, STOPS), "the rocket and the moon") == 2
    assert _one(spark, lambda c: T.token_count(c, STOPS), None) == 0


def test_stop_word_table_is_normalized(spark):
    table = spark.createDataFrame([(" The ",), ("don't",), ("the",), ("AND",)], "word string")
    assert T.load_stop_words(table) == ["and", "don", "t", "the"]


def _write(path, lines, opener=open):
    with opener(path, "wt", encoding="utf-8") as fh:
        for line in lines:
            fh.write(line + "\n")


CORPUS_LINES = [
    json.dumps({"subreddit": "a", "body": "first", "score": 1}),
    "{bad",
    "",
    json.dumps({"subreddit": "b"}),
    json.dumps({"body": "x"}),
    json.dumps({"subreddit": "a", "body": "second \\u00e9"}),
]


ARCHIVE = [
    (1, json.dumps({"text": "a", "lang": "en", "user": {"name": "u"}})),
    (2, json.dumps({"delete": {}})),
    (3, json.dumps({"text": "b", "lang": "fr"})),
    (4, json.dumps({"text": "c", "lang": "EN"})),
    (5, json.dumps({"text": "d"})),
    (6, "not json"),
    (7, json.dumps({"text": None, "lang": "en"})),
    (8, "   " + json.dumps({"text": "e", "lang": "en"}) + " \t"),
    (9, ""),
]


def test_a_joined_stop_word_table_gives_the_same_rows_as_a_list(spark):
    stops = spark.createDataFrame([("The",), ("and",), ("don't",)], "word string")
    listed, joined = T.load_stop_words(stops), T.load_stop_words(stops, inlined=2)
    assert isinstance(listed, list) and not isinstance(joined, list)
    texts = [(1, "the moon and the moon, don't"), (2, "the"), (3, ""), (4, None), (5, "The rocket"), (5, "The rocket")]
    rows = spark.createDataFrame(texts, "id long, body string")

    def found(stop_words):
        return [
            sorted(map(repr, df.collect()))
            for df in (
                T.add_document_tokens(rows, "tokens", "body", stop_words),
                T.add_message_words(rows, "words", "body", stop_words),
                T.exploded_tokens(rows, "body", stop_words, ["id"], mark_rows=True),
            )
        ]

    assert found(listed) == found(joined)
