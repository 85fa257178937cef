"""Which texts a bounded sample holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from topiclens.llm import secrets, toxicity
from topiclens.llm.sampled_fit import hashed_sample, passage


def test_copies_of_a_text_take_one_place(spark):
    texts = spark.createDataFrame([(f"text {i}",) for i in range(8)], "text string")
    first = texts.orderBy(F.xxhash64("text")).first().text
    copied = texts.union(spark.createDataFrame([(first,)] * 20, "text string"))
    assert sorted(r.text for r in hashed_sample(copied, F.lit(True), 8).collect()) == [f"text {i}" for i in range(8)]


def test_long_texts_give_a_passage(spark):
    texts = ["short", "é" * 40, "".join(map(chr, range(200, 1200))), "", None]
    found = [r.p for r in spark.createDataFrame([(t,) for t in texts], "text string").select(passage(80).alias("p")).collect()]
    assert found[:2] == texts[:2] and found[3:] == texts[3:]
    assert len(found[2]) == 20 and found[2] in texts[2]


def test_models_learn_from_a_corpus_of_long_texts(spark):
    # Insults and secrets are made up for the test.
    filler = [" ".join(f"w{i * k % 97}" for i in range(30)) for k in range(1, 9)]
    rows = [(k, (text + (" you grobnik" if k % 2 else " you friend")) * 600, k % 2) for k, text in enumerate(filler)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert min(len(r[1]) for r in rows) > toxicity.SAMPLE_BYTES
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = toxicity.score_texts(docs, model).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    keys = spark.createDataFrame([("some words here\npassword = abcdefgh12\n" * 2000,), ("plain words only " * 4000,)], "text string")
    assert secrets.fit(keys).weight[:, secrets.BEGIN].any()
