"""Quality rules on very short input."""

from __future__ import annotations

import pytest

from topiclens.llm import quality


@pytest.mark.parametrize("text", ["o", "ok", "oks"])
def test_a_table_may_hold_one_short_text(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = quality.judge_corpus(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).first()
    assert (row.n_words, row.word_chars, row.kept) == (1, len(text), False)
