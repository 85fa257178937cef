"""Distinct-author estimates, and what a stream does when its state is gone."""

from __future__ import annotations

import pytest

from topiclens.operators.trends import approx_distinct_authors


def test_author_estimates_are_within_five_percent(spark):
    rows = [(f"t{n}", n * 1000 + i, "matched") for n in (1, 2, 17, 60, 400) for i in range(n)]
    found = approx_distinct_authors(spark.createDataFrame(rows, "topic string, user_id long, status string"))
    assert all(abs(r.n_authors - int(r.topic[1:])) <= 0.05 * int(r.topic[1:]) for r in found.collect())
