"""Cutting repeated passages against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from topiclens.llm import repeated_passages as R


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Every string of ``SIZE`` bytes looked up in all documents with a smaller id."""
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - R.SIZE + 1):
            key = data[i : i + R.SIZE]
            if doc is not None and first.get(key, doc) >= doc:
                first[key] = doc
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - R.SIZE + 1):
            if doc is not None and first[data[i : i + R.SIZE]] < doc:
                gone[i : i + R.SIZE] = [True] * R.SIZE
        edges = [i for i in range(len(data) + 1) if (i < len(data) and gone[i]) != (i > 0 and gone[i - 1])]
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc, len(data), kept, list(zip(edges[::2], edges[1::2], strict=True))))
    return sorted(out, key=repr)


def made_up_texts() -> list[tuple]:
    rng = random.Random(11)

    def prose(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    passages = [prose(n) for n in (49, 50, 51, 60, 90, 200, 700)]
    rows = []
    for doc in range(160):
        parts = [prose(rng.randrange(90)) for _ in range(3)]
        rows.append((doc * 7 % 160, rng.choice(passages)[rng.randrange(3) :].join(parts)))
    long = prose(3000)
    rows += [(200 + i, long[: 100 * i] + "#" + long[100 * i + rng.randrange(3) :]) for i in range(25)]
    rows += [(300, "a" * 500), (301, "a" * 400), (302, None), (303, ""), (304, "x" * 49), (305, passages[-1]), (305, passages[-1])]
    novel = "".join(rng.choices("abcdefg ", k=1_060_000))  # longer than the bytes hashed at once
    rows += [(310, novel), (311, novel[1_040_000:1_058_000] + "#" + novel[:500])]
    rows += [(305, "another text of the same id, " + passages[-1]), (None, passages[-1]), (-4, passages[3] + passages[5])]
    return rows


@pytest.mark.parametrize("group_bytes", [R.GROUP_BYTES, 4000])
def test_cut_equals_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(R, "GROUP_BYTES", group_bytes)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, d, t, "clash") for i, (d, t) in enumerate(rows)], "grp long, doc_id long, text string, kept string")
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans]) for r in R.cut_repeats(docs).collect()]
    assert sorted(got, key=repr) == brute_force(rows)


def test_no_documents(spark):
    assert R.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
