"""The conversation trie against brute force, on chat turns made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from topiclens.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_turns() -> list[tuple]:
    rng = random.Random(2)
    rows = [(20 * rng.randrange(12) + rng.choice([0, 0, rng.randrange(20)]), rng.randrange(9), rng.choice(["user", "bot", None]), rng.choice(["hi", "a b\tc", "", None])) for _ in range(900)]
    rows = list({(c, t): (c, t, r, x) for c, t, r, x in rows}.values())
    rows += [(c, i, "user", f"turn {i}") for c in (400, 421, 422) for i in range(150)]  # long ones, nearly alike
    rows += [(500 + i, None, "user", "same first turn") for i in range(60)] + [(505, 3, "bot", "more"), (None, 1, "user", "lost")]
    return rows


def brute_force(rows: list[tuple]) -> list[tuple]:
    own = {}
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 4
        whole = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
        for d in range(len(whole) + 1):
            members.setdefault(whole[:d], []).append((c, len(whole) == d))
    out = {}
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children.get(node, [])]
        words = len(re.findall(P.WORD, node[-1][1])) if node else 0
        ends = ",".join(str(c) for c in sorted(c for c, end in members[node] if end))
        out[node] = (
            min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]), len(below),
            sum(b[5] for b in below) or 1, sum(b[6] for b in below) + (len(members[node]) - 1) * words, sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=repr)


def test_trie_equals_brute_force(spark, tmp_path):
    rows = made_up_turns()
    spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("clash")).write.parquet(f"{tmp_path}/conversations.parquet")
    assert sorted((tuple(r) for r in P.conversation_trie(spark, str(tmp_path)).collect()), key=repr) == brute_force(rows)


@pytest.mark.parametrize("most", [3, 40])
def test_subtrees_taken_off_in_several_rounds(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(P, "ID_BLOCK", 7)
    whole = P.subtree_totals
    monkeypatch.setattr(P, "subtree_totals", lambda paths, nodes: whole(paths, nodes, most))
    rows = [r for r in made_up_turns() if r[1] is None or r[1] < 9]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    assert sorted((tuple(r) for r in P.conversation_trie(spark, str(tmp_path)).collect()), key=repr) == brute_force(rows)


def test_centroid_totals_of_any_shape():
    rng = np.random.default_rng(4)
    for back in (1, 3, 10**6):  # a path, a bushy tree, a random one
        parent = np.array([-1] + [rng.integers(max(0, i - back), i) for i in range(1, 400)])
        values = rng.integers(0, 9, (400, 2))
        expected = values.copy()
        for i in range(399, 0, -1):
            expected[parent[i]] += expected[i]
        assert (P.centroid_totals(parent, values) == expected).all()


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    assert P.conversation_trie(spark, str(tmp_path)).count() == 0
