"""Reach of topics and dump-wise models against brute force, on made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

from topiclens.operators import reach


def test_bids_equal_greedy_choice(spark):
    rng = random.Random(5)
    rows = {(f"t{rng.randrange(14)}", int(rng.paretovariate(0.6))) for _ in range(400)}
    audience = {t: {u for s, u in rows if s == t} for t, _ in rows}
    expected, reached = [], set()
    while len(expected) < 12:
        topic = min(audience, key=lambda t: (-len(audience[t] - reached), t))
        new = audience[topic] - reached
        if not new:
            break
        reached |= new
        expected.append((len(expected) + 1, topic, len(audience[topic]), len(new), len(reached)))
    found = reach.choose_bids(spark.createDataFrame(list(rows), "topic string, user_id long"), 12)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_automated_accounts_equal_all_pairs(spark):
    rng = random.Random(6)
    rows = []
    for user, (n, pool) in enumerate([(19, 3), (20, 3), (40, 8), (40, 400), (25, 1), (60, 30), (30, 12)]):
        rows += [(user, m, str(m), sorted({f"w{rng.randrange(pool)}" for _ in range(5)})) for m in range(n)]
    rows += [(9, m, "", []) for m in range(30)] + [(10, 1, "again", ["again"])] * 30 + [(None, m, "a", ["a"]) for m in range(30)]
    expected = set()
    for user in range(11):
        own = {m: set(words) for u, m, _, words in rows if u == user}
        words = sum(map(len, own.values()))
        pairs = [len(a & b) for a, b in combinations(own.values(), 2)]
        if len(own) >= reach.AUTOMATED_MESSAGES and words and sum(pairs) / len(pairs) / (words / len(own)) >= reach.AUTOMATED_SAMENESS:
            expected.add(user)
    messages = spark.createDataFrame(rows, "user_id long, message_id long, text string, words array<string>")
    assert {r.user_id for r in reach.automated_accounts(messages).collect()} == expected
    assert 0 < len(expected) < 7
