"""Similar sets share a rare shingle, whatever the frequencies say."""

import numpy as np
import pytest

from topiclens.llm import shingle_join


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_similar_sets_share_one_of_their_rarest_shingles(percent):
    random = np.random.default_rng(3)
    ranks = random.permutation(shingle_join.COUNTERS).astype(np.int32)
    for _ in range(300):
        shared = random.integers(1, 1 << 62, random.integers(1, 60))
        allowed = len(shared) * 100 // percent - len(shared)
        extra = random.integers(1, 1 << 62, allowed)
        cut = random.integers(0, allowed + 1)
        pair = [np.unique(np.concatenate([shared, part]).astype(np.uint64)) for part in (extra[:cut], extra[cut:])]
        found, owner = shingle_join.rarest(np.concatenate(pair), np.cumsum([0, *map(len, pair)]), percent, ranks)
        assert set(found[owner == 0].tolist()) & set(found[owner == 1].tolist())


def test_a_widespread_shingle_is_not_among_the_rarest():
    ranks = np.zeros(shingle_join.COUNTERS, np.int32)
    ranks[7] = 1
    sets = np.array([3, 7, 9, 11, 12], np.uint64)
    found, owner = shingle_join.rarest(sets, np.array([0, 5, 5]), 80, ranks)
    assert found.tolist() == [3, 9] and owner.tolist() == [0, 0]


def test_join_of_an_empty_table_and_of_texts_without_words(spark):
    schema = "doc_id long, text string, candidate string"
    assert shingle_join.join_similar(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, None, "x"), (2, "", "x"), (None, "a b c d e", "x"), (4, "a b c d e", None), (5, "A b c d  e", "x")]
    found = shingle_join.join_similar(spark.createDataFrame(rows, schema)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found} == {
        (1, 0, 1, 0), (2, 0, 2, 0), (None, 2, 4, 2), (4, 2, 4, 2), (5, 2, 4, 2),
    }


def test_near_copies_are_linked_a_few_times_whatever_the_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TASK_SHINGLES", 200)
    words = [f"w{i}" for i in range(400)]
    rows = [(" ".join([*words[: 9 * k], f"other{k}", *words[9 * k :]]),) for k in range(40)]
    texts = spark.createDataFrame(rows, "text string").repartition(20)
    links = shingle_join._shared_keys(texts, 40 * 400, 4, lambda _, sets, bounds: shingle_join.signatures(sets, bounds))
    assert links.count() < 10 * len(rows)


def test_a_key_is_sent_whole_but_for_the_bytes_that_pick_its_task():
    keys = np.array([0, 1, (1 << 40) - 1, 1 << 40, -1])
    assert shingle_join._unpack([shingle_join._pack(keys[:2]), shingle_join._pack(keys[2:])]).tolist() == [0, 1, (1 << 40) - 1, 0, (1 << 40) - 1]
