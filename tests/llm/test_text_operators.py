"""The training-text operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from topiclens.llm import (
    byte_bpe, components, packing, personal_data, quality, secrets, shingle_join, token_files, toxicity, vector_dedup,
)
from topiclens.llm.sampled_fit import fit_in_task

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple]:
    """Families of edited copies, plus null, empty, blank and one-word texts and a repeated row."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([2, 4, 8, 12, 30, 90]))]
        for _ in range(rng.randint(1, 12)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [None, "", " \n", "Word", texts[0], "mail me: a.b@mail.example, +49 30 1234567, 4111 1111 1111 1111\npassword = abcdefgh12"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), "doc_id long, text string")


def shingles(text: str | None, size: int = 4) -> frozenset:
    words = [w.lower() for w in WORD.findall(text or "")]
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {x: find(x) for x in root}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_shingle_join_finds_every_link(docs, size, percent):
    sets = [(i, shingles(t, size)) for i, t in made_up_texts()]
    linked = {i: {j for j, b in sets if j != i and a and b and 100 * len(a & b) >= percent * len(a | b)} for i, a in sets}
    for row in shingle_join.join_similar(docs, size, percent).collect():
        reached, todo = {row.doc_id}, [row.doc_id]
        while todo:
            new = linked[todo.pop()] - reached
            reached |= new
            todo += new
        assert (row.n_shingles, row.n_links, row.component_id) == (len(dict(sets)[row.doc_id]), len(linked[row.doc_id]), min(reached))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(15, 8))
    rows = [(i, (centre[i % 15] * 3 + rng.normal(size=8) * 0.5).tolist()) for i in range(200)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None])]
    units = np.array([v / np.linalg.norm(v) for _, v in rows])
    expected = (units @ units.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r.n_links for r in vector_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [found[i] for i, _ in odd] == [0, 0, 0, 0]
    assert sum(found.values()) >= 0.9 * expected.sum()
    assert all(found[i] <= expected[i] for i, _ in rows)


def test_bytes_survive_the_round_trip(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = {r.doc_id: r.decoded_sha256 for r in byte_bpe.round_trip(docs, ranks).collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in made_up_texts()}


def test_long_texts_are_cut_without_changing_ids():
    encoding = byte_bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = "It's  12 o'clock,\n\n  isn't it? " * 200
    parts = [i for p in byte_bpe.safe_parts(text, 50) for i in encoding.encode_ordinary(p)]
    assert parts == encoding.encode_ordinary(text)


def test_token_files_keep_order_and_places(spark, docs, scratch):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, scratch + "/tokens", vocabulary)
    rows = token_files.read_token_files(spark, scratch + "/tokens").orderBy("doc_id").collect()
    assert len(rows) == len(made_up_texts())
    assert [r.start for r in rows] == np.cumsum([0] + [len(r.ids) for r in rows])[:-1].tolist()
    assert all(r.ids[-1] == token_files.END_OF_DOCUMENT for r in rows)


def test_packing_respects_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 100, 500)
    caps = packing.Capacities(tokens=100, pieces=4, attention=6000 + 100 * 100)
    sequence, offset = packing.best_fit(lengths, caps)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert len(own) <= 4 and lengths[own].sum() <= 100
        assert offset[own].tolist() == np.cumsum([0, *lengths[own]])[:-1].tolist()


def test_quality_statistics(docs):
    found = {r.doc_id: r for r in quality.judge(docs, np.zeros(quality.BUCKETS + 1, np.float32)).collect()}
    for i, text in made_up_texts():
        words = WORD.findall(text or "")
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert found[i].base_failed == (len(words) < 10) and found[i].kept != found[i].base_failed


def test_patterns_find_planted_spans(docs):
    last = len(made_up_texts()) - 1
    row = personal_data.find_personal_data(docs).where(f"doc_id = {last}").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 1, 1)
    scanned = secrets.scan(docs, secrets.fit(docs))
    assert secrets.mask(scanned).where(f"doc_id = {last}").first().text.endswith("\n[SECRET]")


def test_models_fit_in_a_task_see_the_whole_sample_in_order(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "n long, text string")
    parts = [rows.where(f"n % 2 = {k}").orderBy("n").limit(20) for k in (1, 0)]
    seen = fit_in_task(parts, lambda sample: sample["n"].to_pylist())
    assert seen == [*range(1, 41, 2), *range(0, 40, 2)]
    assert fit_in_task([rows.where("n < 0")], lambda sample: sample.num_rows) == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < toxicity.THRESHOLD for r in toxicity.score_texts(docs, model).collect())
