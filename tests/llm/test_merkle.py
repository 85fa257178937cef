"""The hash-tree manifest against a tree built whole, on rows made up for the test."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from topiclens.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes: list[str]) -> list[list[str]]:
    whole = [nodes]
    while len(whole[-1]) > 1:
        whole.append([digest(*whole[-1][i : i + 8]) for i in range(0, len(whole[-1]), 8)])
    return whole


def proof(whole: list[list[str]], at: int) -> list[str]:
    beside = []
    for nodes in whole[:-1]:
        run = at - at % 8
        beside += nodes[run:at] + nodes[at + 1 : run + 8]
        at //= 8
    return beside


def whole_tree(rows: list[tuple]) -> list[tuple]:
    parts = {}
    for row in sorted(rows):
        parts.setdefault(row[2], []).append(row)
    names = sorted(parts, key=lambda n: (n is not None, (n or "").encode()))
    leaves = {n: [leaf(r) for r in parts[n]] for n in names}
    tops = [levels(leaves[n])[-1][0] for n in names]
    trees, upper = [levels(leaves[n]) for n in names], levels(tops)
    root, out = upper[-1][0], []
    for p, name in enumerate(names):
        for i, row in enumerate(parts[name]):
            changed, folded = row[4], root
            if changed and crc32(str(row[0]).encode()) % 3 == 0:
                changed = changed.encode().lower().decode()  # A-Z only
            if changed != row[4]:
                part = [*leaves[name][:i], leaf((*row[:4], changed)), *leaves[name][i + 1 :]]
                folded = levels([*tops[:p], levels(part)[-1][0], *tops[p + 1 :]])[-1][0]
            beside = proof(trees[p], i) + proof(upper, p)
            out.append((row[0], leaves[name][i], tops[p], root, digest(*beside), folded, folded == root))
    return sorted(out)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("sizes", [{"en": 4099}, {"en": 1}, {"en": 700, None: 9, "": 8, "é": 65, "zz": 1} | {f"l{i}": 2 for i in range(9)}])
def test_manifest_equals_whole_tree(spark, tmp_path, sizes):
    rows, doc = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            doc += 1
            rows.append((doc * 7919 % 100_003, None if doc % 5 == 0 else "Web", lang, None if doc % 7 == 0 else doc, [None, "", "small é", "Großes Ä", "ABC"][doc % 5]))
    spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("at", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(tuple(r) for r in merkle.prove_documents(spark, str(tmp_path)).collect()) == whole_tree(rows)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert merkle.prove_documents(spark, str(tmp_path)).count() == 0
