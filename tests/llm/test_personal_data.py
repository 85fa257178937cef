"""Personal data that no strict pattern matches."""

from __future__ import annotations

import random
import re

from topiclens.llm import personal_data


def test_finds_national_numbers_and_spelled_out_addresses(spark):
    # All numbers and addresses are made up for the test.
    rng = random.Random(4)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = []
    for i in range(150):
        texts += [f"call me at +1 {number()} soon {i}", f"write to some.{i}@mail{i % 9}.example.com today"]
        texts += [f"host {i % 200}.{i}.7.{rng.randrange(200)} was down", f"item {rng.randrange(10**15, 10**16)} is sold"]
    new = ["call me at (310) 555-4510 soon", "write to some.one(at)mail3.example.com today", "item 4713332104704539 is sold"]
    docs = spark.createDataFrame(list(enumerate(new + texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).where("doc_id < 3").orderBy("doc_id").collect()
    assert [[text[s.start : s.stop] for s in row.spans] for text, row in zip(new, found, strict=True)] == [
        ["(310) 555-4510"], ["some.one(at)mail3.example.com"], [],
    ]
    assert not any(row.base_spans for row in found)


def test_learns_from_every_text(spark):
    # A few numbers, made up for the test, among very many texts without any.
    texts = [f"call me at +1 ({200 + i}) 555-{1000 + 7 * i} soon" for i in range(150)] + [f"item {10**15 + 977 * i} is sold" for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(["call me at (310) 555-4510 soon", *texts])), "doc_id long, text string")
    many = spark.range(1_000, 3_000_000).selectExpr("id AS doc_id", "'nothing to find' AS text")
    row = personal_data.find_personal_data(docs.union(many)).where("doc_id = 0").first()
    assert [(s.start, s.stop) for s in row.spans] == [(11, 25)]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(d) for d in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    found = [(m.start(), kind, m.end()) for kind, (name, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(name, m[0])]
    return sorted(found)


def test_confirmed_spans_equal_the_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(8)
    pieces = ["a.b@mail.example", "x@y", "@", "+49 30 1234567", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "\u00e9", "\U0001f600", "\x01", "+", "0", "7", "12", ".", "-", " ", "\n", ",", "(", ")", "word", "a@b.c@d.e", "007.08.9.1"]
    texts = ["".join(rng.choice(pieces) for _ in range(n)) for n in [1, 2, 5, 12] * 30 + [300, 2000, 5000]] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(s) for s in row.base_spans] == plain_spans(texts[row.doc_id])
        assert set(row.base_spans) <= set(row.spans)


def test_a_long_text_of_numbers_and_addresses(spark):
    text = ",".join(f"{n}.{n}@mail.example,{n}" for n in range(1_000_000, 1_003_000))  # made up for the test
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.find_personal_data(docs).first()
    assert row.n_email == 3_000 and [tuple(s) for s in row.base_spans] == plain_spans(text)
