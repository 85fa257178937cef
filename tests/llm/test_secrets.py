"""Spans that the field and the patterns find in the same place."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from topiclens.llm import secrets


def test_a_longer_span_of_the_field_is_kept():
    weight = np.zeros((secrets.BUCKETS, 3), np.float32)
    weight[:, secrets.INSIDE] = 1  # everything is a secret
    field = secrets.Field(weight, np.zeros((3, 3)))
    # All secrets are made up for the test.
    longer, same, quoted = "token = 123456789:AAFxyzAAFxyz", "token=abcdefgh12", '"token": "abcdefgh12",'
    (base, spans), (_, alone), (inner, within) = secrets.find_spans(pa.array([longer, same, quoted]), field)
    assert base == [(0, 0, 17)] and (0, len(secrets.PATTERNS), len(longer)) in spans
    assert alone == [(0, 0, len(same))] and within == inner == [(1, 0, 20)]


def test_places_count_code_points_in_long_texts():
    weight = np.zeros((secrets.BUCKETS, 3), np.float32)
    weight[:, secrets.BEGIN] = 1
    field = secrets.Field(weight, np.zeros((3, 3)))
    text = "é \U0001f600 üüüüüüüü-1 " * 20_000  # a made-up secret, again and again
    (base, spans), (_, nothing) = secrets.find_spans(pa.array([text, None]), field)
    assert base == nothing == [] and len(spans) == 20_000
    assert {text[a:b] for a, _, b in spans} == {"üüüüüüüü-1"}


def test_fitting_takes_little_memory_for_many_texts():
    text = " ".join(["password=made-up-for-this-test", *(f"word{i}" for i in range(60))])
    texts = pa.array([text] * 10_000)
    tracemalloc.start()
    field = secrets.train(texts, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert field.weight.any() and peak < 100e6
