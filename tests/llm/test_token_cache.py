"""What the token encoder remembers, on pieces made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from topiclens.llm.token_cache import TextEncoder, tokenizer_file


def test_remembered_pieces_take_little_memory():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    texts = [pa.array([" ".join(f"{i:x}" for i in range(a, a + 20_000))]) for a in range(0, 200_000, 20_000)]
    tracemalloc.start()
    try:
        first = [encoder.encode(t)[0] for t in texts]
        held = tracemalloc.get_traced_memory()[0] - sum(ids.nbytes for ids in first)
    finally:
        tracemalloc.stop()
    assert held < 80 * 200_000
    for text, ids in zip(texts, first, strict=True):
        again = encoder.encode(text)[0]
        assert np.array_equal(again, ids) and again.tolist() == encoder._plain(text.to_pylist())[0]
