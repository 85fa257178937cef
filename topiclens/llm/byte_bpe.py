"""Byte-level BPE ids of documents with ``tiktoken``, and back to bytes.

Ranks come from a local file. Long texts are cut before the split pattern
runs, at places no match of the pattern can cross, so the regex engine never
holds a whole book while ids stay the same.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topiclens.llm.token_cache import tokenizer_file
from topiclens.llm.words import steps
from topiclens.plans.inputs import table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of a text that go to the regex engine at once.
LONG_TEXT = 1 << 16

# Every match ends where white space follows a visible character.
_SAFE_END = re.compile(r"[!-~](?=[ \n\t])")

# White space as the split pattern understands it; the regex engine gives up on very long runs.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_BLANK = re.compile(rf"(?<!{_BLANK}){_BLANK}{{4096,}}")


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per worker process; it has no special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where ids don't change."""
    at = 0
    while len(text) - at > size and (cut := _SAFE_END.search(text, at + size)):
        yield text[at : cut.end()]
        at = cut.end()
    yield text[at:]


def _encode_part(encoding: tiktoken.Encoding, part: str) -> Iterator[int]:
    """The ids of a part. A long run of white space is one match, but for its last character if more text follows."""
    at = 0
    for run in _LONG_BLANK.finditer(part):
        end = run.end() - (run.end() < len(part))
        yield from encoding.encode_ordinary(part[at : run.start()])
        yield from encoding._encode_single_piece(part[run.start() : end])
        at = end
    yield from encoding.encode_ordinary(part[at:])


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of a text; none for a null or empty one."""
    return np.array([i for part in safe_parts(text or "") for i in _encode_part(encoding, part)], "<u4")


def encode(docs: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, ids)``: the token ids of every row's ``text``.

    Null and empty texts give an empty list; repeated rows stay repeated.
    """

    def run(batches):
        encoding = load_encoding(rank_file)
        for batch in steps(batches):
            ids = [encode_text(encoding, t).astype(np.int32) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch[0], pa.array(ids, pa.list_(pa.int32()))], names=[id_column, "ids"])

    schema = T.StructType([docs.schema[id_column], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(id_column, "text").mapInArrow(run, schema)


def decode(tokens: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, data)``: the raw bytes that each row's ``ids`` stand for; null ids give no bytes."""

    def run(batches):
        encoding = load_encoding(rank_file)
        for batch in batches:
            data = [encoding.decode_bytes(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.record_batch([batch[0], pa.array(data, pa.binary())], names=[id_column, "data"])

    schema = T.StructType([tokens.schema[id_column], T.StructField("data", T.BinaryType())])
    return tokens.select(id_column, "ids").mapInArrow(run, schema)


def round_trip(docs: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """Digests of each text's ids and of the bytes they decode to, in one pass.

    ``(id_column, n_tokens, ids_sha256, decoded_sha256)``; ids are hashed as
    little-endian unsigned 32-bit integers. A null text counts as empty.
    """

    def run(batches):
        encoding = load_encoding(rank_file)
        for batch in steps(batches):
            rows = []
            for text in batch["text"].to_pylist():
                ids = encode_text(encoding, text)
                decoded = encoding.decode_bytes(ids.tolist())
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, ids_hash, decoded_hash = zip(*rows, strict=True)
            columns = [batch[0], pa.array(n, pa.int64()), pa.array(ids_hash), pa.array(decoded_hash)]
            yield pa.record_batch(columns, names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = T.StructType(
        [
            docs.schema[id_column],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )
    return docs.select(id_column, "text").mapInArrow(run, schema)


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    return round_trip(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
