"""Token ids of many texts from a ``tokenizers`` file, encoding each distinct piece once.

The split patterns of these tokenizers never join a character with white space
after it, nor a letter with punctuation after it (apostrophes aside). So a
batch is cut there and only pieces not met before go to the tokenizer; the ids of whole texts are then put together with numpy. Texts with white
space beyond ASCII go to the tokenizer whole, where cutting could change ids.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topiclens.llm.words import buffers, hash_spans

# Distinct pieces whose ids one Python worker remembers before it starts anew.
CACHED_PIECES = 1_000_000

_OTHER_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Bytes by kind: 1 white space, 2 punctuation other than the apostrophe, 3 ASCII letters, 0 the rest.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = 2
_KIND[[b for b in range(127) if chr(b).isalpha()]] = 3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``values[start[i] : start[i] + length[i]]`` for every i, end to end."""
    out = np.ones(int(length.sum()), np.int64)
    full = length > 0
    start, length = start[full], length[full]
    if len(start):
        out[0] = start[0]
        out[np.cumsum(length)[:-1]] = start[1:] - start[:-1] - length[:-1] + 1
    return values[np.cumsum(out)]


class TextEncoder:
    """Encodes Arrow arrays of texts; special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        """A file whose normalizer lower-cases is told from its text, so that pieces are remembered in one case."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.lower = "Lowercase" in repr(self.tokenizer.normalizer)
        self._forget()

    def _forget(self) -> None:
        # Plain arrays: a dict takes several times the memory, in every worker process.
        self.keys = np.zeros(0, np.uint64)  # hashes of the remembered pieces, ascending
        self.slot = np.zeros(0, np.int32)  # and each one's place in ``start``
        self.start = np.zeros(1 << 16, np.int64)  # of the ids of each remembered piece; the next start ends them
        self.ids = np.zeros(1 << 18, np.uint32)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self._plain(pieces)
        n = len(self.keys)
        length = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.start[n] + np.cumsum(length)
        if n + len(keys) >= len(self.start):
            self.start = np.resize(self.start, 2 * (n + len(keys)))
        if ends[-1] > len(self.ids):
            self.ids = np.resize(self.ids, 2 * int(ends[-1]))
        self.ids[self.start[n] : ends[-1]] = np.fromiter((i for ids in found for i in ids), np.uint32, int(length.sum()))
        self.start[n + 1 : n + 1 + len(keys)] = ends
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.slot = np.insert(self.slot, at, np.arange(n, n + len(keys), dtype=np.int32))

    def _known(self, keys: np.ndarray) -> np.ndarray:
        """The place of each piece, -1 for one not met before."""
        slots = np.full(len(keys), -1, np.int64)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            same = self.keys[at] == keys
            slots[same] = self.slot[at[same]]
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids start and the last ones end.

        A null or empty text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False).astype(bool)
        data, bounds = buffers(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts)
        cut = np.zeros(len(data), bool)
        kind = _KIND[data]
        cut[1:] = (kind[1:] == 1) & (kind[:-1] != 1) | (kind[1:] == 2) & (kind[:-1] == 3)
        cut[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))[: len(start)]
        first = np.searchsorted(start, bounds)

        keys, at, inverse = np.unique(hash_spans(data, start, end, self.lower), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > CACHED_PIECES:
            self._forget()
        slots = self._known(keys)
        if new := np.flatnonzero(slots < 0).tolist():
            whole = data.tobytes()
            self._learn(keys[new], [whole[start[i] : end[i]].decode() for i in at[new].tolist()])
            slots[new] = np.arange(len(self.keys) - len(new), len(self.keys))
        slots = slots[inverse]
        length = self.start[slots + 1] - self.start[slots]
        ids = _gather(self.ids, self.start[slots], length)
        ends = np.concatenate(([0], np.cumsum(length)))[first]
        if odd.any():
            parts = np.split(ids, ends[1:-1])
            for i, found in zip(np.flatnonzero(odd).tolist(), self._plain(texts.filter(pa.array(odd)).to_pylist()), strict=True):
                parts[i] = np.array(found, np.uint32)
            ids, ends = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        return ids, ends


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file, so that later tasks find its pieces."""
    return TextEncoder(path)
