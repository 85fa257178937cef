"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Nodes are ordered by level, so each level holds the first so many of them.
Many searches and insertions run at once as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DEGREE = 16
ENTRIES = 16  # nodes of a level from which a search goes on in the next one
LEVEL_RATIO = 8  # nodes of a level for each node of the level above
QUERIES = 512  # searches that run together
MAX_BEAM = 256  # searches that need more are compared with every node
RECALL = 0.98
AUDITED = 256  # vectors with links that the recall is measured on, if so many are found
TRIED = 2048  # nodes that are looked at for them


class SmallWorld:
    """Finds the vectors within a cosine of others.

    ``units``: unit vectors in double precision, any order; ``others``: some
    that will be searched for but aren't in the graph. After building, a
    sample of both is searched and also compared with all nodes, and the beam
    is widened until the search finds ``RECALL`` of a vector's links, on the
    average of those that have any; if no beam does, every search becomes a
    full comparison. A node is no link of itself.
    """

    def __init__(self, units: np.ndarray, cosine: float, others: np.ndarray | None = None, seed: int = 5):
        self.cosine = cosine
        self.exact = units
        self.units = units.astype(np.float32)
        sizes = [len(units)]
        while sizes[-1] > 4 * LEVEL_RATIO:
            sizes.append(sizes[-1] // LEVEL_RATIO)
        self.levels: list[np.ndarray] = []  # neighbours by node, top level first; -1 where there are fewer
        for size in reversed(sizes):
            self.levels.append(np.full((size, DEGREE), -1, np.int32))
            self._build(size)
        self.beam = 32
        audited, own, links = self._linked_sample(units[:0] if others is None else others, seed)
        while len(links) and self.beam <= MAX_BEAM:
            if np.mean([(nodes != own[i]).sum() / links[i] for i, nodes in self.within(audited)]) >= RECALL:
                break
            self.beam *= 2

    def __getstate__(self) -> dict:
        """Stored without the vectors in single precision, a third of the size."""
        return {name: value for name, value in self.__dict__.items() if name != "units"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.units = self.exact.astype(np.float32)

    def _linked_sample(self, others: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors that have links to nodes, the node that each is (-1 for one of ``others``), and how many links."""
        rng = np.random.default_rng(seed)
        nodes = rng.permutation(len(self.exact))[:TRIED]
        own = np.concatenate([nodes, np.full(len(others), -1)])
        vectors = np.concatenate([self.exact[nodes], others])
        order, chosen, links, found = rng.permutation(len(own)), [], [], 0
        for begin in range(0, len(order), AUDITED):
            part = order[begin : begin + AUDITED]
            close = np.concatenate([vectors[some] @ self.exact.T >= self.cosine for some in np.array_split(part, 8)])
            inside = np.flatnonzero(own[part] >= 0)
            close[inside, own[part[inside]]] = False
            n = close.sum(1)
            chosen.append(part[n > 0])
            links.append(n[n > 0])
            found += len(chosen[-1])
            if found >= AUDITED:
                break
        picked = np.concatenate(chosen)[:AUDITED]
        return vectors[picked], own[picked], np.concatenate(links)[:AUDITED]

    def _build(self, size: int) -> None:
        near = self.levels[-1]
        done = min(size, 2 * DEGREE)
        close = self.units[:done] @ self.units[:done].T
        np.fill_diagonal(close, -2)
        order = np.argsort(-close, 1)[:, :DEGREE]
        near[:done, : order.shape[1]] = np.where(np.take_along_axis(close, order, 1) > -2, order, -1)
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + QUERIES))
            found, close = self._search(self.units[new], 2 * DEGREE, done)
            among = self.units[new] @ self.units[new].T
            np.fill_diagonal(among, -2)
            top = np.argsort(-among, 1)[:, :DEGREE]
            found = np.concatenate([found, np.where(np.take_along_axis(among, top, 1) > -2, new[top], -1)], 1)
            close = np.concatenate([close, np.take_along_axis(among, top, 1)], 1)
            near[new] = self._spread(found, close)
            self._link_back(near, new)
            done = int(new[-1]) + 1

    def _spread(self, found: np.ndarray, close: np.ndarray) -> np.ndarray:
        """Neighbours out of candidates: first those closer to the node than to a chosen one, then the closest of the rest."""
        order = np.argsort(-close, 1, kind="stable")
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        vectors = self.units[found]
        mutual = np.matmul(vectors, vectors.transpose(0, 2, 1))
        chosen = np.zeros(found.shape, bool)
        for j in range(found.shape[1]):
            covered = (chosen[:, :j] & (mutual[:, j, :j] > close[:, j : j + 1])).any(1)
            chosen[:, j] = (found[:, j] >= 0) & ~covered & (chosen.sum(1) < DEGREE)
        rank = np.where(found < 0, 2, np.where(chosen, 0, 1))
        best = np.argsort(rank, 1, kind="stable")[:, :DEGREE]
        return np.take_along_axis(found, best, 1)

    def _link_back(self, near: np.ndarray, new: np.ndarray) -> None:
        """Offer the new nodes to their neighbours, which keep the best spread ones."""
        source, target = np.repeat(new, DEGREE), near[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        close = np.einsum("ij,ij->i", self.units[source], self.units[target])
        order = np.lexsort((-close, target))
        source, target, close = source[order], target[order], close[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        row = np.repeat(np.arange(len(nodes)), count)
        offer = np.full((len(nodes), DEGREE), -1, near.dtype)
        offer[row[rank < DEGREE], rank[rank < DEGREE]] = source[rank < DEGREE]
        offer[(offer[:, :, None] == near[nodes][:, None, :]).any(2)] = -1
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // QUERIES + 1):
            both = np.concatenate([near[nodes[part]], offer[part]], 1)
            close = np.einsum("ij,ikj->ik", self.units[nodes[part]], self.units[both])
            near[nodes[part]] = self._spread(both, np.where(both < 0, -2, close))

    def _search(self, queries: np.ndarray, beam: int, done: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The closest nodes of the last level and their cosines; ``done``: how many nodes that level has so far."""
        start = np.zeros((len(queries), 1), np.int32)
        for level in self.levels[:-1]:
            start = self._walk(level, queries, start, ENTRIES)[0]
        limit = done or len(self.levels[-1])
        return self._walk(self.levels[-1], queries, np.where(start < limit, start, -1 if (start[:, :1] < limit).all() else 0), beam)

    def _walk(self, near: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, rows = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(near) + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = True
        found, close = np.full((n, beam), -1, np.int32), np.full((n, beam), -2, np.float32)
        fresh = np.zeros((n, beam), bool)
        step = start
        while len(rows):
            known = seen[rows[:, None], step]
            same = (step[:, :, None] == step[:, None, :]) & np.tri(step.shape[1], k=-1, dtype=bool)
            known |= same.any(2)
            seen[rows[:, None], step] = True
            cosines = np.where(known, -2, np.einsum("ij,ikj->ik", queries[rows], self.units[step]))
            nodes = np.concatenate([found[rows], np.where(known, -1, step)], 1)
            cosines = np.concatenate([close[rows], cosines.astype(np.float32)], 1)
            unread = np.concatenate([fresh[rows], ~known], 1)
            top = np.argpartition(-cosines, beam - 1, 1)[:, :beam]
            nodes, cosines, unread = (np.take_along_axis(x, top, 1) for x in (nodes, cosines, unread))
            best = np.argmax(np.where(unread, cosines, -3), 1)
            more = np.take_along_axis(unread, best[:, None], 1)[:, 0]
            step = near[nodes[np.arange(len(rows)), best]][more]
            unread[np.arange(len(rows)), best] = False
            found[rows], close[rows], fresh[rows] = nodes, cosines, unread
            rows = rows[more]
        return found, close

    def within(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's index with the nodes found within the cosine, verified in double precision.

        A search whose whole beam lies within the cosine may have missed
        some, so it runs again with a wider beam, and at last over all nodes.
        """
        for begin in range(0, len(queries), QUERIES):
            rows, beam = np.arange(begin, min(begin + QUERIES, len(queries))), self.beam
            while len(rows) and beam <= MAX_BEAM:
                found, close = self._search(queries[rows].astype(np.float32), beam)
                wide = close.min(1) >= self.cosine - 1e-5
                for i, nodes, cosines in zip(rows[~wide].tolist(), found[~wide], close[~wide], strict=True):
                    yield i, self._verified(queries[i], nodes[cosines >= self.cosine - 1e-5])
                rows, beam = rows[wide], 2 * beam
            for i in rows.tolist():
                yield i, self._verified(queries[i], np.arange(len(self.exact)))

    def _verified(self, query: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return nodes[self.exact[nodes] @ query >= self.cosine] if len(nodes) else nodes
