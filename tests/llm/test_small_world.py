"""The search width that a graph chooses by its recall."""

from __future__ import annotations

import pickle

import numpy as np

from topiclens.llm.small_world import SmallWorld


class OnlyItself(SmallWorld):
    """Finds nothing but the vector itself unless the beam is wide."""

    def within(self, queries):
        for i, nodes in super().within(queries):
            yield i, nodes if self.beam > 64 else nodes[self.exact[nodes] @ queries[i] > 1 - 1e-12]


def test_few_missed_links_widen_the_search():
    units = np.random.default_rng(2).normal(size=(400, 32))
    units[:3] = units[3:6] + 0.01
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    assert OnlyItself(units, 0.9).beam == 128
    assert OnlyItself(units[3:], 0.9).beam == 32  # without links there are none to miss
    assert OnlyItself(units[3:], 0.9, units[:3]).beam == 128


def test_a_stored_graph_holds_its_vectors_once():
    units = np.random.default_rng(3).normal(size=(600, 64))
    units[:50] = units[50:100] + 0.01
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    graph = SmallWorld(units, 0.9)
    stored = pickle.dumps(graph)
    assert len(stored) < 1.25 * units.nbytes
    found = [{i: nodes.tolist() for i, nodes in g.within(units)} for g in (graph, pickle.loads(stored))]
    assert found[0] == found[1]
    assert 50 in found[0][0]
