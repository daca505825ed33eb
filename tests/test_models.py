"""Graph and learned jobs against brute-force versions on inputs made up here."""

from __future__ import annotations

import numpy as np
import pytest

from postlake.operators.graph import connected_components, pagerank, pagerank_of_members
from postlake.plans.community_graph import linked_communities


def _brute_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
        w[idx[t], idx[s]] += x
    r = np.full(n, 1.0 / n)
    out = w.sum(axis=1)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        lost = r[out == 0].sum()
        r = (1 - d) / n + d * (flow + lost / n)
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 3), ("b", "c", 1), ("a", "c", 2), ("c", "d", 5)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.id: r.rank for r in pagerank(ndf, edf).collect()}
    want = _brute_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in nodes:
        assert abs(got[k] - want[k]) < 1e-9


def _memberships(seed):
    """Made-up groups of nodes 0 to 29, where node 29 shares none, and the number of groups each pair shares."""
    rng = np.random.default_rng(seed)
    groups = [sorted({int(x) for x in rng.integers(0, 29, rng.integers(1, 5))}) for _ in range(60)] + [[29]]
    shared = {}
    for own in groups:
        for a in own:
            for b in own:
                if a < b:
                    shared[a, b] = shared.get((a, b), 0) + 1
    return [(g, x) for g, own in enumerate(groups) for x in own], shared


def test_ranks_through_groups_match_counted_edges(spark):
    members, shared = _memberships(1)
    got = pagerank_of_members(spark.range(30), spark.createDataFrame(members, "group long, id long"))
    want = _brute_pagerank(list(range(30)), [(a, b, n) for (a, b), n in shared.items()])
    assert {r.id: r.rank for r in got.collect()} == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_links_need_enough_shared_groups(spark, least):
    members, shared = _memberships(2)
    want = list(range(30))
    for _ in want:
        for (a, b), n in shared.items():
            if n >= least:
                want[a] = want[b] = min(want[a], want[b])
    got = linked_communities(spark.range(30), spark.createDataFrame(members, "author long, community long"), least)
    assert {r.id: r.component for r in got.collect()} == dict(enumerate(want))


def test_long_chain_is_one_component(spark):
    n = 150
    order = [(i * 67) % n for i in range(n)]  # neighbours in the chain have far-apart ids
    edf = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(spark.range(n + 1), edf)
    assert {r.id: r.component for r in got.collect()} == {**{i: 0 for i in range(n)}, n: n}


def test_components_without_edges(spark):
    got = connected_components(spark.range(3), spark.createDataFrame([(1, 1)], "src long, dst long"))
    assert {r.id: r.component for r in got.collect()} == {0: 0, 1: 1, 2: 2}


def test_unfinished_ranks_raise(spark):
    edf = spark.createDataFrame([(0, 1, 1.0), (1, 2, 5.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        pagerank(spark.range(3), edf, max_iter=2)


def test_connected_components(spark):
    ndf = spark.createDataFrame([(n,) for n in "abcdefg"], "id string")
    edf = spark.createDataFrame([("b", "c"), ("c", "a"), ("e", "f"), ("f", "d")], "src string, dst string")
    got = {r.id: r.component for r in connected_components(ndf, edf).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d", "g": "g"}
