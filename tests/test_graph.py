"""Graph jobs against direct computations on small made-up graphs and the test tables."""

from __future__ import annotations

import numpy as np

from ridewise.operators.graph import connected_components, pagerank
from ridewise.plans import network
from ridewise.sources.tables import clean_trip_table


def test_components_on_chain_and_star(spark):
    # A long chain (slow for plain label propagation) and a star around one hub.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("h", f"s{i}") for i in range(50)] + [("x", "y")]
    labels = {r.node: r.label for r in
              connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert {labels[f"c{i:03d}"] for i in range(61)} == {"c000"}
    assert {labels[f"s{i}"] for i in range(50)} | {labels["h"]} == {"h"}
    assert labels["y"] == "x"


def test_pagerank_matches_linear_solve(spark):
    rng = np.random.default_rng(3)
    n = 40
    edges = [(int(a), int(b), float(w)) for a, b, w in
             zip(rng.integers(0, n, 300), rng.integers(0, n - 5, 300), rng.integers(1, 9, 300))]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    p = np.zeros((m, m))
    for a in range(m):
        p[:, a] = w[a] / w[a].sum() if w[a].sum() > 0 else 1.0 / m
    want = np.linalg.solve(np.eye(m) - 0.85 * p, np.full(m, 0.15 / m))
    assert abs(sum(got.values()) - 1) < 1e-9
    for v, i in idx.items():
        assert abs(got[v] - want[i]) < 1e-10


def test_cab_components_on_test_tables(spark, sf001):
    trips = clean_trip_table(spark, sf001).select("medallion", "hack_license").collect()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t in trips:
        a, b = find("0" + t.medallion), find("1" + t.hack_license)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups: dict = {}
    drivers: dict = {}
    for t in trips:
        groups.setdefault(find("0" + t.medallion), set()).add(t.medallion)
        drivers.setdefault(find("0" + t.medallion), set()).add(t.hack_license)
    got = {r.medallion: r for r in network.cab_sharing_components_job(spark, sf001).collect()}
    assert len(got) == len({t.medallion for t in trips})
    for root, members in groups.items():
        for m in members:
            assert got[m].component == min(members)
            assert got[m].component_cabs == len(members)
            assert got[m].component_drivers == len(drivers[root])
