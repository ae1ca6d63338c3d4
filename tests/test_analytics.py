"""Approximate and iterative analytics checked against exact or brute-force answers."""

from __future__ import annotations

import os
from collections import defaultdict

from gambit.plans import curation as C
from gambit.plans import gold as G
from tests.compare import duckdb_for


def _tables(data_root, folder="sf0.01"):
    return os.path.join(data_root, folder)


def test_approx_distinct_opponents_within_bound(spark, data_root):
    d = _tables(data_root)
    est = {r["player"]: r["opponents_est"] for r in C.approx_distinct_opponents(spark, d).collect()}
    con = duckdb_for(d)
    exact = dict(
        con.sql(
            f"""SELECT player, count(DISTINCT CASE WHEN coalesce(white.username = player, false)
                THEN black.username ELSE white.username END) FROM ({C.CURRENT_BRONZE_SQL}) GROUP BY player"""
        ).fetchall()
    )
    assert set(est) == set(exact)
    for p, n in exact.items():
        assert abs(est[p] - n) <= max(1.0 if n <= 20 else 0.0, 0.05 * n), (p, est[p], n)


def _check_quantiles(rows, values_by_group, names):
    for r in rows:
        vals = values_by_group[r["time_class"]]
        n = len(vals)
        assert r["n"] == n
        for name, q in names.items():
            v = r[name]
            assert v in vals
            le = sum(1 for x in vals if x <= v)
            lt = sum(1 for x in vals if x < v)
            assert le >= (q - 0.01) * n and lt <= (q + 0.01) * n, (r["time_class"], name, v)


def test_rating_and_duration_quantiles(spark, data_root):
    d = _tables(data_root)
    silver = G.silver_from_tables(spark, d).select("time_class", "user_rating", "duration").collect()
    ratings, durations = defaultdict(list), defaultdict(list)
    for r in silver:
        if r["user_rating"] is not None:
            ratings[r["time_class"]].append(r["user_rating"])
        if r["duration"] is not None:
            durations[r["time_class"]].append(r["duration"])
    rq = G.rating_quantiles(spark, d).collect()
    assert {r["time_class"] for r in rq} == set(ratings)
    _check_quantiles(rq, ratings, {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    dq = G.duration_quantiles(spark, d).collect()
    assert {r["time_class"] for r in dq} == set(durations)
    _check_quantiles(dq, durations, {"p50": 0.5, "p90": 0.9})


def _brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = {}
    for group in members.values():
        smallest = min(group)
        for n in group:
            out[n] = (smallest, len(group))
    return out


def test_opponent_components_equal_union_find(spark, data_root):
    for folder in ["sf0.01", "odd"]:
        d = _tables(data_root, folder)
        bronze = C.current_bronze_from_tables(spark, d).select("white.username", "black.username").collect()
        nodes, pairs = set(), []
        for w, b in bronze:
            nodes.update(x for x in (w, b) if x is not None)
            if w is not None and b is not None:
                pairs.append((w, b))
        expected = _brute_components(pairs, nodes)
        got = {r["handle"]: (r["component"], r["size"]) for r in C.opponent_components(spark, d).collect()}
        assert got == expected


def test_outcome_model_beats_majority_class(spark, data_root):
    d = _tables(data_root, "sf0.1")
    scored = G.outcome_model(spark, d).select("win_loss", "predicted").collect()
    assert len(scored) > 100
    accuracy = sum(r["win_loss"] == r["predicted"] for r in scored) / len(scored)
    counts = defaultdict(int)
    for r in scored:
        counts[r["win_loss"]] += 1
    majority = max(counts.values()) / len(scored)
    assert accuracy > majority


def test_long_chain_of_opponents_is_one_component(spark):
    from gambit.operators.graph import component_stars

    chain = spark.range(1000).selectExpr("id * 7919 % 1009 as src", "(id + 1) * 7919 % 1009 as dst")
    members = {x for r in chain.collect() for x in r}
    got = {r["member"]: r["component"] for r in component_stars(chain).collect()}
    assert got == {m: min(members) for m in members - {min(members)}}
