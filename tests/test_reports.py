"""Visit reports, quality reports, sketches and graph groupings."""

from __future__ import annotations

import math

import pytest

from shelfsight.plans import graphs, sketches, visits
from tests.helpers import duckdb_rows


def _exact_rank_ok(values, q, got, n):
    """``got`` is an observed value whose rank lies within n/100 of ceil(q*n)."""
    ordered = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= n / 100


def test_duration_quantiles_within_rank_error(spark, sf001):
    got = sketches.build_approx_duration_quantiles(spark, sf001).collect()
    _, rows = duckdb_rows(sf001, f"SELECT user_id, duration_min FROM {visits._CV1} WHERE duration_min IS NOT NULL")
    by_rep = {}
    for u, d in rows:
        by_rep.setdefault(u, []).append(d)
    assert {r.user_id for r in got} == set(by_rep)
    for r in got:
        vals = by_rep[r.user_id]
        assert r.n == len(vals)
        assert _exact_rank_ok(vals, 0.5, r.p50, r.n) and _exact_rank_ok(vals, 0.9, r.p90, r.n)


def test_score_quantiles_within_rank_error(spark, sf001):
    got = sketches.build_approx_score_quantiles(spark, sf001).collect()
    _, rows = duckdb_rows(sf001, "SELECT DISTINCT inference_id, library_object_id, score FROM inferences WHERE score IS NOT NULL")
    by_obj = {}
    for _, o, s in rows:
        by_obj.setdefault(o, []).append(s)
    assert {r.library_object_id for r in got} == set(by_obj)
    for r in got:
        vals = by_obj[r.library_object_id]
        assert r.n == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _exact_rank_ok(vals, q, v, r.n)


def test_distinct_store_estimate_within_ten_percent(spark, sf001):
    got = sketches.build_approx_distinct_stores_per_rep(spark, sf001).collect()
    _, rows = duckdb_rows(
        sf001, f"SELECT user_id, count(DISTINCT store_id), count(DISTINCT visit_id) FROM {visits._CV1} GROUP BY 1"
    )
    exact = {u: (s, v) for u, s, v in rows}
    assert {r.user_id for r in got} == set(exact)
    for r in got:
        stores, n_visits = exact[r.user_id]
        assert r.visits == n_visits
        assert abs(r.stores_estimate - stores) <= 0.1 * stores


def test_top_detected_products(spark, sf001):
    got = sketches.build_approx_top_detected_products(spark, sf001).orderBy("est_rank").collect()
    _, rows = duckdb_rows(
        sf001,
        "SELECT library_object_id, count(DISTINCT inference_id) AS c FROM inferences "
        "WHERE library_object_id IS NOT NULL GROUP BY 1 ORDER BY c DESC, library_object_id",
    )
    total = sum(c for _, c in rows)
    exact = dict(rows)
    assert len(got) == min(20, len(rows)) and [r.est_rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.detections_estimate - exact[r.library_object_id]) <= total / 1000
    twentieth = rows[min(20, len(rows)) - 1][1]
    must = {o for o, c in rows if c > twentieth + total / 500}
    assert must <= {r.library_object_id for r in got}


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_image_duplicate_groups_match_union_find(spark, request, folder):
    root = request.getfixturevalue(folder)
    images = spark.read.parquet(f"{root}/images.parquet").select("img_id", "original_url", "recognition_id").collect()
    nodes = {r.img_id for r in images}
    by_key = {}
    for r in images:
        if r.original_url is not None:
            by_key.setdefault(("u", r.original_url), []).append(r.img_id)
        if r.recognition_id is not None:
            by_key.setdefault(("e", r.recognition_id), []).append(r.img_id)
    edges = [(g[0], x) for g in by_key.values() for x in g[1:]]
    expected = _components(nodes, edges)
    got = {r.img_id: (r.group_id, r.group_size) for r in graphs.build_image_duplicate_groups(spark, root).collect()}
    assert got == expected


def test_territories_match_union_find(spark, sf001):
    _, rows = duckdb_rows(sf001, f"SELECT DISTINCT store_id, user_id FROM {visits._CV1}")
    stores = {s for s, _ in rows}
    by_rep = {}
    for s, u in rows:
        by_rep.setdefault(u, []).append(s)
    expected = _components(stores, [(g[0], x) for g in by_rep.values() for x in g[1:]])
    reps_of = {}
    for s, u in rows:
        reps_of.setdefault(expected[s][0], set()).add(u)
    got = {r.store_id: (r.territory_id, r.stores, r.reps) for r in graphs.build_rep_store_territories(spark, sf001).collect()}
    assert got == {s: (t, n, len(reps_of[t])) for s, (t, n) in expected.items()}


def test_components_on_a_long_chain(spark):
    # A path 1-2-...-200 plus an isolated node: one label per component, whatever the diameter.
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)], "src bigint, dst bigint")
    nodes = spark.createDataFrame([(i,) for i in range(1, 202)], "node bigint")
    from shelfsight.operators.graph import connected_components

    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert got == {**{i: 1 for i in range(1, 201)}, 201: 201}
