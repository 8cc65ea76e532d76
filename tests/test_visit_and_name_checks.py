"""Implausible visits, suggested library objects, route orders and dashboard tables."""

from __future__ import annotations

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfsight.plans import plausibility, route_order, star, suggestions
from shelfsight.sources import read_table
from tests.helpers import assert_same_rows

CASES = [
    (plausibility.build_implausible_visits, plausibility.IMPLAUSIBLE_VISITS_SQL),
    (suggestions.build_library_match_suggestions, suggestions.LIBRARY_MATCH_SUGGESTIONS_SQL),
    (star.build_dashboard_star_tables, star.DASHBOARD_STAR_TABLES_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[b.__name__ for b, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, build, sql):
    root = request.getfixturevalue(folder)
    assert assert_same_rows(build(spark, root), root, sql) > 0


# --- cases on small rows made up for the tests --------------------------------------

def _visits(spark, rows):
    """Visits of (visit, store, rep, start and end in minutes of one day)."""
    at = lambda c: f"timestamp_seconds(1767225600 + {c} * 60)"
    return spark.createDataFrame(rows, "visit_id bigint, store_id bigint, user_id bigint, a int, b int").selectExpr(
        "visit_id", "store_id", "user_id", f"{at('a')} AS created_at_ts", f"{at('b')} AS completed_at_ts")


def test_all_earlier_visits_count_and_borders_are_exact(spark):
    # One degree of latitude is 111.19 km: 55.6 minutes at 120 km/h.
    stores = spark.createDataFrame([(1, 10.0, 20.0), (2, 11.0, 20.0), (3, 0.0, 0.0)], "store_id bigint, lat double, lon double")
    visits = _visits(spark, [
        (1, 1, 7, 0, 500), (2, 3, 7, 10, 20), (3, 1, 7, 30, 40), (4, 2, 7, 499, 510),  # visit 1 lasts into 2 and 4
        (5, 1, 8, 0, None), (6, 2, 8, 55, 50), (7, 1, 8, 111, 112), (8, 3, 8, 112, 113),  # no end, and an end before the start
        (9, 1, 9, 0, 10), (10, 2, 9, 0, 10), (11, 2, 9, 10, 10),
        (12, 1, 6, 0, 1440 * 3), (13, 2, 6, 1440 * 3 - 1, None), (14, 2, 6, 1440 * 3 + 55, None), (15, 2, 6, 1440 * 3 + 56, None)])
    found = {(r.visit_id, r.earlier_visit_id, r.reason) for r in plausibility.conflicting_visits(visits.union(visits), stores).collect()}
    assert found == {(2, 1, "overlap"), (4, 1, "overlap"), (6, 5, "too_fast"), (10, 9, "overlap"), (11, 9, "too_fast"),
                     (13, 12, "overlap"), (14, 12, "too_fast")}
    assert plausibility.conflicting_visits(visits, stores.limit(0)).where("reason = 'too_fast'").isEmpty()
    assert plausibility.conflicting_visits(visits.limit(0), stores).isEmpty()


def test_a_reused_photo_names_the_first_visit_that_shows_it(spark):
    visits = _visits(spark, [(3, 1, 7, 0, 1), (1, 1, 7, 5, 6), (2, 2, 8, 5, 6), (4, 2, 8, 9, 9)])
    rows = [(3, "u", True), (1, "u", True), (1, "u", True), (2, "u", None), (2, "w", True), (1, "w", True), (4, None, True), (3, None, True), (4, "U", True), (99, "w", True)]
    images = spark.createDataFrame(rows, "visit_id bigint, original_url string, is_active boolean")
    found = sorted((r.visit_id, r.earlier_visit_id, r.user_id) for r in plausibility.reused_photos(visits, images).collect())
    assert found == [(1, 3, 7), (2, 1, 8)]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_a_search_through_all(spark):
    words = ["".join(w) for n in (1, 2, 3) for w in product("abñ", repeat=n)]
    known = words[::3] + ["colauva500mlpet", "colauva600mlpet", "limon1lretornable", "x" * 30]
    wanted = words[::2] + ["colauva500pet", "colauva700mlpet", "zzzzzzzz", "limn1lretornables", "9", "y" * 60, "petml500uvacola"]
    frame = lambda texts, name: spark.createDataFrame([(t,) for t in texts], f"{name} string")
    found = {tuple(r) for r in suggestions.nearest_keys(frame(wanted, "wanted"), frame(known, "known")).collect()}
    distances = {w: {k: _edits(w, k) for k in known} for w in wanted}
    assert found == {(w, k, d) for w, of in distances.items() for k, d in of.items() if d == min(of.values())}


def test_names_are_compared_by_their_keys(spark):
    products = spark.createDataFrame([(1, "Piña_1L"), (2, "exact"), (3, None), (4, " - "), (5, "EXACT")], "prod_id bigint, train_name string")
    objects = spark.createDataFrame([(10, "pina 1l"), (11, "PINA-1L"), (12, "exact"), (13, None), (14, "...")], "library_object_id bigint, name string")
    found = sorted(map(tuple, suggestions.library_match_suggestions(products, objects).collect()))
    assert found == [(1, "Piña_1L", 10, "pina 1l", 0), (1, "Piña_1L", 11, "PINA-1L", 0), (5, "EXACT", 12, "exact", 0)]
    assert suggestions.library_match_suggestions(products, objects.limit(0)).isEmpty()


def _km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


def _length(path):
    return sum(map(_km, path, path[1:]))


def _assert_short(path):
    """No reversed run and no moved stop saves more than a metre."""
    least = _length(path) - 0.001
    for i in range(len(path)):
        rest = path[:i] + path[i + 1 :]
        assert all(_length(rest[:k] + [path[i]] + rest[k:]) >= least for k in range(len(path)))
        assert all(_length(path[:i] + path[i : j + 1][::-1] + path[j + 1 :]) >= least for j in range(i + 1, len(path)))


def test_routes_of_the_data_are_short(spark, sf001):
    positions = {r.store_id: (r.lat, r.lon) for r in spark.read.parquet(f"{sf001}/stores.parquet").collect()}
    routes = {}
    for r in route_order.build_rep_route_plan(spark, sf001).orderBy("user_id", F.col("stop").asc_nulls_last()).collect():
        routes.setdefault(r.user_id, []).append(r)
    assert routes
    for stops in routes.values():
        located = [r for r in stops if r.stop is not None]
        assert [r.stop for r in located] == list(range(1, len(located) + 1))
        path = [positions[r.store_id] for r in located]
        assert [r.leg_km for r in located] == pytest.approx([0.0, *map(_km, path, path[1:])][: len(located)], abs=1e-6)
        _assert_short(path)


def test_routes_with_few_or_unusable_stores(spark):
    stores = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 3.0), (4, 1.0, 2.0), (5, 0.0, 0.0)], "store_id bigint, lat double, lon double")
    routes = spark.createDataFrame([(7, s) for s in (3, 1, 4, 2, 5, 99, 3)] + [(8, 5), (9, 1), (6, 1), (6, 3)], "user_id bigint, store_id bigint")
    plan = {(r.user_id, r.store_id): (r.stop, r.leg_km) for r in route_order.rep_route_plan(routes, stores).collect()}
    assert len(plan) == 10
    assert plan[7, 5] == plan[7, 99] == plan[8, 5] == (None, None)
    assert plan[9, 1] == (1, 0.0)
    assert sum(km for (rep, _), (_, km) in plan.items() if rep == 7 and km) == pytest.approx(_km((1, 1), (1, 2)) + _km((1, 2), (1, 3)))
    assert route_order.rep_route_plan(routes.limit(0), stores).isEmpty()


def test_keys_that_only_facts_use_get_a_row(spark):
    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "user_id bigint, fullname string")
    facts = [spark.createDataFrame([(k,) for k in keys], "user_id bigint") for keys in ((1, 3, 3), (3, 4))]
    rows = sorted(map(tuple, star.complete_dimension(source, "user_id", facts).select("user_id", "fullname", "listed").collect()))
    assert rows == [(1, "a", True), (2, "b", True), (3, None, False), (4, None, False)]


def test_missing_dimension_rows_are_reported_and_reruns_change_nothing(spark, sf0001):
    first = sorted(map(tuple, star.build_dashboard_star_tables(spark, sf0001, "star_case").collect()))
    assert sorted(map(tuple, star.build_dashboard_star_tables(spark, sf0001, "star_case").collect())) == first
    tables = {name: read_table(spark, f"star_case.{name}") for name, _, _ in first}
    with pytest.raises(star.MissingDimensionRow, match="store_id"):
        star.check_keys(tables, tables | {"shops": tables["shops"].limit(1)})
