"""Reports on stores, travel and availability, compared with reference SQL."""

from __future__ import annotations

import pytest

from shelfsight.plans import availability, landing, stores, travel
from tests.helpers import assert_same_rows

CASES = [
    (stores.build_store_duplicate_groups, stores.STORE_DUPLICATE_GROUPS_SQL),
    (stores.build_store_assortment_gaps, stores.STORE_ASSORTMENT_GAPS_SQL),
    (stores.build_sales_area_scorecard, stores.SALES_AREA_SCORECARD_SQL),
    (travel.build_rep_daily_travel, travel.REP_DAILY_TRAVEL_SQL),
    (travel.build_route_visit_coverage, travel.ROUTE_VISIT_COVERAGE_SQL),
    (availability.build_planogram_compliance, availability.PLANOGRAM_COMPLIANCE_SQL),
    (availability.build_missing_product_alerts, availability.MISSING_PRODUCT_ALERTS_SQL),
    (availability.build_facing_answer_audit, availability.FACING_ANSWER_AUDIT_SQL),
    (landing.land_raw_tables, landing.LANDED_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[b.__name__ for b, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, build, sql):
    root = request.getfixturevalue(folder)
    assert assert_same_rows(build(spark, root), root, sql) > 0


# --- cases on small rows made up for the tests --------------------------------------

STORE = "store_id bigint, nomcli string, lat double, lon double, is_active boolean"
#: Degrees of latitude for one metre.
METRE = 1 / 111_194.93


def _groups(spark, rows):
    found = stores.store_duplicate_groups(spark.createDataFrame([(*r, None) for r in rows], STORE)).collect()
    return {r.store_id: (r.group_id, r.group_size) for r in found}


def test_shops_are_the_same_by_name_and_place(spark):
    names = [(1, "Tienda La Ñusta #2", 19.0, -99.0), (2, "TIENDA  la nusta 2", 19.0 + 90 * METRE, -99.0),
             (3, "tienda la ñusta (2)", 19.0 + 180 * METRE, -99.0), (4, "La Ñusta 2", 19.0, -99.0),
             (5, "Tienda la Ñusta 2", 19.0 + 290 * METRE, -99.0)]
    unusable = [(6, "x", 0.0, 0.0), (7, "x", 0.0, 0.0), (8, "x", None, 1.0), (9, "x", -99.0, 19.0), (10, "x", -99.0, 19.0),
                (11, " - ", 5.0, 5.0), (12, "", 5.0, 5.0), (13, None, 5.0, 5.0), (14, None, 5.0, 5.0)]
    repeated = [names[0], (20, "copy", 7.0, 7.0), (20, "copy", 7.0, 7.0)]
    assert _groups(spark, names + unusable + repeated) == {i: (1, 3) for i in (1, 2, 3)}


def test_shops_near_each_other_are_found_across_every_cell_border(spark):
    rows, expected = [], {}
    places = [(19 + i * 0.00037, -99 + i * 0.00041) for i in range(60)] + [(0.0, 180.0), (89.9999, 10.0), (-45.0, 90.0), (0.00001, 0.0)]
    for i, (lat, lon) in enumerate(places):
        # 99 metres along the meridian are the same shop, 101 metres are not.
        rows += [(10 * i + 1, f"s{i}", lat, lon), (10 * i + 2, f"s{i}", lat - 99 * METRE, lon), (10 * i + 3, f"s{i}", lat - 200.5 * METRE, lon)]
        expected |= {10 * i + k: (10 * i + 1, 2) for k in (1, 2)}
    rows += [(9001, "line", 0.0, 180.0), (9002, "line", 0.0, -180 + 80 * METRE)]
    assert _groups(spark, rows) == expected | {9001: (9001, 2), 9002: (9001, 2)}


def test_a_chain_makes_no_pairs_of_all_its_shops(spark):
    chain = spark.range(10_000).selectExpr("id AS store_id", "'chain' AS nomcli", "10 + (id div 100) * 0.01 AS lat", "20 + (id % 100) * 0.01 AS lon")
    same_place = spark.range(10_000, 20_000).selectExpr("id AS store_id", "'chain' AS nomcli", "50D AS lat", "50D AS lon")
    links = stores.same_shop_links(chain.unionByName(same_place))
    assert links.count() == 9_999
    assert links.where("dst != 10000").count() == 0



def _visits(spark, rows):
    """Visits of (visit, store, rep, day of January 2026)."""
    return spark.createDataFrame(rows, "visit_id bigint, store_id bigint, user_id bigint, day int").selectExpr(
        "visit_id", "store_id", "user_id", "timestamp_seconds(1767225600 + (day - 1) * 86400) AS created_at_ts")


def _photos(spark, visits):
    """One recognized photo of each visit; photo, event and visit have the same number."""
    images = spark.createDataFrame([(v, v, v, True) for v in visits], "img_id bigint, visit_id bigint, recognition_id bigint, is_active boolean")
    return images, images.selectExpr("recognition_id", "recognition_id AS event_id", "true AS is_approved")


def test_unplaced_visits_join_their_neighbours(spark):
    visits = _visits(spark, [(1, 1, 7, 1), (2, 2, 7, 1), (3, 3, 7, 1), (3, 3, 7, 1), (4, 9, 7, 1), (5, 2, 7, 2)])
    places = spark.createDataFrame([(1, "", 10.0, 10.0, True), (2, "", None, 10.0, True), (3, "", 11.0, 10.0, False)], STORE)
    rows = {r.local_day.day: (r.visits, r.located_visits, round(r.travel_km, 1)) for r in travel.rep_daily_travel(visits, places).collect()}
    assert rows == {1: (4, 2, 111.2), 2: (1, 0, 0.0)}


def test_weeks_without_visits_count_for_coverage(spark):
    visits = _visits(spark, [(1, 1, 7, 5), (2, 5, 7, 5), (3, 1, 8, 20)])
    routes = spark.createDataFrame([(7, 1), (7, 1), (7, 2), (9, 3)], "user_id bigint, store_id bigint")
    rows = sorted((r.user_id, r.week_start.day, r.routed_stores, r.visited_stores, r.coverage) for r in travel.route_visit_coverage(routes, visits).collect())
    assert rows == [(7, 5, 2, 1, 0.5), (7, 12, 2, 0, 0.0), (7, 19, 2, 0, 0.0), (9, 5, 1, 0, 0.0), (9, 12, 1, 0, 0.0), (9, 19, 1, 0, 0.0)]


def test_alerts_repeat_until_the_object_returns(spark):
    visits = _visits(spark, [(w, 1, 7, 5 + 7 * (w - 1)) for w in (1, 2, 3, 5, 6)])
    inferences = spark.createDataFrame([(1, 1, 50), (2, 5, 50), (3, 2, None), (4, 2, 51)], "inference_id bigint, recognition_id bigint, library_object_id bigint")
    rows = availability.missing_product_alerts(visits, *_photos(spark, (1, 2, 3, 5, 6)), inferences).collect()
    week = lambda d: (d - rows[0].last_seen_week.replace(month=1, day=5)).days // 7 + 1
    assert sorted((r.library_object_id, week(r.week_start), week(r.last_seen_week)) for r in rows) == [
        (50, 2, 1), (50, 3, 1), (50, 6, 5), (51, 3, 2), (51, 5, 2), (51, 6, 2)]


def test_facings_count_up_to_the_plan_on_their_own_row(spark):
    box = '{"height":10,"width":5,"x_max":%d,"x_min":%d,"y_max":%d,"y_min":%d}'
    at = lambda x, row: box % (x + 5, x, 100 * row + 10, 100 * row)
    boxes = [(1, 1, 50, 0.5, at(0, 0)), (2, 1, 50, 0.5, at(10, 0)), (3, 1, 50, 0.5, at(20, 0)), (4, 1, 51, 0.5, at(0, 1)), (4, 1, 51, 0.5, at(0, 1)), (5, 1, 52, 0.5, at(9, 1))]
    inferences = spark.createDataFrame(boxes, "inference_id bigint, recognition_id bigint, library_object_id bigint, score double, bounding_box string")
    # Two facings of 50 above; 51 is planned twice below; 52 is planned above but stands below.
    plan = [(1, 1, 0, 1, 50), (2, 1, 0, 2, 50), (2, 1, 0, 2, 50), (3, 1, 1, 1, 51), (4, 1, 1, 2, 51), (5, 1, 0, 3, 52), (6, 1, 0, 4, None)]
    planograms = spark.createDataFrame(plan, "slot_id bigint, store_id bigint, shelf_row int, shelf_position int, library_object_id bigint")
    visits = _visits(spark, [(1, 1, 7, 1), (2, 1, 7, 2), (3, 2, 7, 2)])
    rows = availability.planogram_compliance(visits, *_photos(spark, (1, 2, 3)), inferences, planograms).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 5, 3, 0.6), (2, 1, 5, 0, 0.0)]


def test_gaps_follow_the_peer_group(spark):
    shops = spark.createDataFrame([(1, None, "A"), (2, None, "A"), (3, None, "A"), (3, None, "A"), (4, "Bar", "A"), (5, None, "A")],
                                  "store_id bigint, business_type string, size_1 string")
    visits = _visits(spark, [(s, s, 7, 1) for s in (1, 2, 3, 4)])
    shows = {1: (50,), 2: (50, 51, 52), 3: (52, 51, None), 4: (60,)}
    inferences = spark.createDataFrame([(10 * s + i, s, o) for s, objects in shows.items() for i, o in enumerate(objects)],
                                       "inference_id bigint, recognition_id bigint, library_object_id bigint")
    gaps = lambda top: sorted(map(tuple, stores.store_assortment_gaps(shops, visits, *_photos(spark, shows), inferences, top).collect()))
    assert gaps(10) == [(1, 51, 2, 2, 1.0, 1), (1, 52, 2, 2, 1.0, 2), (3, 50, 2, 2, 1.0, 1)]
    assert gaps(1) == [(1, 51, 2, 2, 1.0, 1), (3, 50, 2, 2, 1.0, 1)]


def test_a_refresh_from_landed_tables_equals_one_from_files(spark, odd):
    from shelfsight.plans import refresh
    from shelfsight.sources import read_table
    from shelfsight.sources.raw import RawTables
    from shelfsight.sources.sinks import overwrite_table

    first = landing.land_raw_tables(spark, odd, "land_app", "land_seen").collect()
    # A table that a stopped run left with other rows is replaced.
    overwrite_table(spark.range(3), "land_app.users")
    assert sorted(landing.land_raw_tables(spark, odd, "land_app", "land_seen").collect()) == sorted(first)
    landed = refresh.refresh_all(landing.landed_tables(spark, "land_app", "land_seen"), "from_landed")
    for name, table in refresh.refresh_all(RawTables.from_folder(spark, odd), "from_files").items():
        a, b = read_table(spark, table), read_table(spark, landed[name])
        assert a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
