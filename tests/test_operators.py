"""Small hand-worked cases for the column helpers and generic operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfsight.functions import (
    classify_by_keyword,
    default_if_blank,
    minutes_between,
    parse_box,
    shift_hours,
    split_fields,
    title_case,
)
from shelfsight.operators import SortKey, align_sources, first_per_key, latest_per_key
from shelfsight.plans import curated
from shelfsight.sources import SchemaMismatch, overwrite_table, read_table, scan_raw_table
from shelfsight.sources.sinks import SchemaChanged


def _one(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_title_case(spark):
    # Names made up for the test.
    df = _one(spark, ["JOSÉ ÑAÑEZ", "o'neil ana-maría", "s.a. de c.v.", "  two  spaces ", None])
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["José Ñañez", "O'neil Ana-maría", "S.a. De C.v.", "  Two  Spaces ", None]
    twice = df.select(title_case(title_case("s"))).collect()
    assert [r[0] for r in twice] == got


def test_presentation_keywords(spark):
    rules = (("familiar", "Familiares"), ("personal", "Personales"))
    df = _one(spark, ["Envase PERSONAL o familiar", "personales", "otro", None])
    assert [r[0] for r in df.select(classify_by_keyword("s", rules)).collect()] == [
        "Familiares", "Personales", None, None
    ]


def test_blank_default(spark):
    df = _one(spark, [None, "", "  ", "\t", " x "])
    assert [r[0] for r in df.select(default_if_blank("s", "Mixto")).collect()] == [
        "Mixto", "Mixto", "Mixto", "\t", " x "
    ]


def test_split_fields(spark):
    df = _one(spark, ["a,b,c", "a, b", "a,", "a", "", None])
    rows = df.select(split_fields("s", ",", 0), split_fields("s", ",", 1)).collect()
    assert [tuple(r) for r in rows] == [("a", "b"), ("a", " b"), ("a", ""), ("a", None), ("", None), (None, None)]


def test_time_helpers(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(t(2024, 3, 1, 3), t(2024, 3, 1, 3, 1, 30)),
         (t(2024, 3, 1, 10, 0, 0, 900000), t(2024, 3, 1, 10, 0, 1, 100000)),
         (t(2024, 3, 1, 10, 1), t(2024, 3, 1, 10)),
         (t(2024, 3, 1, 10), None)],
        "a timestamp, b timestamp",
    )
    rows = df.select(shift_hours(F.col("a"), 6).alias("s"), minutes_between(F.col("a"), F.col("b")).alias("m")).collect()
    assert rows[0].s == t(2024, 2, 29, 21)
    assert [r.m for r in rows] == [1.5, pytest.approx(1 / 60), -1.0, None]


def test_parse_box(spark):
    # Box texts made up for the test, one deliberately broken.
    df = _one(spark, ['{"height":1}', '{"height":"1.5","width":2}', "nope"])
    rows = df.select(parse_box(F.col("s")).alias("b")).select("b.height", "b.width", "b.x_min").collect()
    assert [tuple(r) for r in rows] == [(1.0, None, None), (None, 2.0, None), (None, None, None)]


def test_first_per_key_is_deterministic_and_skew_safe(spark):
    # One NULL key holds most rows; the pick must not depend on partitioning.
    rows = [(None, i, f"u{i % 7}") for i in range(500)] + [("k", 5, "b"), ("k", 5, "a"), ("k", 3, None)]
    df = spark.createDataFrame(rows, "key string, n int, tag string")
    order = [SortKey("n", descending=True, nulls_last=True), SortKey("tag", nulls_last=True)]
    a = {r.key: (r.n, r.tag) for r in first_per_key(df, ["key"], order).collect()}
    b = {r.key: (r.n, r.tag) for r in first_per_key(df.repartition(7), ["key"], order).collect()}
    assert a == b == {None: (499, "u2"), "k": (5, "a")}
    plan = first_per_key(df, ["key"], order)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_latest_per_key_ranks_null_times_last(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, 1, None), (2, 1, t), (3, 1, t), (4, 2, None), (5, 2, None)],
        "resp_id bigint, k bigint, created_at timestamp",
    )
    got = {r.k: r.resp_id for r in latest_per_key(df, ["k"], "created_at", "resp_id").collect()}
    assert got == {1: 3, 2: 5}


def test_align_sources_both_plans_agree(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k bigint, lv string")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "k bigint, rv string")
    full = align_sources(left, right, ["k"])
    split = align_sources(left, right, ["k"], right_unique=True)
    expected = {(1, "a", "x"), (1, "b", "x"), (2, "c", None), (3, None, "y")}
    assert {tuple(r) for r in full.collect()} == expected == {tuple(r) for r in split.collect()}


def test_products_cases(spark):
    products = spark.createDataFrame(
        [(1, "P uno", "lib_a"), (2, "P dos", "LIB_A"), (3, "P tres", "lib_b"), (4, "P cuatro", "lib_a")],
        "prod_id bigint, display_name string, train_name string",
    )
    library = spark.createDataFrame([(10, "lib_a"), (11, "lib_b"), (12, "lib_b")], "library_object_id bigint, name string")
    bridge = spark.createDataFrame([(1, 100), (2, 100), (3, 100)], "prod_id bigint, question_id bigint")
    questions = spark.createDataFrame(
        [(100, 1, "Frentes familiares", "c", "L1", "Number", True)],
        "question_id bigint, task_id bigint, question_text string, question_category string, "
        "question_level string, question_type string, is_active boolean",
    )
    tasks = spark.createDataFrame([(1, "Anaquel")], "task_id bigint, task_name string")
    got = curated.curated_products(products, library, bridge, curated.curated_questions(questions, tasks)).collect()
    by_prod = {}
    for r in got:
        by_prod.setdefault(r.prod_id, []).append(r.library_object_id)
    # No active question: no row; unmatched name: NULL object; two matches: two rows.
    assert {k: sorted(v, key=lambda x: (x is None, x)) for k, v in by_prod.items()} == {1: [10], 2: [None], 3: [11, 12]}
    assert 4 not in by_prod and {r.presentation for r in got} == {"Familiares"}


def test_curated_images_keeps_first_image_per_url(spark):
    images = spark.createDataFrame(
        [(1, 7, "u", "s", "L1,c", 50, True), (2, 7, "u", "s", "L1,c", 51, True),
         (3, 7, None, "s", None, None, True), (4, 7, None, "s", None, None, True)],
        "img_id bigint, visit_id bigint, original_url string, subscene_type string, schema string, "
        "recognition_id bigint, is_active boolean",
    )
    recognitions = spark.createDataFrame([(9, 50, "p", True)], "recognition_id bigint, event_id bigint, labeled_image_path string, is_approved boolean")
    visits = spark.createDataFrame([(7,)], "visit_id bigint")
    got = {r.img_id: r for r in curated.curated_images(images, recognitions, visits).collect()}
    assert set(got) == {1, 3} and got[1].labeled_url == "p" and got[1].scene_category == "c"


def test_scan_rejects_a_changed_column_type(spark, tmp_path):
    path = tmp_path / "raw"
    spark.createDataFrame([(1, "x")], "task_id string, task_name string").write.parquet(str(path / "tasks.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_raw_table(spark, "tasks", root=str(path))
    spark.createDataFrame([("x",)], "task_name string").write.mode("overwrite").parquet(str(path / "tasks.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_raw_table(spark, "tasks", root=str(path))


def test_overwrite_replaces_rows_and_schema(spark):
    target = "shelfsight_test.overwrite_case"
    overwrite_table(spark.createDataFrame([(1, "a")], "x bigint, y string"), target)
    name = overwrite_table(spark.createDataFrame([(2.5,), (3.5,)], "z double"), target)
    back = read_table(spark, name)
    assert back.columns == ["z"] and sorted(r.z for r in back.collect()) == [2.5, 3.5]
    with pytest.raises(SchemaChanged):
        overwrite_table(spark.createDataFrame([(1,)], "w bigint"), target, overwrite_schema=False)
    assert sorted(r.z for r in read_table(spark, target).collect()) == [2.5, 3.5]


def test_rename_and_title_case_stores(spark):
    from shelfsight.sources.schemas import raw_schema

    row = (1, "CB1", "TIENDA doña", "col. centro", "ABARROTES", "jefe uno", "cedi NORTE", "T1", "T2", 3, "GC", "GV", 1.0, 2.0, True)
    stores = spark.createDataFrame([row, (2, *row[1:-1], None)], raw_schema("stores"))
    got = curated.curated_stores(stores).collect()
    assert len(got) == 1
    assert got[0].asDict() == {
        "store_id": 1, "client_id": "CB1", "client_name": "Tienda Doña", "neighborhood": "Col. Centro",
        "business_type": "Abarrotes", "supervisor_name": "Jefe Uno", "cedi": "Cedi Norte", "size_1": "T1",
        "size_2": "T2", "doors": 3, "commercial_management": "GC", "sales_management": "GV",
        "latitude": 1.0, "longitude": 2.0,
    }


def test_routes_keep_the_role_cohort_whatever_its_activity(spark):
    users = spark.createDataFrame(
        [(1, "a", "x", 2, False), (2, "b", "y", 1, True)],
        "user_id bigint, identification string, fullname string, role int, is_active boolean",
    )
    routes = spark.createDataFrame([(10, 5, 1, True), (11, 5, 2, True), (12, 6, 1, None)], "route_id bigint, store_id bigint, user_id bigint, is_active boolean")
    got = curated.curated_routes(routes, users)
    assert got.columns == ["user_id", "route_id", "store_id"] and [tuple(r) for r in got.collect()] == [(1, 10, 5)]


def test_work_sessions_split_strictly_above_the_gap(spark):
    from shelfsight.plans import visits as v

    t0 = dt.datetime(2026, 3, 2, 8)
    gap = dt.timedelta(minutes=90)
    starts = [
        (1, 1, t0),
        (2, 1, t0 + gap),  # exactly the gap: same session
        (3, 1, t0 + 2 * gap + dt.timedelta(microseconds=1)),  # just over: a new session
        (4, 1, t0 + 2 * gap + dt.timedelta(minutes=30)),
        (5, 2, t0),
    ]
    df = spark.createDataFrame(
        [(vid, 10, uid, ts, None, 1.0, True) for vid, uid, ts in starts],
        "visit_id bigint, store_id bigint, user_id bigint, created_at_ts timestamp, completed_at_ts timestamp, "
        "duration_min double, visit_completed boolean",
    )
    got = sorted(tuple(r) for r in v.rep_workday_sessions(df).collect())
    assert got == [
        (1, 0, t0, t0 + gap, 2),
        (1, 1, t0 + 2 * gap + dt.timedelta(microseconds=1), t0 + 2 * gap + dt.timedelta(minutes=30), 2),
        (2, 0, t0, t0, 1),
    ]
