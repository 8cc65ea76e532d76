"""Full refresh, publishing, upserts and merges: round trips, reruns and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfsight.plans import answers, curated, incremental, refresh
from shelfsight.sources import read_table
from shelfsight.sources.raw import RawTables
from shelfsight.sources.sinks import overwrite_table
from tests.helpers import assert_same_rows


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_writes_every_table_and_a_rerun_changes_nothing(spark, odd):
    first = refresh.refresh_all(RawTables.from_folder(spark, odd), namespace="refresh_a")
    counts = refresh.refresh_curated_tables(spark, odd, namespace="refresh_b")
    assert set(first) == {"visits", "users", "questions", "products", "images", "recognitions", "responses", "stores", "routes"}
    assert_same_rows(counts, odd, refresh.REFRESH_ROW_COUNTS_SQL)
    for name in first:
        _same(read_table(spark, f"refresh_a.{name}"), read_table(spark, f"refresh_b.{name}"))
    again = refresh.refresh_all(RawTables.from_folder(spark, odd), namespace="refresh_a")
    for name in again:
        _same(read_table(spark, f"refresh_a.{name}"), read_table(spark, f"refresh_b.{name}"))
    assert read_table(spark, "refresh_a.responses").columns == list(answers.RECONCILED_COLUMNS)


def _split(df, share=0.6):
    positioned = df.withColumn("_p", F.monotonically_increasing_id()).checkpoint(eager=True)
    cut = positioned.agg(F.percentile_approx("_p", share)).first()[0]
    return positioned.where(F.col("_p") <= cut).drop("_p"), positioned.where(F.col("_p") > cut).drop("_p")


def test_upsert_visits_matches_a_full_build_and_replays_cleanly(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    earlier, later = _split(raw["visits"])
    table = incremental.visits_table(spark, os.path.join(tempfile.mkdtemp(), "visits"), buckets=4)
    incremental.initial_visits(table, curated.curated_visits(earlier, raw["users"]))
    incremental.upsert_curated_visits(table, later, raw["users"])
    expected = curated.curated_visits(raw["visits"], raw["users"]).distinct()
    _same(table.read(), expected)
    incremental.upsert_curated_visits(table, later, raw["users"])
    _same(table.read(), expected)


def test_upsert_deletes_a_deactivated_visit(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    table = incremental.visits_table(spark, os.path.join(tempfile.mkdtemp(), "visits"), buckets=2)
    visits = raw["visits"]
    incremental.initial_visits(table, curated.curated_visits(visits, raw["users"]))
    victim = table.read().select("visit_id").first().visit_id
    gone = visits.where(F.col("visit_id") == victim).withColumn("is_active", F.lit(False))
    incremental.upsert_curated_visits(table, gone, raw["users"])
    assert table.read().where(F.col("visit_id") == victim).count() == 0
    assert table.read().count() == curated.curated_visits(visits, raw["users"]).distinct().where(
        F.col("visit_id") != victim).count()


def test_answer_merge_matches_a_full_build_and_replays_cleanly(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    names = ("automatic_responses", "responses", "visits")
    halves = {n: _split(raw[n]) for n in names}
    history = {n: halves[n][0] for n in names}
    batch = {n: halves[n][1] for n in names}
    earlier = RawTables.from_frames(spark, {**{n: raw[n] for n in ("users", "questions", "tasks")}, **history})
    table = incremental.answers_table(spark, os.path.join(tempfile.mkdtemp(), "answers"), buckets=4)
    incremental.initial_answers(table, answers.AnswerInputs(earlier).reconciled())
    merged = incremental.merge_answers(table, history, batch, raw["questions"], raw["tasks"], raw["users"])
    expected = answers.AnswerInputs(raw).reconciled()
    _same(merged, expected)
    again = incremental.merge_answers(table, history, batch, raw["questions"], raw["tasks"], raw["users"])
    _same(again, expected)


def test_refresh_job_entry_point(spark, odd, capsys):
    refresh.main(["--source-root", odd, "--namespace", "refresh_cli"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"visits", "users", "questions", "products", "images", "recognitions", "responses", "stores", "routes"}
    assert int(printed["responses"]) == read_table(spark, "refresh_cli.responses").count()


def test_refresh_includes_stores_and_routes_when_present(spark, odd):
    from shelfsight.sources.schemas import raw_schema

    raw = RawTables.from_folder(spark, odd)
    # Store and route rows made up for the test.
    stores = spark.createDataFrame(
        [(1, "C1", "TIENDA UNO", "col", "giro", "jefe", "cedi", "T1", "T2", 2, "GC", "GV", 1.0, 2.0, True),
         (2, "C2", "tienda dos", "col", "giro", "jefe", "cedi", "T1", "T2", 2, "GC", "GV", 1.0, 2.0, None)],
        raw_schema("stores"),
    )
    rep = raw["users"].where(F.col("role") == 2).select("user_id").first().user_id
    routes = spark.createDataFrame([(10, 1, rep, True), (11, 2, rep, False)], raw_schema("routes"))
    frames = {name: raw[name] for name in (
        "users", "visits", "tasks", "questions", "library_objects", "products", "products_questions",
        "images", "recognitions", "inferences", "automatic_responses", "responses")}
    written = refresh.refresh_all(
        RawTables.from_frames(spark, {**frames, "stores": stores, "routes": routes}), namespace="refresh_full"
    )
    assert {"stores", "routes"} <= set(written)
    assert [r.client_name for r in read_table(spark, written["stores"]).collect()] == ["Tienda Uno"]
    assert [tuple(r) for r in read_table(spark, written["routes"]).collect()] == [(rep, 10, 1)]


def test_a_table_replaces_files_its_catalog_does_not_know(spark):
    """As a stopped write, or a catalog that ended with its session, leaves them."""
    first, second = spark.range(5), spark.range(3).selectExpr("id", "'new' AS name")
    overwrite_table(first, "leftover_test.things")
    spark.sql("DROP TABLE leftover_test.things")  # the files of a table with a named folder stay
    for _ in range(2):
        overwrite_table(second, "leftover_test.things")
        assert sorted(map(tuple, spark.table("leftover_test.things").collect())) == [(0, "new"), (1, "new"), (2, "new")]


def test_raw_tables_from_two_namespaces(spark, odd):
    folder = RawTables.from_folder(spark, odd)
    for table, namespace in (("visits", "two_namespaces_app"), ("inferences", "two_namespaces_vision")):
        overwrite_table(folder[table], f"{namespace}.{table}")
    raw = RawTables.from_catalog(spark, "two_namespaces_app", {"inferences": "two_namespaces_vision"})
    assert raw["visits"].count() == folder["visits"].count()
    assert raw["inferences"].count() == folder["inferences"].count()
    assert not raw.has("stores")
