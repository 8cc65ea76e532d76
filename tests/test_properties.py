"""Properties: brute-force agreement of row picking, and results independent of input order."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfsight.operators import SortKey, first_per_key
from shelfsight.plans import answers
from shelfsight.sources.raw import RawTables


def test_latest_pick_matches_brute_force(spark):
    rng = random.Random(17)
    base = dt.datetime(2026, 1, 5)
    rows = []
    for i in range(600):
        key = rng.choice([None, 1, 2, 3, 4])
        when = None if rng.random() < 0.2 else base + dt.timedelta(minutes=rng.randint(0, 5))  # many ties
        rows.append((key, when, rng.randint(1, 40), rng.choice([None, "a", "b"])))
    df = spark.createDataFrame(rows, "k int, t timestamp, id int, tag string")
    order = [SortKey("t", descending=True, nulls_last=True), SortKey("id", descending=True, nulls_last=True)]
    got = {r.k: tuple(r) for r in first_per_key(df, ["k"], order).collect()}

    def rank(r):
        # NULL times last, then greatest id; remaining ties broken by the smallest remaining values.
        return (r[1] is None, -(r[1].timestamp() if r[1] else 0), -r[2], (r[3] is not None, r[3] or ""))

    expected = {}
    for r in rows:
        if r[0] not in expected or rank(r) < rank(expected[r[0]]):
            expected[r[0]] = r
    assert got == expected


def test_reconciliation_ignores_input_order_and_partitioning(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    shuffled = {
        name: raw[name].orderBy(F.rand(5)).repartition(7)
        for name in ("visits", "users", "questions", "tasks", "automatic_responses", "responses")
    }
    a = answers.AnswerInputs(raw).reconciled()
    b = answers.AnswerInputs(RawTables.from_frames(spark, shuffled)).reconciled()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    from shelfsight.plans import curated, visits

    raw = RawTables.from_folder(spark, odd)

    def snapshot():
        cv = curated.curated_visits(raw["visits"], raw["users"])
        times = cv.select("visit_id", F.unix_micros("created_at_ts").alias("s"), F.unix_micros("completed_at_ts").alias("e"), "duration_min")
        daily = visits.rep_daily_visit_summary(cv).select("user_id", F.unix_date("local_day").alias("d"), "visits")
        return sorted(map(tuple, times.collect()), key=str), sorted(map(tuple, daily.collect()), key=str)

    before = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
