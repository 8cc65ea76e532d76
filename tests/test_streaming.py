"""Streaming jobs reach the batch result, including across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfsight import streaming
from shelfsight.plans import answers, curated, shelf, visits
from shelfsight.sources.keyed import BatchLog, KeyedTable
from shelfsight.sources.raw import RawTables


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"shelfsight-{name}-")


def _land(df, folder, chunks):
    """Write ``df`` as ``chunks`` files, one write after the other, split by a stable row order."""
    # Fix the row order once, so every chunk sees the same numbering.
    ordered = df.withColumn("_p", F.monotonically_increasing_id()).checkpoint(eager=True)
    n = ordered.count()
    ids = [r._p for r in ordered.select("_p").orderBy("_p").collect()]
    size = max(1, -(-n // chunks))
    for i in range(0, n, size):
        lo, hi = ids[i], ids[min(i + size, n) - 1]
        ordered.where(F.col("_p").between(lo, hi)).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_answers_survive_a_restart(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    landing, cp = os.path.join(_fresh("landing"), "in"), _fresh("cp")
    target = KeyedTable(spark, _fresh("latest"), ["visit_id", "question_id"], buckets=4)
    rows = raw["responses"].orderBy(F.rand(3))  # out of time order on purpose
    first, second = rows.randomSplit([0.5, 0.5], seed=5)
    _land(first, landing, 2)
    streaming.start_latest_user_answers(
        streaming.read_stream(spark, landing, "responses", 1), target, cp
    ).awaitTermination()
    _land(second, landing, 2)
    streaming.start_latest_user_answers(
        streaming.read_stream(spark, landing, "responses", 1), target, cp
    ).awaitTermination()
    _same(streaming.latest_user_answers_view(target, raw["questions"]),
          answers.latest_user_answers(raw["responses"], raw["questions"]))


def test_curated_visits_stream_drops_repeats(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    landing, out, cp = os.path.join(_fresh("landing"), "in"), os.path.join(_fresh("out"), "t"), _fresh("cp")
    _land(raw["visits"].unionByName(raw["visits"].limit(20)), landing, 3)
    streaming.start_curated_visits(
        streaming.read_stream(spark, landing, "visits", 1), raw["users"], out, cp
    ).awaitTermination()
    _same(spark.read.parquet(out), curated.curated_visits(raw["visits"], raw["users"]).distinct())


def test_rep_daily_counts_stream(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    landing, cp = os.path.join(_fresh("landing"), "in"), _fresh("cp")
    target = KeyedTable(spark, _fresh("daily"), ["user_id", "local_day"], buckets=4)
    _land(raw["visits"].orderBy(F.rand(11)), landing, 3)
    streaming.start_rep_daily_counts(
        streaming.read_stream(spark, landing, "visits", 1), raw["users"], target, cp
    ).awaitTermination()
    expected = visits.rep_daily_visit_summary(curated.curated_visits(raw["visits"], raw["users"]))
    got = target.read()
    assert got.count() == expected.count()
    joined = got.alias("g").join(expected.alias("e"), ["user_id", "local_day"])
    assert joined.count() == expected.count()
    assert joined.where(
        (F.col("g.visits") != F.col("e.visits")) | (F.col("g.completed") != F.col("e.completed"))
        | (F.abs(F.coalesce(F.col("g.total_minutes"), F.lit(0.0)) - F.coalesce(F.col("e.total_minutes"), F.lit(0.0))) > 1e-6)
    ).count() == 0


def test_shelf_layout_stream_revises_photos(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    landing, cp = os.path.join(_fresh("landing"), "in"), _fresh("cp")
    boxes = BatchLog(spark, _fresh("boxes"), ["recognition_id"], buckets=4)
    target = KeyedTable(spark, _fresh("layout"), ["recognition_id"], buckets=4)
    _land(raw["inferences"].orderBy(F.rand(2)), landing, 3)  # a photo's boxes span batches
    streaming.start_shelf_layout(
        streaming.read_stream(spark, landing, "inferences", 1), raw["recognitions"], boxes, target, cp
    ).awaitTermination()
    _same(target.read().select(*shelf.LAYOUT_COLUMNS), shelf.shelf_layout(raw["inferences"], raw["recognitions"]))


def test_reconciled_answers_stream(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    a_landing, u_landing = os.path.join(_fresh("a"), "in"), os.path.join(_fresh("u"), "in")
    log = BatchLog(spark, _fresh("log"), ["visit_id", "question_id"], buckets=4)
    target = KeyedTable(spark, _fresh("rec"), ["visit_id", "question_id"], buckets=4)
    _land(raw["automatic_responses"], a_landing, 2)
    _land(raw["responses"].orderBy(F.rand(4)), u_landing, 3)
    streaming.start_reconciled_answers(
        streaming.read_stream(spark, a_landing, "automatic_responses", 1),
        streaming.read_stream(spark, u_landing, "responses", 1),
        raw["questions"], raw["tasks"], raw["visits"], raw["users"], log, target, _fresh("cp"),
    ).awaitTermination()
    _same(target.read(), answers.AnswerInputs(raw).reconciled())


def test_shelf_layout_stream_resumes_after_a_stop(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    landing, cp = os.path.join(_fresh("landing"), "in"), _fresh("cp")
    boxes = BatchLog(spark, _fresh("boxes"), ["recognition_id"], buckets=4)
    target = KeyedTable(spark, _fresh("layout"), ["recognition_id"], buckets=4)
    first, second = raw["inferences"].randomSplit([0.5, 0.5], seed=9)  # a photo's boxes fall in both halves

    def run():
        streaming.start_shelf_layout(
            streaming.read_stream(spark, landing, "inferences", 1), raw["recognitions"], boxes, target, cp
        ).awaitTermination()

    _land(first, landing, 2)
    run()
    _land(second, landing, 2)
    run()
    _same(target.read().select(*shelf.LAYOUT_COLUMNS), shelf.shelf_layout(raw["inferences"], raw["recognitions"]))


def test_reconciled_answers_stream_resumes_after_a_stop(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    a_landing, u_landing = os.path.join(_fresh("a"), "in"), os.path.join(_fresh("u"), "in")
    log = BatchLog(spark, _fresh("log"), ["visit_id", "question_id"], buckets=4)
    target = KeyedTable(spark, _fresh("rec"), ["visit_id", "question_id"], buckets=4)
    cp = _fresh("cp")
    a1, a2 = raw["automatic_responses"].randomSplit([0.5, 0.5], seed=1)
    u1, u2 = raw["responses"].randomSplit([0.5, 0.5], seed=2)

    def run():
        streaming.start_reconciled_answers(
            streaming.read_stream(spark, a_landing, "automatic_responses", 1),
            streaming.read_stream(spark, u_landing, "responses", 1),
            raw["questions"], raw["tasks"], raw["visits"], raw["users"], log, target, cp,
        ).awaitTermination()

    _land(a1, a_landing, 1)
    _land(u1, u_landing, 2)
    run()
    _land(a2, a_landing, 2)
    _land(u2, u_landing, 1)
    run()
    _same(target.read(), answers.AnswerInputs(raw).reconciled())


def test_command_line_runs_a_streaming_job(spark, odd):
    from shelfsight.streaming.__main__ import run

    raw = RawTables.from_folder(spark, odd)
    landing = os.path.join(_fresh("landing"), "in")
    _land(raw["responses"], landing, 2)
    target = _fresh("cli-latest")
    run(["latest_user_answers", "--raw-root", odd, "--landing", landing, "--target", target,
         "--checkpoint", _fresh("cp"), "--buckets", "4"], spark=spark).awaitTermination()
    stored = KeyedTable(spark, target, ["visit_id", "question_id"], buckets=4)
    _same(streaming.latest_user_answers_view(stored, raw["questions"]),
          answers.latest_user_answers(raw["responses"], raw["questions"]))


def test_latest_answers_keep_no_state_beside_the_table(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    landing = os.path.join(_fresh("landing"), "in")
    _land(raw["responses"], landing, 2)
    target = KeyedTable(spark, _fresh("latest"), ["visit_id", "question_id"], buckets=4)
    query = streaming.start_latest_user_answers(streaming.read_stream(spark, landing, "responses", 1), target, _fresh("cp"))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert target.read().count() == raw["responses"].select("visit_id", "question_id").distinct().count()


def test_daily_counts_update_their_state_once_a_batch(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    landing = os.path.join(_fresh("landing"), "in")
    _land(raw["visits"], landing, 2)
    kept = []

    class Table(KeyedTable):
        def replace_keys(self, rows, touched):
            kept.append("InMemoryRelation" in rows._jdf.queryExecution().toString())
            super().replace_keys(rows, touched)

    target = Table(spark, _fresh("daily"), ["user_id", "local_day"], buckets=4)
    streaming.start_rep_daily_counts(
        streaming.read_stream(spark, landing, "visits", 1), raw["users"], target, _fresh("cp")
    ).awaitTermination()
    assert kept and all(kept)
