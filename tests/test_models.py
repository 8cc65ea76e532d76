"""Models: held-out error against a constant baseline, and learning a planted signal."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shelfsight.plans import models
from shelfsight.plans.answers import AnswerInputs
from shelfsight.sources.raw import RawTables


def test_duration_model_not_worse_than_the_mean(spark, sf001):
    inputs = AnswerInputs(RawTables.from_folder(spark, sf001))
    examples = models.duration_examples(inputs.visits, inputs.auto, inputs.user)
    fitted = models.fit_duration_model(examples)
    assert fitted.holdout_metric <= fitted.baseline_metric * 1.05
    preds = models.predict_durations(fitted.model, examples)
    assert preds.count() == inputs.visits.select("visit_id").distinct().count()
    assert preds.where(F.col("predicted_minutes").isNull()).count() == 0


def test_correction_model_not_worse_than_the_base_rate(spark, sf001):
    inputs = AnswerInputs(RawTables.from_folder(spark, sf001))
    examples = models.correction_examples(inputs.auto, inputs.user)
    fitted = models.fit_correction_model(examples)
    assert fitted.holdout_metric <= fitted.baseline_metric * 1.02
    scored = models.score_corrections(fitted.model, examples)
    probs = [r.correction_probability for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_correction_model_learns_a_planted_signal(spark):
    # Made-up answers: reps correct every "Text" answer and no "Number" answer.
    base = dt.datetime(2026, 1, 5, 12)
    rows_auto, rows_user = [], []
    for i in range(400):
        qtype = "Text" if i % 2 else "Number"
        rows_auto.append((i, 1, "5", base + dt.timedelta(hours=i), 10, "q", qtype, i))
        value = "9" if qtype == "Text" else "5"
        rows_user.append((i, 1, base + dt.timedelta(hours=i, minutes=5), value, 10, "q", qtype, 1000 + i))
    auto = spark.createDataFrame(
        rows_auto, "visit_id bigint, question_id bigint, answer string, completed_at timestamp, task_id bigint, "
        "question_text string, question_type string, resp_id bigint",
    )
    user = spark.createDataFrame(
        rows_user, "visit_id bigint, question_id bigint, created_at timestamp, value string, task_id bigint, "
        "question_text string, question_type string, resp_id bigint",
    )
    fitted = models.fit_correction_model(models.correction_examples(auto, user))
    assert fitted.holdout_metric < 0.5 * fitted.baseline_metric
    assert not math.isnan(fitted.holdout_metric)


def test_duration_model_learns_a_planted_signal(spark):
    # Made-up visits: one store takes an hour, the other ten minutes; no questions are answered.
    base = dt.datetime(2026, 1, 5, 12)
    rows = [(i, i % 7, i % 2, base + dt.timedelta(hours=i), 60.0 if i % 2 else 10.0) for i in range(600)]
    visits = spark.createDataFrame(rows, "visit_id bigint, user_id bigint, store_id bigint, created_at_ts timestamp, duration_min double")
    answers = spark.createDataFrame([], "visit_id bigint, question_id bigint")
    fitted = models.fit_duration_model(models.duration_examples(visits, answers, answers))
    assert fitted.holdout_metric < 0.5 * fitted.baseline_metric


def test_each_of_many_stores_has_its_own_duration(spark):
    # Made-up visits: five to each of 20,000 stores, which take ten minutes or an hour by store.
    store = F.col("id") % 20_000
    visits = spark.range(100_000).select(
        F.col("id").alias("visit_id"), (F.col("id") % 7).alias("user_id"), store.alias("store_id"),
        F.timestamp_seconds(1_767_600_000 + F.col("id") * 60).alias("created_at_ts"),
        F.when(F.xxhash64(store) % 2 == 0, 60.0).otherwise(10.0).alias("duration_min"),
    )
    answers = spark.createDataFrame([], "visit_id bigint, question_id bigint")
    fitted = models.fit_duration_model(models.duration_examples(visits, answers, answers))
    assert fitted.holdout_metric < 0.5 * fitted.baseline_metric


def test_planned_questions_come_from_earlier_days(spark):
    day = lambda n: dt.datetime(2026, 1, 5 + n, 12)
    visits = spark.createDataFrame(
        [(1, 1, 7, day(0), 5.0), (2, 1, 7, day(0), 5.0), (3, 1, 7, day(1), 5.0), (4, 1, None, None, None)],
        "visit_id bigint, user_id bigint, store_id bigint, created_at_ts timestamp, duration_min double",
    )
    answers = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (3, 1)], "visit_id bigint, question_id bigint")
    rows = models.duration_examples(visits, answers, answers).collect()
    assert {r.visit_id: (r.planned_questions, r.new_store) for r in rows} == {
        1: (0.0, "true"), 2: (0.0, "true"), 3: (1.5, "false"), 4: (0.0, "true")
    }


def test_answers_without_a_time_are_trained_on(spark):
    rows = [(i, base) for i, base in enumerate([None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)])]
    older, newer = models._time_split(spark.createDataFrame(rows, "i int, at timestamp"), "at", 0.5)
    assert [sorted(r.i for r in part.collect()) for part in (older, newer)] == [[0, 1], [2]]
