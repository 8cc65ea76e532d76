"""Answer jobs against their reference SQL, plus hand-made reconciliation cases."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfsight.plans import answers as a
from tests.helpers import assert_same_rows

CASES = [
    (a.build_distinct_automatic_rows, a.DISTINCT_AUTOMATIC_ROWS_SQL),
    (a.build_automatic_answers, a.AUTOMATIC_ANSWERS_SQL),
    (a.build_latest_answer_per_key, a.LATEST_ANSWER_PER_KEY_SQL),
    (a.build_latest_user_answers, a.LATEST_USER_ANSWERS_SQL),
    (a.build_align_answer_sources, a.ALIGN_ANSWER_SOURCES_SQL),
    (a.build_reconciled_answers, a.RECONCILED_ANSWERS_SQL),
    (a.build_answer_coverage_per_visit, a.ANSWER_COVERAGE_PER_VISIT_SQL),
    (a.build_auto_user_agreement, a.AUTO_USER_AGREEMENT_SQL),
    (a.build_answer_override_rate_by_rep, a.ANSWER_OVERRIDE_RATE_BY_REP_SQL),
    (a.build_numeric_answer_stats, a.NUMERIC_ANSWER_STATS_SQL),
    (a.build_answer_value_frequencies, a.ANSWER_VALUE_FREQUENCIES_SQL),
    (a.build_presentation_answer_mix, a.PRESENTATION_ANSWER_MIX_SQL),
    (a.build_late_user_answers, a.LATE_USER_ANSWERS_SQL),
    (a.build_answer_correction_lag, a.ANSWER_CORRECTION_LAG_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[b.__name__ for b, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, build, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(build(spark, root), root, sql)


def T(h, m=0):
    return dt.datetime(2026, 2, 2, h, m)


def test_reconciliation_cases(spark):
    # Questions: 1 numeric, 2 text, 3 numeric with an excluded keyword, 4 numeric with the accented word.
    questions = spark.createDataFrame(
        [
            (1, 10, "Frentes de producto", "c", "L1", "Number", True),
            (2, 10, "Hay producto", "c", "L1", "Text", True),
            (3, 10, "Hay RACK", "c", "L1", "Number", True),
            (4, 10, "En góndola", "c", "L1", "Number", True),
            (5, 99, "Sin tarea", "c", "L1", "Number", True),
        ],
        "question_id bigint, task_id bigint, question_text string, question_category string, "
        "question_level string, question_type string, is_active boolean",
    )
    tasks = spark.createDataFrame([(10, "Anaquel")], "task_id bigint, task_name string")
    users = spark.createDataFrame([(7, "x", "ana", 2, True)], "user_id bigint, identification string, fullname string, role int, is_active boolean")
    visits = spark.createDataFrame(
        [(v, 1, 7, T(10), T(18, 30) if v != 9 else None, True, True) for v in range(1, 14)],
        "visit_id bigint, store_id bigint, user_id bigint, created_at timestamp, completed_at timestamp, "
        "visit_completed boolean, is_active boolean",
    )
    auto = spark.createDataFrame(
        [(1, 1, 1, "7"), (2, 2, 1, "7"), (3, 3, 1, "7"), (4, 4, 2, "si"), (5, 5, 1, "7"), (6, 6, 1, "7"),
         (7, 7, 1, "3"), (8, 7, 1, "4"), (9, 9, 1, "7"), (10, 10, 3, "7"), (11, 11, 3, "7"), (12, 12, 4, "7"),
         (13, 13, 5, "7")],
        "aut_resp_id bigint, visit_id bigint, question_id bigint, answer string",
    )
    responses = spark.createDataFrame(
        [(101, 1, 1, "9", T(18, 10)), (102, 2, 1, "9", T(11)), (103, 8, 2, "no", T(18)), (104, 8, 2, "si", T(18, 5)),
         (109, 8, 1, "no", T(18)), (110, 8, 1, "si", T(18)), (105, 5, 1, None, T(18, 10)), (106, 6, 1, "9", None),
         (107, 10, 1, "9", None), (111, 3, 2, "9", None), (108, 11, 3, "9", T(18, 10))],
        "resp_id bigint, visit_id bigint, question_id bigint, value string, created_at timestamp",
    )
    from shelfsight.plans.curated import curated_visits

    cv = curated_visits(visits, users)
    us = a.latest_user_answers(responses, questions)
    got = {(r.visit_id, r.question_id, r.resp_id): (r.ultima_respuesta, r.fuente, r.fecha_respuesta)
           for r in a.reconciled_answers(auto, us, questions, cv, tasks).collect()}
    local_done = T(12, 30)
    assert got[(1, 1, 1)] == ("9", "user", T(18, 10))
    assert got[(2, 1, 2)] == ("9", "user", local_done)
    assert got[(3, 1, 3)] == ("7", "auto", local_done)
    assert got[(4, 2, 4)] == (None, "user", local_done)
    assert got[(8, 2, 104)] == ("si", "user", T(18, 5))
    assert got[(8, 1, 110)] == ("si", "user", T(18))
    assert got[(5, 1, 5)] == (None, "user", T(18, 10))
    assert got[(6, 1, 6)] == ("7", "auto", local_done)
    # An undated user row on a numeric question with no automatic row leaves no answer, tagged auto.
    assert got[(10, 1, 107)] == (None, "auto", None)
    # On a text question the undated user value stands.
    assert got[(3, 2, 111)] == ("9", "user", None)
    assert got[(7, 1, 7)] == ("3", "auto", local_done) and got[(7, 1, 8)] == ("4", "auto", local_done)
    assert got[(9, 1, 9)] == ("7", "auto", None)
    assert (10, 3, 10) not in got
    assert got[(11, 3, 108)] == ("9", "user", T(18, 10))
    assert got[(12, 4, 12)] == ("7", "auto", local_done)
    assert not any(k[0] == 13 for k in got)  # the question's task is unknown
