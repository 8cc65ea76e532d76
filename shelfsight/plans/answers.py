"""Survey answers: automatic answers, the reps' latest answers and their reconciliation.

A visit's question can be answered automatically (from photos) and by the rep
in the app, possibly several times.  The final answer keeps the automatic
value for numeric questions the rep did not answer with a dated row, and the
rep's latest value otherwise.

Plan shape: the reps' answers are reduced to one row per key with a
map-side-combined aggregate, which automatic answers join, so adaptive
execution can split a key that holds many automatic rows; catalog lookups
(questions, tasks) are small and broadcast by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.text import contains_any, is_numeric_text, normalized_text, trim_white_space
from shelfsight.functions.time import seconds_between
from shelfsight.operators.dedup import latest_per_key
from shelfsight.operators.filters import exclude_keywords, keep_active
from shelfsight.operators.joins import align_sources
from shelfsight.operators.quantiles import exact_quantiles
from shelfsight.plans.curated import curated_visits, presentation_label
from shelfsight.sources.raw import RawTables

KEYS = ["visit_id", "question_id"]

RECONCILED_COLUMNS = (
    "visit_id", "user_id", "store_id", "resp_id", "task_id", "task_name", "question_id",
    "question_type", "question_text", "ultima_respuesta", "fuente", "fecha_respuesta",
)


def distinct_automatic_rows(automatic_responses: DataFrame) -> DataFrame:
    """Raw automatic answers without exact duplicate rows."""
    return automatic_responses.distinct()


def eligible_questions(questions: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active questions whose text names no excluded display type: those automatic answers count for."""
    return exclude_keywords(keep_active(questions), "question_text", cfg.excluded_keywords).select(
        "question_id", "task_id", "question_text", "question_type"
    )


def automatic_answers(
    automatic_responses: DataFrame,
    questions: DataFrame,
    visits_curated: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Automatic answers to active, non-excluded questions in curated visits.

    Stamped with the visit's local completion time; several automatic rows per
    visit and question all stay.
    """
    visits = visits_curated.select("visit_id", F.col("completed_at_ts").alias("completed_at"))
    return (
        automatic_responses.join(eligible_questions(questions, cfg), "question_id", "inner")
        .join(visits, "visit_id", "inner")
        .select(
            "visit_id", "question_id", "answer", "completed_at", "task_id", "question_text",
            "question_type", F.col("aut_resp_id").alias("resp_id"),
        )
    )


def latest_answer_per_key(responses: DataFrame) -> DataFrame:
    """Newest user answer per visit and question: latest time (NULL last), then greatest resp_id."""
    return latest_per_key(responses, KEYS, "created_at", "resp_id").select(
        "resp_id", "visit_id", "question_id", "value", "created_at"
    )


def latest_user_answers(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Newest user answer per visit and question, with the question's task, text and type."""
    q = questions.select("question_id", "task_id", "question_text", "question_type")
    return latest_answer_per_key(responses).join(q, "question_id", "inner").select(
        "visit_id", "question_id", "created_at", "value", "task_id", "question_text", "question_type", "resp_id"
    )


def align_answer_sources(auto: DataFrame, user: DataFrame) -> DataFrame:
    """Automatic and latest user answers side by side, one row per pair or unpaired row."""
    a = auto.select(*KEYS, F.col("resp_id").alias("auto_resp_id"), "answer", "completed_at")
    u = user.select(*KEYS, F.col("resp_id").alias("user_resp_id"), "value", "created_at")
    return align_sources(a, u, KEYS, right_unique=True).select(
        *KEYS, "auto_resp_id", "answer", "completed_at", "user_resp_id", "value", "created_at"
    )


def reconciled_answers(
    automatic_responses: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    visits_curated: DataFrame,
    tasks: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Final answer per visit and question with its source tag and answer time.

    Both answer tables may be raw; of ``responses`` the newest row per visit
    and question counts.  The automatic value stands when the rep has no dated
    answer and the question type is exactly the numeric type; otherwise the
    rep's value (NULL without one) is taken.  Rows are kept for curated visits
    and known tasks; exact duplicates are removed.

    One aggregate per visit and question finds the newest rep answer and
    whether there is an automatic one.  Automatic rows then join it, which
    adaptive execution can split where a key holds many of them, and answers
    without an automatic row are read from it directly.  Questions and visits
    are looked up once, for both sides together.
    """
    rep = F.struct(F.col("created_at").isNotNull().alias("dated"), "created_at", "resp_id", "value")
    sides = responses.select(*KEYS, rep.alias("_rep"), F.lit(False).alias("_auto")).unionByName(
        automatic_responses.select(*KEYS, F.lit(True).alias("_auto")), allowMissingColumns=True
    )
    # The greatest struct is the newest row: undated ones come last, ties go to the greatest resp_id.
    per_key = sides.groupBy(*KEYS).agg(F.max("_rep").alias("_rep"), F.max("_auto").alias("_has_auto"))
    automatic = automatic_responses.select(*KEYS, F.struct(F.col("aut_resp_id").alias("resp_id"), "answer").alias("_automatic"))
    answers = automatic.join(per_key, KEYS, "inner").unionByName(per_key.where(F.col("_rep").isNotNull()), allowMissingColumns=True)

    counted = F.coalesce(F.col("is_active") & ~contains_any("question_text", cfg.excluded_keywords), F.lit(False))
    known = questions.select("question_id", "task_id", "question_type", "question_text", counted.alias("_counted"))
    from_auto = F.col("_automatic").isNotNull()
    # Automatic answers to other questions don't exist; the rep's answer then stands alone.
    valid = F.when(from_auto, F.col("_counted")).otherwise(~(F.col("_has_auto") & F.col("_counted")))
    take_auto = F.coalesce(F.col("_rep.created_at").isNull() & (F.col("question_type") == F.lit(cfg.auto_answer_type)), F.lit(False))
    return (
        answers.join(known, "question_id", "inner").where(valid)
        .join(visits_curated.select("visit_id", "user_id", "store_id", "completed_at_ts"), "visit_id", "inner")
        .join(tasks.select("task_id", "task_name"), "task_id", "inner")
        .select(
            "visit_id",
            "user_id",
            "store_id",
            F.when(from_auto, F.col("_automatic.resp_id")).otherwise(F.col("_rep.resp_id")).alias("resp_id"),
            "task_id",
            "task_name",
            "question_id",
            "question_type",
            "question_text",
            F.when(take_auto, F.col("_automatic.answer")).otherwise(F.col("_rep.value")).alias("ultima_respuesta"),
            F.when(take_auto, F.lit(cfg.auto_source)).otherwise(F.lit(cfg.user_source)).alias("fuente"),
            F.greatest(F.when(from_auto, F.col("completed_at_ts")), F.col("_rep.created_at")).alias("fecha_respuesta"),
        )
        .distinct()
    )


# --- reports over answers ---------------------------------------------------------

def answer_coverage_per_visit(reconciled: DataFrame, visits_curated: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per curated visit: questions with a final answer, by source, and rows without one."""
    answered = F.col("ultima_respuesta").isNotNull()
    per_question = reconciled.groupBy("visit_id", "question_id").agg(
        F.max(answered.cast("int")).alias("_any"),
        F.max((answered & (F.col("fuente") == cfg.auto_source)).cast("int")).alias("_auto"),
        F.max((answered & (F.col("fuente") == cfg.user_source)).cast("int")).alias("_user"),
        F.sum((~answered).cast("int")).alias("_nulls"),
    )
    per_visit = per_question.groupBy("visit_id").agg(
        F.sum("_any").cast("bigint").alias("answered"),
        F.sum("_auto").cast("bigint").alias("auto_answered"),
        F.sum("_user").cast("bigint").alias("user_answered"),
        F.sum("_nulls").cast("bigint").alias("null_answers"),
    )
    counts = ["answered", "auto_answered", "user_answered", "null_answers"]
    return (
        visits_curated.select("visit_id").distinct()
        .join(per_visit, "visit_id", "left")
        .select("visit_id", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts])
    )


def auto_user_agreement(auto: DataFrame, user: DataFrame) -> DataFrame:
    """Per question: automatic/user answer pairs and how often they agree (trimmed, case-insensitive)."""
    a = auto.where(F.col("answer").isNotNull()).select(*KEYS, "answer")
    u = user.where(F.col("value").isNotNull()).select(*KEYS, "value")
    same = normalized_text("answer") == normalized_text("value")
    return (
        a.join(u, KEYS, "inner")
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum(same.cast("int")).cast("bigint").alias("agree"))
        .withColumn("agreement", F.col("agree") / F.col("pairs"))
    )


def answer_override_rate_by_rep(auto: DataFrame, user: DataFrame, visits_curated: DataFrame) -> DataFrame:
    """Per rep: automatic answers in their visits and the share a dated user answer overrides."""
    reps = visits_curated.select("visit_id", "user_id").distinct()
    dated = user.where(F.col("created_at").isNotNull()).select(*KEYS, F.lit(1).alias("_dated"))
    return (
        auto.select(*KEYS)
        .join(dated, KEYS, "left")
        .join(reps, "visit_id", "inner")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("auto_rows"),
            F.count("_dated").alias("overridden"),
        )
        .withColumn("override_rate", F.col("overridden") / F.col("auto_rows"))
    )


def numeric_answer_stats(reconciled: DataFrame) -> DataFrame:
    """Per question: count, min, max and mean of final answers that read as numbers, and the rest."""
    answers = reconciled.where(F.col("ultima_respuesta").isNotNull())
    numeric = is_numeric_text("ultima_respuesta")
    number = F.when(numeric, trim_white_space("ultima_respuesta").try_cast("double"))
    return answers.groupBy("question_id").agg(
        F.count(number).alias("numeric"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.avg(number).alias("mean_value"),
        F.sum((~numeric).cast("int")).cast("bigint").alias("non_numeric"),
    )


def answer_value_frequencies(reconciled: DataFrame, top: int = 5) -> DataFrame:
    """Per question: the ``top`` most frequent normalized final answers with their counts."""
    counted = (
        reconciled.where(F.col("ultima_respuesta").isNotNull())
        .select("question_id", normalized_text("ultima_respuesta").alias("value"))
        .groupBy("question_id", "value")
        .agg(F.count(F.lit(1)).alias("answers"))
    )
    w = Window.partitionBy("question_id").orderBy(F.col("answers").desc(), F.col("value").asc())
    return counted.withColumn("value_rank", F.row_number().over(w)).where(F.col("value_rank") <= top)


def presentation_answer_mix(reconciled: DataFrame, questions: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per store: final answers split by the question's package presentation, with shares."""
    labels = questions.select(
        "question_id",
        F.coalesce(presentation_label("question_text", cfg), F.lit(cfg.default_presentation)).alias("_label"),
    )
    counted = (
        reconciled.where(F.col("ultima_respuesta").isNotNull())
        .select("store_id", "question_id")
        .join(labels, "question_id", "left")
        .select("store_id", F.coalesce("_label", F.lit(cfg.default_presentation)).alias("presentation"))
        .groupBy("store_id", "presentation")
        .agg(F.count(F.lit(1)).alias("answers"))
    )
    total = F.sum("answers").over(Window.partitionBy("store_id"))
    return counted.withColumn("share", F.col("answers") / total)


def late_user_answers(user: DataFrame, visits_curated: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest user answers given after the visit was completed (both in UTC), with the delay in minutes."""
    completed = F.col("completed_at_ts") + F.make_dt_interval(hours=F.lit(cfg.utc_offset_hours))
    visits = visits_curated.select("visit_id", completed.alias("_completed_utc")).distinct()
    return (
        user.join(visits, "visit_id", "inner")
        .where(F.col("created_at") > F.col("_completed_utc"))
        .select(
            *KEYS, "resp_id",
            (seconds_between(F.col("_completed_utc"), F.col("created_at")) / F.lit(60.0)).alias("delay_minutes"),
        )
    )


def answer_correction_lag(auto: DataFrame, user: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per question: how long after the visit reps correct automatic answers.

    A correction is a dated latest rep answer whose normalized value differs
    from the automatic answer of the same visit and question (each automatic
    row counts).  The lag is in minutes from the visit's completion (in UTC)
    to the rep's answer, negative when the rep answered first.  Quantiles are
    exact lower quantiles (observed values).
    """
    completed_utc = F.col("completed_at") + F.make_dt_interval(hours=F.lit(cfg.utc_offset_hours))
    pairs = auto.select(*KEYS, "answer", completed_utc.alias("_done")).join(
        user.where(F.col("created_at").isNotNull()).select(*KEYS, "value", "created_at"), KEYS, "inner"
    )
    corrections = pairs.where(
        ~normalized_text("answer").eqNullSafe(normalized_text("value")) & F.col("_done").isNotNull()
    ).select("question_id", (seconds_between(F.col("_done"), F.col("created_at")) / F.lit(60.0)).alias("lag"))
    percents = {"median_minutes": 50, "p90_minutes": 90}
    return exact_quantiles(corrections, ["question_id"], "lag", percents, width=60.0, count="corrections")


# --- entry points of (spark, root) ------------------------------------------------

class AnswerInputs:
    """The curated inputs every answer job starts from, built from one read of the raw tables."""

    def __init__(self, raw: RawTables, cfg: AuditConfig = DEFAULT_CONFIG):
        self.raw = raw
        self.cfg = cfg
        self.visits = curated_visits(raw["visits"], raw["users"], cfg)
        self.auto = automatic_answers(raw["automatic_responses"], raw["questions"], self.visits, cfg)
        self.user = latest_user_answers(raw["responses"], raw["questions"])

    def reconciled(self) -> DataFrame:
        return reconciled_answers(
            self.raw["automatic_responses"], self.raw["responses"], self.raw["questions"], self.visits, self.raw["tasks"], self.cfg
        )


def _inputs(spark: SparkSession, root: str) -> AnswerInputs:
    return AnswerInputs(RawTables.from_folder(spark, root))


def build_distinct_automatic_rows(spark: SparkSession, root: str) -> DataFrame:
    return distinct_automatic_rows(RawTables.from_folder(spark, root)["automatic_responses"])


def build_automatic_answers(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).auto


def build_latest_answer_per_key(spark: SparkSession, root: str) -> DataFrame:
    return latest_answer_per_key(RawTables.from_folder(spark, root)["responses"])


def build_latest_user_answers(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return latest_user_answers(raw["responses"], raw["questions"])


def build_align_answer_sources(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return align_answer_sources(i.auto, i.user)


def build_reconciled_answers(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).reconciled()


def build_answer_coverage_per_visit(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return answer_coverage_per_visit(i.reconciled(), i.visits)


def build_auto_user_agreement(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return auto_user_agreement(i.auto, i.user)


def build_answer_override_rate_by_rep(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return answer_override_rate_by_rep(i.auto, i.user, i.visits)


def build_numeric_answer_stats(spark: SparkSession, root: str) -> DataFrame:
    return numeric_answer_stats(_inputs(spark, root).reconciled())


def build_answer_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return answer_value_frequencies(_inputs(spark, root).reconciled())


def build_presentation_answer_mix(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return presentation_answer_mix(i.reconciled(), i.raw["questions"])


def build_answer_correction_lag(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return answer_correction_lag(i.auto, i.user)


def build_late_user_answers(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return late_user_answers(i.user, i.visits)


# --- reference SQL (DuckDB) ---------------------------------------------------------

_CV = """(SELECT v.visit_id, v.store_id, v.user_id, v.created_at - INTERVAL 6 HOUR AS created_at_ts,
           v.completed_at - INTERVAL 6 HOUR AS completed_at_ts, v.visit_completed
    FROM visits v JOIN (SELECT user_id FROM users WHERE role = 2) u ON v.user_id = u.user_id WHERE v.is_active)"""

DISTINCT_AUTOMATIC_ROWS_SQL = "SELECT DISTINCT aut_resp_id, visit_id, question_id, answer FROM automatic_responses"

AUTOMATIC_ANSWERS_SQL = f"""
SELECT a.visit_id, a.question_id, a.answer, cv.completed_at_ts AS completed_at, q.task_id, q.question_text,
       q.question_type, a.aut_resp_id AS resp_id
FROM automatic_responses a
JOIN questions q ON a.question_id = q.question_id
JOIN {_CV} cv ON a.visit_id = cv.visit_id
WHERE q.is_active AND NOT (lower(q.question_text) LIKE '%puertas%' OR lower(q.question_text) LIKE '%rack%'
      OR lower(q.question_text) LIKE '%carriles%' OR lower(q.question_text) LIKE '%gondola%')
"""

LATEST_ANSWER_PER_KEY_SQL = """
SELECT resp_id, visit_id, question_id, value, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id, question_id
                                 ORDER BY created_at DESC NULLS LAST, resp_id DESC) AS rn
    FROM responses)
WHERE rn = 1
"""

LATEST_USER_ANSWERS_SQL = f"""
SELECT l.visit_id, l.question_id, l.created_at, l.value, q.task_id, q.question_text, q.question_type, l.resp_id
FROM ({LATEST_ANSWER_PER_KEY_SQL}) l JOIN questions q ON l.question_id = q.question_id
"""

ALIGN_ANSWER_SOURCES_SQL = f"""
SELECT coalesce(a.visit_id, u.visit_id) AS visit_id, coalesce(a.question_id, u.question_id) AS question_id,
       a.resp_id AS auto_resp_id, a.answer, a.completed_at, u.resp_id AS user_resp_id, u.value, u.created_at
FROM ({AUTOMATIC_ANSWERS_SQL}) a FULL OUTER JOIN ({LATEST_USER_ANSWERS_SQL}) u
  ON a.visit_id = u.visit_id AND a.question_id = u.question_id
"""

RECONCILED_ANSWERS_SQL = f"""
WITH a AS ({AUTOMATIC_ANSWERS_SQL}), u AS ({LATEST_USER_ANSWERS_SQL}),
m AS (
    SELECT coalesce(a.visit_id, u.visit_id) AS visit_id, coalesce(a.question_id, u.question_id) AS question_id,
           CASE WHEN a.resp_id IS NOT NULL THEN a.resp_id ELSE u.resp_id END AS resp_id,
           coalesce(a.task_id, u.task_id) AS task_id,
           coalesce(a.question_type, u.question_type) AS question_type,
           coalesce(a.question_text, u.question_text) AS question_text,
           coalesce(u.created_at IS NULL AND coalesce(a.question_type, u.question_type) = 'Number', false) AS take_auto,
           a.answer, u.value, a.completed_at, u.created_at
    FROM a FULL OUTER JOIN u ON a.visit_id = u.visit_id AND a.question_id = u.question_id
)
SELECT DISTINCT m.visit_id, cv.user_id, cv.store_id, m.resp_id, m.task_id, t.task_name, m.question_id,
       m.question_type, m.question_text,
       CASE WHEN take_auto THEN m.answer ELSE m.value END AS ultima_respuesta,
       CASE WHEN take_auto THEN 'auto' ELSE 'user' END AS fuente,
       CASE WHEN m.completed_at IS NULL THEN m.created_at WHEN m.created_at IS NULL THEN m.completed_at
            ELSE greatest(m.completed_at, m.created_at) END AS fecha_respuesta
FROM m JOIN {_CV} cv ON m.visit_id = cv.visit_id JOIN tasks t ON m.task_id = t.task_id
"""

ANSWER_COVERAGE_PER_VISIT_SQL = f"""
WITH r AS ({RECONCILED_ANSWERS_SQL})
SELECT v.visit_id,
       count(DISTINCT r.question_id) FILTER (WHERE r.ultima_respuesta IS NOT NULL) AS answered,
       count(DISTINCT r.question_id) FILTER (WHERE r.ultima_respuesta IS NOT NULL AND r.fuente = 'auto') AS auto_answered,
       count(DISTINCT r.question_id) FILTER (WHERE r.ultima_respuesta IS NOT NULL AND r.fuente = 'user') AS user_answered,
       count(r.visit_id) FILTER (WHERE r.ultima_respuesta IS NULL) AS null_answers
FROM (SELECT DISTINCT visit_id FROM {_CV}) v LEFT JOIN r ON v.visit_id = r.visit_id
GROUP BY v.visit_id
"""

AUTO_USER_AGREEMENT_SQL = f"""
SELECT a.question_id, count(*) AS pairs,
       CAST(sum(CASE WHEN lower(trim(a.answer)) = lower(trim(u.value)) THEN 1 ELSE 0 END) AS BIGINT) AS agree,
       sum(CASE WHEN lower(trim(a.answer)) = lower(trim(u.value)) THEN 1 ELSE 0 END) / count(*) AS agreement
FROM ({AUTOMATIC_ANSWERS_SQL}) a JOIN ({LATEST_USER_ANSWERS_SQL}) u
  ON a.visit_id = u.visit_id AND a.question_id = u.question_id
WHERE a.answer IS NOT NULL AND u.value IS NOT NULL
GROUP BY a.question_id
"""

ANSWER_OVERRIDE_RATE_BY_REP_SQL = f"""
WITH a AS ({AUTOMATIC_ANSWERS_SQL}), u AS ({LATEST_USER_ANSWERS_SQL}),
reps AS (SELECT DISTINCT visit_id, user_id FROM {_CV})
SELECT reps.user_id, count(*) AS auto_rows, count(u.visit_id) AS overridden, count(u.visit_id) / count(*) AS override_rate
FROM a JOIN reps ON a.visit_id = reps.visit_id
LEFT JOIN u ON a.visit_id = u.visit_id AND a.question_id = u.question_id AND u.created_at IS NOT NULL
GROUP BY reps.user_id
"""

NUMERIC_ANSWER_STATS_SQL = f"""
WITH r AS (SELECT question_id, ultima_respuesta AS v,
                  regexp_matches(ultima_respuesta, '^[ \\t\\n\\r\\f\\x0B]*[+-]?[0-9]+(\\.[0-9]+)?[ \\t\\n\\r\\f\\x0B]*$') AS isnum
           FROM ({RECONCILED_ANSWERS_SQL}) WHERE ultima_respuesta IS NOT NULL)
SELECT question_id, count(*) FILTER (WHERE isnum) AS numeric,
       min(TRY_CAST(trim(v) AS DOUBLE)) FILTER (WHERE isnum) AS min_value,
       max(TRY_CAST(trim(v) AS DOUBLE)) FILTER (WHERE isnum) AS max_value,
       avg(TRY_CAST(trim(v) AS DOUBLE)) FILTER (WHERE isnum) AS mean_value,
       count(*) FILTER (WHERE NOT isnum) AS non_numeric
FROM r GROUP BY question_id
"""

ANSWER_VALUE_FREQUENCIES_SQL = f"""
SELECT question_id, value, answers, CAST(value_rank AS INTEGER) AS value_rank FROM (
    SELECT question_id, value, count(*) AS answers,
           row_number() OVER (PARTITION BY question_id ORDER BY count(*) DESC, value ASC) AS value_rank
    FROM (SELECT question_id, lower(trim(ultima_respuesta)) AS value FROM ({RECONCILED_ANSWERS_SQL})
          WHERE ultima_respuesta IS NOT NULL)
    GROUP BY question_id, value)
WHERE value_rank <= 5
"""

PRESENTATION_ANSWER_MIX_SQL = f"""
WITH r AS (
    SELECT r.store_id,
           coalesce(CASE WHEN lower(q.question_text) LIKE '%familiar%' THEN 'Familiares'
                         WHEN lower(q.question_text) LIKE '%personal%' THEN 'Personales' END, 'Mixto') AS presentation
    FROM ({RECONCILED_ANSWERS_SQL}) r LEFT JOIN questions q ON r.question_id = q.question_id
    WHERE r.ultima_respuesta IS NOT NULL)
SELECT store_id, presentation, count(*) AS answers,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM r GROUP BY store_id, presentation
"""

LATE_USER_ANSWERS_SQL = f"""
WITH v AS (SELECT DISTINCT visit_id, completed_at_ts + INTERVAL 6 HOUR AS done FROM {_CV})
SELECT u.visit_id, u.question_id, u.resp_id, (epoch_us(u.created_at) - epoch_us(v.done)) / 60000000.0 AS delay_minutes
FROM ({LATEST_USER_ANSWERS_SQL}) u JOIN v ON u.visit_id = v.visit_id
WHERE u.created_at > v.done
"""

ANSWER_CORRECTION_LAG_SQL = f"""
WITH c AS (
    SELECT a.question_id, (epoch_us(u.created_at) - epoch_us(a.completed_at + INTERVAL 6 HOUR)) / 60000000.0 AS lag
    FROM ({AUTOMATIC_ANSWERS_SQL}) a JOIN ({LATEST_USER_ANSWERS_SQL}) u
      ON a.visit_id = u.visit_id AND a.question_id = u.question_id
    WHERE u.created_at IS NOT NULL AND a.completed_at IS NOT NULL
      AND lower(trim(a.answer)) IS DISTINCT FROM lower(trim(u.value)))
SELECT question_id, count(*) AS corrections, quantile_disc(lag, 0.5) AS median_minutes, quantile_disc(lag, 0.9) AS p90_minutes
FROM c GROUP BY question_id
"""
