"""What should stand on a shelf and what does: planned facings, products gone missing, answers recounted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.text import is_numeric_text, trim_white_space
from shelfsight.functions.time import epoch_day
from shelfsight.plans.answers import RECONCILED_ANSWERS_SQL, AnswerInputs
from shelfsight.plans.curated import CURATED_PRODUCTS_SQL, curated_products, curated_questions, curated_visits
from shelfsight.plans.shelf import SHELF_LAYOUT_SQL, shelf_rows
from shelfsight.plans.visits import (
    DETECTIONS_PER_VISIT_PRODUCT_SQL,
    VISIT_PHOTOS_SQL,
    detections_per_visit_product,
    visit_photos,
    week_start,
)
from shelfsight.sources.raw import RawTables


def planogram_compliance(
    visits_curated: DataFrame,
    images: DataFrame,
    recognitions: DataFrame,
    inferences: DataFrame,
    planograms: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per photo: the planned facings of its store and how many of them stand on their planned shelf row.

    Of each product on each row the smaller of planned and detected facings
    counts as found, so surplus facings and products on other rows do not.
    A photo without detections has 0 found facings.
    """
    slot = ["store_id", "shelf_row", "library_object_id"]
    planned = (
        planograms.where(F.col("library_object_id").isNotNull()).dropDuplicates(["slot_id"])
        .groupBy(*slot).agg(F.count(F.lit(1)).alias("planned"))
    )
    per_store = planned.groupBy("store_id").agg(F.sum("planned").alias("planned_facings"))
    photos = visit_photos(visits_curated, images, recognitions, "store_id").join(per_store, "store_id")
    # Only photos of stores with a plan are laid out.
    seen = inferences.join(photos.select("recognition_id"), "recognition_id", "left_semi")
    detected = (
        shelf_rows(seen, cfg).where(F.col("library_object_id").isNotNull()).distinct()
        .groupBy("recognition_id", "shelf_row", "library_object_id").agg(F.count(F.lit(1)).alias("detected"))
    )
    found = (
        detected.join(photos.select("recognition_id", "store_id"), "recognition_id").join(planned, slot)
        .groupBy("recognition_id", "store_id").agg(F.sum(F.least("planned", "detected")).alias("_found"))
    )
    facings = F.coalesce("_found", F.lit(0).cast("bigint"))
    return photos.join(found, ["recognition_id", "store_id"], "left").select(
        "recognition_id", "store_id", "planned_facings", facings.alias("found_facings"),
        (facings / F.col("planned_facings")).alias("compliance"),
    )


def missing_product_alerts(
    visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame, inferences: DataFrame
) -> DataFrame:
    """Per store and library object: weeks with photos in which an object seen earlier is absent.

    ``last_seen_week`` is the latest earlier week that shows it.  The alert
    repeats in every week with photos until the object is seen again.
    """
    weeks = visits_curated.withColumn("week_start", week_start(epoch_day(F.col("created_at_ts"))))
    photos = visit_photos(weeks, images, recognitions, "store_id", "week_start")
    seen = (
        inferences.where(F.col("library_object_id").isNotNull()).select("recognition_id", "library_object_id")
        .join(photos, "recognition_id").select("store_id", "library_object_id", "week_start").distinct()
    )
    # The weeks between two sightings, from the store's own weeks with photos: one short list for each store.
    calendar = photos.groupBy("store_id").agg(F.collect_set("week_start").alias("_weeks"))
    in_order = Window.partitionBy("store_id", "library_object_id").orderBy("week_start")
    until = F.coalesce(F.lead("week_start").over(in_order), F.lit("9999-12-31").cast("date"))
    gap = F.filter("_weeks", lambda w: (w > F.col("last_seen_week")) & (w < F.col("_until")))
    return (
        seen.withColumn("_until", until).withColumnRenamed("week_start", "last_seen_week")
        .join(calendar, "store_id")
        .select("store_id", "library_object_id", F.explode(gap).alias("week_start"), "last_seen_week")
    )


def facing_answer_audit(
    reconciled: DataFrame,
    products_curated: DataFrame,
    visits_curated: DataFrame,
    images: DataFrame,
    recognitions: DataFrame,
    inferences: DataFrame,
) -> DataFrame:
    """Numeric answers beside the facings detected for the question's products in the same visit.

    Only answers from visits with a recognized photo, to questions about a
    trained product, are listed.  Products that share an object count once.
    """
    objects = products_curated.where(F.col("library_object_id").isNotNull()).select("question_id", "library_object_id").distinct()
    photographed = visit_photos(visits_curated, images, recognitions, "visit_id").select("visit_id").distinct()
    numeric = (
        reconciled.where(is_numeric_text("ultima_respuesta"))
        .join(objects.select("question_id").distinct(), "question_id", "left_semi")
        .join(photographed, "visit_id", "left_semi")
        .select("visit_id", "question_id", "resp_id", "fuente", trim_white_space("ultima_respuesta").cast("double").alias("answered"))
    )
    # Detections are summed for the questions that were answered in their visit alone.
    asked = numeric.select("visit_id", "question_id").distinct().join(objects, "question_id")
    detected = (
        detections_per_visit_product(visits_curated, images, recognitions, inferences)
        .join(asked, ["visit_id", "library_object_id"])
        .groupBy("visit_id", "question_id").agg(F.sum("detections").alias("_detected"))
    )
    facings = F.coalesce("_detected", F.lit(0).cast("bigint"))
    return numeric.join(detected, ["visit_id", "question_id"], "left").select(
        "visit_id", "question_id", "resp_id", "fuente", "answered", facings.alias("detected"), (F.col("answered") - facings).alias("difference")
    )


# --- entry points of (spark, root) ------------------------------------------------

def build_planogram_compliance(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    visits = curated_visits(raw["visits"], raw["users"])
    return planogram_compliance(visits, raw["images"], raw["recognitions"], raw["inferences"], raw["planograms"])


def build_missing_product_alerts(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    visits = curated_visits(raw["visits"], raw["users"])
    return missing_product_alerts(visits, raw["images"], raw["recognitions"], raw["inferences"])


def build_facing_answer_audit(spark: SparkSession, root: str) -> DataFrame:
    inputs = AnswerInputs(RawTables.from_folder(spark, root))
    raw = inputs.raw
    products = curated_products(
        raw["products"], raw["library_objects"], raw["products_questions"], curated_questions(raw["questions"], raw["tasks"])
    )
    return facing_answer_audit(
        inputs.reconciled(), products, inputs.visits, raw["images"], raw["recognitions"], raw["inferences"]
    )


# --- reference SQL (DuckDB) -------------------------------------------------------

PLANOGRAM_COMPLIANCE_SQL = f"""
WITH p AS (SELECT DISTINCT recognition_id, store_id FROM ({VISIT_PHOTOS_SQL})),
plan AS (SELECT store_id, 'r' || shelf_row AS shelf_row, library_object_id, count(DISTINCT slot_id) AS planned
         FROM planograms WHERE library_object_id IS NOT NULL GROUP BY ALL),
d AS (SELECT recognition_id, shelf_row, library_object_id, count(DISTINCT inference_id) AS detected
      FROM ({SHELF_LAYOUT_SQL}) GROUP BY ALL)
SELECT p.recognition_id, p.store_id, CAST(sum(planned) AS BIGINT) AS planned_facings,
       CAST(sum(least(planned, coalesce(detected, 0))) AS BIGINT) AS found_facings,
       sum(least(planned, coalesce(detected, 0))) / sum(planned) AS compliance
FROM p JOIN plan ON p.store_id = plan.store_id
LEFT JOIN d ON d.recognition_id = p.recognition_id AND d.shelf_row = plan.shelf_row AND d.library_object_id = plan.library_object_id
GROUP BY ALL
"""

MISSING_PRODUCT_ALERTS_SQL = f"""
WITH p AS (SELECT DISTINCT recognition_id, store_id, CAST(date_trunc('week', local_day) AS DATE) AS week_start FROM ({VISIT_PHOTOS_SQL})),
s AS (SELECT DISTINCT store_id, library_object_id, week_start FROM p JOIN inferences USING (recognition_id)
      WHERE library_object_id IS NOT NULL)
SELECT s.store_id, s.library_object_id, w.week_start, max(s.week_start) AS last_seen_week
FROM s JOIN (SELECT DISTINCT store_id, week_start FROM p) w ON w.store_id = s.store_id AND s.week_start < w.week_start
WHERE (s.store_id, s.library_object_id, w.week_start) NOT IN (SELECT (store_id, library_object_id, week_start) FROM s)
GROUP BY ALL
"""

FACING_ANSWER_AUDIT_SQL = f"""
WITH o AS (SELECT DISTINCT question_id, library_object_id FROM ({CURATED_PRODUCTS_SQL}) WHERE library_object_id IS NOT NULL),
a AS (SELECT visit_id, question_id, resp_id, fuente, CAST(trim(ultima_respuesta, ' 	
') AS DOUBLE) AS answered
      FROM ({RECONCILED_ANSWERS_SQL})
      WHERE regexp_full_match(trim(ultima_respuesta, ' 	
'), '[+-]?[0-9]+([.][0-9]+)?')
        AND question_id IN (SELECT question_id FROM o) AND visit_id IN (SELECT visit_id FROM ({VISIT_PHOTOS_SQL}))),
d AS (SELECT visit_id, question_id, sum(detections) AS detected
      FROM ({DETECTIONS_PER_VISIT_PRODUCT_SQL}) JOIN o USING (library_object_id) GROUP BY ALL)
SELECT a.*, CAST(coalesce(detected, 0) AS BIGINT) AS detected, answered - coalesce(detected, 0) AS difference
FROM a LEFT JOIN d ON a.visit_id = d.visit_id AND a.question_id = d.question_id
"""
