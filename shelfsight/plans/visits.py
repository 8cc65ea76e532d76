"""Reports over curated visits: daily rep activity, store frequency, anomalies, sessions, photo funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.time import epoch_day, seconds_between
from shelfsight.operators.filters import keep_active
from shelfsight.operators.scan import bin_clusters
from shelfsight.plans.curated import curated_visits
from shelfsight.sources.raw import RawTables


def one_row_per_visit(visits_curated: DataFrame) -> DataFrame:
    """Curated visits with each visit_id once (its rows are copies of one another)."""
    return visits_curated.dropDuplicates(["visit_id"])


def rep_daily_visit_summary(visits_curated: DataFrame) -> DataFrame:
    """Per rep and local calendar day: visits, completed visits, total and mean minutes."""
    return (
        one_row_per_visit(visits_curated)
        .withColumn("local_day", epoch_day(F.col("created_at_ts")))
        .groupBy("user_id", "local_day")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(F.col("visit_completed"), 1)).alias("completed"),
            F.sum("duration_min").alias("total_minutes"),
            F.avg("duration_min").alias("mean_minutes"),
        )
    )


def store_visit_frequency(visits_curated: DataFrame) -> DataFrame:
    """Per store: visits, distinct reps, first and last local start and mean days between visits."""
    per_store = one_row_per_visit(visits_curated).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("user_id").alias("reps"),
        F.min("created_at_ts").alias("first_start"),
        F.max("created_at_ts").alias("last_start"),
    )
    span_days = seconds_between(F.col("first_start"), F.col("last_start")) / F.lit(86400.0)
    return per_store.withColumn(
        "mean_gap_days", F.when(F.col("visits") > 1, span_days / (F.col("visits") - 1))
    )


def visit_duration_anomalies(visits_curated: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per visit and anomaly: negative, too long, or a completion flag at odds with the time."""
    d = F.col("duration_min")
    flagged = F.array_compact(
        F.array(
            F.when(d < 0, F.lit("negative")),
            F.when(d > F.lit(cfg.max_visit_minutes), F.lit("too_long")),
            F.when(F.col("visit_completed") & F.col("completed_at_ts").isNull(), F.lit("flag_without_time")),
            F.when(~F.col("visit_completed") & F.col("completed_at_ts").isNotNull(), F.lit("time_without_flag")),
        )
    )
    return one_row_per_visit(visits_curated).select(
        "visit_id", "user_id", "duration_min", F.explode(flagged).alias("anomaly")
    )


def rep_workday_sessions(visits_curated: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per rep: work sessions, split where consecutive visit starts are more than the gap apart.

    Starts are bucketed into bins half a gap wide, which can never hold a
    session break; sessions are then found over each rep's bins alone (bounded
    by the time span, not the number of visits) and their first start, last
    start and visit count summed up from the bins.  No task holds all of a
    rep's visits.
    """
    gap_micros = int(round(cfg.session_gap_minutes * 60 * 1_000_000))
    starts = one_row_per_visit(visits_curated).select(
        "user_id", F.unix_micros("created_at_ts").alias("_t"), F.lit(gap_micros).alias("_gap")
    )
    bins = bin_clusters(starts, ["user_id"], "_t", "_gap", integral=True)
    return bins.groupBy("user_id", F.col("cluster_index").alias("session_index")).agg(
        F.timestamp_micros(F.min("bin_min")).alias("session_start"),
        F.timestamp_micros(F.max("bin_max")).alias("last_start"),
        F.sum("bin_rows").alias("visits"),
    )


def visit_photo_funnel(
    visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame, inferences: DataFrame
) -> DataFrame:
    """Per local day: curated visits, visits with an active image, images, recognized images, detections."""
    days = visits_curated.select("visit_id", epoch_day(F.col("created_at_ts")).alias("local_day")).distinct()
    active = keep_active(images).select("img_id", "visit_id", F.col("recognition_id").alias("event_id"))
    day_images = active.join(days, "visit_id", "inner")
    events = recognitions.select("event_id").distinct().withColumn("_recognized", F.lit(True))
    # Image ids are unique and a visit falls on one local day, so each active image
    # appears once here: two map-side-combined aggregations replace distinct counts.
    per_visit = (
        day_images.join(events, "event_id", "left")
        .groupBy("local_day", "visit_id")
        .agg(F.count(F.lit(1)).alias("_images"), F.count(F.col("_recognized")).alias("_recognized"))
    )
    image_counts = per_visit.groupBy("local_day").agg(
        F.count(F.lit(1)).alias("visits_with_images"),
        F.sum("_images").alias("images"),
        F.sum("_recognized").alias("recognized_images"),
    )
    photo_days = (
        day_images.select("event_id", "local_day").distinct()
        .join(recognitions.select("recognition_id", "event_id"), "event_id", "inner")
        .select("recognition_id", "local_day")
        .distinct()
    )
    detection_counts = (
        inferences.select("recognition_id", "inference_id")
        .join(photo_days, "recognition_id", "inner")
        .groupBy("local_day")
        .agg(F.count_distinct("inference_id").alias("detections"))
    )
    counts = ["visits_with_images", "images", "recognized_images", "detections"]
    return (
        days.groupBy("local_day").agg(F.count(F.lit(1)).alias("visits"))
        .join(image_counts, "local_day", "left")
        .join(detection_counts, "local_day", "left")
        .select("local_day", "visits", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts])
    )


def _photos_of_visits(visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Distinct (visit_id, user_id, recognition_id, is_approved) linked through active images."""
    visit_reps = visits_curated.select("visit_id", "user_id").distinct()
    events = (
        keep_active(images)
        .select("visit_id", F.col("recognition_id").alias("event_id"))
        .join(visit_reps, "visit_id", "inner")
        .distinct()
    )
    return (
        events.join(recognitions.select("event_id", "recognition_id", "is_approved"), "event_id", "inner")
        .select("visit_id", "user_id", "recognition_id", "is_approved")
        .distinct()
    )


def visit_photos(visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame, *carried: str) -> DataFrame:
    """Distinct recognized photos of visits, linked through active images, with the named visit columns."""
    visits = visits_curated.select("visit_id", *[c for c in carried if c != "visit_id"]).distinct()
    events = (
        keep_active(images).select("visit_id", F.col("recognition_id").alias("event_id"))
        .join(visits, "visit_id", "inner").select("event_id", *carried).distinct()
    )
    return events.join(recognitions.select("event_id", "recognition_id"), "event_id", "inner").select(
        "recognition_id", *carried
    ).distinct()


def detections_per_visit_product(
    visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame, inferences: DataFrame
) -> DataFrame:
    """Per curated visit and library object: distinct detections in the visit's recognized photos."""
    photos = _photos_of_visits(visits_curated, images, recognitions).select("visit_id", "recognition_id").distinct()
    return (
        inferences.select("recognition_id", "library_object_id", "inference_id")
        .join(photos, "recognition_id", "inner")
        .select("visit_id", "library_object_id", "inference_id")
        .distinct()
        .groupBy("visit_id", "library_object_id")
        .agg(F.count(F.lit(1)).alias("detections"))
    )


def approved_photo_share(visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Per rep: recognized photos from their curated visits and the share approved."""
    photos = _photos_of_visits(visits_curated, images, recognitions).select(
        "user_id", "recognition_id", "is_approved"
    ).distinct()
    # Recognition ids are unique, so the distinct rows hold each photo of a rep once.
    return (
        photos.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("photos"),
            F.count(F.when(F.col("is_approved"), 1)).alias("approved"),
        )
        .withColumn("approved_share", F.col("approved") / F.col("photos"))
    )


def store_share_of_shelf(
    visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame, inferences: DataFrame
) -> DataFrame:
    """Per store and library object: facings in the store's recognized photos and their share.

    A facing is a distinct detection in a photo linked to one of the store's
    curated visits through an active image; each store's shares sum to 1.
    """
    store_photos = visit_photos(visits_curated, images, recognitions, "store_id")
    facings = (
        inferences.select("recognition_id", "library_object_id", "inference_id")
        .join(store_photos, "recognition_id", "inner")
        .select("store_id", "library_object_id", "inference_id")
        .distinct()
        .groupBy("store_id", "library_object_id")
        .agg(F.count(F.lit(1)).alias("facings"))
    )
    totals = facings.groupBy("store_id").agg(F.sum("facings").alias("store_facings"))
    return facings.join(totals, "store_id", "inner").select(
        "store_id", "library_object_id", "facings", "store_facings",
        (F.col("facings") / F.col("store_facings")).alias("share"),
    )


def week_start(day: F.Column) -> F.Column:
    """Monday of the week holding a date (1970-01-01 was a Thursday)."""
    d = F.unix_date(day)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def shelf_share_trend(
    visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame, inferences: DataFrame
) -> DataFrame:
    """Per store, local week and library object: facings in that week's recognized photos and their share."""
    weeks = visits_curated.withColumn("week_start", week_start(epoch_day(F.col("created_at_ts"))))
    store_weeks = visit_photos(weeks, images, recognitions, "store_id", "week_start")
    facings = (
        inferences.select("recognition_id", "library_object_id", "inference_id")
        .join(store_weeks, "recognition_id", "inner")
        .select("store_id", "week_start", "library_object_id", "inference_id")
        .distinct()
        .groupBy("store_id", "week_start", "library_object_id")
        .agg(F.count(F.lit(1)).alias("facings"))
    )
    totals = facings.groupBy("store_id", "week_start").agg(F.sum("facings").alias("week_facings"))
    return facings.join(totals, ["store_id", "week_start"], "inner").select(
        "store_id", "week_start", "library_object_id", "facings", "week_facings",
        (F.col("facings") / F.col("week_facings")).alias("share"),
    )


def rep_photo_compliance(visits_curated: DataFrame, images: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Per rep: curated visits, those with at least one recognized active photo, and the share."""
    visit_reps = visits_curated.select("visit_id", "user_id").distinct()
    with_photo = _photos_of_visits(visits_curated, images, recognitions).select("visit_id").distinct()
    return (
        visit_reps.join(with_photo.withColumn("_photo", F.lit(1)), "visit_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.count("_photo").alias("visits_with_photo"))
        .withColumn("compliance", F.col("visits_with_photo") / F.col("visits"))
    )


# --- entry points of (spark, root) ----------------------------------------------

def _visits(spark: SparkSession, root: str) -> tuple[RawTables, DataFrame]:
    raw = RawTables.from_folder(spark, root)
    return raw, curated_visits(raw["visits"], raw["users"])


def build_rep_daily_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    return rep_daily_visit_summary(_visits(spark, root)[1])


def build_store_visit_frequency(spark: SparkSession, root: str) -> DataFrame:
    return store_visit_frequency(_visits(spark, root)[1])


def build_visit_duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return visit_duration_anomalies(_visits(spark, root)[1])


def build_rep_workday_sessions(spark: SparkSession, root: str) -> DataFrame:
    return rep_workday_sessions(_visits(spark, root)[1])


def build_visit_photo_funnel(spark: SparkSession, root: str) -> DataFrame:
    raw, visits = _visits(spark, root)
    return visit_photo_funnel(visits, raw["images"], raw["recognitions"], raw["inferences"])


def build_detections_per_visit_product(spark: SparkSession, root: str) -> DataFrame:
    raw, visits = _visits(spark, root)
    return detections_per_visit_product(visits, raw["images"], raw["recognitions"], raw["inferences"])


def build_approved_photo_share(spark: SparkSession, root: str) -> DataFrame:
    raw, visits = _visits(spark, root)
    return approved_photo_share(visits, raw["images"], raw["recognitions"])


def build_store_share_of_shelf(spark: SparkSession, root: str) -> DataFrame:
    raw, visits = _visits(spark, root)
    return store_share_of_shelf(visits, raw["images"], raw["recognitions"], raw["inferences"])


def build_shelf_share_trend(spark: SparkSession, root: str) -> DataFrame:
    raw, visits = _visits(spark, root)
    return shelf_share_trend(visits, raw["images"], raw["recognitions"], raw["inferences"])


def build_rep_photo_compliance(spark: SparkSession, root: str) -> DataFrame:
    raw, visits = _visits(spark, root)
    return rep_photo_compliance(visits, raw["images"], raw["recognitions"])


# --- reference SQL (DuckDB) -------------------------------------------------------

_CV1 = """(SELECT DISTINCT v.visit_id, v.store_id, v.user_id, v.created_at - INTERVAL 6 HOUR AS created_at_ts,
           v.completed_at - INTERVAL 6 HOUR AS completed_at_ts,
           CAST((epoch_us(v.completed_at) // 1000000) - (epoch_us(v.created_at) // 1000000) AS DOUBLE) / 60.0 AS duration_min,
           v.visit_completed
    FROM visits v JOIN (SELECT user_id FROM users WHERE role = 2) u ON v.user_id = u.user_id WHERE v.is_active)"""

_DAY = "CAST(to_timestamp(epoch_us(created_at_ts) // 1000000) AT TIME ZONE 'UTC' AS DATE)"

# Curated visits with their local day, and the recognized photos of these visits.
DATED_VISITS_SQL = f"SELECT DISTINCT visit_id, store_id, user_id, created_at_ts, {_DAY} AS local_day FROM {_CV1}"
VISIT_PHOTOS_SQL = f"""
SELECT DISTINCT r.recognition_id, v.* FROM ({DATED_VISITS_SQL}) v
JOIN images i ON i.visit_id = v.visit_id AND i.is_active JOIN recognitions r ON i.recognition_id = r.event_id
"""

REP_DAILY_VISIT_SUMMARY_SQL = f"""
SELECT user_id, {_DAY} AS local_day, count(*) AS visits, count(*) FILTER (WHERE visit_completed) AS completed,
       sum(duration_min) AS total_minutes, avg(duration_min) AS mean_minutes
FROM {_CV1} GROUP BY ALL
"""

STORE_VISIT_FREQUENCY_SQL = f"""
SELECT store_id, count(*) AS visits, count(DISTINCT user_id) AS reps, min(created_at_ts) AS first_start,
       max(created_at_ts) AS last_start,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(created_at_ts)) - epoch_us(min(created_at_ts))) / 1e6 / 86400.0
            / (count(*) - 1) END AS mean_gap_days
FROM {_CV1} GROUP BY store_id
"""

VISIT_DURATION_ANOMALIES_SQL = f"""
SELECT visit_id, user_id, duration_min, 'negative' AS anomaly FROM {_CV1} WHERE duration_min < 0
UNION ALL SELECT visit_id, user_id, duration_min, 'too_long' FROM {_CV1} WHERE duration_min > 480
UNION ALL SELECT visit_id, user_id, duration_min, 'flag_without_time' FROM {_CV1}
    WHERE visit_completed AND completed_at_ts IS NULL
UNION ALL SELECT visit_id, user_id, duration_min, 'time_without_flag' FROM {_CV1}
    WHERE NOT visit_completed AND completed_at_ts IS NOT NULL
"""

REP_WORKDAY_SESSIONS_SQL = f"""
WITH o AS (SELECT *, lag(created_at_ts) OVER (PARTITION BY user_id ORDER BY created_at_ts, visit_id) AS prev
           FROM {_CV1}),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at_ts - prev > INTERVAL 90 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY created_at_ts, visit_id ROWS UNBOUNDED PRECEDING) - 1 AS session_index
      FROM o)
SELECT user_id, CAST(session_index AS BIGINT) AS session_index, min(created_at_ts) AS session_start,
       max(created_at_ts) AS last_start, count(*) AS visits
FROM s GROUP BY ALL
"""

VISIT_PHOTO_FUNNEL_SQL = f"""
WITH d AS (SELECT DISTINCT visit_id, {_DAY} AS local_day FROM {_CV1}),
i AS (SELECT d.local_day, i.visit_id, i.img_id, i.recognition_id AS event_id
      FROM images i JOIN d ON i.visit_id = d.visit_id WHERE i.is_active),
ic AS (SELECT local_day, count(DISTINCT visit_id) AS visits_with_images, count(DISTINCT img_id) AS images,
              count(DISTINCT img_id) FILTER (WHERE event_id IN (SELECT event_id FROM recognitions)) AS recognized_images
       FROM i GROUP BY local_day),
dc AS (SELECT i.local_day, count(DISTINCT f.inference_id) AS detections
       FROM i JOIN recognitions r ON i.event_id = r.event_id JOIN inferences f ON f.recognition_id = r.recognition_id
       GROUP BY i.local_day),
vc AS (SELECT local_day, count(*) AS visits FROM d GROUP BY local_day)
SELECT vc.local_day, vc.visits, coalesce(ic.visits_with_images, 0) AS visits_with_images,
       coalesce(ic.images, 0) AS images, coalesce(ic.recognized_images, 0) AS recognized_images,
       coalesce(dc.detections, 0) AS detections
FROM vc LEFT JOIN ic ON vc.local_day = ic.local_day LEFT JOIN dc ON vc.local_day = dc.local_day
"""

DETECTIONS_PER_VISIT_PRODUCT_SQL = f"""
WITH p AS (SELECT DISTINCT i.visit_id, r.recognition_id
           FROM images i JOIN recognitions r ON i.recognition_id = r.event_id
           WHERE i.is_active AND i.visit_id IN (SELECT visit_id FROM {_CV1}))
SELECT p.visit_id, f.library_object_id, count(DISTINCT f.inference_id) AS detections
FROM inferences f JOIN p ON f.recognition_id = p.recognition_id
GROUP BY ALL
"""

APPROVED_PHOTO_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT cv.user_id, r.recognition_id, r.is_approved
           FROM images i JOIN recognitions r ON i.recognition_id = r.event_id
           JOIN {_CV1} cv ON i.visit_id = cv.visit_id
           WHERE i.is_active)
SELECT user_id, count(DISTINCT recognition_id) AS photos,
       count(DISTINCT recognition_id) FILTER (WHERE is_approved) AS approved,
       count(DISTINCT recognition_id) FILTER (WHERE is_approved) / count(DISTINCT recognition_id) AS approved_share
FROM p GROUP BY user_id
"""

STORE_SHARE_OF_SHELF_SQL = f"""
WITH p AS (SELECT DISTINCT cv.store_id, r.recognition_id
           FROM images i JOIN recognitions r ON i.recognition_id = r.event_id
           JOIN {_CV1} cv ON i.visit_id = cv.visit_id
           WHERE i.is_active),
f AS (SELECT p.store_id, f.library_object_id, count(DISTINCT f.inference_id) AS facings
      FROM inferences f JOIN p ON f.recognition_id = p.recognition_id GROUP BY ALL)
SELECT store_id, library_object_id, facings, CAST(sum(facings) OVER (PARTITION BY store_id) AS BIGINT) AS store_facings,
       facings / sum(facings) OVER (PARTITION BY store_id) AS share
FROM f
"""

REP_PHOTO_COMPLIANCE_SQL = f"""
WITH v AS (SELECT DISTINCT visit_id, user_id FROM {_CV1}),
p AS (SELECT DISTINCT i.visit_id FROM images i JOIN recognitions r ON i.recognition_id = r.event_id WHERE i.is_active)
SELECT v.user_id, count(*) AS visits, count(p.visit_id) AS visits_with_photo, count(p.visit_id) / count(*) AS compliance
FROM v LEFT JOIN p ON v.visit_id = p.visit_id GROUP BY v.user_id
"""

SHELF_SHARE_TREND_SQL = f"""
WITH w AS (SELECT DISTINCT visit_id, store_id, {_DAY} AS d FROM {_CV1}),
w2 AS (SELECT visit_id, store_id,
              d - CAST((date_diff('day', DATE '1970-01-01', d) + 3) % 7 AS INTEGER) AS week_start FROM w),
p AS (SELECT DISTINCT w2.store_id, w2.week_start, r.recognition_id
      FROM images i JOIN recognitions r ON i.recognition_id = r.event_id
      JOIN w2 ON i.visit_id = w2.visit_id
      WHERE i.is_active AND i.visit_id IN (SELECT visit_id FROM {_CV1})),
f AS (SELECT p.store_id, p.week_start, f.library_object_id, count(DISTINCT f.inference_id) AS facings
      FROM inferences f JOIN p ON f.recognition_id = p.recognition_id GROUP BY ALL)
SELECT store_id, CAST(week_start AS DATE) AS week_start, library_object_id, facings,
       CAST(sum(facings) OVER (PARTITION BY store_id, week_start) AS BIGINT) AS week_facings,
       facings / sum(facings) OVER (PARTITION BY store_id, week_start) AS share
FROM f
"""
