"""Curated master tables: reps, stores, routes, visits, tasks, questions, products, images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.text import (
    classify_by_keyword,
    default_if_blank,
    split_fields,
    title_case,
)
from shelfsight.functions.time import minutes_between, shift_hours
from shelfsight.operators.dedup import SortKey, first_per_key
from shelfsight.operators.columns import rename_columns
from shelfsight.operators.filters import exclude_keywords, keep_active, role_cohort
from shelfsight.operators.joins import lookup_by, optional_lookup
from shelfsight.sources.raw import RawTables

# Raw store columns and their curated names, in output order.
STORE_RENAMES: dict[str, str] = {
    "codbi": "client_id",
    "nomcli": "client_name",
    "nomcolonia": "neighborhood",
    "nomgiro": "business_type",
    "nomjefe": "supervisor_name",
    "cedi_name": "cedi",
    "tamanio_1": "size_1",
    "tamanio_2": "size_2",
    "puertas": "doors",
    "gerencia_comercial": "commercial_management",
    "gerencia_ventas": "sales_management",
    "lat": "latitude",
    "lon": "longitude",
}
# Curated store columns that hold names and are title-cased.
STORE_TITLE_CASE: tuple[str, ...] = ("client_name", "neighborhood", "business_type", "supervisor_name", "cedi")

VISIT_COLUMNS = (
    "visit_id", "store_id", "user_id", "created_at_ts", "completed_at_ts", "duration_min", "visit_completed",
)


# --- reps -----------------------------------------------------------------

def rep_cohort(users: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, active_only: bool = False) -> DataFrame:
    """Users with the rep role; with ``active_only``, only those flagged active."""
    return role_cohort(users, cfg.rep_role, active_only)


def title_case_names(users: DataFrame) -> DataFrame:
    """Every user row with its title-cased full name."""
    return users.select("user_id", title_case("fullname").alias("fullname_title"))


def curated_users(users: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active pre-sales reps with id, identification and title-cased name."""
    return rep_cohort(users, cfg, active_only=True).select(
        "user_id", "identification", title_case("fullname").alias("fullname")
    )


# --- stores and routes ------------------------------------------------------

def curated_stores(stores: DataFrame) -> DataFrame:
    """Active stores: thirteen columns renamed to English, five name columns title-cased."""
    renamed = rename_columns(keep_active(stores).select("store_id", *STORE_RENAMES), STORE_RENAMES)
    return renamed.withColumns({c: title_case(c) for c in STORE_TITLE_CASE})


def curated_routes(routes: DataFrame, users: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active route rows whose user is in the rep cohort (any activity flag); user_id first."""
    cohort = rep_cohort(users, cfg).select("user_id")
    return keep_active(routes).join(cohort, "user_id", "inner").select("user_id", "route_id", "store_id")


# --- visits -----------------------------------------------------------------

def visit_local_times(visits: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every visit row with local start and end times and its duration in minutes."""
    start = shift_hours(F.col("created_at"), cfg.utc_offset_hours)
    end = shift_hours(F.col("completed_at"), cfg.utc_offset_hours)
    return visits.select(
        "visit_id",
        start.alias("created_at_ts"),
        end.alias("completed_at_ts"),
        minutes_between(start, end).alias("duration_min"),
    )


def curated_visits(visits: DataFrame, users: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active visits by reps (role only, any activity flag), with local times and duration.

    Joined to the cohort by user_id, so a rep listed twice doubles their
    visits; unfinished visits stay.
    """
    cohort = rep_cohort(users, cfg).select("user_id")
    start = shift_hours(F.col("created_at"), cfg.utc_offset_hours)
    end = shift_hours(F.col("completed_at"), cfg.utc_offset_hours)
    return (
        keep_active(visits)
        .join(cohort, "user_id", "inner")
        .select(
            "visit_id",
            "store_id",
            "user_id",
            start.alias("created_at_ts"),
            end.alias("completed_at_ts"),
            minutes_between(start, end).alias("duration_min"),
            "visit_completed",
        )
    )


# --- tasks and questions ------------------------------------------------------

def task_catalog(tasks: DataFrame) -> DataFrame:
    """Task id and name for every task, unchanged."""
    return tasks.select("task_id", "task_name")


def presentation_label(text: str, cfg: AuditConfig = DEFAULT_CONFIG):
    """Package presentation of a question from keywords in its text."""
    return classify_by_keyword(text, cfg.presentation_rules)


def question_presentation(questions: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every question with its presentation label (Familiares, Personales or NULL)."""
    return questions.select("question_id", presentation_label("question_text", cfg).alias("presentation"))


def product_presentation_default(questions: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every question's presentation, with the default label where it is missing or blank."""
    label = presentation_label("question_text", cfg)
    return questions.select(
        "question_id", default_if_blank(label, cfg.default_presentation).alias("presentation_or_default")
    )


def exclude_keyword_questions(questions: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Questions whose text mentions no excluded display type."""
    return exclude_keywords(questions, "question_text", cfg.excluded_keywords)


def curated_questions(questions: DataFrame, tasks: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active questions with their optional task name and presentation label."""
    return optional_lookup(keep_active(questions), task_catalog(tasks), "task_id").select(
        "question_id",
        "question_text",
        "question_category",
        "task_name",
        "question_level",
        presentation_label("question_text", cfg).alias("presentation"),
    )


# --- products -----------------------------------------------------------------

def library_match(products: DataFrame, library_objects: DataFrame) -> DataFrame:
    """Each product with every library object whose name equals its training name exactly."""
    return lookup_by(products, library_objects, "train_name", "name").select(
        "prod_id", "display_name", "train_name", "library_object_id"
    )


def product_question_links(products: DataFrame, products_questions: DataFrame, questions: DataFrame) -> DataFrame:
    """Products expanded to the active questions their bridge rows name."""
    active = keep_active(questions).select("question_id", "question_text")
    return (
        products.select("prod_id", "display_name")
        .join(products_questions.select("prod_id", "question_id"), "prod_id", "inner")
        .join(active, "question_id", "inner")
        .select("prod_id", "question_id", "display_name", "question_text")
    )


def curated_products(
    products: DataFrame,
    library_objects: DataFrame,
    products_questions: DataFrame,
    questions_curated: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Products with their library object(s), expanded to their curated questions."""
    matched = library_match(products, library_objects)
    return (
        matched.join(products_questions.select("prod_id", "question_id"), "prod_id", "inner")
        .join(questions_curated, "question_id", "inner")
        .select(
            "prod_id",
            "question_id",
            "library_object_id",
            "display_name",
            "question_level",
            "task_name",
            default_if_blank("presentation", cfg.default_presentation).alias("presentation"),
        )
    )


def unlinked_products(products: DataFrame, products_questions: DataFrame, questions: DataFrame) -> DataFrame:
    """Products that reach no active question, with why: no bridge row at all, or none active."""
    active = keep_active(questions).select("question_id")
    pairs = products_questions.select("prod_id", "question_id")
    linked = pairs.join(active, "question_id", "left_semi").select("prod_id")
    has_pair = pairs.select("prod_id")
    return (
        products.join(linked, "prod_id", "left_anti")
        .join(has_pair.withColumn("_paired", F.lit(True)).distinct(), "prod_id", "left")
        .select(
            "prod_id",
            "display_name",
            F.when(F.col("_paired"), F.lit("no_active_question")).otherwise(F.lit("no_link")).alias("reason"),
        )
    )


# --- images -------------------------------------------------------------------

def scene_fields(images: DataFrame) -> DataFrame:
    """Every image with the level and category tokens of its scene schema."""
    return images.select(
        "img_id",
        split_fields("schema", ",", 0).alias("scene_level"),
        split_fields("schema", ",", 1).alias("scene_category"),
    )


def one_image_per_url(images: DataFrame) -> DataFrame:
    """One raw image row per original URL (NULL URLs form one group): the smallest img_id."""
    return first_per_key(images, ["original_url"], [SortKey("img_id")])


def curated_images(images: DataFrame, recognitions: DataFrame, visits_curated: DataFrame) -> DataFrame:
    """Active images of curated visits with scene fields, labeled URL and approval; one per URL."""
    candidates = (
        keep_active(images)
        .join(visits_curated.select("visit_id"), "visit_id", "left_semi")
        .select(
            "img_id",
            "visit_id",
            "original_url",
            "subscene_type",
            split_fields("schema", ",", 0).alias("scene_level"),
            split_fields("schema", ",", 1).alias("scene_category"),
            F.col("recognition_id").alias("event_id"),
        )
    )
    recs = recognitions.select(
        F.col("event_id").alias("_event"),
        F.col("labeled_image_path").alias("labeled_url"),
        "is_approved",
    )
    joined = candidates.join(recs, candidates["event_id"] == recs["_event"], "left").drop("_event")
    order = [
        SortKey("img_id", nulls_last=True),
        SortKey("labeled_url", nulls_last=True),
        SortKey("is_approved", nulls_last=True),
    ]
    return first_per_key(joined, ["original_url"], order).select(
        "img_id", "visit_id", "original_url", "subscene_type", "scene_level", "scene_category",
        "event_id", "labeled_url", "is_approved",
    )


def images_without_recognition(images: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Active images whose event never reached recognition (NULL id) or has no recognition row."""
    events = recognitions.select(F.col("event_id").alias("_event"))
    active = keep_active(images)
    return active.join(events, active["recognition_id"] == events["_event"], "left_anti").select(
        "img_id",
        "visit_id",
        F.when(F.col("recognition_id").isNull(), F.lit("no_event")).otherwise(F.lit("unmatched_event")).alias("reason"),
    )


def duplicate_image_urls(images: DataFrame) -> DataFrame:
    """Original URLs held by two or more images, with how many images and visits share each."""
    # Image ids are unique, so counting rows counts distinct images.
    return (
        images.where(F.col("original_url").isNotNull())
        .groupBy("original_url")
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.count_distinct("visit_id").alias("visits"),
            F.min("img_id").alias("first_img_id"),
        )
        .where(F.col("images") >= 2)
    )


# --- entry points of (spark, root) ----------------------------------------------

def build_curated_stores(spark: SparkSession, root: str) -> DataFrame:
    return curated_stores(RawTables.from_folder(spark, root)["stores"])


def build_curated_routes(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return curated_routes(raw["routes"], raw["users"])


def build_curated_users(spark: SparkSession, root: str) -> DataFrame:
    return curated_users(RawTables.from_folder(spark, root)["users"])


def build_rep_cohort(spark: SparkSession, root: str) -> DataFrame:
    return rep_cohort(RawTables.from_folder(spark, root)["users"], active_only=False)


def build_title_case_names(spark: SparkSession, root: str) -> DataFrame:
    return title_case_names(RawTables.from_folder(spark, root)["users"])


def build_keep_active_images(spark: SparkSession, root: str) -> DataFrame:
    return keep_active(RawTables.from_folder(spark, root)["images"], "is_active")


def build_curated_visits(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return curated_visits(raw["visits"], raw["users"])


def build_visit_local_times(spark: SparkSession, root: str) -> DataFrame:
    return visit_local_times(RawTables.from_folder(spark, root)["visits"])


def build_task_catalog(spark: SparkSession, root: str) -> DataFrame:
    return task_catalog(RawTables.from_folder(spark, root)["tasks"])


def build_question_presentation(spark: SparkSession, root: str) -> DataFrame:
    return question_presentation(RawTables.from_folder(spark, root)["questions"])


def build_product_presentation_default(spark: SparkSession, root: str) -> DataFrame:
    return product_presentation_default(RawTables.from_folder(spark, root)["questions"])


def build_exclude_keyword_questions(spark: SparkSession, root: str) -> DataFrame:
    return exclude_keyword_questions(RawTables.from_folder(spark, root)["questions"])


def build_curated_questions(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return curated_questions(raw["questions"], raw["tasks"])


def build_library_match(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return library_match(raw["products"], raw["library_objects"])


def build_product_question_links(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return product_question_links(raw["products"], raw["products_questions"], raw["questions"])


def build_curated_products(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return curated_products(
        raw["products"], raw["library_objects"], raw["products_questions"],
        curated_questions(raw["questions"], raw["tasks"]),
    )


def build_unlinked_products(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return unlinked_products(raw["products"], raw["products_questions"], raw["questions"])


def build_scene_fields(spark: SparkSession, root: str) -> DataFrame:
    return scene_fields(RawTables.from_folder(spark, root)["images"])


def build_one_image_per_url(spark: SparkSession, root: str) -> DataFrame:
    return one_image_per_url(RawTables.from_folder(spark, root)["images"])


def build_curated_images(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return curated_images(raw["images"], raw["recognitions"], curated_visits(raw["visits"], raw["users"]))


def build_images_without_recognition(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return images_without_recognition(raw["images"], raw["recognitions"])


def build_duplicate_image_urls(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_image_urls(RawTables.from_folder(spark, root)["images"])


# --- reference SQL (DuckDB) ---------------------------------------------------

# Title case in DuckDB: lower-case, then upper-case the first character of every space-separated word.
_TITLE = "array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')"

CURATED_USERS_SQL = f"""
SELECT user_id, identification, {_TITLE.format(c='fullname')} AS fullname
FROM users WHERE role = 2 AND is_active
"""

REP_COHORT_SQL = "SELECT user_id, identification, fullname, role, is_active FROM users WHERE role = 2"

TITLE_CASE_NAMES_SQL = f"SELECT user_id, {_TITLE.format(c='fullname')} AS fullname_title FROM users"

KEEP_ACTIVE_IMAGES_SQL = (
    "SELECT img_id, visit_id, original_url, subscene_type, schema, recognition_id, is_active "
    "FROM images WHERE is_active"
)

_VISIT_TIMES = """
    created_at - INTERVAL 6 HOUR AS created_at_ts,
    completed_at - INTERVAL 6 HOUR AS completed_at_ts,
    CAST((epoch_us(completed_at) // 1000000) - (epoch_us(created_at) // 1000000) AS DOUBLE) / 60.0 AS duration_min"""

CURATED_VISITS_SQL = """
SELECT v.visit_id, v.store_id, v.user_id,
    v.created_at - INTERVAL 6 HOUR AS created_at_ts,
    v.completed_at - INTERVAL 6 HOUR AS completed_at_ts,
    CAST((epoch_us(v.completed_at) // 1000000) - (epoch_us(v.created_at) // 1000000) AS DOUBLE) / 60.0 AS duration_min,
    v.visit_completed
FROM visits v JOIN (SELECT user_id FROM users WHERE role = 2) u ON v.user_id = u.user_id
WHERE v.is_active
"""

VISIT_LOCAL_TIMES_SQL = f"SELECT visit_id, {_VISIT_TIMES} FROM visits"

TASK_CATALOG_SQL = "SELECT task_id, task_name FROM tasks"

_PRESENTATION = """CASE WHEN lower(question_text) LIKE '%familiar%' THEN 'Familiares'
         WHEN lower(question_text) LIKE '%personal%' THEN 'Personales' END"""

QUESTION_PRESENTATION_SQL = f"SELECT question_id, {_PRESENTATION} AS presentation FROM questions"

PRODUCT_PRESENTATION_DEFAULT_SQL = f"""
SELECT question_id,
       CASE WHEN p IS NULL OR trim(p, ' ') = '' THEN 'Mixto' ELSE p END AS presentation_or_default
FROM (SELECT question_id, {_PRESENTATION} AS p FROM questions)
"""

EXCLUDE_KEYWORD_QUESTIONS_SQL = """
SELECT question_id, task_id, question_text, question_category, question_level, question_type, is_active
FROM questions
WHERE NOT (lower(question_text) LIKE '%puertas%' OR lower(question_text) LIKE '%rack%'
        OR lower(question_text) LIKE '%carriles%' OR lower(question_text) LIKE '%gondola%')
"""

CURATED_QUESTIONS_SQL = f"""
SELECT q.question_id, q.question_text, q.question_category, t.task_name, q.question_level,
       {_PRESENTATION.replace('question_text', 'q.question_text')} AS presentation
FROM questions q LEFT JOIN tasks t ON q.task_id = t.task_id
WHERE q.is_active
"""

LIBRARY_MATCH_SQL = """
SELECT p.prod_id, p.display_name, p.train_name, l.library_object_id
FROM products p LEFT JOIN library_objects l ON p.train_name = l.name
"""

PRODUCT_QUESTION_LINKS_SQL = """
SELECT p.prod_id, pq.question_id, p.display_name, q.question_text
FROM products p JOIN products_questions pq ON p.prod_id = pq.prod_id
JOIN questions q ON pq.question_id = q.question_id
WHERE q.is_active
"""

CURATED_PRODUCTS_SQL = f"""
WITH cq AS ({CURATED_QUESTIONS_SQL})
SELECT p.prod_id, pq.question_id, l.library_object_id, p.display_name, cq.question_level, cq.task_name,
       CASE WHEN cq.presentation IS NULL OR trim(cq.presentation, ' ') = '' THEN 'Mixto'
            ELSE cq.presentation END AS presentation
FROM products p LEFT JOIN library_objects l ON p.train_name = l.name
JOIN products_questions pq ON p.prod_id = pq.prod_id
JOIN cq ON pq.question_id = cq.question_id
"""

UNLINKED_PRODUCTS_SQL = """
SELECT p.prod_id, p.display_name,
       CASE WHEN EXISTS (SELECT 1 FROM products_questions pq WHERE pq.prod_id = p.prod_id)
            THEN 'no_active_question' ELSE 'no_link' END AS reason
FROM products p
WHERE NOT EXISTS (
    SELECT 1 FROM products_questions pq JOIN questions q ON pq.question_id = q.question_id
    WHERE pq.prod_id = p.prod_id AND q.is_active)
"""

SCENE_FIELDS_SQL = """
SELECT img_id, string_split(schema, ',')[1] AS scene_level, string_split(schema, ',')[2] AS scene_category
FROM images
"""

ONE_IMAGE_PER_URL_SQL = """
SELECT img_id, visit_id, original_url, subscene_type, schema, recognition_id, is_active
FROM (SELECT *, row_number() OVER (PARTITION BY original_url ORDER BY img_id) AS rn FROM images)
WHERE rn = 1
"""

CURATED_IMAGES_SQL = f"""
WITH cv AS ({CURATED_VISITS_SQL}),
cand AS (
    SELECT i.img_id, i.visit_id, i.original_url, i.subscene_type,
           string_split(i.schema, ',')[1] AS scene_level, string_split(i.schema, ',')[2] AS scene_category,
           i.recognition_id AS event_id
    FROM images i WHERE i.is_active AND i.visit_id IN (SELECT visit_id FROM cv)
),
joined AS (
    SELECT c.*, r.labeled_image_path AS labeled_url, r.is_approved
    FROM cand c LEFT JOIN recognitions r ON c.event_id = r.event_id
)
SELECT img_id, visit_id, original_url, subscene_type, scene_level, scene_category, event_id, labeled_url, is_approved
FROM (SELECT *, row_number() OVER (PARTITION BY original_url
          ORDER BY img_id ASC NULLS LAST, labeled_url ASC NULLS LAST, is_approved ASC NULLS LAST) AS rn FROM joined)
WHERE rn = 1
"""

IMAGES_WITHOUT_RECOGNITION_SQL = """
SELECT img_id, visit_id, CASE WHEN recognition_id IS NULL THEN 'no_event' ELSE 'unmatched_event' END AS reason
FROM images i
WHERE is_active AND NOT EXISTS (SELECT 1 FROM recognitions r WHERE r.event_id = i.recognition_id)
"""

DUPLICATE_IMAGE_URLS_SQL = """
SELECT original_url, count(DISTINCT img_id) AS images, count(DISTINCT visit_id) AS visits, min(img_id) AS first_img_id
FROM images WHERE original_url IS NOT NULL
GROUP BY original_url HAVING count(DISTINCT img_id) >= 2
"""

_TITLE = "array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')"

CURATED_STORES_SQL = f"""
SELECT store_id, codbi AS client_id, {_TITLE.format(c='nomcli')} AS client_name,
       {_TITLE.format(c='nomcolonia')} AS neighborhood, {_TITLE.format(c='nomgiro')} AS business_type,
       {_TITLE.format(c='nomjefe')} AS supervisor_name, {_TITLE.format(c='cedi_name')} AS cedi,
       tamanio_1 AS size_1, tamanio_2 AS size_2, puertas AS doors, gerencia_comercial AS commercial_management,
       gerencia_ventas AS sales_management, lat AS latitude, lon AS longitude
FROM stores WHERE is_active
"""

CURATED_ROUTES_SQL = """
SELECT r.user_id, r.route_id, r.store_id
FROM routes r JOIN (SELECT user_id FROM users WHERE role = 2) u ON r.user_id = u.user_id
WHERE r.is_active
"""
