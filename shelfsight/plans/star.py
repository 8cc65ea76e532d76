"""Facts and dimensions for dashboards, which join on single keys that are never missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.plans.answers import RECONCILED_ANSWERS_SQL, reconciled_answers
from shelfsight.plans.curated import curated_questions, curated_stores, curated_users, curated_visits
from shelfsight.plans.visits import DATED_VISITS_SQL, DETECTIONS_PER_VISIT_PRODUCT_SQL, detections_per_visit_product, one_row_per_visit
from shelfsight.sources.raw import RawTables
from shelfsight.sources.sinks import overwrite_table, read_table

#: Each dimension, its key, and the facts that use it.
DIMENSIONS = {
    "reps": ("user_id", ("visits", "answers", "facings")),
    "shops": ("store_id", ("visits", "answers", "facings")),
    "questions": ("question_id", ("answers",)),
    "objects": ("library_object_id", ("facings",)),
}
#: Stands for the object of a detection that names none.
NO_OBJECT = -1


class MissingDimensionRow(RuntimeError):
    """A stored fact row uses a key that its dimension lacks."""


def complete_dimension(source: DataFrame, key: str, facts: list[DataFrame]) -> DataFrame:
    """One row per key of ``source`` and, with ``listed`` false and all else NULL, per key that only facts use."""
    used = reduce(DataFrame.unionByName, (f.select(key).distinct() for f in facts)).distinct()
    listed = source.dropDuplicates([key]).withColumn("listed", F.lit(True))
    added = used.join(listed, key, "left_anti").withColumn("listed", F.lit(False))
    return listed.unionByName(added, allowMissingColumns=True)


def check_keys(facts: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> None:
    """Fail unless each fact row finds exactly one row in each of its dimensions."""
    for name, (key, users) in DIMENSIONS.items():
        once = dimensions[name].groupBy(key).count().where("count = 1")
        for fact in users:
            if not facts[fact].select(key).distinct().join(once, key, "left_anti").isEmpty():
                raise MissingDimensionRow(f"{fact}.{key} has values without exactly one row in {name}")


def publish_star_tables(raw: RawTables, namespace: str) -> DataFrame:
    """Write three facts and four dimensions to ``namespace``; one row per table with its rows and added keys.

    Facts are ``visits``, ``answers`` and ``facings``.  Each table is replaced,
    facts first: dimensions are completed from the facts as stored, so a rerun,
    after a stopped run too, leaves what one clean run does.
    """
    stored: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> None:
        stored[name] = read_table(raw.spark, overwrite_table(df, f"{namespace}.{name}"))

    publish("visits", one_row_per_visit(curated_visits(raw["visits"], raw["users"])))
    visits = stored["visits"]
    publish("answers", reconciled_answers(raw["automatic_responses"], raw["responses"], raw["questions"], visits, raw["tasks"]))
    facings = detections_per_visit_product(visits, raw["images"], raw["recognitions"], raw["inferences"])
    publish("facings", facings.join(visits.select("visit_id", "user_id", "store_id"), "visit_id").select(
        "visit_id", "user_id", "store_id", F.coalesce("library_object_id", F.lit(NO_OBJECT).cast("bigint")).alias("library_object_id"), "detections"))
    sources = {
        "reps": curated_users(raw["users"]),
        "shops": curated_stores(raw["stores"]),
        "questions": curated_questions(raw["questions"], raw["tasks"]),
        "objects": raw["library_objects"],
    }
    for name, (key, users) in DIMENSIONS.items():
        publish(name, complete_dimension(sources[name], key, [stored[fact] for fact in users]))
    check_keys(stored, stored)

    added = lambda df: F.count_if(~F.col("listed")) if "listed" in df.columns else F.lit(0).cast("bigint")
    return reduce(DataFrame.unionByName, (
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count"), added(df).alias("added_keys")).select(F.lit(name).alias("table_name"), "row_count", "added_keys")
        for name, df in stored.items()
    ))


def build_dashboard_star_tables(spark: SparkSession, root: str, namespace: str = "dashboard") -> DataFrame:
    return publish_star_tables(RawTables.from_folder(spark, root), namespace)


# --- reference SQL (DuckDB) -------------------------------------------------------

_SOURCES = {
    "reps": "SELECT user_id AS k FROM users WHERE role = 2 AND is_active",
    "shops": "SELECT store_id AS k FROM stores WHERE is_active",
    "questions": "SELECT question_id AS k FROM questions WHERE is_active",
    "objects": "SELECT library_object_id AS k FROM library_objects",
}
_USED = {name: " UNION ".join(f"SELECT {key} AS k FROM {fact}_fact" for fact in users) for name, (key, users) in DIMENSIONS.items()}

DASHBOARD_STAR_TABLES_SQL = f"""
WITH visits_fact AS (SELECT DISTINCT visit_id, user_id, store_id FROM ({DATED_VISITS_SQL})),
answers_fact AS ({RECONCILED_ANSWERS_SQL}),
facings_fact AS (SELECT v.*, coalesce(d.library_object_id, {NO_OBJECT}) AS library_object_id
                 FROM ({DETECTIONS_PER_VISIT_PRODUCT_SQL}) d JOIN visits_fact v ON d.visit_id = v.visit_id)
""" + " UNION ALL ".join(
    [f"SELECT '{fact}' AS table_name, count(*) AS row_count, 0 AS added_keys FROM {fact}_fact" for fact in ("visits", "answers", "facings")]
    + [
        f"SELECT '{name}', (SELECT count(*) FROM ({source} UNION {_USED[name]})), (SELECT count(*) FROM (({_USED[name]}) EXCEPT {source}))"
        for name, source in _SOURCES.items()
    ]
)
