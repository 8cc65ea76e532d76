"""The store master: shops registered twice, gaps in what a store shows, and sales areas by month."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.geography import USABLE_POSITION_SQL, great_circle_km, great_circle_sql, grid_cell, usable_position
from shelfsight.functions.text import name_key
from shelfsight.functions.time import epoch_day
from shelfsight.operators.graph import connected_components
from shelfsight.plans.answers import RECONCILED_ANSWERS_SQL, AnswerInputs
from shelfsight.plans.curated import CURATED_STORES_SQL, curated_stores, curated_visits
from shelfsight.plans.graphs import with_group_sizes
from shelfsight.plans.visits import DATED_VISITS_SQL, VISIT_PHOTOS_SQL, one_row_per_visit, visit_photos
from shelfsight.sources.raw import RawTables

AREA = ("commercial_management", "sales_management")


# --- shops registered more than once ----------------------------------------------

def same_shop_links(stores: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links ``(src, dst)`` between stores with the same name key at nearly the same place.

    Stores at exactly one position are linked to the first of them.  Positions
    are dealt into grid cells as wide as the distance, so each one meets only
    those of its name in its own and the neighbouring cells; a chain with
    shops all over a country makes no pairs.
    """
    size = cfg.same_shop_km
    placed = (
        stores.where(usable_position(F.col("lat"), F.col("lon")))
        .select("store_id", name_key("nomcli").alias("name"), "lat", "lon")
        .where(F.col("name") != "")
    )
    spots = placed.groupBy("name", "lat", "lon").agg(F.min("store_id").alias("spot"))
    same_spot = placed.join(spots, ["name", "lat", "lon"]).where(F.col("store_id") != F.col("spot"))

    # Most names stand for one spot alone and have no one to meet.
    several = spots.groupBy("name").agg(F.count(F.lit(1)).alias("_spots")).where(F.col("_spots") > 1).select("name")
    cells = spots.join(several, "name", "left_semi").withColumn("cell", F.array(*grid_cell(F.col("lat"), F.col("lon"), size)))
    # Of each two neighbouring cells only one looks into the other.
    ahead = [step for step in product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]
    looks = F.explode(F.array(*(F.array(*(F.col("cell")[i] + F.lit(d) for i, d in enumerate(step))) for step in ahead)))
    a = cells.select("name", looks.alias("into"), *(F.col(c).alias(f"a_{c}") for c in ("spot", "lat", "lon", "cell")))
    b = cells.select("name", F.col("cell").alias("into"), *(F.col(c).alias(f"b_{c}") for c in ("spot", "lat", "lon")))
    near = great_circle_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= F.lit(size)
    once = (F.col("a_cell") != F.col("into")) | (F.col("a_spot") < F.col("b_spot"))
    between = a.join(b, ["name", "into"]).where(once & near).select(F.col("a_spot").alias("src"), F.col("b_spot").alias("dst"))
    return between.unionByName(same_spot.select(F.col("store_id").alias("src"), F.col("spot").alias("dst")))


def store_duplicate_groups(stores: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stores that stand for one shop, with the group's smallest store_id and its size; others are left out."""
    groups = connected_components(same_shop_links(stores, cfg))
    return with_group_sizes(groups, "node", "group_id", "group_size").withColumnRenamed("node", "store_id")


# --- what comparable stores show --------------------------------------------------

def store_assortment_gaps(
    stores_curated: DataFrame,
    visits_curated: DataFrame,
    images: DataFrame,
    recognitions: DataFrame,
    inferences: DataFrame,
    top: int = 10,
) -> DataFrame:
    """Per store: the ``top`` objects that most comparable stores show but its own photos never did.

    Comparable stores share line of business and size, missing values
    included, and have photos.  Objects are counted and ranked once for each
    such peer group; a store then takes the first of that list that it lacks,
    so stores are never combined with all objects in a shuffle.
    """
    photos = visit_photos(visits_curated, images, recognitions, "store_id")
    # A struct compares its fields with NULL equal to NULL.
    peer_group = F.struct("business_type", "size_1").alias("peer_group")
    stores = (
        stores_curated.select("store_id", peer_group).dropDuplicates(["store_id"])
        .join(photos.select("store_id").distinct(), "store_id", "left_semi")
    )
    shown = (
        inferences.where(F.col("library_object_id").isNotNull()).select("recognition_id", "library_object_id")
        .join(photos, "recognition_id").select("store_id", "library_object_id").distinct()
        .join(stores, "store_id")
    )
    counts = shown.groupBy("peer_group", "library_object_id").agg(F.count(F.lit(1)).alias("peers_showing"))
    ranked = counts.groupBy("peer_group").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("peers_showing")).alias("n"), F.col("library_object_id").alias("id")))).alias("ranked")
    )
    sizes = stores.groupBy("peer_group").agg((F.count(F.lit(1)) - 1).alias("peers"))
    own = shown.groupBy("store_id").agg(F.collect_set("library_object_id").alias("own"))
    missing = F.slice(F.array_except(F.col("ranked.id"), F.coalesce("own", F.array().cast("array<bigint>"))), 1, top)
    gaps = (
        stores.join(own, "store_id", "left").join(ranked, "peer_group").join(sizes, "peer_group")
        .select("store_id", "peer_group", "peers", F.posexplode(missing).alias("_place", "library_object_id"))
    )
    return gaps.join(counts, ["peer_group", "library_object_id"]).select(
        "store_id", "library_object_id", "peers", "peers_showing",
        (F.col("peers_showing") / F.col("peers")).alias("peer_share"),
        (F.col("_place") + 1).alias("gap_rank"),
    )


# --- sales areas ------------------------------------------------------------------

def sales_area_scorecard(
    stores_curated: DataFrame,
    visits_curated: DataFrame,
    reconciled: DataFrame,
    images: DataFrame,
    recognitions: DataFrame,
) -> DataFrame:
    """Per sales area and local month: stores, coverage, visits, reps, answered questions and recognized photos.

    An area is a pair of managements, NULL being a value of its own.  Months
    run without gaps from the first to the last visit of any area, and an area
    without visits in a month has a row of zeros.
    """
    area = F.struct(*AREA).alias("area")
    stores = stores_curated.select("store_id", area).distinct()
    month = F.trunc(epoch_day(F.col("created_at_ts")), "month")
    visits = one_row_per_visit(visits_curated).select("visit_id", "store_id", "user_id", month.alias("month_start"))
    span = visits.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    months = F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("interval 1 month"))
    grid = stores.groupBy("area").agg(F.count_distinct("store_id").alias("stores")).withColumn("month_start", F.explode(months))

    of_area = visits.join(stores, "store_id")
    keys = ["area", "month_start"]
    activity = of_area.groupBy(*keys).agg(
        F.count_distinct("store_id").alias("visited_stores"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("user_id").alias("reps"),
    )
    answered = (
        reconciled.where(F.col("ultima_respuesta").isNotNull()).select("visit_id", "question_id").distinct()
        .groupBy("visit_id").agg(F.count(F.lit(1)).alias("_answers"))
        .join(of_area.select("visit_id", *keys), "visit_id")
        .groupBy(*keys).agg(F.sum("_answers").alias("answers"))
    )
    photos = visit_photos(of_area, images, recognitions, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("photos"))
    counts = ["visited_stores", "visits", "reps", "answers", "photos"]
    joined = grid.join(activity, keys, "left").join(answered, keys, "left").join(photos, keys, "left")
    filled = joined.select("area.*", "month_start", "stores", *(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts))
    return filled.select(
        *AREA, "month_start", "stores", "visited_stores", (F.col("visited_stores") / F.col("stores")).alias("coverage"),
        *counts[1:],
    )


# --- entry points of (spark, root) ------------------------------------------------

def build_store_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return store_duplicate_groups(RawTables.from_folder(spark, root)["stores"])


def build_store_assortment_gaps(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    visits = curated_visits(raw["visits"], raw["users"])
    return store_assortment_gaps(
        curated_stores(raw["stores"]), visits, raw["images"], raw["recognitions"], raw["inferences"]
    )


def build_sales_area_scorecard(spark: SparkSession, root: str) -> DataFrame:
    inputs = AnswerInputs(RawTables.from_folder(spark, root))
    raw = inputs.raw
    return sales_area_scorecard(
        curated_stores(raw["stores"]), inputs.visits, inputs.reconciled(), raw["images"], raw["recognitions"]
    )


# --- reference SQL (DuckDB) -------------------------------------------------------

STORE_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE s AS (
    SELECT DISTINCT store_id, regexp_replace(strip_accents(lower(nomcli)), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS name, lat, lon
    FROM stores WHERE {USABLE_POSITION_SQL}),
e AS (SELECT a.store_id AS x, b.store_id AS y FROM s a JOIN s b ON a.name = b.name AND a.name <> '' AND a.store_id <> b.store_id
      WHERE {great_circle_sql("a", "b")} <= 0.1),
r AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
g AS (SELECT x AS store_id, min(y) AS group_id FROM r GROUP BY x)
SELECT store_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

STORE_ASSORTMENT_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT recognition_id, store_id FROM ({VISIT_PHOTOS_SQL})),
c AS (SELECT DISTINCT store_id, business_type, size_1 FROM ({CURATED_STORES_SQL}) WHERE store_id IN (SELECT store_id FROM p)),
h AS (SELECT DISTINCT c.*, f.library_object_id FROM p JOIN c USING (store_id) JOIN inferences f USING (recognition_id)
      WHERE f.library_object_id IS NOT NULL),
n AS (SELECT business_type, size_1, count(*) - 1 AS peers FROM c GROUP BY ALL),
o AS (SELECT business_type, size_1, library_object_id, count(*) AS peers_showing FROM h GROUP BY ALL),
g AS (SELECT c.store_id, o.library_object_id, n.peers, o.peers_showing, o.peers_showing / n.peers AS peer_share,
             CAST(row_number() OVER (PARTITION BY c.store_id ORDER BY o.peers_showing DESC, o.library_object_id) AS INTEGER) AS gap_rank
      FROM c JOIN o ON c.business_type IS NOT DISTINCT FROM o.business_type AND c.size_1 IS NOT DISTINCT FROM o.size_1
      JOIN n ON c.business_type IS NOT DISTINCT FROM n.business_type AND c.size_1 IS NOT DISTINCT FROM n.size_1
      WHERE (c.store_id, o.library_object_id) NOT IN (SELECT (store_id, library_object_id) FROM h))
SELECT * FROM g WHERE gap_rank <= 10
"""

SALES_AREA_SCORECARD_SQL = f"""
WITH c AS (SELECT DISTINCT store_id, commercial_management AS cm, sales_management AS sm FROM ({CURATED_STORES_SQL})),
v AS (SELECT *, CAST(date_trunc('month', local_day) AS DATE) AS month_start FROM ({DATED_VISITS_SQL})),
m AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM v),
a AS (SELECT DISTINCT visit_id, question_id FROM ({RECONCILED_ANSWERS_SQL}) WHERE ultima_respuesta IS NOT NULL),
p AS (SELECT DISTINCT visit_id, recognition_id FROM ({VISIT_PHOTOS_SQL}))
SELECT cm AS commercial_management, sm AS sales_management, m.month_start, count(DISTINCT c.store_id) AS stores,
       count(DISTINCT v.store_id) AS visited_stores, count(DISTINCT v.store_id) / count(DISTINCT c.store_id) AS coverage,
       count(DISTINCT v.visit_id) AS visits, count(DISTINCT v.user_id) AS reps,
       count(DISTINCT (a.visit_id, a.question_id)) FILTER (WHERE a.visit_id IS NOT NULL) AS answers,
       count(DISTINCT p.recognition_id) AS photos
FROM c CROSS JOIN m LEFT JOIN v ON v.store_id = c.store_id AND v.month_start = m.month_start
LEFT JOIN a ON a.visit_id = v.visit_id LEFT JOIN p ON p.visit_id = v.visit_id
GROUP BY ALL
"""
