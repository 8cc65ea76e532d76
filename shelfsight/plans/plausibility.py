"""Visits that can't have happened as recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.geography import EARTH_RADIUS_KM, great_circle_km, great_circle_sql
from shelfsight.functions.time import seconds_between
from shelfsight.operators.filters import keep_active
from shelfsight.plans.curated import CURATED_VISITS_SQL, curated_visits
from shelfsight.plans.travel import STORE_POSITIONS_SQL, store_positions
from shelfsight.plans.visits import one_row_per_visit
from shelfsight.sources.raw import RawTables

DAY_SECONDS = 86_400


def _timed(visits_curated: DataFrame) -> DataFrame:
    """Each visit once with ``start`` and ``end``; one without an end, or with an earlier one, ends at its start."""
    return one_row_per_visit(visits_curated).select(
        "visit_id", "store_id", "user_id", F.col("created_at_ts").alias("start"), F.greatest("created_at_ts", "completed_at_ts").alias("end")
    )


def _widest_km(positions: DataFrame) -> Column:
    """At least the distance between the two positions that lie furthest apart."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    chord = F.sqrt(sum((F.pow(F.max(a) - F.min(a), F.lit(2.0)) for a in axes), F.lit(0.0)))
    return positions.agg((F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(chord / 2, F.lit(1.0)))).alias("km")).scalar()


def conflicting_visits(visits_curated: DataFrame, stores: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of a rep's visits to different stores that overlap, or leave too little time for the way.

    A visit can only conflict with those that start before it ends or within
    the time that the longest way between any two stores takes.  Visits meet
    by rep and day within that span, so a rep's history is never compared as
    a whole.
    """
    positions = store_positions(stores)
    visits = _timed(visits_curated).join(positions, "store_id", "left")
    day = lambda seconds: F.floor(seconds / F.lit(DAY_SECONDS))
    way = F.coalesce(_widest_km(positions), F.lit(0.0)) / F.lit(cfg.max_travel_kmh) * 3600 + 1
    last = _timed(visits_curated).agg(F.max("start")).scalar()
    days = F.sequence(day(F.unix_seconds("start")), F.least(day(F.unix_seconds("end") + way), day(F.unix_seconds(last))))

    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("visit_id", "store_id", "start", "end", "lat", "lon")]
    earlier = visits.select("user_id", F.explode(days).alias("day"), *side("a"))
    later = visits.select("user_id", day(F.unix_seconds("start")).alias("day"), *side("b"))
    in_order = F.struct("a_start", "a_visit_id") < F.struct("b_start", "b_visit_id")
    km = great_circle_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    too_far = km > F.lit(cfg.max_travel_kmh) * (seconds_between(F.col("a_end"), F.col("b_start")) / 3600)
    reason = F.when(F.col("b_start") < F.col("a_end"), F.lit("overlap")).when(too_far, F.lit("too_fast"))
    return (
        earlier.join(later, ["user_id", "day"])
        .where(in_order & (F.col("a_store_id") != F.col("b_store_id")))
        .select(F.col("b_visit_id").alias("visit_id"), F.col("a_visit_id").alias("earlier_visit_id"), reason.alias("reason"), "user_id")
        .where(F.col("reason").isNotNull())
    )


def reused_photos(visits_curated: DataFrame, images: DataFrame) -> DataFrame:
    """Visits with a photo, by its original URL, that an earlier visit of any rep shows, with the first such visit."""
    visits = _timed(visits_curated).select("visit_id", "user_id", F.struct("start", "visit_id").alias("at"))
    shown = keep_active(images).where(F.col("original_url").isNotNull()).select("visit_id", "original_url").join(visits, "visit_id")
    first = shown.groupBy("original_url").agg(F.min("at").alias("first"))
    return (
        shown.join(first, "original_url").where(F.col("visit_id") != F.col("first.visit_id"))
        .select("visit_id", F.col("first.visit_id").alias("earlier_visit_id"), F.lit("reused_photo").alias("reason"), "user_id")
        .distinct()
    )


def implausible_visits(
    visits_curated: DataFrame, stores: DataFrame, images: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per visit, earlier visit and reason: ``overlap``, ``too_fast`` or ``reused_photo``."""
    return conflicting_visits(visits_curated, stores, cfg).unionByName(reused_photos(visits_curated, images))


# --- entry points of (spark, root) ------------------------------------------------

def build_implausible_visits(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return implausible_visits(curated_visits(raw["visits"], raw["users"]), raw["stores"], raw["images"])


# --- reference SQL (DuckDB) -------------------------------------------------------

IMPLAUSIBLE_VISITS_SQL = f"""
WITH v AS (SELECT DISTINCT visit_id, store_id, user_id, created_at_ts AS s, greatest(created_at_ts, completed_at_ts) AS e FROM ({CURATED_VISITS_SQL})),
l AS (SELECT v.*, p.lat, p.lon FROM v LEFT JOIN ({STORE_POSITIONS_SQL}) p ON v.store_id = p.store_id),
p AS (SELECT b.visit_id, a.visit_id AS earlier_visit_id, b.user_id, b.s < a.e AS overlapping,
             a.lat IS NOT NULL AND b.lat IS NOT NULL AND {great_circle_sql("a", "b")} > 120 * ((epoch_us(b.s) - epoch_us(a.e)) / 1e6 / 3600) AS too_far
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.store_id <> b.store_id AND (a.s, a.visit_id) < (b.s, b.visit_id)),
i AS (SELECT DISTINCT i.original_url, v.* FROM images i JOIN v ON i.visit_id = v.visit_id WHERE i.is_active AND i.original_url IS NOT NULL),
f AS (SELECT *, first_value(visit_id) OVER (PARTITION BY original_url ORDER BY s, visit_id) AS first_id FROM i)
SELECT visit_id, earlier_visit_id, CASE WHEN overlapping THEN 'overlap' ELSE 'too_fast' END AS reason, user_id FROM p WHERE overlapping OR too_far
UNION ALL SELECT DISTINCT visit_id, first_id, 'reused_photo', user_id FROM f WHERE visit_id <> first_id
"""
