"""Reps on the road: kilometres travelled each day and the share of their route they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.functions.geography import USABLE_POSITION_SQL, great_circle_km, great_circle_sql, usable_position
from shelfsight.functions.time import epoch_day
from shelfsight.plans.curated import CURATED_ROUTES_SQL, curated_routes, curated_visits
from shelfsight.plans.visits import DATED_VISITS_SQL, one_row_per_visit, week_start
from shelfsight.sources.raw import RawTables


def store_positions(stores: DataFrame) -> DataFrame:
    """``(store_id, lat, lon)`` of the stores, active or not, with a usable position."""
    return stores.where(usable_position(F.col("lat"), F.col("lon"))).select("store_id", "lat", "lon").dropDuplicates(["store_id"])


def rep_daily_travel(visits_curated: DataFrame, stores: DataFrame) -> DataFrame:
    """Per rep and local day: visits, those at a known position, and kilometres between these in visiting order.

    A visit without a usable position is skipped, which joins its neighbours.
    """
    located = (
        one_row_per_visit(visits_curated)
        .select("visit_id", "store_id", "user_id", "created_at_ts", epoch_day(F.col("created_at_ts")).alias("local_day"))
        .join(store_positions(stores), "store_id", "left")
    )
    # A window holds one rep's day, never a rep's whole history.
    day = Window.partitionBy("user_id", "local_day").orderBy("created_at_ts", "visit_id")
    earlier = day.rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("lat").isNotNull(), F.struct("lat", "lon")), ignorenulls=True).over(earlier)
    legs = located.withColumn("_before", before).withColumn(
        "_km", great_circle_km(F.col("_before.lat"), F.col("_before.lon"), F.col("lat"), F.col("lon"))
    )
    return legs.groupBy("user_id", "local_day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("lat").alias("located_visits"),
        F.coalesce(F.sum("_km"), F.lit(0.0)).alias("travel_km"),
    )


def route_visit_coverage(routes_curated: DataFrame, visits_curated: DataFrame) -> DataFrame:
    """Per rep and week: stores on the rep's route and how many of them the rep visited.

    Weeks start on Monday and run without gaps from the first to the last
    visit of any rep; a week without visits has a row too.
    """
    routed = routes_curated.select("user_id", "store_id").distinct()
    week = week_start(epoch_day(F.col("created_at_ts"))).alias("week_start")
    visited = visits_curated.select("user_id", "store_id", week).distinct()
    span = visited.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    weeks = F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("interval 7 days"))
    grid = routed.groupBy("user_id").agg(F.count(F.lit(1)).alias("routed_stores")).withColumn("week_start", F.explode(weeks))
    covered = visited.join(routed, ["user_id", "store_id"], "left_semi").groupBy("user_id", "week_start").agg(F.count(F.lit(1)).alias("_visited"))
    stores = F.coalesce("_visited", F.lit(0).cast("bigint"))
    return grid.join(covered, ["user_id", "week_start"], "left").select(
        "user_id", "week_start", "routed_stores", stores.alias("visited_stores"), (stores / F.col("routed_stores")).alias("coverage")
    )


# --- entry points of (spark, root) ------------------------------------------------

def build_rep_daily_travel(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return rep_daily_travel(curated_visits(raw["visits"], raw["users"]), raw["stores"])


def build_route_visit_coverage(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return route_visit_coverage(curated_routes(raw["routes"], raw["users"]), curated_visits(raw["visits"], raw["users"]))


# --- reference SQL (DuckDB) -------------------------------------------------------

STORE_POSITIONS_SQL = f"SELECT DISTINCT store_id, lat, lon FROM stores WHERE {USABLE_POSITION_SQL}"

REP_DAILY_TRAVEL_SQL = f"""
WITH v AS ({DATED_VISITS_SQL}),
p AS ({STORE_POSITIONS_SQL}),
l AS (SELECT v.*, p.lat, p.lon, row_number() OVER (PARTITION BY user_id, local_day ORDER BY created_at_ts, visit_id) AS stop
      FROM v JOIN p ON v.store_id = p.store_id),
k AS (SELECT b.user_id, b.local_day, sum({great_circle_sql("a", "b")}) AS km
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.local_day = b.local_day AND b.stop = a.stop + 1 GROUP BY ALL),
n AS (SELECT user_id, local_day, count(*) AS located FROM l GROUP BY ALL)
SELECT v.user_id, v.local_day, count(*) AS visits, coalesce(any_value(n.located), 0) AS located_visits,
       coalesce(any_value(k.km), 0.0) AS travel_km
FROM v LEFT JOIN n ON v.user_id = n.user_id AND v.local_day = n.local_day
LEFT JOIN k ON v.user_id = k.user_id AND v.local_day = k.local_day GROUP BY ALL
"""

ROUTE_VISIT_COVERAGE_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, store_id, CAST(date_trunc('week', local_day) AS DATE) AS week_start FROM ({DATED_VISITS_SQL})),
r AS (SELECT DISTINCT user_id, store_id FROM ({CURATED_ROUTES_SQL})),
w AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM v)
SELECT r.user_id, w.week_start, count(*) AS routed_stores, count(v.store_id) AS visited_stores, count(v.store_id) / count(*) AS coverage
FROM r CROSS JOIN w LEFT JOIN v ON v.user_id = r.user_id AND v.store_id = r.store_id AND v.week_start = w.week_start
GROUP BY ALL
"""
