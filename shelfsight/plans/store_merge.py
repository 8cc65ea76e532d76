"""Merging shops that the store master lists more than once, with all that refers to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.geography import USABLE_POSITION_SQL, usable_position
from shelfsight.plans.curated import STORE_RENAMES
from shelfsight.plans.stores import STORE_DUPLICATE_GROUPS_SQL, store_duplicate_groups
from shelfsight.session import materialize
from shelfsight.sources.raw import RawTables
from shelfsight.sources.sinks import overwrite_table, read_table

# What a shop takes from its stores one by one; a position is taken whole.
ATTRIBUTES = tuple(c for c in STORE_RENAMES if c not in ("lat", "lon"))


def merged_stores(stores: DataFrame, planograms: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(one master record per shop, the shop of every store with the store whose shelf plan it keeps).

    A shop's stores are ranked: active ones first, then by store_id.  Each
    attribute comes from the first that has one, neither NULL nor blank, the
    position from the first with a usable one, and the shelf plan from the
    first that has a plan.
    """
    groups = store_duplicate_groups(stores, cfg).select("store_id", "group_id")
    plans = planograms.select("store_id").distinct().withColumn("_planned", F.lit(True))
    ranked = (
        stores.dropDuplicates(["store_id"]).join(groups, "store_id", "left").join(plans, "store_id", "left")
        .withColumn("shop_id", F.coalesce("group_id", "store_id"))
    )
    inactive = ~F.coalesce("is_active", F.lit(False))

    def first(value: Column, present: Column) -> Column:
        return F.min(F.when(present, F.struct(inactive.alias("inactive"), "store_id", value.alias("value"))))["value"]

    filled = lambda c: F.col(c).isNotNull() & (F.btrim(F.col(c).cast("string"), F.lit(" ")) != "")
    position = first(F.struct("lat", "lon"), usable_position(F.col("lat"), F.col("lon")))
    shops = materialize(
        ranked.groupBy("shop_id").agg(
            F.count(F.lit(1)).alias("merged_stores"),
            F.max(~inactive).alias("is_active"),
            *(first(F.col(c), filled(c)).alias(c) for c in ATTRIBUTES),
            position.alias("_position"),
            first(F.col("store_id"), F.col("_planned")).alias("plan_store_id"),
        )
    )
    master = shops.select(
        F.col("shop_id").alias("store_id"), "merged_stores", "is_active", *ATTRIBUTES, "_position.lat", "_position.lon", "plan_store_id"
    )
    return master, ranked.select("store_id", "shop_id").join(shops.select("shop_id", "plan_store_id"), "shop_id")


def with_surviving_ids(df: DataFrame, shop_of: DataFrame) -> DataFrame:
    """Every row under its shop's store_id; rows of stores missing from the master stay unchanged."""
    moved = df.join(shop_of.select("store_id", "shop_id"), "store_id", "left").withColumn("store_id", F.coalesce("shop_id", "store_id"))
    return moved.select(*df.columns)


def merge_store_master(raw: RawTables, namespace: str, cfg: AuditConfig = DEFAULT_CONFIG) -> dict[str, str]:
    """Write the merged stores and the visits, routes and planograms that name them; returns table to qualified name.

    Of several shelf plans of a shop only the first store's is kept.  A rerun
    replaces the tables.
    """
    master, shop_of = merged_stores(raw["stores"], raw["planograms"], cfg)
    superseded = shop_of.where(~F.col("store_id").eqNullSafe(F.col("plan_store_id"))).select("store_id")
    tables = {name: with_surviving_ids(raw[name], shop_of) for name in ("visits", "routes")}
    tables["planograms"] = with_surviving_ids(raw["planograms"].join(superseded, "store_id", "left_anti").select(*raw["planograms"].columns), shop_of)
    written = {name: overwrite_table(df, f"{namespace}.{name}") for name, df in tables.items()}
    counts = [
        read_table(raw.spark, written[name]).groupBy("store_id").agg(F.count_distinct(key).alias(name))
        for name, key in (("visits", "visit_id"), ("routes", "route_id"))
    ]
    counted = master.join(counts[0], "store_id", "left").join(counts[1], "store_id", "left").fillna(0, ["visits", "routes"])
    return written | {"stores": overwrite_table(counted.select(*master.columns, "visits", "routes"), f"{namespace}.stores")}


def store_master_merge(spark: SparkSession, root: str, namespace: str = "merged") -> DataFrame:
    """Merge the stores under ``root`` and return the master as written."""
    return read_table(spark, merge_store_master(RawTables.from_folder(spark, root), namespace)["stores"])


# --- reference SQL (DuckDB) -------------------------------------------------------

_FIRST = ", ".join(f"arg_min({c}, place) FILTER (trim(CAST({c} AS VARCHAR), ' ') <> '') AS {c}" for c in ATTRIBUTES)

STORE_MASTER_MERGE_SQL = f"""
WITH g AS ({STORE_DUPLICATE_GROUPS_SQL}),
s AS (SELECT d.*, coalesce(g.group_id, d.store_id) AS shop,
             row_number() OVER (PARTITION BY coalesce(g.group_id, d.store_id) ORDER BY NOT coalesce(is_active, false), d.store_id) AS place
      FROM (SELECT DISTINCT * FROM stores) d LEFT JOIN g ON d.store_id = g.store_id),
v AS (SELECT shop, count(DISTINCT visit_id) AS visits FROM visits JOIN s USING (store_id) GROUP BY shop),
r AS (SELECT shop, count(DISTINCT route_id) AS routes FROM routes JOIN s USING (store_id) GROUP BY shop),
m AS (SELECT shop AS store_id, count(*) AS merged_stores, bool_or(coalesce(is_active, false)) AS is_active, {_FIRST},
             arg_min(lat, place) FILTER ({USABLE_POSITION_SQL}) AS lat, arg_min(lon, place) FILTER ({USABLE_POSITION_SQL}) AS lon,
             arg_min(store_id, place) FILTER (store_id IN (SELECT store_id FROM planograms)) AS plan_store_id
      FROM s GROUP BY shop)
SELECT m.*, coalesce(visits, 0) AS visits, coalesce(routes, 0) AS routes
FROM m LEFT JOIN v ON v.shop = m.store_id LEFT JOIN r ON r.shop = m.store_id
"""
