"""Groupings that follow links transitively: duplicate photos and rep-store territories.

Links inside a group (images sharing a URL, stores sharing a rep) are written
as a star from each member to the group's smallest member, never as all
pairs, so the edge count grows with the rows and not with the square of a
group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.graph import connected_components
from shelfsight.plans.curated import curated_visits
from shelfsight.sources.raw import RawTables


def star_edges(df: DataFrame, member: str, group: str) -> DataFrame:
    """Edges from every member of a non-NULL group to the group's smallest member."""
    keyed = df.where(F.col(group).isNotNull()).select(member, group)
    centres = keyed.groupBy(group).agg(F.min(member).alias("dst"))
    return keyed.join(centres, group, "inner").select(F.col(member).alias("src"), "dst")


def with_group_sizes(labels: DataFrame, node: str, group_id: str, size: str) -> DataFrame:
    """Components as ``(node, group_id, size)``, with the number of members of each."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias(size))
    return labels.join(sizes, "component", "inner").select(node, F.col("component").alias(group_id), size)


def image_duplicate_groups(images: DataFrame) -> DataFrame:
    """Images of the same photo, linked transitively by shared URL or shared recognition event."""
    edges = star_edges(images, "img_id", "original_url").unionByName(star_edges(images, "img_id", "recognition_id"))
    nodes = images.select(F.col("img_id").alias("node"))
    labels = connected_components(edges, nodes).withColumnRenamed("node", "img_id")
    return with_group_sizes(labels, "img_id", "group_id", "group_size")


def rep_store_territories(visits_curated: DataFrame) -> DataFrame:
    """Connected groups of stores and reps, linked whenever a rep visited a store.

    Every rep in curated visits visited some store, so the components are
    those of the store graph in which two stores share a rep; each store's
    territory is the smallest store id in its component.
    """
    pairs = visits_curated.select("store_id", "user_id").distinct()
    edges = star_edges(pairs, "store_id", "user_id")
    nodes = pairs.select(F.col("store_id").alias("node"))
    labels = connected_components(edges, nodes).withColumnRenamed("node", "store_id")
    stores = labels.groupBy("component").agg(F.count(F.lit(1)).alias("stores"))
    reps = (
        pairs.join(labels, "store_id", "inner")
        .groupBy("component")
        .agg(F.count_distinct("user_id").alias("reps"))
    )
    return (
        labels.join(stores, "component", "inner")
        .join(reps, "component", "inner")
        .select("store_id", F.col("component").alias("territory_id"), "stores", "reps")
    )


# --- entry points of (spark, root) ----------------------------------------------

def build_image_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return image_duplicate_groups(RawTables.from_folder(spark, root)["images"])


def build_rep_store_territories(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return rep_store_territories(curated_visits(raw["visits"], raw["users"]))


# --- reference SQL (DuckDB) -------------------------------------------------------

# Reachability by recursion over star edges (both directions); each node's group is its smallest reachable node.
IMAGE_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT img_id AS node FROM images),
star AS (
    SELECT i.img_id AS a, m.c AS b FROM images i
    JOIN (SELECT original_url, min(img_id) AS c FROM images WHERE original_url IS NOT NULL GROUP BY 1) m
      ON i.original_url = m.original_url
    UNION
    SELECT i.img_id, m.c FROM images i
    JOIN (SELECT recognition_id, min(img_id) AS c FROM images WHERE recognition_id IS NOT NULL GROUP BY 1) m
      ON i.recognition_id = m.recognition_id
),
edges AS (SELECT a AS src, b AS dst FROM star UNION SELECT b, a FROM star),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
comp AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS img_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
"""

REP_STORE_TERRITORIES_SQL = """
WITH RECURSIVE
pairs AS (SELECT DISTINCT v.store_id, v.user_id
          FROM visits v JOIN (SELECT user_id FROM users WHERE role = 2) u ON v.user_id = u.user_id
          WHERE v.is_active),
star AS (SELECT p.store_id AS a, m.c AS b FROM pairs p
         JOIN (SELECT user_id, min(store_id) AS c FROM pairs GROUP BY 1) m ON p.user_id = m.user_id),
edges AS (SELECT a AS src, b AS dst FROM star UNION SELECT b, a FROM star),
reach(node, other) AS (
    SELECT DISTINCT store_id, store_id FROM pairs
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
comp AS (SELECT node AS store_id, min(other) AS territory_id FROM reach GROUP BY node)
SELECT c.store_id, c.territory_id,
       count(*) OVER (PARTITION BY c.territory_id) AS stores,
       (SELECT count(DISTINCT p.user_id) FROM pairs p JOIN comp c2 ON p.store_id = c2.store_id
        WHERE c2.territory_id = c.territory_id) AS reps
FROM comp c
"""
