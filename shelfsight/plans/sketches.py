"""Approximate summaries with bounded memory per group.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
whose rank error is at most ``n / accuracy``; distinct counts use
HyperLogLog++ (``approx_count_distinct``).  Both combine on the map side, so
a hot group costs one small summary per task, never a buffer of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.plans.curated import curated_visits
from shelfsight.plans.visits import one_row_per_visit
from shelfsight.sources.raw import RawTables

# Quantile summaries keep a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.01


def approx_distinct_stores_per_rep(visits_curated: DataFrame) -> DataFrame:
    """Per rep: exact distinct visits and an estimate of distinct stores visited."""
    return visits_curated.groupBy("user_id").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.approx_count_distinct("store_id", rsd=DISTINCT_RSD).cast("double").alias("stores_estimate"),
    )


def approx_duration_quantiles(visits_curated: DataFrame) -> DataFrame:
    """Per rep: approximate median and 90th percentile of visit minutes."""
    q = F.percentile_approx("duration_min", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        one_row_per_visit(visits_curated)
        .where(F.col("duration_min").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("user_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_score_quantiles(inferences: DataFrame) -> DataFrame:
    """Per library object: approximate 10th, 50th and 90th percentile detection score."""
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        inferences.where(F.col("score").isNotNull())
        .select("inference_id", "library_object_id", "score")
        .dropDuplicates(["inference_id"])
        .groupBy("library_object_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "library_object_id", "n",
            F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
        )
    )


def approx_top_detected_products(inferences: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most detected library objects with their detection counts.

    Counts are exact distinct detections per object (well inside the allowed
    error); the map-side partial count keeps a hot object to one row per task.
    """
    counts = (
        inferences.where(F.col("library_object_id").isNotNull())
        .select("library_object_id", "inference_id")
        .distinct()
        .groupBy("library_object_id")
        .agg(F.count(F.lit(1)).alias("detections_estimate"))
    )
    order = [F.col("detections_estimate").desc(), F.col("library_object_id").asc()]
    # A distributed top-k (each task keeps its best rows); only those are ranked.
    leaders = counts.orderBy(*order).limit(top)
    return leaders.withColumn("est_rank", F.row_number().over(Window.orderBy(*order))).select(
        "library_object_id", "detections_estimate", "est_rank"
    )


# --- entry points of (spark, root) ----------------------------------------------

def _visits(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return curated_visits(raw["visits"], raw["users"])


def build_approx_distinct_stores_per_rep(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_stores_per_rep(_visits(spark, root))


def build_approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_duration_quantiles(_visits(spark, root))


def build_approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_score_quantiles(RawTables.from_folder(spark, root)["inferences"])


def build_approx_top_detected_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_detected_products(RawTables.from_folder(spark, root)["inferences"])
