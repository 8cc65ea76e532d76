"""Shelf layout of detected products and the reports built on it.

A photo (``recognition_id``) holds the boxes the recognition service found.
Boxes are clustered into shelf rows by their vertical centres, with a
tolerance scaled by the photo's typical box height, then numbered left to
right within each row.  All windows are keyed by the photo, so the layout
needs one shuffle of the detections; the event id lookup joins on the same
key and reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.geometry import BOX_FIELDS, box_center, parse_box, prefixed_label, scaled_tolerance
from shelfsight.operators.windows import cluster_by_gap, lower_median, position_in_group
from shelfsight.sources.raw import RawTables

LAYOUT_COLUMNS = (
    "inference_id", "recognition_id", "event_id", "library_object_id", "score", "shelf_row", "shelf_position",
)
#: Boxes that one task sorts and numbers, on average.
BOXES_PER_TASK = 500_000


def parsed_boxes(inferences: DataFrame) -> DataFrame:
    """Detections with the six box fields and the box centre added."""
    # Parse once into a struct column; the fields are read from it in a second
    # projection so the JSON text is scanned a single time per row.
    return inferences.withColumn("_box", parse_box(F.col("bounding_box"))).select(
        *inferences.columns, *[F.col("_box")[name].alias(name) for name in BOX_FIELDS]
    ).select(
        "*",
        box_center(F.col("x_min"), F.col("x_max")).alias("x_center"),
        box_center(F.col("y_min"), F.col("y_max")).alias("y_center"),
    )


def parse_bounding_boxes(inferences: DataFrame) -> DataFrame:
    """Every detection with its parsed box fields and centre point."""
    return parsed_boxes(inferences).select(
        "inference_id", "recognition_id", *BOX_FIELDS, "x_center", "y_center"
    )


def photo_median_height(inferences: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per photo: box count, exact lower median of the box heights and the row tolerance."""
    return (
        parsed_boxes(inferences)
        .groupBy("recognition_id")
        .agg(F.count(F.lit(1)).alias("boxes"), lower_median("height").alias("median_height"))
        .select(
            "recognition_id",
            "boxes",
            "median_height",
            scaled_tolerance(F.col("median_height"), cfg.row_factor, cfg.row_floor).alias("tolerance"),
        )
    )


def _spread(boxes: DataFrame, count: int) -> DataFrame:
    """``boxes`` dealt by photo over as many tasks as ``count`` boxes need, where the session's shuffles have fewer.

    Otherwise a task's memory grows with the table.
    """
    tasks = -(-count // BOXES_PER_TASK)
    if tasks <= int(boxes.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return boxes
    return boxes.repartition(tasks, "recognition_id")


def _rows(inferences: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Detections with their shelf row index, and the gap to the previous box centre."""
    return cluster_by_gap(
        _spread(parsed_boxes(inferences), inferences.count()),
        ["recognition_id"],
        value="y_center",
        size="height",
        order=["y_center", "x_center", "inference_id"],
        factor=cfg.row_factor,
        floor=cfg.row_floor,
    )


def cluster_rows_by_gap(inferences: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per detection: gap to the previous box centre and the 0-based shelf row index."""
    return _rows(inferences, cfg).select("inference_id", "recognition_id", "gap", "cluster_index")


def shelf_rows(inferences: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every detection with its library object and the 0-based shelf row it stands on."""
    return _rows(inferences, cfg).select(
        "inference_id", "recognition_id", "library_object_id", F.col("cluster_index").alias("shelf_row")
    )


def _layout(inferences: DataFrame, cfg: AuditConfig) -> DataFrame:
    rows = _rows(inferences, cfg).withColumn("shelf_row", prefixed_label(cfg.row_prefix, F.col("cluster_index")))
    return position_in_group(rows, ["recognition_id", "shelf_row"], ["x_min", "x_center", "inference_id"], out="shelf_position")


def shelf_layout(inferences: DataFrame, recognitions: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every detection with its shelf row (top to bottom), position (left to right) and event id."""
    events = recognitions.select("recognition_id", "event_id")
    return _layout(inferences, cfg).join(events, "recognition_id", "left").select(*LAYOUT_COLUMNS)


def position_in_row(inferences: DataFrame, recognitions: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per detection: the shelf row and its one-based position along it."""
    return _layout(inferences, cfg).select("inference_id", "recognition_id", "shelf_row", "shelf_position")


# --- reports over the layout ------------------------------------------------------

def shelf_row_profile(layout: DataFrame) -> DataFrame:
    """Per photo and shelf row: boxes, distinct products, last position and the photo's row count."""
    per_row = layout.groupBy("recognition_id", "shelf_row").agg(
        F.count(F.lit(1)).alias("boxes"),
        F.count_distinct("library_object_id").alias("products"),
        F.max("shelf_position").alias("max_position"),
    )
    return per_row.withColumn(
        "row_count", F.count(F.lit(1)).over(Window.partitionBy("recognition_id"))
    )


def top_row_products(layout: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per library object: detections, those on the photo's top row and their share."""
    top = f"{cfg.row_prefix}0"
    return (
        layout.groupBy("library_object_id")
        .agg(
            F.count(F.lit(1)).alias("detections"),
            F.sum(F.when(F.col("shelf_row") == top, 1).otherwise(0)).cast("bigint").alias("top_row"),
        )
        .withColumn("top_share", F.col("top_row") / F.col("detections"))
    )


def neighbor_product_pairs(layout: DataFrame) -> DataFrame:
    """How often each ordered pair of library objects stands side by side on a shelf row.

    Every box is the left member of pair ``position`` and the right member of
    pair ``position - 1``; grouping by photo, row and pair gives groups of at
    most two rows, so no shelf row is gathered in one place however long it is.
    """
    sides = layout.select(
        "recognition_id", "shelf_row",
        F.explode(
            F.array(
                F.struct(F.col("shelf_position").alias("_pair"), F.lit(True).alias("_left"), "library_object_id"),
                F.struct((F.col("shelf_position") - 1).alias("_pair"), F.lit(False).alias("_left"), "library_object_id"),
            )
        ).alias("_s"),
    ).select("recognition_id", "shelf_row", "_s.*")
    def member(left: bool) -> F.Column:
        # A struct, so a NULL object id still marks its box as present.
        return F.max(F.when(F.col("_left") == left, F.struct("library_object_id")))

    pairs = sides.groupBy("recognition_id", "shelf_row", "_pair").agg(
        member(True).alias("_l"), member(False).alias("_r")
    )
    return (
        pairs.where(F.col("_l").isNotNull() & F.col("_r").isNotNull())
        .select(F.col("_l.library_object_id").alias("left_object_id"), F.col("_r.library_object_id").alias("right_object_id"))
        .groupBy("left_object_id", "right_object_id")
        .agg(F.count(F.lit(1)).alias("adjacencies"))
    )


def shelf_row_sequences(layout: DataFrame) -> DataFrame:
    """Per photo and shelf row: library objects in left-to-right order, NULLs kept."""
    ordered = F.sort_array(F.collect_list(F.struct("shelf_position", "library_object_id")))
    return layout.groupBy("recognition_id", "shelf_row").agg(
        F.transform(ordered, lambda s: s["library_object_id"]).alias("objects")
    )


# --- reports over raw detections ----------------------------------------------------

def share_of_shelf(inferences: DataFrame) -> DataFrame:
    """Per photo and library object: facings (distinct detections) and their share of the photo."""
    facings = (
        inferences.select("recognition_id", "library_object_id", "inference_id")
        .distinct()
        .groupBy("recognition_id", "library_object_id")
        .agg(F.count(F.lit(1)).alias("facings"))
    )
    photo = F.sum("facings").over(Window.partitionBy("recognition_id")).cast("bigint")
    return facings.withColumn("photo_facings", photo).withColumn(
        "share", F.col("facings") / F.col("photo_facings")
    )


def score_band(score) -> F.Column:
    """Confidence band in tenths: floor(score * 10) / 10, with a perfect 1.0 in band 0.9."""
    return F.when(score == F.lit(1.0), F.lit(0.9)).otherwise(F.floor(score * F.lit(10)) / F.lit(10.0))


def score_band_counts(inferences: DataFrame) -> DataFrame:
    """Per library object and confidence band: distinct detections."""
    return (
        inferences.select("library_object_id", score_band(F.col("score")).alias("band"), "inference_id")
        .distinct()
        .groupBy("library_object_id", "band")
        .agg(F.count(F.lit(1)).alias("detections"))
    )


def detections_without_photo(inferences: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Recognition ids named by detections but by no recognition row, with their distinct detections."""
    return (
        inferences.select("recognition_id", "inference_id")
        .join(recognitions.select("recognition_id"), "recognition_id", "left_anti")
        .distinct()
        .groupBy("recognition_id")
        .agg(F.count(F.lit(1)).alias("detections"))
    )


# --- entry points of (spark, root) ----------------------------------------------

def build_shelf_layout(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return shelf_layout(raw["inferences"], raw["recognitions"])


def build_parse_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    return parse_bounding_boxes(RawTables.from_folder(spark, root)["inferences"])


def build_photo_median_height(spark: SparkSession, root: str) -> DataFrame:
    return photo_median_height(RawTables.from_folder(spark, root)["inferences"])


def build_cluster_rows_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return cluster_rows_by_gap(RawTables.from_folder(spark, root)["inferences"])


def build_position_in_row(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return position_in_row(raw["inferences"], raw["recognitions"])


def build_shelf_row_profile(spark: SparkSession, root: str) -> DataFrame:
    return shelf_row_profile(build_shelf_layout(spark, root))


def build_top_row_products(spark: SparkSession, root: str) -> DataFrame:
    return top_row_products(build_shelf_layout(spark, root))


def build_neighbor_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return neighbor_product_pairs(build_shelf_layout(spark, root))


def build_shelf_row_sequences(spark: SparkSession, root: str) -> DataFrame:
    return shelf_row_sequences(build_shelf_layout(spark, root))


def build_share_of_shelf(spark: SparkSession, root: str) -> DataFrame:
    return share_of_shelf(RawTables.from_folder(spark, root)["inferences"])


def build_score_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return score_band_counts(RawTables.from_folder(spark, root)["inferences"])


def build_detections_without_photo(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return detections_without_photo(raw["inferences"], raw["recognitions"])


# --- reference SQL (DuckDB) ---------------------------------------------------------

# A JSON number under a key, else NULL; the whole box is NULL unless it is a JSON object.
_FIELD = ("CASE WHEN json_valid(bounding_box) AND json_type(bounding_box) = 'OBJECT' "
          "AND json_type(bounding_box, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
          "THEN CAST(json_extract(bounding_box, '$.{f}') AS DOUBLE) END AS {f}")

PARSED_BOXES_SQL = f"""
SELECT *, (x_min + x_max) / 2 AS x_center, (y_min + y_max) / 2 AS y_center
FROM (SELECT *, {', '.join(_FIELD.format(f=f) for f in BOX_FIELDS)} FROM inferences)
"""

PARSE_BOUNDING_BOXES_SQL = f"""
SELECT inference_id, recognition_id, height, width, x_max, x_min, y_max, y_min, x_center, y_center
FROM ({PARSED_BOXES_SQL})
"""

PHOTO_MEDIAN_HEIGHT_SQL = f"""
SELECT recognition_id, count(*) AS boxes, quantile_disc(height, 0.5) AS median_height,
       coalesce(greatest(0.6 * quantile_disc(height, 0.5), 10.0), 10.0) AS tolerance
FROM ({PARSED_BOXES_SQL}) GROUP BY recognition_id
"""

_CLUSTERED_SQL = f"""
WITH b AS ({PARSED_BOXES_SQL}),
m AS (SELECT recognition_id, quantile_disc(height, 0.5) AS med FROM b GROUP BY recognition_id),
s AS (
    SELECT b.*, coalesce(greatest(0.6 * m.med, 10.0), 10.0) AS tol,
           lag(y_center) OVER w AS prev,
           row_number() OVER w AS seq
    FROM b JOIN m USING (recognition_id)
    WINDOW w AS (PARTITION BY recognition_id ORDER BY y_center ASC NULLS FIRST, x_center ASC NULLS FIRST, inference_id)
),
f AS (
    SELECT *, y_center - prev AS gap,
           CASE WHEN prev IS NULL OR y_center IS NULL OR y_center - prev > tol THEN 1 ELSE 0 END AS brk
    FROM s
)
SELECT *, sum(brk) OVER (PARTITION BY recognition_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1
          AS cluster_index
FROM f
"""

CLUSTER_ROWS_BY_GAP_SQL = f"""
SELECT inference_id, recognition_id, gap, CAST(cluster_index AS BIGINT) AS cluster_index FROM ({_CLUSTERED_SQL})
"""

_LAYOUT_SQL = f"""
SELECT c.*, 'r' || CAST(CAST(cluster_index AS BIGINT) AS VARCHAR) AS shelf_row,
       CAST(row_number() OVER (PARTITION BY recognition_id, cluster_index
            ORDER BY x_min ASC NULLS FIRST, x_center ASC NULLS FIRST, inference_id) AS INTEGER) AS shelf_position
FROM ({_CLUSTERED_SQL}) c
"""

SHELF_LAYOUT_SQL = f"""
SELECT l.inference_id, l.recognition_id, r.event_id, l.library_object_id, l.score, l.shelf_row, l.shelf_position
FROM ({_LAYOUT_SQL}) l LEFT JOIN recognitions r ON l.recognition_id = r.recognition_id
"""

POSITION_IN_ROW_SQL = f"SELECT inference_id, recognition_id, shelf_row, shelf_position FROM ({_LAYOUT_SQL})"

SHELF_ROW_PROFILE_SQL = f"""
SELECT recognition_id, shelf_row, count(*) AS boxes, count(DISTINCT library_object_id) AS products,
       max(shelf_position) AS max_position,
       count(*) OVER (PARTITION BY recognition_id) AS row_count
FROM ({SHELF_LAYOUT_SQL}) GROUP BY recognition_id, shelf_row
"""

TOP_ROW_PRODUCTS_SQL = f"""
SELECT library_object_id, count(*) AS detections, CAST(sum(CASE WHEN shelf_row = 'r0' THEN 1 ELSE 0 END) AS BIGINT) AS top_row,
       sum(CASE WHEN shelf_row = 'r0' THEN 1 ELSE 0 END) / count(*) AS top_share
FROM ({SHELF_LAYOUT_SQL}) GROUP BY library_object_id
"""

NEIGHBOR_PRODUCT_PAIRS_SQL = f"""
SELECT a.library_object_id AS left_object_id, b.library_object_id AS right_object_id, count(*) AS adjacencies
FROM ({SHELF_LAYOUT_SQL}) a JOIN ({SHELF_LAYOUT_SQL}) b
  ON a.recognition_id = b.recognition_id AND a.shelf_row = b.shelf_row AND b.shelf_position = a.shelf_position + 1
GROUP BY ALL
"""

SHELF_ROW_SEQUENCES_SQL = f"""
SELECT recognition_id, shelf_row, list(library_object_id ORDER BY shelf_position) AS objects
FROM ({SHELF_LAYOUT_SQL}) GROUP BY recognition_id, shelf_row
"""

SHARE_OF_SHELF_SQL = """
WITH f AS (SELECT recognition_id, library_object_id, count(DISTINCT inference_id) AS facings
           FROM inferences GROUP BY ALL)
SELECT recognition_id, library_object_id, facings,
       CAST(sum(facings) OVER (PARTITION BY recognition_id) AS BIGINT) AS photo_facings,
       facings / sum(facings) OVER (PARTITION BY recognition_id) AS share
FROM f
"""

SCORE_BAND_COUNTS_SQL = """
SELECT library_object_id,
       CASE WHEN score = 1.0 THEN 0.9 ELSE floor(score * 10) / 10.0 END AS band,
       count(DISTINCT inference_id) AS detections
FROM inferences GROUP BY ALL
"""

DETECTIONS_WITHOUT_PHOTO_SQL = """
SELECT recognition_id, count(DISTINCT inference_id) AS detections
FROM inferences WHERE recognition_id NOT IN (SELECT recognition_id FROM recognitions)
GROUP BY recognition_id
"""
