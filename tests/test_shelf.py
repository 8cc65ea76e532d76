"""Shelf layout and detection reports against their reference SQL, plus hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfsight.plans import shelf as s
from tests.helpers import assert_same_rows

CASES = [
    (s.build_parse_bounding_boxes, s.PARSE_BOUNDING_BOXES_SQL),
    (s.build_photo_median_height, s.PHOTO_MEDIAN_HEIGHT_SQL),
    (s.build_cluster_rows_by_gap, s.CLUSTER_ROWS_BY_GAP_SQL),
    (s.build_shelf_layout, s.SHELF_LAYOUT_SQL),
    (s.build_position_in_row, s.POSITION_IN_ROW_SQL),
    (s.build_shelf_row_profile, s.SHELF_ROW_PROFILE_SQL),
    (s.build_top_row_products, s.TOP_ROW_PRODUCTS_SQL),
    (s.build_neighbor_product_pairs, s.NEIGHBOR_PRODUCT_PAIRS_SQL),
    (s.build_shelf_row_sequences, s.SHELF_ROW_SEQUENCES_SQL),
    (s.build_share_of_shelf, s.SHARE_OF_SHELF_SQL),
    (s.build_score_band_counts, s.SCORE_BAND_COUNTS_SQL),
    (s.build_detections_without_photo, s.DETECTIONS_WITHOUT_PHOTO_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[b.__name__ for b, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, build, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(build(spark, root), root, sql)


def _box(x_min, x_max, y_min, y_max, height):
    return (
        f'{{"height":{height},"width":{x_max - x_min},"x_max":{x_max},"x_min":{x_min},'
        f'"y_max":{y_max},"y_min":{y_min}}}'
    )


# (inference_id, photo, box json, expected row, expected position); boxes made up for the test,
# including deliberately broken JSON.
LAYOUT_CASES = [
    (1, 1, _box(100, 140, 0, 50, 50), "r0", 2),     # median 50, tolerance 30
    (2, 1, _box(10, 50, 10, 60, 50), "r0", 1),      # position follows x_min
    (3, 1, _box(200, 240, 40, 90, 50), "r0", 3),    # gap equal to the tolerance chains
    (4, 1, _box(50, 90, 71, 121, 50), "r1", 2),     # gap 31 opens a row
    (5, 1, _box(5, 45, 0, 200, 200), "r1", 1),      # a tall box leaves the median alone
    (6, 2, _box(0, 10, 40, 60, 20), "r0", 1),       # lower median 20, tolerance 12
    (7, 2, _box(20, 30, 20, 120, 100), "r1", 1),    # an averaged median would merge the rows
    (8, 3, _box(0, 5, 0, 5, 5), "r0", 1),           # tolerance floor of 10
    (9, 3, _box(10, 15, 10, 15, 5), "r0", 2),       # gap 10 stays
    (10, 3, _box(0, 5, 21, 26, 5), "r1", 1),        # gap 11 opens a row
    (11, 4, "nope", "r0", 1),                       # malformed JSON
    (12, 4, None, "r1", 1),                         # a NULL box takes a row of its own
    (13, 4, _box(0, 40, 0, 50, 50), "r2", 1),       # the first valid box is pushed down
]


def test_layout_small_cases(spark):
    inferences = spark.createDataFrame(
        [(i, p, 7, 0.9, b) for i, p, b, _, _ in LAYOUT_CASES],
        "inference_id bigint, recognition_id bigint, library_object_id bigint, score double, bounding_box string",
    )
    recognitions = spark.createDataFrame(
        [(1, 101, "a", True), (2, 102, "b", False), (3, 103, None, None)],
        "recognition_id bigint, event_id bigint, labeled_image_path string, is_approved boolean",
    )
    got = {r.inference_id: r for r in s.shelf_layout(inferences, recognitions).collect()}
    for i, p, _, row, pos in LAYOUT_CASES:
        assert (got[i].shelf_row, got[i].shelf_position) == (row, pos), i
        assert got[i].event_id == (100 + p if p < 4 else None)


def test_layout_plan_shuffles_detections_once(spark, sf001):
    inferences = spark.read.parquet(f"{sf001}/inferences.parquet")
    recognitions = spark.read.parquet(f"{sf001}/recognitions.parquet")
    plan = s.shelf_layout(inferences, recognitions)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The windows and the event lookup share one partitioning by photo.
    assert plan.count("hashpartitioning(recognition_id") <= 2


def test_layout_ignores_partitioning(spark, sf001):
    inferences = spark.read.parquet(f"{sf001}/inferences.parquet")
    recognitions = spark.read.parquet(f"{sf001}/recognitions.parquet")
    a = s.shelf_layout(inferences, recognitions)
    b = s.shelf_layout(inferences.repartition(13).orderBy(F.rand(7)), recognitions.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rows_and_positions_have_no_holes(spark, sf001):
    layout = s.build_shelf_layout(spark, sf001)
    rows = layout.groupBy("recognition_id").agg(
        F.count_distinct("shelf_row").alias("n"),
        F.max(F.expr("CAST(substring(shelf_row, 2) AS INT)")).alias("top"),
    )
    assert rows.where(F.col("n") != F.col("top") + 1).count() == 0
    positions = layout.groupBy("recognition_id", "shelf_row").agg(
        F.count(F.lit(1)).alias("n"), F.max("shelf_position").alias("mx"), F.min("shelf_position").alias("mn")
    )
    assert positions.where((F.col("n") != F.col("mx")) | (F.col("mn") != 1)).count() == 0


def test_more_tasks_lay_out_a_table_of_more_boxes(spark, odd, monkeypatch):
    monkeypatch.setattr(s, "BOXES_PER_TASK", 50)
    spread = s._spread(spark.range(5_000).withColumnRenamed("id", "recognition_id"), 5_000)
    assert spread.rdd.getNumPartitions() == 100
    assert_same_rows(s.build_shelf_row_profile(spark, odd), odd, s.SHELF_ROW_PROFILE_SQL)
