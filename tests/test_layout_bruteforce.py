"""The shelf layout against a plain-Python implementation of its rules, on random photos."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfsight.functions.geometry import parse_box
from shelfsight.plans import shelf

SCHEMA = "inference_id bigint, recognition_id bigint, library_object_id bigint, score double, bounding_box string"


def _random_photos(seed: int, photos: int = 12):
    """Boxes made up for the test: shelf rows with jitter, broken JSON, duplicates and ties."""
    rng = random.Random(seed)
    rows, next_id = [], 1
    for photo in range(1, photos + 1):
        scale = 1.0 if rng.random() < 0.8 else 0.001  # a few photos in 0-1 coordinates
        for shelf_row in range(rng.randint(1, 4)):
            base_y = shelf_row * rng.uniform(40, 120)
            for _ in range(rng.randint(1, 8)):
                h = rng.choice([20.0, 30.0, 50.0, 200.0]) * scale
                y0 = (base_y + rng.choice([0.0, rng.uniform(-15, 15)])) * scale
                x0 = rng.choice([10.0, rng.uniform(0, 300)]) * scale  # repeated x values make ties
                box = {"height": h, "width": 20 * scale, "x_max": x0 + 20 * scale, "x_min": x0,
                       "y_max": y0 + h, "y_min": y0}
                roll = rng.random()
                if roll < 0.07:
                    text = "nope"
                elif roll < 0.1:
                    text = None
                elif roll < 0.13:
                    box.pop("y_max")
                    text = json.dumps(box)
                else:
                    text = json.dumps(box)
                rows.append((next_id, photo, rng.randint(1, 5), 0.5, text))
                if rng.random() < 0.05:
                    rows.append(rows[-1])  # an exact duplicate row
                next_id += 1
    return rows


def _number(obj, key):
    value = obj.get(key) if isinstance(obj, dict) else None
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def _expected(rows, factor=0.6, floor=10.0):
    parsed = []
    for inference_id, photo, obj, score, text in rows:
        try:
            box = json.loads(text) if text is not None else None
        except ValueError:
            box = None
        f = {k: _number(box, k) for k in ("height", "x_min", "x_max", "y_min", "y_max")}
        xc = (f["x_min"] + f["x_max"]) / 2 if f["x_min"] is not None and f["x_max"] is not None else None
        yc = (f["y_min"] + f["y_max"]) / 2 if f["y_min"] is not None and f["y_max"] is not None else None
        parsed.append((inference_id, photo, f["height"], f["x_min"], xc, yc))
    nulls_first = lambda v: (v is not None, v if v is not None else 0.0)
    out = {}
    for photo in {p[1] for p in parsed}:
        boxes = [p for p in parsed if p[1] == photo]
        heights = sorted(p[2] for p in boxes if p[2] is not None)
        median = heights[math.ceil(len(heights) / 2) - 1] if heights else None
        tol = max(factor * median, floor) if median is not None else floor
        ordered = sorted(boxes, key=lambda p: (nulls_first(p[5]), nulls_first(p[4]), p[0]))
        index, prev, rows_of = -1, None, []
        for i, p in enumerate(ordered):
            if i == 0 or p[5] is None or prev is None or p[5] - prev > tol:
                index += 1
            prev = p[5]
            rows_of.append((p, index))
        for index in {r for _, r in rows_of}:
            members = sorted((p for p, r in rows_of if r == index), key=lambda p: (nulls_first(p[3]), nulls_first(p[4]), p[0]))
            for position, p in enumerate(members, start=1):
                out.setdefault(p[0], []).append((f"r{index}", position))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_layout_matches_brute_force(spark, seed):
    rows = _random_photos(seed)
    inferences = spark.createDataFrame(rows, SCHEMA)
    recognitions = spark.createDataFrame([], "recognition_id bigint, event_id bigint, labeled_image_path string, is_approved boolean")
    got = {}
    for r in shelf.shelf_layout(inferences, recognitions).collect():
        got.setdefault(r.inference_id, []).append((r.shelf_row, r.shelf_position))
    assert {k: sorted(v) for k, v in got.items()} == _expected(rows)


def test_ids_and_rows_pass_unchanged(spark):
    """Ids above 2**53 beside NULLs, NULL photos, and one photo with very many boxes."""
    box = '{"height":10,"width":5,"x_max":%d,"x_min":%d,"y_max":20,"y_min":10}'
    boxes = [(i, None if i % 3 == 0 else 2**53 + i, 7 if i % 100 else None, 0.5, box % (i + 5, i)) for i in range(30_000)]
    inferences = spark.createDataFrame(boxes, "inference_id long, library_object_id long, recognition_id long, score double, bounding_box string")
    recognitions = spark.createDataFrame([(7, 70)], "recognition_id long, event_id long")
    rows = shelf.shelf_layout(inferences, recognitions).collect()
    assert sorted((r.inference_id, r.library_object_id or 0, r.recognition_id or 0) for r in rows) == [(i, o or 0, p or 0) for i, o, p, *_ in boxes]
    assert [r.shelf_position for r in sorted(rows) if r.recognition_id] == list(range(1, 29_701))


def test_boxes_hold_json_numbers_only(spark):
    texts = ['{"height":"NaN"}', '{"height":"Infinity"}', "{'height':1}", '{"height":1} trailing', '{"height":"1"}', '{"height":1.5}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_box(F.col("t"))["height"]).collect()
    assert [r[0] for r in rows] == [None] * 5 + [1.5]
