"""Exact quantiles against sorted lists."""

from __future__ import annotations

import math
import random

from shelfsight.operators.quantiles import exact_quantiles


def test_equal_to_sorting_each_group(spark):
    rng = random.Random(5)
    rows = [("hot", rng.choice([rng.gauss(0, 500), float(rng.randrange(20)), 7.0])) for _ in range(20_000)]
    rows += [("one", 3.0), ("ties", 1.0), ("ties", 1.0), ("ties", 1.0), ("two", -5.0), ("two", 5.0), ("none", None), ("hot", None)]
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    percents = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = {k: (len(v), *(sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in percents.values())) for k, v in groups.items()}
    found = exact_quantiles(spark.createDataFrame(rows, "key string, value double").repartition(5), ["key"], "value", percents, width=60.0)
    assert {r.key: tuple(r)[1:] for r in found.collect()} == expected
