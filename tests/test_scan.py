"""Gap clusters from per-bin aggregates agree with the window paths they stand in for."""

from __future__ import annotations


import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfsight.operators.scan import bin_clusters
from shelfsight.operators.windows import cluster_by_gap



def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bin_clusters_match_gap_clustering(spark):
    rows = [(g, float(v)) for g, vs in {1: [0, 5, 10, 21, 40, 41.5, 60], 2: [3, 3, 14, 25.0001]}.items() for v in vs]
    df = spark.createDataFrame(rows, "g bigint, v double").withColumn("tol", F.lit(10.0)).withColumn("h", F.lit(1.0))
    bins = bin_clusters(df, ["g"], "v", "tol")
    from shelfsight.operators.scan import BIN, value_bin

    got = df.withColumn(BIN, value_bin(F.col("v"), F.col("tol"))).join(bins, ["g", BIN]).select("g", "v", "cluster_index")
    expected = cluster_by_gap(
        df.withColumn("k", F.monotonically_increasing_id()), ["g"], "v", "h", ["v", "k"], factor=0.0, floor=10.0
    ).select("g", "v", "cluster_index")
    _same(got, expected)


@pytest.mark.parametrize("seed", [3, 4])
def test_bin_clusters_match_gap_clustering_on_random_values(spark, seed):
    import random

    from shelfsight.operators.scan import BIN, value_bin

    rng = random.Random(seed)
    rows = []
    for g in range(1, 30):
        tol = rng.choice([0.5, 10.0, 37.25])
        v = rng.uniform(-100, 100)
        for _ in range(rng.randint(1, 40)):
            v += rng.choice([0.0, tol, tol * 1.0000001, rng.uniform(0, 2 * tol)])  # ties and gaps at the edge
            rows.append((g, v, tol))
    df = spark.createDataFrame(rows, "g bigint, v double, tol double").withColumn("k", F.monotonically_increasing_id())
    bins = bin_clusters(df, ["g"], "v", "tol")
    got = df.withColumn(BIN, value_bin(F.col("v"), F.col("tol"))).join(bins, ["g", BIN]).select("k", "cluster_index")
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        index, prev = -1, None
        for _, v, tol in members:
            if prev is None or v - prev > tol:
                index += 1
            prev = v
            expected.setdefault((g, v), set()).add(index)
    for r in got.join(df, "k").select("g", "v", "cluster_index").collect():
        assert expected[(r.g, r.v)] == {r.cluster_index}
    assert got.count() == len(rows)
