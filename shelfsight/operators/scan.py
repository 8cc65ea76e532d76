"""Ordered work on groups too large for one task.

A window partitioned by a key buffers the whole key in one task.  This
operator gives the same results while splitting a large group over many
tasks:

* :func:`bin_clusters` - gap clustering from per-bin aggregates.  Values are
  put in bins narrower than half the tolerance, so no bin can hold a cluster
  break; a bin's first value starts a cluster exactly when it lies more than
  the tolerance above the previous non-empty bin's largest value.  Only the
  bins (bounded by the value range over the bin width) are ordered per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIN = "_bin"


def value_bin(value: F.Column, tolerance: F.Column, integral: bool = False) -> F.Column:
    """Bin of a value: bins are half a tolerance wide, so a bin never holds a cluster break."""
    if integral:
        width = F.greatest(tolerance.cast("long") / F.lit(2), F.lit(1)).cast("long")
        return F.floor(value.cast("long") / width)
    return F.floor(value / (tolerance / F.lit(2.0)))


def bin_clusters(
    df: DataFrame, keys: Sequence[str], value: str, tolerance: str, integral: bool = False
) -> DataFrame:
    """Per group and bin: cluster index (0-based, by ascending value) and min, max and count of the values.

    ``tolerance`` is a positive per-row column constant within a group; a
    cluster starts where a value exceeds the previous value by strictly more
    than it.  NULL values are ignored.  With ``integral`` the values and
    tolerance are integers and bins use exact integer division.
    """
    keys = list(keys)
    v, tol = F.col(value), F.col(tolerance)
    bin_of = value_bin(v, tol, integral)
    bins = (
        df.where(v.isNotNull())
        .select(*keys, v.alias("_v"), tol.alias("_tol"), bin_of.alias(BIN))
        .groupBy(*keys, BIN)
        .agg(
            F.min("_v").alias("bin_min"),
            F.max("_v").alias("bin_max"),
            F.count(F.lit(1)).alias("bin_rows"),
            F.max("_tol").alias("_tol"),
        )
    )
    ordered = Window.partitionBy(*keys).orderBy(BIN)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("bin_max").over(ordered)
    start = F.when(previous.isNull() | (F.col("bin_min") - previous > F.col("_tol")), 1).otherwise(0)
    return (
        bins.withColumn("_start", start)
        .withColumn("cluster_index", F.sum("_start").over(running) - F.lit(1))
        .drop("_start", "_tol")
    )
