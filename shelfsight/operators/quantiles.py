"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int], width: float, count: str = "n"
) -> DataFrame:
    """``(keys, count, one column for each quantile)``: observed values at whole percents, the lower of two.

    Values are counted by ranges of ``width``.  Running sums over a group's
    ranges show which one holds a quantile, and only the values of that range
    are put in order, so no task holds all values of a group.  Rows with a
    NULL value do not count; NULL keys form no group.
    """
    keys = list(keys)
    values = (
        df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_range", F.floor(F.col("_value") / F.lit(width)))
    )
    group = Window.partitionBy(*keys)
    ranges = (
        values.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in"))
        .withColumn("_before", F.sum("_in").over(group.orderBy("_range")) - F.col("_in"))
        .withColumn("_total", F.sum("_in").over(group))
    )
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.expr(f"(_total * {p} + 99) div 100 - _before").alias("place")) for name, p in percents.items())))
    places = ranges.select(*keys, "_range", "_in", "_total", wanted.alias("_at")).where(F.col("_at.place").between(1, F.col("_in")))
    in_range = Window.partitionBy(*keys, "_range", "_at.name").orderBy("_value")
    reached = (
        places.join(values, [*keys, "_range"])
        .withColumn("_upto", F.sum("_n").over(in_range))
        .where(F.col("_upto") >= F.col("_at.place"))
    )
    return reached.groupBy(*keys).agg(
        F.max("_total").alias(count), *(F.min(F.when(F.col("_at.name") == name, F.col("_value"))).alias(name) for name in percents)
    )
