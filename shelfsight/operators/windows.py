"""Window operators over groups: lower median, gap clustering and positions.

All windows of one call share the same partitioning, so Spark shuffles the
input once by group and then only sorts within partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.geometry import break_flag, scaled_tolerance


def lower_median(value: str) -> Column:
    """Exact lower median of a group: the value at rank ceil(n/2) ascending, NULLs ignored."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")


def group_lower_median(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Attach the group's lower median of ``value`` to every row as ``out``."""
    return df.withColumn(out, lower_median(value).over(Window.partitionBy(*keys)))


def gap_to_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str = "gap") -> DataFrame:
    """``value`` minus the previous row's ``value`` within the group (NULL on the first row or any NULL)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(out, F.col(value) - F.lag(F.col(value)).over(w))


def running_group_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str, out: str = "group_index"
) -> DataFrame:
    """Running sum of a 0/1 start flag minus one: a 0-based index of the run each row belongs to."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(F.col(flag)).over(w) - F.lit(1))


def cluster_by_gap(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    size: str,
    order: Sequence[str],
    *,
    factor: float,
    floor: float,
    gap_col: str = "gap",
    index_col: str = "cluster_index",
) -> DataFrame:
    """One-dimensional gap clustering per group.

    Per group, ``tol = max(factor * lower median of size, floor)`` (``floor``
    when no size is known).  Members are ordered by ``order`` ascending with
    NULLs first.  A member starts a cluster when it is first, when its own or
    the previous value is NULL, or when its value exceeds the previous one by
    strictly more than ``tol``; each member is compared with its predecessor,
    so slow drifts chain.  Adds ``gap_col`` (value minus previous value) and
    ``index_col`` (0-based cluster number, no holes).
    """
    group = Window.partitionBy(*keys)
    ordered = group.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    tolerance = scaled_tolerance(lower_median(size).over(group), factor, floor)
    with_prev = df.withColumn("_prev", F.lag(F.col(value)).over(ordered)).withColumn("_tol", tolerance)
    flagged = with_prev.withColumn(gap_col, F.col(value) - F.col("_prev")).withColumn(
        "_start", break_flag(F.col("_prev"), F.col(value), F.col("_tol"))
    )
    return running_group_index(flagged, keys, order, "_start", out=index_col).drop("_prev", "_tol", "_start")


def position_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "position"
) -> DataFrame:
    """One-based position within each group by ``order`` ascending, NULLs first; no gaps or repeats."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(out, F.row_number().over(w))
