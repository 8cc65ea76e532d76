"""Equality joins used as filters, lookups and alignments.

No join here forces a strategy: Spark broadcasts a side only when its
estimated or (with adaptive execution) measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides.
Catalog tables are small and get broadcast that way; activity tables do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict_to(df: DataFrame, universe: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``universe``, as an inner join on the key column.

    A key listed twice in ``universe`` doubles the matching rows, and the key
    column moves first, as with any inner join on a shared name.
    """
    return df.join(universe.select(key), key, "inner")


def require_lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Attach ``dim`` attributes and drop rows without a match."""
    return df.join(dim, on, "inner")


def optional_lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Attach ``dim`` attributes, keeping unmatched rows with NULLs."""
    return df.join(dim, on, "left")


def lookup_by(df: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on differently named keys, dropping the right key; duplicate matches multiply rows."""
    renamed = dim.withColumnRenamed(right_key, "_lookup_key")
    return df.join(renamed, df[left_key] == renamed["_lookup_key"], "left").drop("_lookup_key")


def link_through(
    df: DataFrame, bridge: DataFrame, dim: DataFrame, key: str, dim_key: str
) -> DataFrame:
    """Many-to-many expansion of ``df`` through ``bridge`` to the rows of ``dim`` it names."""
    return df.join(bridge, key, "inner").join(dim, dim_key, "inner")


def align_sources(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    right_unique: bool = False,
) -> DataFrame:
    """Full outer alignment of two sources on ``keys``, merging the key columns.

    Non-key columns must have distinct names on the two sides.  When
    ``right`` holds at most one row per key, the alignment is planned as a
    left join plus the unmatched right rows (an anti join over the same two
    shuffles).  Unlike a full outer join, that plan lets adaptive execution
    split a key that holds a large share of the left rows.
    """
    keys = list(keys)
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[c for c in left.columns if c not in keys])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [l[f"_l_{k}"] == r[f"_r_{k}"] for k in keys]
    merged = [F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    if not right_unique:
        return l.join(r, cond, "full").select(*merged, *rest)
    paired = l.join(r, cond, "left").select(*merged, *rest)
    lonely = r.join(l, cond, "left_anti")
    lonely = lonely.select(
        *[F.col(f"_r_{k}").alias(k) for k in keys],
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys],
    )
    return paired.unionByName(lonely)
