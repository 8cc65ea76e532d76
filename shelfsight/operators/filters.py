"""Row filters: activity flags, role cohorts and keyword exclusion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.text import contains_any


def keep_active(df: DataFrame, flag: str = "is_active") -> DataFrame:
    """Rows whose ``flag`` is true; false and NULL both go."""
    return df.where(F.col(flag))


def role_cohort(users: DataFrame, role: int, active_only: bool = False) -> DataFrame:
    """Users whose role equals ``role`` (NULL never matches), optionally only active ones."""
    cond = F.col("role") == F.lit(role)
    if active_only:
        cond = cond & F.col("is_active")
    return users.where(cond)


def exclude_keywords(df: DataFrame, column: str, keywords: Iterable[str]) -> DataFrame:
    """Rows whose lower-cased ``column`` contains none of ``keywords``; NULL text goes too."""
    return df.where(~contains_any(column, keywords))
