"""Deduplication: exact duplicates and one chosen row per key.

``first_per_key`` picks the row with an aggregate (``min`` over a struct of
sort keys and the row) rather than a ranking window.  The aggregate is
combined on the map side, so a key that holds a large share of the rows is
reduced to one row per task before the shuffle; nothing buffers a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SortKey:
    """One ordering term: column, direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = False


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) collapse into one."""
    return df.distinct()


def _ascending_terms(df: DataFrame, key: SortKey) -> list[Column]:
    """Terms whose ascending, NULLs-first struct order realises ``key``."""
    col = F.col(key.column)
    dtype = df.schema[key.column].dataType
    if key.descending:
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            value = -F.unix_micros(col.cast("timestamp"))
        elif isinstance(dtype, T.DateType):
            value = -F.unix_date(col)
        elif isinstance(dtype, T.BooleanType):
            value = ~col
        elif isinstance(dtype, T.NumericType):
            value = -col
        else:
            raise TypeError(f"descending order on {dtype.simpleString()} column {key.column} is not supported")
    else:
        value = col
    if key.nulls_last:
        return [col.isNull(), value]
    if key.descending:
        # NULLs first in a descending order: NULL rows come before every value.
        return [col.isNotNull(), value]
    return [value]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey]) -> DataFrame:
    """One row per distinct ``keys`` value (NULL keys form their own group): the first by ``order``.

    Rows equal in every sort term are broken by the remaining columns, so the
    choice is deterministic.  Columns keep their names and order.
    """
    terms: list[Column] = []
    for key in order:
        terms.extend(_ascending_terms(df, key))
    row = F.struct(*[F.col(c) for c in df.columns])
    pick = F.min(F.struct(*[t.alias(f"_k{i}") for i, t in enumerate(terms)], row.alias("_row")))
    return df.groupBy(*keys).agg(pick.alias("_pick")).select("_pick._row.*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time: str, tie_break: str | None = None
) -> DataFrame:
    """Newest row per key: greatest ``time`` (NULL below every dated row), then greatest ``tie_break``."""
    order = [SortKey(time, descending=True, nulls_last=True)]
    if tie_break is not None:
        order.append(SortKey(tie_break, descending=True, nulls_last=True))
    return first_per_key(df, keys, order)
