"""Column renaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping in one projection, keeping their order; unknown names are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(dict(mapping))
