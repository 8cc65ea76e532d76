"""Validated scans of raw tables.

A raw table lives either in a folder (``<root>/<name>.parquet``, a file or a
directory of Parquet parts) or in a catalog namespace (``<namespace>.<name>``).
Scans check the stored columns against the declared schema and return the
declared columns, in declared order, with no filtering or parsing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfsight.sources.schemas import CORE_RAW_TABLES, raw_schema


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def validate_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Return ``df`` projected to ``declared``; fail on a missing or retyped column."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"raw table {table}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def scan_raw_table(
    spark: SparkSession,
    name: str,
    *,
    root: str | None = None,
    namespace: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one whole raw table by name with its declared column types.

    Exactly one of ``root`` (a folder holding ``<name>.parquet``) and
    ``namespace`` (a catalog namespace) must be given.  Every stored row is
    returned once per stored occurrence.
    """
    if (root is None) == (namespace is None):
        raise ValueError("give exactly one of root= or namespace=")
    declared = schema if schema is not None else raw_schema(name)
    if root is not None:
        df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    else:
        df = spark.table(f"{namespace}.{name}")
    return validate_schema(df, declared, name)


@dataclass
class RawTables:
    """The raw inputs of one run, read once and shared by every job of the run."""

    spark: SparkSession
    root: str | None = None
    namespace: str | None = None
    # Namespaces of the tables that live elsewhere than the rest.
    elsewhere: dict[str, str] = field(default_factory=dict)
    # True when the tables were handed over as DataFrames and there is nothing to read.
    frames_only: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(spark, root=root)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str, elsewhere: dict[str, str] | None = None) -> "RawTables":
        """Tables of ``namespace``; ``elsewhere`` maps the names of other tables to their own namespaces."""
        return cls(spark, namespace=namespace, elsewhere=elsewhere or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RawTables":
        tables = cls(spark, frames_only=True)
        for name, df in frames.items():
            tables._cache[name] = validate_schema(df, raw_schema(name), name)
        return tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.frames_only:
                raise KeyError(f"raw table {name!r} was not given")
            self._cache[name] = scan_raw_table(
                self.spark, name, root=self.root, namespace=self.elsewhere.get(name, self.namespace)
            )
        return self._cache[name]

    def has(self, name: str) -> bool:
        """Whether raw table ``name`` exists in this source."""
        if name in self._cache:
            return True
        if self.frames_only:
            return False
        try:
            self[name]
        except AnalysisException as missing:
            if missing.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND"):
                return False
            raise
        return True

    def core(self) -> dict[str, DataFrame]:
        """All twelve core raw tables, validated."""
        return {name: self[name] for name in CORE_RAW_TABLES}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def build_scan_inferences(spark: SparkSession, root: str) -> DataFrame:
    """The raw detections table, checked against its declared schema."""
    return scan_raw_table(spark, "inferences", root=root)


SCAN_INFERENCES_SQL = "SELECT inference_id, recognition_id, library_object_id, score, bounding_box FROM inferences"
