"""Writing curated tables.

A curated table is addressed either by a catalog name (``namespace.table`` or
``catalog.namespace.table``) or by a storage path.  Writes replace the rows and,
by default, the schema; nothing is appended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SchemaChanged(ValueError):
    """The written rows have another schema than the stored table and replacement is off."""


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target.split(".")[0]


def _stored_schema(spark: SparkSession, target: str):
    try:
        if _is_path(target):
            return spark.read.parquet(target).schema
        if not spark.catalog.tableExists(target):
            return None
        return spark.table(target).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _ensure_namespace(spark: SparkSession, target: str) -> None:
    parts = target.split(".")
    if len(parts) >= 2:
        namespace = ".".join(parts[:-1])
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def _session_catalog_location(spark: SparkSession, target: str) -> str | None:
    """The folder a table of the session catalog has, or gets by default.

    Naming it lets a write replace files there that the catalog doesn't know, as a stopped write or
    a catalog kept only for a session leaves them.  Other catalogs choose their own folders.
    """
    *catalog, namespace, table = target.split(".") if "." in target else (spark.catalog.currentDatabase(), target)
    if (catalog or [spark.catalog.currentCatalog()])[0] != "spark_catalog":
        return None
    if spark.catalog.tableExists(target):
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()}
        return details["Location"] if details.get("Type") == "EXTERNAL" else None
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{table}"


def overwrite_table(
    df: DataFrame,
    target: str,
    *,
    overwrite_schema: bool = True,
    verbose: bool = False,
) -> str:
    """Replace the rows of ``target`` with ``df`` and return the name written.

    With ``overwrite_schema`` (the default) the stored schema is replaced too.
    Without it, a write whose column names or types differ from the stored
    table fails before anything is written, leaving the table unchanged.
    """
    spark = df.sparkSession
    if not overwrite_schema:
        stored = _stored_schema(spark, target)
        if stored is not None:
            have = [(f.name, f.dataType) for f in stored.fields]
            want = [(f.name, f.dataType) for f in df.schema.fields]
            if have != want:
                raise SchemaChanged(
                    f"{target}: stored schema {stored.simpleString()} differs from "
                    f"{df.schema.simpleString()} and schema replacement is off"
                )
    writer = df.write.mode("overwrite")
    if _is_path(target):
        writer.parquet(target)
    else:
        _ensure_namespace(spark, target)
        if location := _session_catalog_location(spark, target):
            writer = writer.option("path", location)
        writer.option("overwriteSchema", str(overwrite_schema).lower()).saveAsTable(target)
    if verbose:
        print(f"wrote {target}")
    return target


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """Read back a table written by :func:`overwrite_table`."""
    if _is_path(target):
        return spark.read.parquet(target)
    return spark.table(target)


def table_row_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per written table: its name and the rows it holds now."""
    parts = [
        read_table(spark, target).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("bigint").alias("row_count")
        )
        for name, target in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)
