"""Full refresh of the curated tables, and publishing one curated table.

Run as a scheduled job (repository root on ``PYTHONPATH``)::

    python -m shelfsight.plans.refresh --source-root /data/raw \\
        --catalog spark_catalog --namespace curated

or with ``--source-namespace`` to read the raw tables from a catalog
namespace instead of a folder.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.plans.answers import reconciled_answers
from shelfsight.plans.curated import (
    curated_images,
    curated_products,
    curated_questions,
    curated_routes,
    curated_stores,
    curated_users,
    curated_visits,
)
from shelfsight.plans.shelf import shelf_layout
from shelfsight.sources.raw import RawTables
from shelfsight.sources.sinks import overwrite_table, read_table, table_row_counts

DEFAULT_NAMESPACE = "curated"


def curated_tables(raw: RawTables, cfg: AuditConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every curated table as a lazy DataFrame, all built from the same raw inputs.

    Curated visits feed four other tables; the caller may persist them.
    """
    visits = curated_visits(raw["visits"], raw["users"], cfg)
    questions = curated_questions(raw["questions"], raw["tasks"], cfg)
    tables = {
        "visits": visits,
        "users": curated_users(raw["users"], cfg),
        "questions": questions,
        "products": curated_products(
            raw["products"], raw["library_objects"], raw["products_questions"], questions, cfg
        ),
        "images": curated_images(raw["images"], raw["recognitions"], visits),
        "recognitions": shelf_layout(raw["inferences"], raw["recognitions"], cfg),
        "responses": reconciled_answers(
            raw["automatic_responses"], raw["responses"], raw["questions"], visits, raw["tasks"], cfg
        ),
    }
    if raw.has("stores"):
        tables["stores"] = curated_stores(raw["stores"])
    if raw.has("routes"):
        tables["routes"] = curated_routes(raw["routes"], raw["users"], cfg)
    return tables


def refresh_all(
    raw: RawTables,
    namespace: str = DEFAULT_NAMESPACE,
    catalog: str | None = None,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> dict[str, str]:
    """Build every curated table and overwrite its stored copy; returns table name to qualified name.

    Each write replaces rows and schema, so a rerun after a failed run leaves
    every table as a clean run would.  Every raw table is one DataFrame for
    the whole run, whose file listing is fixed when it is first read, so all
    tables are built from the same snapshot of the raw files.  Curated visits
    are persisted for the run because four tables read them.
    """
    prefix = f"{catalog}.{namespace}" if catalog else namespace
    tables = curated_tables(raw, cfg)
    visits = tables["visits"].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {}
        for name, df in tables.items():
            written[name] = overwrite_table(df, f"{prefix}.{name}")
        return written
    finally:
        visits.unpersist()


def refresh_curated_tables(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE, catalog: str | None = None
) -> DataFrame:
    """Refresh from the raw tables under ``root``; one row per written table with the rows it holds."""
    written = refresh_all(RawTables.from_folder(spark, root), namespace, catalog)
    return table_row_counts(spark, written)


def publish_curated_visits(spark: SparkSession, root: str, target: str, overwrite_schema: bool = True) -> DataFrame:
    """Overwrite ``target`` with the curated visits and return what it holds afterwards."""
    raw = RawTables.from_folder(spark, root)
    overwrite_table(curated_visits(raw["visits"], raw["users"]), target, overwrite_schema=overwrite_schema)
    return read_table(spark, target)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shelfsight.plans.refresh", description="Rebuild every curated table from the raw tables."
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--source-root", help="folder holding <table>.parquet for every raw table")
    source.add_argument("--source-namespace", help="catalog namespace holding the raw tables")
    parser.add_argument(
        "--table-namespace", action="append", default=[], metavar="TABLE=NAMESPACE",
        help="with --source-namespace: another namespace for one raw table; may be repeated",
    )
    parser.add_argument("--catalog", default=None, help="catalog of the curated tables")
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE, help="namespace of the curated tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("shelfsight-refresh").getOrCreate()
    raw = (
        RawTables.from_folder(spark, args.source_root)
        if args.source_root
        else RawTables.from_catalog(spark, args.source_namespace, dict(t.split("=", 1) for t in args.table_namespace))
    )
    written = refresh_all(raw, args.namespace, args.catalog)
    for row in table_row_counts(spark, written).collect():
        print(f"{row.table_name}\t{row.row_count}")



def _refresh_counts_sql() -> str:
    from shelfsight.plans.answers import RECONCILED_ANSWERS_SQL
    from shelfsight.plans.curated import (
        CURATED_IMAGES_SQL,
        CURATED_PRODUCTS_SQL,
        CURATED_QUESTIONS_SQL,
        CURATED_ROUTES_SQL,
        CURATED_STORES_SQL,
        CURATED_USERS_SQL,
        CURATED_VISITS_SQL,
    )
    from shelfsight.plans.shelf import SHELF_LAYOUT_SQL

    parts = {
        "visits": CURATED_VISITS_SQL, "users": CURATED_USERS_SQL, "questions": CURATED_QUESTIONS_SQL,
        "products": CURATED_PRODUCTS_SQL, "images": CURATED_IMAGES_SQL, "recognitions": SHELF_LAYOUT_SQL,
        "responses": RECONCILED_ANSWERS_SQL, "stores": CURATED_STORES_SQL, "routes": CURATED_ROUTES_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in parts.items()
    )


# Rows each curated table holds after a refresh of all raw tables.
REFRESH_ROW_COUNTS_SQL = _refresh_counts_sql()


if __name__ == "__main__":
    main()
