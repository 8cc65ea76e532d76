"""Landing the raw tables in the catalog, where the full refresh can read them.

Run as a job (repository root on ``PYTHONPATH``)::

    python -m shelfsight.plans.landing --source-root /data/raw \\
        --app-namespace raw_app --recognition-namespace raw_recognition
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.sources.raw import RawTables
from shelfsight.sources.sinks import overwrite_table, table_row_counts

# The raw tables by the system they come from.
APP_TABLES = (
    "users", "stores", "routes", "visits", "tasks", "questions", "products", "products_questions", "images",
    "automatic_responses", "responses",
)
RECOGNITION_TABLES = ("recognitions", "inferences", "library_objects")


def land_raw_tables(
    spark: SparkSession, root: str, app_namespace: str = "raw_app", recognition_namespace: str = "raw_recognition"
) -> DataFrame:
    """Write every raw table under ``root`` to its namespace; one row per table with the rows it holds.

    Tables keep their rows, repeated ones too, their column names, types and
    values, and get the catalog's own format.  Each write replaces the table,
    so a rerun, after a stopped run as well, leaves what one clean run does.
    """
    raw = RawTables.from_folder(spark, root)
    sources = {"app": (app_namespace, APP_TABLES), "recognition": (recognition_namespace, RECOGNITION_TABLES)}
    written = {
        f"{source}.{name}": overwrite_table(raw[name], f"{namespace}.{name}")
        for source, (namespace, names) in sources.items()
        for name in names
    }
    source, name = (F.split_part("table_name", F.lit("."), F.lit(i)) for i in (1, 2))
    return table_row_counts(spark, written).select(source.alias("source"), name.alias("table_name"), "row_count")


def landed_tables(
    spark: SparkSession, app_namespace: str = "raw_app", recognition_namespace: str = "raw_recognition"
) -> RawTables:
    """The landed tables as inputs of the refresh and of every other job."""
    return RawTables.from_catalog(spark, app_namespace, dict.fromkeys(RECOGNITION_TABLES, recognition_namespace))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfsight.plans.landing", description="Load the raw tables into the catalog.")
    parser.add_argument("--source-root", required=True, help="folder holding <table>.parquet for every raw table")
    parser.add_argument("--app-namespace", default="raw_app", help="namespace of the app's tables")
    parser.add_argument("--recognition-namespace", default="raw_recognition", help="namespace of the recognition service's tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("shelfsight-landing").getOrCreate()
    for row in land_raw_tables(spark, args.source_root, args.app_namespace, args.recognition_namespace).collect():
        print(f"{row.source}\t{row.table_name}\t{row.row_count}")


LANDED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for source, names in (("app", APP_TABLES), ("recognition", RECOGNITION_TABLES))
    for name in names
)


if __name__ == "__main__":
    main()
