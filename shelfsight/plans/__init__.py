"""Curated tables and the reports composed from them.

Each table is a pure function of DataFrames (``curated_visits(visits, users)``)
plus a ``build_*`` entry point of ``(spark, root)`` that reads the raw tables
from a folder and applies it.  Reference SQL for DuckDB sits beside the code
as ``*_SQL`` constants; it states what the query returns and is used by the
tests.
"""
