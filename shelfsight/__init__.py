"""Spark jobs that curate raw retail field-audit data.

Sales reps visit stores, answer survey questions in an app and photograph
shelves; a recognition service detects products in the photos.  This package
turns the raw app and recognition tables into curated tables (reps, visits,
questions, products, images, shelf positions of detected products and
reconciled survey answers) and into reports built on them.

Layout:

* ``sources``   - declared raw schemas, validated table scans, table sinks
* ``functions`` - Column-level helpers (text, time, box geometry)
* ``operators`` - general DataFrame operators (filters, lookups, dedup,
                  windows, gap clustering, connected components)
* ``plans``     - the curated tables and the reports composed from them
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

from shelfsight.config import AuditConfig, DEFAULT_CONFIG

__all__ = ["AuditConfig", "DEFAULT_CONFIG"]
