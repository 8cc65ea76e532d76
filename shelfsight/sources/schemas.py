"""Declared schemas of the raw app and recognition tables.

Every column is nullable; keys are not enforced by the sources.  Columns are
listed in their declared order, which is also the order a scan returns.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("user_id", _L), ("identification", _S), ("fullname", _S), ("role", _I), ("is_active", _B)
    ),
    "visits": _schema(
        ("visit_id", _L), ("store_id", _L), ("user_id", _L), ("created_at", _TS),
        ("completed_at", _TS), ("visit_completed", _B), ("is_active", _B),
    ),
    "tasks": _schema(("task_id", _L), ("task_name", _S)),
    "questions": _schema(
        ("question_id", _L), ("task_id", _L), ("question_text", _S), ("question_category", _S),
        ("question_level", _S), ("question_type", _S), ("is_active", _B),
    ),
    "library_objects": _schema(("library_object_id", _L), ("name", _S)),
    "products": _schema(("prod_id", _L), ("display_name", _S), ("train_name", _S)),
    "products_questions": _schema(("prod_id", _L), ("question_id", _L)),
    "images": _schema(
        ("img_id", _L), ("visit_id", _L), ("original_url", _S), ("subscene_type", _S),
        ("schema", _S), ("recognition_id", _L), ("is_active", _B),
    ),
    "recognitions": _schema(
        ("recognition_id", _L), ("event_id", _L), ("labeled_image_path", _S), ("is_approved", _B)
    ),
    "inferences": _schema(
        ("inference_id", _L), ("recognition_id", _L), ("library_object_id", _L), ("score", _D),
        ("bounding_box", _S),
    ),
    "automatic_responses": _schema(
        ("aut_resp_id", _L), ("visit_id", _L), ("question_id", _L), ("answer", _S)
    ),
    "responses": _schema(
        ("resp_id", _L), ("visit_id", _L), ("question_id", _L), ("value", _S), ("created_at", _TS)
    ),
    # Store master and rep routes; optional inputs of the refresh.
    "stores": _schema(
        ("store_id", _L), ("codbi", _S), ("nomcli", _S), ("nomcolonia", _S), ("nomgiro", _S),
        ("nomjefe", _S), ("cedi_name", _S), ("tamanio_1", _S), ("tamanio_2", _S), ("puertas", _I),
        ("gerencia_comercial", _S), ("gerencia_ventas", _S), ("lat", _D), ("lon", _D),
        ("is_active", _B),
    ),
    "routes": _schema(("route_id", _L), ("store_id", _L), ("user_id", _L), ("is_active", _B)),
    # The product planned for each slot of a store's shelf.
    "planograms": _schema(
        ("slot_id", _L), ("store_id", _L), ("shelf_row", _I), ("shelf_position", _I), ("library_object_id", _L)
    ),
}

# Tables every refresh needs; stores and routes are refreshed only where present.
CORE_RAW_TABLES: tuple[str, ...] = (
    "users", "visits", "tasks", "questions", "library_objects", "products",
    "products_questions", "images", "recognitions", "inferences",
    "automatic_responses", "responses",
)

# Link between a child column and the parent column it names.
REFERENCE_LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("visits", "user_id", "users", "user_id"),
    ("images", "visit_id", "visits", "visit_id"),
    ("automatic_responses", "visit_id", "visits", "visit_id"),
    ("responses", "visit_id", "visits", "visit_id"),
    ("images", "recognition_id", "recognitions", "event_id"),
    ("recognitions", "event_id", "images", "recognition_id"),
    ("inferences", "recognition_id", "recognitions", "recognition_id"),
    ("inferences", "library_object_id", "library_objects", "library_object_id"),
    ("questions", "task_id", "tasks", "task_id"),
    ("automatic_responses", "question_id", "questions", "question_id"),
    ("responses", "question_id", "questions", "question_id"),
    ("products_questions", "question_id", "questions", "question_id"),
    ("products_questions", "prod_id", "products", "prod_id"),
)


def raw_schema(name: str) -> T.StructType:
    """Declared schema of raw table ``name``."""
    try:
        return RAW_SCHEMAS[name]
    except KeyError:
        raise KeyError(f"unknown raw table {name!r}; known: {sorted(RAW_SCHEMAS)}") from None
