"""Bounding boxes of detected products and the shelf-row rules built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a detection's JSON bounding box, in pixels with y growing downward.
BOX_FIELDS: tuple[str, ...] = ("height", "width", "x_max", "x_min", "y_max", "y_min")
BOX_SCHEMA = T.StructType([T.StructField(name, T.DoubleType(), True) for name in BOX_FIELDS])


def parse_box(text: Column) -> Column:
    """Struct of the six box fields parsed from JSON text; NULL unless the text is one JSON object.

    A field is NULL when its key is missing or its value is not a JSON number
    (a quoted number included).  Other keys, nested ones too, do not matter.
    """
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    # Spark's parser stops after the first value; as the only item of an array the text must be whole.
    closed = F.when(F.rtrim(text, F.lit(" \t\r\n")).endswith("}"), F.concat(F.lit("["), text, F.lit("]")))
    items = F.from_json(closed, T.ArrayType(BOX_SCHEMA), strict)
    # An array of one element binds the items, so that the text is parsed once.
    return F.get(F.transform(F.array(items), lambda i: F.when(F.size(i) == 1, F.get(i, 0))), 0)


def box_center(low: Column, high: Column) -> Column:
    """Midpoint of an interval; NULL if either end is NULL."""
    return (low + high) / F.lit(2.0)


def scaled_tolerance(size: Column, factor: float, floor: float) -> Column:
    """``max(factor * size, floor)``; ``floor`` when ``size`` is NULL."""
    return F.coalesce(F.greatest(size * F.lit(factor), F.lit(floor)), F.lit(floor))


def break_flag(previous: Column, current: Column, tolerance: Column) -> Column:
    """1 when a new cluster starts at ``current``: no or NULL predecessor, NULL value, or a gap above tolerance."""
    return (
        F.when(previous.isNull() | current.isNull(), F.lit(1))
        .when(current - previous > tolerance, F.lit(1))
        .otherwise(F.lit(0))
    )


def prefixed_label(prefix: str, index: Column) -> Column:
    """``prefix`` followed by the unpadded decimal index (r0, r1, ..., r10)."""
    return F.concat(F.lit(prefix), index.cast("string"))
