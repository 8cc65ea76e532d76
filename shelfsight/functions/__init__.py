"""Column-level helpers built only from Spark SQL built-in functions."""

from shelfsight.functions.text import (
    title_case,
    classify_by_keyword,
    default_if_blank,
    contains_any,
    split_fields,
    normalized_text,
    is_numeric_text,
    trim_white_space,
)
from shelfsight.functions.time import shift_hours, minutes_between, epoch_day, seconds_between
from shelfsight.functions.geometry import (
    BOX_FIELDS,
    BOX_SCHEMA,
    parse_box,
    box_center,
    scaled_tolerance,
    break_flag,
    prefixed_label,
)

__all__ = [
    "title_case",
    "classify_by_keyword",
    "default_if_blank",
    "contains_any",
    "split_fields",
    "normalized_text",
    "is_numeric_text",
    "trim_white_space",
    "shift_hours",
    "minutes_between",
    "seconds_between",
    "epoch_day",
    "BOX_FIELDS",
    "BOX_SCHEMA",
    "parse_box",
    "box_center",
    "scaled_tolerance",
    "break_flag",
    "prefixed_label",
]
