"""Text rules: title case, keyword labels, blank defaults, delimited fields."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: ColumnOrName) -> Column:
    """Lower-case every letter, then upper-case the first character and each one after a space.

    Only a space starts a word: apostrophes, hyphens and dots do not.  Spaces
    are kept exactly; NULL stays NULL.  Idempotent.
    """
    return F.initcap(_col(c))


def contains_any(c: ColumnOrName, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text contains any keyword as a substring; NULL for NULL text."""
    lowered = F.lower(_col(c))
    return reduce(lambda a, b: a | b, [lowered.contains(k) for k in keywords])


def classify_by_keyword(c: ColumnOrName, rules: Sequence[tuple[str, str]]) -> Column:
    """Label of the first rule whose keyword the lower-cased text contains; NULL otherwise."""
    lowered = F.lower(_col(c))
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def default_if_blank(c: ColumnOrName, default: str) -> Column:
    """``default`` for NULL text or text of only spaces (the empty string too); otherwise unchanged."""
    col = _col(c)
    return F.when(col.isNull() | (F.btrim(col, F.lit(" ")) == ""), F.lit(default)).otherwise(col)


def split_fields(c: ColumnOrName, delimiter: str, index: int) -> Column:
    """Token ``index`` (0-based) of the text split at every ``delimiter``, untrimmed.

    A missing token is NULL, never an error or an empty string.
    """
    return F.get(F.split(_col(c), _regex_literal(delimiter)), index)


def _regex_literal(text: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in text)


# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = r"[ \t\n\r\f\x0B]"


def trim_white_space(c: ColumnOrName) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def normalized_text(c: ColumnOrName) -> Column:
    """Lower-cased text with surrounding white space trimmed; accents and inner spaces kept."""
    return F.lower(trim_white_space(c))


# An optional sign, digits and optionally a point followed by digits, with
# surrounding white space allowed.
NUMERIC_PATTERN = rf"^{WHITE_SPACE}*[+-]?[0-9]+(\.[0-9]+)?{WHITE_SPACE}*$"


def is_numeric_text(c: ColumnOrName) -> Column:
    """Whether the trimmed text reads as a plain decimal number (7, -2, 3.0, 12.5)."""
    return _col(c).rlike(NUMERIC_PATTERN)


@cache
def _unaccented() -> tuple[str, str]:
    """Every character whose canonical decomposition is one character with combining marks, and that character."""
    marked, plain = [], []
    for code in range(0xC0, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        base = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != chr(code):
            marked.append(chr(code))
            plain.append(base)
    return "".join(marked), "".join(plain)


def name_key(c: ColumnOrName) -> Column:
    """A name in lower case, without accents, reduced to its letters and digits.

    Names that differ only in case, accents (n equals ñ), punctuation or white space share a key.
    """
    return F.regexp_replace(F.translate(F.lower(_col(c)), *_unaccented()), r"[^\p{L}\p{Nd}]", "")
