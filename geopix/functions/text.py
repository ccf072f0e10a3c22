"""Text helpers: city word, tag lists, decimal numbers and WKT points.

All are Java regular expressions evaluated inside Spark.  ``(?U)`` makes
``\\s`` match Unicode white space (tabs, no-break spaces and the like).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# A WKT point, `POINT(x y)` or `POINT (x y)`, x and y separated by blanks.
WKT_POINT_PATTERN = rf"^POINT ?\(({DECIMAL_PATTERN})\s+({DECIMAL_PATTERN})\)\z"

# A photo id: `img_` followed by five or more ASCII digits.
IMAGE_ID_PATTERN = r"^img_[0-9]{5,}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_word(title) -> Column:
    """First run of non-white-space characters; null for null, empty or blank text."""
    word = F.regexp_extract(_col(title), r"(?U)^\s*(\S+)", 1)
    return F.when(word != F.lit(""), word)


def strip_blanks(text) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def tag_array(tags) -> Column:
    """Distinct tags of a comma-joined text: trimmed, lower-cased, empty pieces dropped.

    Null text gives an empty array, so a null never matches a wanted tag.
    """
    pieces = F.split(F.coalesce(_col(tags), F.lit("")), ",")
    cleaned = F.transform(pieces, lambda t: F.lower(strip_blanks(t)))
    return F.array_distinct(F.filter(cleaned, lambda t: t != F.lit("")))


def normalise_tags(tags: list[str] | tuple[str, ...]) -> list[str]:
    """Trim and lower-case wanted tags the way stored tags are; reject an empty list."""
    if isinstance(tags, str):
        tags = [tags]
    out = sorted({t.strip().lower() for t in tags if t is not None and t.strip()})
    if not out:
        raise ValueError("at least one non-blank tag is required")
    return out


def parse_decimal(text) -> Column:
    """Double from text holding exactly one decimal number, blanks around allowed; else null."""
    number = F.regexp_extract(_col(text), rf"(?U)^\s*({DECIMAL_PATTERN})\s*\z", 1)
    return number.try_cast("double")


def parse_wkt_point(wkt) -> tuple[Column, Column]:
    """(x, y) doubles of a WKT `POINT(x y)` text; both null for anything else."""
    x, y = (F.regexp_extract(_col(wkt), WKT_POINT_PATTERN, i).try_cast("double") for i in (1, 2))
    return x, y
