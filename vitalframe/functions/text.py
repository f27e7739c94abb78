"""Text repair: facility codes, county names, tag lists, display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typographic apostrophes/single quotes that feeds mix into names: left and right single quotation marks.
TYPOGRAPHIC_APOSTROPHES = "‘’"

ELLIPSIS = "…"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def repair_ccn(col: Column | str) -> Column:
    """Facility certification number: trimmed; a 5-character code regains its lost leading zero."""
    t = F.trim(_c(col))
    return F.when(F.length(t) == 5, F.concat(F.lit("0"), t)).otherwise(t)


def clean_text(col: Column | str) -> Column:
    """Trim and replace typographic apostrophes with a plain one."""
    return F.trim(F.translate(_c(col), TYPOGRAPHIC_APOSTROPHES, "''"))


def strip_county(col: Column | str) -> Column:
    """County name trimmed, with a trailing ' County' removed whatever its case."""
    return F.regexp_replace(F.trim(_c(col)), r"(?i) County$", "")


def upper_trim(col: Column | str) -> Column:
    return F.upper(F.trim(_c(col)))


def tag_list(col: Column | str) -> Column:
    """Split a '|' or ',' separated tag string into trimmed, non-empty tags (order kept).

    Null, blank or the literal 'None' give an empty list.
    """
    t = F.trim(_c(col))
    parts = F.transform(F.split(t, r"[|,]"), lambda x: F.trim(x))
    tags = F.filter(parts, lambda x: x != "")
    empty = F.array().cast("array<string>")
    return F.when(t.isNull() | (t == "") | (t == "None"), empty).otherwise(tags)


def truncate_text(col: Column | str, limit: int, marker: str = ELLIPSIS) -> Column:
    """First ``limit`` characters followed by ``marker`` when longer; unchanged otherwise."""
    c = _c(col)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit(marker))).otherwise(c)


def title_label(col: Column | str) -> Column:
    """'a_b.c' -> 'A B C': separators to blanks, each word capitalised."""
    return F.initcap(F.regexp_replace(_c(col), r"[_.]", " "))


def zero_pad(col: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width`` without ever truncating a longer value."""
    c = _c(col)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def thousands(col: Column | str) -> Column:
    """Whole number with comma thousands separators (value rounded half-even first)."""
    return F.format_number(F.bround(_c(col), 0), 0)
