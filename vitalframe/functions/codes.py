"""Code tables of the enforcement and alert feeds, expressed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scope/severity letters grouped into the three harm bands, in display order.
SEVERITY_BANDS = [
    ("No harm", ["A", "B", "C", "D", "E", "F"]),
    ("Actual harm", ["G", "H", "I"]),
    ("Immediate jeopardy", ["J", "K", "L"]),
]
BAND_ORDER = [name for name, _ in SEVERITY_BANDS]

# Alert message types and their severity rank; anything else is 'Unspecified' with rank 0.
ADVISORY_TYPES = [("Health Alert", 4), ("Health Advisory", 3), ("Health Update", 2), ("Info Service", 1)]
UNSPECIFIED_TYPE = ("Unspecified", 0)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def severity(col: Column | str) -> Column:
    return F.upper(F.trim(_c(col)))


def severity_band(col: Column | str, default: str | None = None) -> Column:
    """Harm band of a scope/severity letter (trimmed, upper-cased); other codes -> ``default``."""
    s = severity(col)
    expr = None
    for band, letters in SEVERITY_BANDS:
        expr = (F.when(s.isin(letters), F.lit(band)) if expr is None
                else expr.when(s.isin(letters), F.lit(band)))
    return expr.otherwise(F.lit(default))


def band_position(col: Column | str) -> Column:
    """1-based display position of a band name."""
    expr = None
    for i, band in enumerate(BAND_ORDER, start=1):
        expr = F.when(_c(col) == band, F.lit(i)) if expr is None else expr.when(_c(col) == band, F.lit(i))
    return expr


def advisory_type(col: Column | str) -> Column:
    """Alert message type, trimmed and matched exactly; unknown, blank or null -> 'Unspecified'."""
    t = F.trim(_c(col))
    return F.when(t.isin([name for name, _ in ADVISORY_TYPES]), t).otherwise(F.lit(UNSPECIFIED_TYPE[0]))


def advisory_rank(col: Column | str) -> Column:
    """Severity rank of an alert message type (4 = Health Alert ... 0 = unspecified)."""
    t = F.trim(_c(col))
    expr = None
    for name, rank in ADVISORY_TYPES:
        expr = F.when(t == name, F.lit(rank)) if expr is None else expr.when(t == name, F.lit(rank))
    return expr.otherwise(F.lit(UNSPECIFIED_TYPE[1]))
