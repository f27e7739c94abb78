"""Row filters with explicit null semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import NATIONAL_LABELS


def filter_eq(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Conjunctive equality on several columns (null never matches)."""
    for column, value in conditions.items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def filter_in(df: DataFrame, column: str, values: Sequence, negate: bool = False) -> DataFrame:
    """Membership; the negated form keeps rows whose value is null (they are not in the list)."""
    member = F.col(column).isin(list(values))
    return df.where(~F.coalesce(member, F.lit(False)) if negate else member)


def states_only(df: DataFrame, column: str = "state") -> DataFrame:
    """Drop whole-country rows (US, United States, National, U.S. Total) so totals are not double counted."""
    return df.where(~F.coalesce(F.upper(F.trim(column)).isin(NATIONAL_LABELS), F.lit(False)))


def contains_ci(column: str, pattern: str) -> Column:
    """Case-insensitive regex search."""
    return F.coalesce(F.col(column).rlike("(?i)" + pattern), F.lit(False))


def startswith_any(column: str, prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(F.col(column).startswith(p), F.lit(False))
    return cond


def matches_shape(df: DataFrame, column: str, pattern: str, drop_prefixes: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose text has the expected shape and is not a footnote line."""
    out = df.where(F.coalesce(F.col(column).rlike(pattern), F.lit(False)))
    for p in drop_prefixes:
        out = out.where(~F.col(column).startswith(p))
    return out


def require(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null, or blank text, in any of the key columns."""
    for c in columns:
        cond = F.col(c).isNotNull()
        if df.schema[c].dataType.typeName() == "string":
            cond = cond & (F.trim(F.col(c)) != "")
        df = df.where(cond)
    return df


def between(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range with either bound optional."""
    if lo is not None:
        df = df.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(column) <= F.lit(hi))
    return df


def optional(df: DataFrame, column: str, value=None) -> DataFrame:
    """Apply an equality filter only when a value is given (all vs one)."""
    return df if value is None else df.where(F.col(column) == F.lit(value))
