"""Classification, parsing and display helpers used by reports and landed-file parsers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def scaled(col: Column | str, divisor: float, digits: int) -> Column:
    """Value / divisor rounded half-even (e.g. dollars -> billions with 2 decimals)."""
    return F.bround(_c(col) / F.lit(divisor), digits)


def quartile_class(value: Column | str, q1: Column | str, q3: Column | str, lower_is_better: bool = True) -> Column:
    """'good' / 'mid' / 'bad' of a value against the quartiles of its distribution; null -> 'muted'."""
    v, lo, hi = _c(value), _c(q1), _c(q3)
    good, bad = (v <= lo, v >= hi) if lower_is_better else (v >= hi, v <= lo)
    return F.when(v.isNull(), F.lit("muted")).when(good, F.lit("good")).when(bad, F.lit("bad")).otherwise(F.lit("mid"))


def vs_benchmark(value: Column | str, benchmark: Column | str, lower_is_better: bool) -> Column:
    """True when the value is better than the benchmark in the measure's direction."""
    v, b = _c(value), _c(benchmark)
    return (v < b) if lower_is_better else (v > b)


def quadrant(x: Column | str, y: Column | str, x0: Column | str, y0: Column | str,
             labels: Sequence[str] = ("low x, high y", "low x, low y", "high x, high y", "high x, low y")) -> Column:
    """Quadrant of a point against two reference values (labels in order: -+, --, ++, +-)."""
    xv, yv, xr, yr = _c(x), _c(y), _c(x0), _c(y0)
    low_x, high_y = xv < xr, yv > yr
    return (F.when(xv.isNull() | yv.isNull() | xr.isNull() | yr.isNull(), F.lit(None).cast("string"))
            .when(low_x & high_y, F.lit(labels[0])).when(low_x, F.lit(labels[1]))
            .when(high_y, F.lit(labels[2])).otherwise(F.lit(labels[3])))


def slug(col: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Label slug: lower-cased, blanks to '_', other characters outside [a-z0-9_] dropped; optional aliases."""
    s = F.regexp_replace(F.regexp_replace(F.lower(F.trim(_c(col))), r"\s+", "_"), r"[^a-z0-9_]", "")
    if aliases:
        mapping = F.create_map(*[F.lit(x) for kv in sorted(aliases.items()) for x in kv])
        s = F.coalesce(F.try_element_at(mapping, s), s)
    return s


def rule_parse(col: Column | str, rules: Sequence[tuple[str, str]], strip_prefix: str | None = None) -> Column:
    """First rule whose substring the (lower-cased, prefix-stripped) text contains gives the label; else null."""
    t = F.lower(F.trim(_c(col)))
    if strip_prefix:
        t = F.trim(F.regexp_replace(t, "^" + strip_prefix.lower(), ""))
    expr = None
    for needle, label in rules:
        expr = F.when(t.contains(needle), F.lit(label)) if expr is None else expr.when(t.contains(needle), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def extract_or_self(col: Column | str, pattern: str, group: int = 1) -> Column:
    """Regex group of the text, or the whole text when the pattern does not match."""
    found = F.regexp_extract(_c(col), pattern, group)
    return F.when(found == "", _c(col)).otherwise(found)


def after_first(col: Column | str, delimiter: str = ", ") -> Column:
    """Text after the first delimiter ('A, B' -> 'B'); the whole text when there is none."""
    c = _c(col)
    pos = F.instr(c, delimiter)
    rest = F.substring(c, pos + len(delimiter), F.length(c))
    return F.when(pos > 0, rest).otherwise(c)


def annualise(value: Column | str, label: Column | str) -> Column:
    """Scale a partial-year amount to a full year from its period label (Q1-Q2 x2, Q1-Q3 x4/3)."""
    lab = _c(label)
    return (F.when(lab.contains("Q1-Q2"), _c(value) * 2.0)
            .when(lab.contains("Q1-Q3"), _c(value) * 4.0 / 3.0).otherwise(_c(value)))


def humanise(col: Column | str) -> Column:
    """Display text with B / M / K suffixes (one decimal), plain number below a thousand."""
    v = _c(col)
    a = F.abs(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(a >= 1e9, F.concat(F.format_number(v / 1e9, 1), F.lit("B")))
            .when(a >= 1e6, F.concat(F.format_number(v / 1e6, 1), F.lit("M")))
            .when(a >= 1e3, F.concat(F.format_number(v / 1e3, 1), F.lit("K")))
            .otherwise(F.format_number(v, 0)))


def yes_flag(col: Column | str) -> Column:
    """1 for yes / y / true / 1 (any case, trimmed), else 0 (null included)."""
    t = F.lower(F.trim(_c(col).cast("string")))
    return F.when(t.isin("yes", "y", "true", "1"), F.lit(1)).otherwise(F.lit(0))
