"""Number grammar and arithmetic helpers for feeds that publish numbers as text.

Spark runs with ANSI semantics, where a plain cast of bad text raises. Everything here uses a regex
guard plus ``try_cast`` / ``try_divide`` so bad input becomes null instead of failing a job, and a
value such as ``NaN`` or ``12d`` (which ``try_cast`` would accept) is rejected by the grammar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict decimal grammar: optional sign, digits with optional point (or point and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Placeholder tokens that mean "value withheld" in published feeds (compared trimmed, case-insensitive).
SUPPRESSION_TOKENS = ["*", "-", "#", "n/a", "not available", "suppressed"]

# Values at or below this are sentinel codes (such as -999), not measurements.
SENTINEL_CEILING = -900.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number under the strict grammar."""
    return F.coalesce(F.trim(_c(col)).rlike(NUMBER_PATTERN), F.lit(False))


def strict_number(col: Column | str) -> Column:
    """Text -> double under the strict grammar; anything else -> null."""
    t = F.trim(_c(col))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def measured_value(col: Column | str) -> Column:
    """Strict number with sentinel codes (<= -900) turned into null."""
    v = strict_number(col)
    return F.when(v > F.lit(SENTINEL_CEILING), v)


def parse_measure(col: Column | str) -> Column:
    """Classify a published value: struct(value double, kind string).

    kind is 'empty', 'suppressed' (placeholder token, or plain text that is a sentinel <= -900),
    'percent' (trailing %), 'value', or 'unparsed'. Thousands separators and dollar signs are removed
    before the grammar check; percent values are not divided by 100.
    """
    t = F.trim(_c(col))
    stripped = F.regexp_replace(t, r"[,$]", "")
    is_pct = stripped.endswith("%")
    body = F.when(is_pct, F.substring(stripped, F.lit(1), F.length(stripped) - 1)).otherwise(stripped)
    number = F.when(body.rlike(NUMBER_PATTERN), body.try_cast("double"))
    plain = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    kind = (
        F.when(t.isNull(), F.lit("empty"))
        .when(t == "", F.lit("empty"))
        .when(F.lower(t).isin(SUPPRESSION_TOKENS), F.lit("suppressed"))
        .when(plain <= F.lit(SENTINEL_CEILING), F.lit("suppressed"))
        .when(number.isNull(), F.lit("unparsed"))
        .when(is_pct, F.lit("percent"))
        .otherwise(F.lit("value"))
    )
    value = F.when(kind.isin("value", "percent"), number)
    return F.struct(value.alias("value"), kind.alias("kind"))


def half_even(col: Column | str, digits: int = 0) -> Column:
    """Round half to even (banker's rounding), matching numpy / pandas display rounding."""
    return F.bround(_c(col), digits)


def safe_ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """numerator / denominator * scale; null when the denominator is null or not positive."""
    d = _c(denominator)
    ratio = F.try_divide(_c(numerator), d)
    if scale != 1.0:
        ratio = ratio * F.lit(scale)
    return F.when(d > 0, ratio)


def per_100k(count: Column | str, population: Column | str) -> Column:
    """Rate per 100,000 population; null for a missing or non-positive population."""
    return safe_ratio(count, population, 100000.0)


def null_if(col: Column | str, predicate: Column) -> Column:
    """Null where the predicate holds (sentinels such as -999 or zero denominators)."""
    return F.when(~F.coalesce(predicate, F.lit(False)), _c(col))


def sum_or_null(col: Column | str) -> Column:
    """Sum that is null when every input is null (Spark's native sum)."""
    return F.sum(_c(col))


def sum_or_zero(col: Column | str) -> Column:
    """Sum that is 0 when every input is null."""
    return F.coalesce(F.sum(_c(col)), F.lit(0))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate: sum(v * w) / sum(w) counting only rows with a value and a positive weight.

    Mergeable (two sums), so it runs as a partial + final aggregation; null when no weight counts.
    """
    v, w = _c(value), _c(weight)
    ok = v.isNotNull() & w.isNotNull() & (w > 0)
    num = F.sum(F.when(ok, v * w))
    den = F.sum(F.when(ok, w))
    return F.when(den > 0, F.try_divide(num, den))


def stable(value: Column) -> Column:
    """A double to 12 significant digits, for results that are ranked or rounded for display.

    The last digits of a floating-point sum depend on the order of rows. Without them, equal results tie and a
    half-way point rounds the same way on every run, whatever the size of the values.
    """
    return F.when(value.isNotNull(), F.format_string("%.11e", value).cast("double"))


def stable_mean(col: Column | str) -> Column:
    """Mean to 12 significant digits."""
    return stable(F.avg(_c(col).cast("double")))


def exact_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """DuckDB text of ``numerator / denominator`` rounded half-even to ``digits`` with integer arithmetic
    (DuckDB divides decimals in floating point). ``numerator`` is an exact DECIMAL(38,9) expression and
    ``denominator`` a positive integer expression; non-negative values. Reference SQL for tests."""
    num = f"(CAST(({numerator}) * 1000000000 AS HUGEINT) * {10 ** digits})"
    den = f"(CAST({denominator} AS HUGEINT) * 1000000000)"
    q = f"({num} // {den})"
    r = f"({num} - {q} * {den})"
    rounded = f"({q} + CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} = {den} THEN {q} % 2 ELSE 0 END)"
    return f"CAST({rounded} AS DOUBLE) / {10 ** digits}"


def exact_mean_sql(value: str, condition: str, digits: int) -> str:
    """DuckDB text of the exact mean of ``value`` over rows meeting ``condition``, rounded half-even."""
    total = f"sum(CAST({value} AS DECIMAL(38,9))) FILTER (WHERE {condition})"
    return exact_ratio_sql(total, f"count({value}) FILTER (WHERE {condition})", digits)


def exact_sum(col: Column | str, scale: int = 9) -> Column:
    """Order-independent sum: adds the values as decimals, so half-way ties round the same way
    whatever the partitioning or batch boundaries (a double sum's last bits depend on order)."""
    return F.sum(_c(col).cast(f"decimal(38,{scale})"))
