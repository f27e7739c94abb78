"""State vocabulary and state-spelling normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 50 states and the District of Columbia: (postal code, name, FIPS code), in alphabetical order of name.
STATES = [
    ("AL", "Alabama", "01"), ("AK", "Alaska", "02"), ("AZ", "Arizona", "04"), ("AR", "Arkansas", "05"),
    ("CA", "California", "06"), ("CO", "Colorado", "08"), ("CT", "Connecticut", "09"), ("DE", "Delaware", "10"),
    ("DC", "District of Columbia", "11"), ("FL", "Florida", "12"), ("GA", "Georgia", "13"), ("HI", "Hawaii", "15"),
    ("ID", "Idaho", "16"), ("IL", "Illinois", "17"), ("IN", "Indiana", "18"), ("IA", "Iowa", "19"),
    ("KS", "Kansas", "20"), ("KY", "Kentucky", "21"), ("LA", "Louisiana", "22"), ("ME", "Maine", "23"),
    ("MD", "Maryland", "24"), ("MA", "Massachusetts", "25"), ("MI", "Michigan", "26"), ("MN", "Minnesota", "27"),
    ("MS", "Mississippi", "28"), ("MO", "Missouri", "29"), ("MT", "Montana", "30"), ("NE", "Nebraska", "31"),
    ("NV", "Nevada", "32"), ("NH", "New Hampshire", "33"), ("NJ", "New Jersey", "34"), ("NM", "New Mexico", "35"),
    ("NY", "New York", "36"), ("NC", "North Carolina", "37"), ("ND", "North Dakota", "38"), ("OH", "Ohio", "39"),
    ("OK", "Oklahoma", "40"), ("OR", "Oregon", "41"), ("PA", "Pennsylvania", "42"), ("RI", "Rhode Island", "44"),
    ("SC", "South Carolina", "45"), ("SD", "South Dakota", "46"), ("TN", "Tennessee", "47"), ("TX", "Texas", "48"),
    ("UT", "Utah", "49"), ("VT", "Vermont", "50"), ("VA", "Virginia", "51"), ("WA", "Washington", "53"),
    ("WV", "West Virginia", "54"), ("WI", "Wisconsin", "55"), ("WY", "Wyoming", "56"),
]

STATE_CODES = [code for code, _, _ in STATES]

# Labels that stand for the whole country in state columns (compared trimmed and upper-cased).
NATIONAL_LABELS = ["US", "UNITED STATES", "NATIONAL", "U.S. TOTAL"]

# Sub-state reporting areas that belong to a state in the notifiable-disease feed.
AREA_ALIASES = {"NEW YORK CITY": "NY"}


def sql_text(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _literal_map(pairs) -> Column:
    """A constant map written as one SQL expression: a single call to build, however many entries
    (one ``lit`` per entry would cost a round trip each every time a plan is built)."""
    return F.expr("map(" + ", ".join(f"{sql_text(k)}, {sql_text(v)}" for k, v in pairs) + ")")


def _column_sql(col: Column | str) -> str | None:
    """SQL text of a column given by name (None for a Column object)."""
    return "`" + col.replace("`", "``") + "`" if isinstance(col, str) else None


def _spelling_pairs():
    pairs = {code: code for code in STATE_CODES}
    pairs.update({name.upper(): code for code, name, _ in STATES})
    return sorted(pairs.items())


def state_code(col: Column | str) -> Column:
    """Two-letter code of a state column holding codes or full names in any case and padding.

    Anything that is not one of the 50 states or DC (territories, national rows, junk) gives null.
    Most rows already hold a code, which a hashed IN test settles; only spelled-out names go through
    the inline literal map. Both stay inside generated code with no join.
    """
    name = _column_sql(col)
    if name is None:
        return F.try_element_at(_literal_map(_spelling_pairs()), F.upper(F.trim(col)))
    key = f"upper(trim({name}))"
    names = [(k, v) for k, v in _spelling_pairs() if k not in STATE_CODES]
    codes = ", ".join(sql_text(c) for c in STATE_CODES)
    mapping = ", ".join(f"{sql_text(k)}, {sql_text(v)}" for k, v in names)
    return F.expr(f"CASE WHEN {key} IN ({codes}) THEN {key} ELSE try_element_at(map({mapping}), {key}) END")


def area_state_code(col: Column | str) -> Column:
    """State code of a reporting area spelled as an upper-cased full name (plus city aliases)."""
    key = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    pairs = {name.upper(): code for code, name, _ in STATES}
    pairs.update(AREA_ALIASES)
    return F.try_element_at(_literal_map(sorted(pairs.items())), key)


def state_name(code: Column | str) -> Column:
    """Full state name of a two-letter code (null when unknown)."""
    key = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(_literal_map([(c, n) for c, n, _ in STATES]), key)


def fips_state(fips: Column | str) -> Column:
    """Two-letter code of a two-digit state FIPS code (null when unknown)."""
    key = F.col(fips) if isinstance(fips, str) else fips
    return F.try_element_at(_literal_map([(f, c) for c, _, f in STATES]), key)


def is_national(col: Column | str) -> Column:
    """True when the state column holds a whole-country label."""
    key = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.coalesce(key.isin(NATIONAL_LABELS), F.lit(False))


def states_frame(spark: SparkSession) -> DataFrame:
    """The 51-row state dimension (state_abbr, state, fips) — small and fixed, safe to broadcast."""
    return spark.createDataFrame(STATES, "state_abbr string, state string, fips string")


def states_values_sql() -> str:
    """The state vocabulary as a SQL VALUES list: (code, name) rows, for reference queries."""
    rows = ", ".join(f"('{code}', '{name}')" for code, name, _ in STATES)
    return f"(VALUES {rows}) AS state_names(code, name)"
