"""Declarative per-dataset summaries run by one generic job.

Each summary is a row of data (a :class:`SummarySpec`), not a function: the source table, filters, an
optional latest-period slice or latest-row-per-group step, an optional rollup or pivot, rounding, a
sort and a row cap (the summary is meant as a compact text block, so the cap is part of the feature).
The runner turns a spec into one DataFrame plan; the catalogue job renders every spec as CSV text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.geo import state_code
from ..functions.numeric import half_even, measured_value, strict_number
from ..functions.text import upper_trim
from ..operators.periods import last_n_values
from ..operators.ranking import pick_max
from ..operators.relational import union_all
from ..sources.tables import read_table

AGGREGATES = {
    "count": lambda c: F.count(F.lit(1)) if c == "*" else F.count(c),
    "sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max,
    "count_distinct": F.countDistinct,
}


@dataclass(frozen=True)
class SummarySpec:
    key: str
    table: str
    dataset: str | None = None                      # observations dataset_key
    metrics: tuple = ()                             # observations metric names kept
    states_only: bool = False                       # keep the 50 states + DC (adds state_abbr)
    numbers: tuple = ()                             # text columns parsed with the strict grammar
    codes: tuple = ()                               # text columns compared trimmed and in upper case
    where: tuple = ()                               # (column, op, value): op in eq, ne, in
    latest: str | None = None                       # keep rows at the greatest value of this column
    last_n: tuple | None = None                     # (column, n): keep the n greatest distinct values
    latest_per: tuple | None = None                 # (keys, order columns): latest row per group
    group: tuple = ()                               # rollup keys
    aggs: tuple = ()                                # (output, function, column)
    pivot: tuple | None = None                      # (column, values, function, value column)
    select: tuple = ()                              # final columns (default: all)
    order: tuple = ()                               # sort columns (ascending; prefix '-' for descending)
    cap: int | None = None                          # rows kept, where the summary is a short head by purpose
    digits: int | None = 2


def _where(df: DataFrame, column: str, op: str, value) -> DataFrame:
    c = F.col(column)
    if value is None:
        return df.where(c.isNull() if op == "eq" else c.isNotNull())
    if op == "eq":
        return df.where(c == F.lit(value))
    if op == "ne":
        return df.where(~F.coalesce(c == F.lit(value), F.lit(False)))
    if op == "in":
        return df.where(c.isin(list(value)))
    raise ValueError(f"unknown operator {op!r}")


def _order(cols) -> list[Column]:
    return [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_last() for c in cols]


def run_spec(spark: SparkSession, tables_dir: str, spec: SummarySpec) -> DataFrame:
    """The rows of one summary (before any cap), as a lazy DataFrame."""
    df = read_table(spark, tables_dir, spec.table)
    if spec.dataset:
        df = df.where(F.col("dataset_key") == spec.dataset).withColumn("value", measured_value("metric_value"))
    if spec.metrics:
        df = df.where(F.col("metric_name").isin(list(spec.metrics)))
    if spec.states_only:
        col = "state_territory" if "state_territory" in df.columns else "state"
        df = df.withColumn("state_abbr", state_code(col)).where(F.col("state_abbr").isNotNull())
    for c in spec.numbers:
        df = df.withColumn(c, strict_number(c))
    for c in spec.codes:
        df = df.withColumn(c, upper_trim(c))
    for column, op, value in spec.where:
        df = _where(df, column, op, value)
    if spec.latest:
        df = df.where(F.col(spec.latest) == df.select(F.max(spec.latest)).scalar())
    if spec.last_n:
        column, n = spec.last_n
        df = df.join(F.broadcast(last_n_values(df, column, n)), column)
    if spec.latest_per:
        keys, order = spec.latest_per
        df = pick_max(df, list(keys), [F.col(o) for o in order])
    if spec.pivot:
        column, values, fn, value_col = spec.pivot
        df = df.groupBy(*spec.group).pivot(column, list(values)).agg(AGGREGATES[fn](value_col))
    elif spec.group:
        df = df.groupBy(*spec.group).agg(*[AGGREGATES[fn](col).alias(out) for out, fn, col in spec.aggs])
    if spec.select:
        df = df.select(*spec.select)
    if spec.digits is not None:
        df = df.select(*[half_even(f.name, spec.digits).alias(f.name) if isinstance(f.dataType, DoubleType)
                         else F.col(f.name) for f in df.schema.fields])
    return df


# The catalogue: one summary per landed feed shape.
CATALOGUE = [
    SummarySpec("overdose_latest_month", "observations", dataset="overdose_deaths", metrics=("overdose_deaths",),
                states_only=True, where=(("value", "ne", None),), latest="year",
                latest_per=(("state_abbr",), ("month", "obs_id")), select=("state_abbr", "year", "month", "value"),
                order=("state_abbr",), digits=0),
    SummarySpec("unemployment_latest", "observations", dataset="unemployment_rates", states_only=True,
                latest_per=(("state_abbr",), ("year", "month", "obs_id")),
                select=("state_abbr", "year", "month", "value"), order=("state_abbr",), digits=1),
    SummarySpec("hiv_rate_latest_year", "observations", dataset="hiv_diagnoses", metrics=("hiv_rate_per_100k",),
                states_only=True, latest="year", group=("state_abbr", "year"),
                aggs=(("rate_per_100k", "mean", "value"),), order=("state_abbr",), digits=1),
    SummarySpec("uninsured_latest_year", "observations", dataset="insurance_estimates", states_only=True,
                latest="year", group=("state_abbr", "year"), aggs=(("uninsured_pct", "mean", "value"),),
                order=("state_abbr",)),
    SummarySpec("nursing_homes_by_state", "facilities", codes=("state",), numbers=("overall_rating",), group=("state",),
                aggs=(("facilities", "count", "*"), ("mean_rating", "mean", "overall_rating"),
                      ("beds", "sum", "certified_beds")), order=("state",)),
    SummarySpec("snf_measures_by_state", "snf_measures", codes=("state",), numbers=("score",), group=("state",),
                pivot=("measure_code", ("S_004_01_PPR_PD_RSRR", "S_005_02_DTC_RS_RATE", "S_006_01_MSPB_RATIO"),
                       "mean", "score"), order=("state",), digits=3),
    SummarySpec("wastewater_last_4_weeks", "wastewater", codes=("state_territory",), last_n=("week_end", 4),
                select=("state_territory", "pathogen_target", "week_end", "wval_pop_weighted_mean"),
                order=("state_territory", "pathogen_target", "week_end"), digits=3),
    SummarySpec("prescribers_by_state", "prescribers", codes=("state",), group=("state",),
                aggs=(("prescribers", "count", "*"), ("claims", "sum", "tot_clms"), ("drug_cost", "sum", "tot_drug_cst")),
                order=("state",)),
    SummarySpec("drug_spending_latest_year", "drug_utilization", codes=("state",), where=(("state", "ne", "XX"),), latest="year",
                group=("state", "year"), aggs=(("amount", "sum", "total_amount_reimbursed"),
                                               ("drugs", "count_distinct", "ndc")), order=("-amount",)),
    SummarySpec("notifiable_latest_year", "notifiable_weekly", latest="mmwr_year",
                group=("disease",), aggs=(("areas", "count_distinct", "reporting_area"),
                                          ("max_cumulative", "max", "cum_ytd_current")),
                order=("-max_cumulative", "disease")),
    SummarySpec("recent_alerts", "advisories", where=(("issue_date", "ne", None),),
                select=("han_number", "issue_date", "message_type", "title"), order=("-issue_date", "han_number"),
                cap=20),
    SummarySpec("citations_by_severity", "deficiencies", codes=("scope_severity_code",), group=("scope_severity_code",),
                aggs=(("citations", "count", "*"), ("facilities", "count_distinct", "ccn")),
                order=("scope_severity_code",)),
]


def render(df: DataFrame, spec: SummarySpec) -> DataFrame:
    """One row: spec key, source, total rows, header and the rows as CSV text in sort order."""
    cols = df.columns
    order = _order(spec.order) if spec.order else [F.col(c).asc_nulls_last() for c in cols]
    # A capped summary is cut first (a per-task top-k, then a merge), so that only its rows are numbered.
    numbered = (df.orderBy(*order).limit(spec.cap) if spec.cap else df).withColumn("__rn", F.row_number().over(Window.orderBy(*order)))
    line = F.to_csv(F.struct(*[F.col(c).cast("string").alias(c) for c in cols]))
    # The total row count is a scalar subquery: one value, evaluated once.
    total = df.agg(F.count(F.lit(1))).scalar()
    head = numbered.agg(
        F.array_sort(F.collect_list(F.struct("__rn", line.alias("line")))).alias("__l"))
    return head.select(
        F.lit(spec.key).alias("summary"), F.lit(spec.table).alias("source"), total.alias("rows"),
        F.lit(",".join(cols)).alias("header"),
        F.array_join(F.transform("__l", lambda x: x["line"]), "\n").alias("text"))


def summary_catalogue_run(spark: SparkSession, tables_dir: str, catalogue=tuple(CATALOGUE)) -> DataFrame:
    """Run every summary spec of the catalogue; one row per summary."""
    return union_all([render(run_spec(spark, tables_dir, spec), spec) for spec in catalogue])
