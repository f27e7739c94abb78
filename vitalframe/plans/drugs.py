"""Prescription-drug jobs: prescriber rollups and reshaping, state drug utilisation analytics.

In the utilisation feed, state 'XX' rows are national totals that repeat the state rows' amounts,
so state-level figures exclude them; suppressed rows (small counts withheld) carry no amounts and
are counted but never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_ratio_sql, exact_sum, half_even, safe_ratio, weighted_mean
from ..functions.text import upper_trim
from ..operators.ranking import top_n
from ..operators.reshape import melt
from ..operators.running import running_totals
from ..sources.sinks import publish
from ..sources.tables import read_table

NATIONAL_TOTAL_STATE = "XX"

# Prescriber measures summed per (state, specialty).
# Prescriber totals held as exact decimals (money and fractional fill counts).
EXACT_SUMS = ["tot_30day_fills", "tot_drug_cst", "opioid_tot_drug_cst"]
PRESCRIBER_SUMS = ["tot_clms", "tot_30day_fills", "tot_drug_cst", "tot_day_suply", "tot_benes", "brnd_tot_clms",
                   "gnrc_tot_clms", "opioid_tot_clms", "opioid_tot_drug_cst", "antbtc_tot_clms"]
# Prescriber measures reshaped to long observations.
PRESCRIBER_MEASURES = ["tot_clms", "tot_30day_fills", "tot_drug_cst", "tot_day_suply", "tot_benes", "ge65_tot_clms",
                       "ge65_tot_drug_cst", "brnd_tot_clms", "gnrc_tot_clms", "opioid_tot_clms", "opioid_tot_drug_cst",
                       "opioid_prscrbr_rate", "antbtc_tot_clms", "bene_avg_age", "bene_avg_risk_scre"]


def prescriber_rollup(prescribers: DataFrame) -> DataFrame:
    """State x specialty sums, prescriber counts, claim-weighted means and zero-guarded ratios (4 dp)."""
    rows = (prescribers.withColumn("state", upper_trim("state")).withColumn("specialty", upper_trim("specialty"))
            .where(F.col("state").isNotNull() & F.col("specialty").isNotNull()))
    # Money and fill totals are exact decimal sums, so ratios that land on a half-way point at the
    # fourth decimal round the same way under any partitioning.
    agg = rows.groupBy("state", "specialty").agg(
        F.count(F.lit(1)).alias("prescribers"),
        *[(exact_sum(c) if c in EXACT_SUMS else F.sum(c)).alias(c) for c in PRESCRIBER_SUMS],
        weighted_mean("bene_avg_age", "tot_clms").alias("avg_bene_age"),
        weighted_mean("bene_avg_risk_scre", "tot_clms").alias("avg_risk_score"),
    )
    doubles = {
        "cost_per_claim": safe_ratio("tot_drug_cst", "tot_clms"),
        "brand_share": safe_ratio("brnd_tot_clms", "tot_clms"),
        "opioid_share": safe_ratio("opioid_tot_clms", "tot_clms"),
        "antibiotic_share": safe_ratio("antbtc_tot_clms", "tot_clms"),
        "cost_per_bene": safe_ratio("tot_drug_cst", "tot_benes"),
    }
    out = agg.select("*", *[e.alias(n) for n, e in doubles.items()])
    cols = []
    for field in out.schema.fields:
        if field.dataType.typeName() in ("double", "decimal"):
            cols.append(half_even(field.name, 4).cast("double").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return out.select(*cols)


def prescribers_by_state_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup written as a dataset sorted by state then specialty; returns the stored copy."""
    from ..sources.sinks import publish
    rollup = prescriber_rollup(read_table(spark, tables_dir, "prescribers"))
    return publish(rollup, "prescribers_by_state_specialty", sort_by=["state", "specialty"])


def prescribers_long(prescribers: DataFrame) -> DataFrame:
    """One row per (prescriber, non-null measure) as a double."""
    base = prescribers.withColumn("state", upper_trim("state"))
    return melt(base, ["npi", "state"], PRESCRIBER_MEASURES)


def prescribers_melt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prescribers_long(read_table(spark, tables_dir, "prescribers"))


def opioid_vs_peers(prescribers: DataFrame) -> DataFrame:
    """Each prescriber's opioid rate among all prescribers of the specialty: the peers' median and the own percentile.

    Equal rates share the mean of their positions. Ranks come from the distinct rates, so no task holds a specialty.
    """
    specialty = upper_trim("specialty")
    rows = prescribers.select("npi", specialty.alias("specialty"), F.col("opioid_prscrbr_rate").alias("opioid_rate")).where(
        (F.col("specialty") != "") & F.col("opioid_rate").isNotNull())
    rates = rows.groupBy("specialty", "opioid_rate").agg(F.count(F.lit(1)).alias("n"))
    ranked = publish(running_totals(rates, ["specialty"], "opioid_rate", "n"), "opioid_ranks")
    low, high = (F.min(F.when(F.col("through") >= middle, F.col("opioid_rate"))) for middle in (F.ceil(F.col("total") / 2), F.floor(F.col("total") / 2) + 1))
    medians = ranked.groupBy("specialty").agg(((low + high) / 2).alias("peer_median"))
    position = F.col("through") - (F.col("n") - 1) / 2
    ranks = ranked.select("specialty", "opioid_rate", F.col("total").alias("peers"), (position / F.col("total") * 100).alias("percentile"))
    return rows.join(ranks.join(medians, "specialty"), ["specialty", "opioid_rate"]).select(
        "npi", "specialty", "opioid_rate", "peers", "peer_median", "percentile")


def prescriber_opioid_vs_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opioid_vs_peers(read_table(spark, tables_dir, "prescribers"))


# Reference SQL (DuckDB dialect) for the opioid rates among peers.
OPIOID_PEERS_SQL = """
WITH r AS (SELECT npi, upper(trim(specialty)) AS specialty, opioid_prscrbr_rate AS opioid_rate FROM prescribers
           WHERE trim(specialty) <> '' AND opioid_prscrbr_rate IS NOT NULL)
SELECT *, count(*) OVER s AS peers, median(opioid_rate) OVER s AS peer_median,
       (rank() OVER (PARTITION BY specialty ORDER BY opioid_rate) + (count(*) OVER (PARTITION BY specialty, opioid_rate) - 1) / 2) / count(*) OVER s * 100 AS percentile
FROM r WINDOW s AS (PARTITION BY specialty)
"""


def state_rows(drug: DataFrame) -> DataFrame:
    """Utilisation rows of real states with ``suppressed`` flag and trimmed ``product``."""
    return (drug.withColumn("state", upper_trim("state"))
            .where(F.col("state") != NATIONAL_TOTAL_STATE)
            .withColumn("suppressed", F.coalesce(F.lower(F.trim("suppression_used")) == "true", F.lit(False)))
            .withColumn("product", F.trim("product_name")))


DRUG_SUMS = [("units_reimbursed", "units"), ("number_of_prescriptions", "prescriptions"),
             ("total_amount_reimbursed", "amount"), ("medicaid_amount_reimbursed", "medicaid_amount")]


def state_year_rollup(drug: DataFrame) -> DataFrame:
    """Per (state, year): records, suppressed records, reimbursement sums, exact distinct codes."""
    rows = state_rows(drug)
    open_rows = ~F.col("suppressed")
    return rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("suppressed").alias("suppressed_records"),
        *[half_even(F.coalesce(exact_sum(F.when(open_rows, F.col(src))), F.lit(0)), 2).cast("double").alias(dst)
          for src, dst in DRUG_SUMS],
        F.countDistinct(F.when(open_rows, F.col("ndc"))).alias("distinct_ndc"),
    )


def drug_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State x year rollup, written as a dataset partitioned by year; returns the stored copy."""
    from ..sources.sinks import publish
    stored = publish(state_year_rollup(read_table(spark, tables_dir, "drug_utilization")), "drug_by_state_year",
                     partition_by=["year"])
    return stored.select("state", F.col("year").cast("int").alias("year"), "records", "suppressed_records",
                         "units", "prescriptions", "amount", "medicaid_amount", "distinct_ndc")


def distinct_ndc_approx(drug: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct drug codes per (state, year): mergeable, fixed memory."""
    return state_rows(drug).groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("ndc", rsd).alias("approx_distinct_ndc"))


def drug_distinct_ndc_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ndc_approx(read_table(spark, tables_dir, "drug_utilization"))


def top10_latest_year(drug: DataFrame, n: int = 10) -> DataFrame:
    rows = state_rows(drug)
    year = rows.select(F.max("year")).scalar()
    in_year = rows.where(F.col("year") == year)
    per_product = in_year.groupBy("product").agg(F.sum("total_amount_reimbursed").alias("amount"))
    # Year totals are scalar subqueries over the per-product frame (one value each).
    total = per_product.agg(F.sum("amount")).scalar()
    drugs = per_product.agg(F.count("product")).scalar()
    top = top_n(per_product, n, [F.col("amount").desc_nulls_last(), F.col("product").asc()])
    return top.select(
        year.cast("int").alias("year"), F.col("position").cast("int").alias("position"), "product",
        half_even(F.col("amount") / 1e6, 2).alias("amount_musd"),
        half_even(total / 1e6, 2).alias("year_total_musd"), drugs.alias("drugs_in_year"))


def drug_top10_latest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top10_latest_year(read_table(spark, tables_dir, "drug_utilization"))


def fastest_growing(drug: DataFrame, min_base: float = 1_000_000.0, n: int = 10) -> DataFrame:
    """Fastest-growing products between the last two years, a partial latest year annualised."""
    rows = state_rows(drug)
    # One pass gives all three anchors: the distinct (year, quarter) pairs are few (years x 4).
    anchors = rows.select(F.collect_set(F.struct("year", "quarter")).alias("yq")).select(
        F.sort_array(F.array_distinct(F.transform("yq", lambda x: x["year"])), asc=False).alias("ys"), "yq").select(
        F.struct(F.try_element_at("ys", F.lit(1)).alias("cur"), F.try_element_at("ys", F.lit(2)).alias("prev"),
                 F.size(F.filter("yq", lambda x: x["year"] == F.try_element_at("ys", F.lit(1)))).alias("k"))).scalar()
    cur, prev, quarters = anchors.getField("cur"), anchors.getField("prev"), anchors.getField("k")
    factor = F.when(quarters < 4, F.lit(4.0) / quarters).otherwise(F.lit(1.0))
    amounts = (rows.where(F.col("year").isin(cur, prev)).groupBy("product")
               .agg(F.sum(F.when(F.col("year") == prev, F.col("total_amount_reimbursed"))).alias("prev_amt"),
                    F.sum(F.when(F.col("year") == cur, F.col("total_amount_reimbursed"))).alias("cur_raw"))
               .withColumn("cur_amt", F.col("cur_raw") * factor)
               .where((F.col("prev_amt") >= min_base) & F.col("cur_amt").isNotNull()))
    growth = amounts.withColumn("growth_pct", half_even((F.col("cur_amt") - F.col("prev_amt")) / F.col("prev_amt") * 100.0, 1))
    top = top_n(growth, n, [F.col("growth_pct").desc(), F.col("product").asc()])
    return top.select(F.col("position").cast("int").alias("position"), "product", prev.cast("int").alias("prev_year"),
                      cur.cast("int").alias("cur_year"), half_even(F.col("prev_amt") / 1e6, 2).alias("prev_musd"),
                      half_even(F.col("cur_amt") / 1e6, 2).alias("cur_musd"), "growth_pct")


def drug_fastest_growing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fastest_growing(read_table(spark, tables_dir, "drug_utilization"))


def cost_per_prescription(drug: DataFrame, min_rx: float = 100.0, n: int = 10) -> DataFrame:
    rows = state_rows(drug)
    year = rows.select(F.max("year")).scalar()
    used = rows.where((F.col("year") == year) & (F.col("number_of_prescriptions") >= min_rx)
                      & F.col("total_amount_reimbursed").isNotNull())
    per = used.groupBy("product").agg(
        F.avg(F.col("total_amount_reimbursed") / F.col("number_of_prescriptions")).alias("mean_cost"),
        F.count(F.lit(1)).alias("rows_used"))
    top = top_n(per, n, [F.col("mean_cost").desc(), F.col("product").asc()])
    return top.select(year.cast("int").alias("year"), F.col("position").cast("int").alias("position"), "product",
                      half_even("mean_cost", 0).alias("cost_per_rx"), "rows_used")


def drug_cost_per_prescription(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_per_prescription(read_table(spark, tables_dir, "drug_utilization"))


def compare_by_year(drug: DataFrame, products: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """Spending per year of two to five ``products``, with their totals and cost per prescription over all years.

    Without a choice, the ``n`` products with the greatest spending over all years are compared.
    """
    if products is not None and not 2 <= len(set(products)) <= 5:
        raise ValueError("choose two to five different products")
    rows = state_rows(drug)
    if products is not None:
        rows = rows.where(F.col("product").isin(list(products)))
    years = rows.groupBy("product", "year").agg(exact_sum("total_amount_reimbursed").alias("amount"), exact_sum("number_of_prescriptions").alias("prescriptions"))
    totals = years.groupBy("product").agg(F.sum("amount").alias("total_usd"), F.sum("prescriptions").alias("total_prescriptions"))
    if products is None:
        totals = totals.orderBy(F.desc_nulls_last("total_usd"), "product").limit(n)
    double = {c: F.col(c).cast("double") for c in ("amount", "total_usd", "total_prescriptions")}
    paid = F.when(double["total_prescriptions"] != 0, double["total_usd"] / double["total_prescriptions"])
    # At most five products remain.
    return years.join(F.broadcast(totals), "product").select(
        "product", "year", double["amount"].alias("amount_usd"), double["total_usd"].alias("total_usd"),
        double["total_prescriptions"].alias("total_prescriptions"), paid.alias("usd_per_prescription"))


def drug_compare_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_by_year(read_table(spark, tables_dir, "drug_utilization"))


# Reference SQL (DuckDB dialect) for the five products with the greatest spending, by year.
COMPARE_SQL = """
WITH r AS (SELECT trim(product_name) AS product, year, total_amount_reimbursed AS a, number_of_prescriptions AS n
           FROM drug_utilization WHERE upper(trim(state)) <> 'XX'),
t AS (SELECT product, sum(a) AS total_usd, sum(n) AS total_prescriptions FROM r GROUP BY product ORDER BY total_usd DESC NULLS LAST, product LIMIT 5)
SELECT product, year, sum(a) AS amount_usd, any_value(total_usd) AS total_usd, any_value(total_prescriptions) AS total_prescriptions,
       any_value(total_usd / nullif(total_prescriptions, 0)) AS usd_per_prescription
FROM r JOIN t USING (product) GROUP BY product, year
"""


def program_overlap(drug: DataFrame, n: int = 10) -> DataFrame:
    """Drugs (ndc) paid under both fee-for-service and managed care in the latest year."""
    rows = state_rows(drug)
    year = rows.select(F.max("year")).scalar()
    prog = upper_trim("utilization_type")
    paid = rows.where((F.col("year") == year) & ~F.col("suppressed")).withColumn("prog", prog)
    per = paid.groupBy("ndc").agg(
        F.sum(F.when(F.col("prog") == "FFSU", F.col("total_amount_reimbursed"))).alias("ffsu_amount"),
        F.sum(F.when(F.col("prog") == "MCOU", F.col("total_amount_reimbursed"))).alias("mcou_amount"),
        F.count_if(F.col("prog") == "FFSU").alias("__f"), F.count_if(F.col("prog") == "MCOU").alias("__m"),
        F.min("product").alias("product"))
    both = per.where((F.col("__f") > 0) & (F.col("__m") > 0)).withColumn(
        "combined", F.coalesce("ffsu_amount", F.lit(0.0)) + F.coalesce("mcou_amount", F.lit(0.0)))
    overlap = both.agg(F.count(F.lit(1))).scalar()
    top = top_n(both, n, [F.col("combined").desc(), F.col("ndc").asc()])
    return top.select(
        F.col("position").cast("int").alias("position"), "ndc", "product",
        half_even("ffsu_amount", 2).alias("ffsu_amount"), half_even("mcou_amount", 2).alias("mcou_amount"),
        half_even("combined", 2).alias("combined"), overlap.alias("overlap_drugs"))


def program_overlap_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return program_overlap(read_table(spark, tables_dir, "drug_utilization"))


_DRUG_ROWS_SQL = r"""
d AS (SELECT *, upper(trim(state)) AS st, coalesce(lower(trim(suppression_used)) = 'true', false) AS supp,
             trim(product_name) AS product
      FROM drug_utilization WHERE upper(trim(state)) <> 'XX')
"""

# Reference SQL (DuckDB dialect) for the state x year utilisation rollup.
STATE_YEAR_SQL = "WITH " + _DRUG_ROWS_SQL + r"""
SELECT st AS state, year, count(*) AS records, count(*) FILTER (WHERE supp) AS suppressed_records,
       CAST(round_even(coalesce(sum(CAST(units_reimbursed AS DECIMAL(38,9))) FILTER (WHERE NOT supp), 0), 2) AS DOUBLE) AS units,
       CAST(round_even(coalesce(sum(CAST(number_of_prescriptions AS DECIMAL(38,9))) FILTER (WHERE NOT supp), 0), 2) AS DOUBLE) AS prescriptions,
       CAST(round_even(coalesce(sum(CAST(total_amount_reimbursed AS DECIMAL(38,9))) FILTER (WHERE NOT supp), 0), 2) AS DOUBLE) AS amount,
       CAST(round_even(coalesce(sum(CAST(medicaid_amount_reimbursed AS DECIMAL(38,9))) FILTER (WHERE NOT supp), 0), 2) AS DOUBLE) AS medicaid_amount,
       count(DISTINCT ndc) FILTER (WHERE NOT supp) AS distinct_ndc
FROM d GROUP BY st, year
"""

# Reference SQL (DuckDB dialect) for the top products of the latest year.
TOP10_SQL = "WITH " + _DRUG_ROWS_SQL + r""",
y AS (SELECT max(year) AS y FROM d),
p AS (SELECT product, sum(total_amount_reimbursed) AS amount FROM d, y WHERE year = y.y GROUP BY product),
t AS (SELECT sum(total_amount_reimbursed) AS total, count(DISTINCT product) AS drugs FROM d, y WHERE year = y.y)
SELECT (SELECT y FROM y) AS year,
       CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, product) AS INTEGER) AS position, product,
       round_even(amount / 1e6, 2) AS amount_musd, round_even((SELECT total FROM t) / 1e6, 2) AS year_total_musd,
       (SELECT drugs FROM t) AS drugs_in_year
FROM p QUALIFY position <= 10
"""

# Reference SQL (DuckDB dialect) for the most expensive drugs per prescription in the latest year.
COST_PER_RX_SQL = "WITH " + _DRUG_ROWS_SQL + r""",
y AS (SELECT max(year) AS y FROM d),
per AS (SELECT product, avg(total_amount_reimbursed / number_of_prescriptions) AS mean_cost, count(*) AS rows_used
        FROM d, y WHERE year = y.y AND number_of_prescriptions >= 100 AND total_amount_reimbursed IS NOT NULL
        GROUP BY product)
SELECT CAST((SELECT y FROM y) AS INTEGER) AS year,
       CAST(row_number() OVER (ORDER BY mean_cost DESC, product) AS INTEGER) AS position,
       product, round_even(mean_cost, 0) AS cost_per_rx, rows_used
FROM per QUALIFY position <= 10
"""

# Reference SQL (DuckDB dialect) for the fastest-growing drugs between the last two years.
FASTEST_GROWING_SQL = "WITH " + _DRUG_ROWS_SQL + r""",
cy AS (SELECT max(year) AS cur FROM d),
py AS (SELECT max(year) AS prev FROM d, cy WHERE year < cy.cur),
q AS (SELECT count(DISTINCT quarter) AS k FROM d, cy WHERE year = cy.cur),
amt AS (SELECT product, sum(CASE WHEN year = prev THEN total_amount_reimbursed END) AS prev_amt,
               sum(CASE WHEN year = cur THEN total_amount_reimbursed END)
                 * CASE WHEN k < 4 THEN 4.0 / k ELSE 1.0 END AS cur_amt
        FROM d, cy, py, q WHERE year IN (cur, prev) GROUP BY product, k),
g AS (SELECT *, round_even((cur_amt - prev_amt) / prev_amt * 100.0, 1) AS growth_pct
      FROM amt WHERE prev_amt >= 1000000 AND cur_amt IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC, product) AS INTEGER) AS position, product,
       CAST((SELECT prev FROM py) AS INTEGER) AS prev_year, CAST((SELECT cur FROM cy) AS INTEGER) AS cur_year,
       round_even(prev_amt / 1e6, 2) AS prev_musd, round_even(cur_amt / 1e6, 2) AS cur_musd, growth_pct
FROM g QUALIFY position <= 10
"""

# Reference SQL (DuckDB dialect) for drugs paid under both programmes in the latest year.
PROGRAM_OVERLAP_SQL = "WITH " + _DRUG_ROWS_SQL + r""",
y AS (SELECT max(year) AS y FROM d),
paid AS (SELECT d.*, upper(trim(utilization_type)) AS prog FROM d, y WHERE year = y.y AND NOT supp),
per AS (SELECT ndc, sum(CASE WHEN prog = 'FFSU' THEN total_amount_reimbursed END) AS ffsu_amount,
               sum(CASE WHEN prog = 'MCOU' THEN total_amount_reimbursed END) AS mcou_amount,
               count(*) FILTER (WHERE prog = 'FFSU') AS nf, count(*) FILTER (WHERE prog = 'MCOU') AS nm,
               min(product) AS product
        FROM paid GROUP BY ndc),
both_sides AS (SELECT *, coalesce(ffsu_amount, 0) + coalesce(mcou_amount, 0) AS combined FROM per WHERE nf > 0 AND nm > 0)
SELECT CAST(row_number() OVER (ORDER BY combined DESC, ndc) AS INTEGER) AS position, ndc, product,
       round_even(ffsu_amount, 2) AS ffsu_amount, round_even(mcou_amount, 2) AS mcou_amount,
       round_even(combined, 2) AS combined, (SELECT count(*) FROM both_sides) AS overlap_drugs
FROM both_sides QUALIFY position <= 10
"""

# Reference SQL (DuckDB dialect) for the long form of the prescriber table.
PRESCRIBERS_MELT_SQL = r"""
SELECT npi, upper(trim(state)) AS state, metric_name, metric_value FROM (
  UNPIVOT (SELECT npi, state, """ + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in PRESCRIBER_MEASURES) + r"""
           FROM prescribers)
  ON """ + ", ".join(PRESCRIBER_MEASURES) + r""" INTO NAME metric_name VALUE metric_value)
"""


def _weighted_sql(value: str, weight: str) -> str:
    ok = f"{value} IS NOT NULL AND {weight} > 0"
    return f"sum({value} * {weight}) FILTER (WHERE {ok}) / sum({weight}) FILTER (WHERE {ok})"


def _ratio_sql(num: str, den: str) -> str:
    return f"round_even(CASE WHEN {den} > 0 THEN {num} / {den} END, 4)"


# Reference SQL (DuckDB dialect) for the prescriber rollup by state and specialty.
PRESCRIBER_ROLLUP_SQL = r"""
WITH r AS (SELECT *, upper(trim(state)) AS st, upper(trim(specialty)) AS sp FROM prescribers),
g AS (SELECT st AS state, sp AS specialty, count(*) AS prescribers, """ + ", ".join(
    f"sum(CAST({c} AS DECIMAL(38,9))) AS {c}" if c in EXACT_SUMS else f"sum({c}) AS {c}"
    for c in PRESCRIBER_SUMS) + """,
             """ + _weighted_sql("bene_avg_age", "tot_clms") + """ AS avg_bene_age,
             """ + _weighted_sql("bene_avg_risk_scre", "tot_clms") + """ AS avg_risk_score
      FROM r WHERE st IS NOT NULL AND sp IS NOT NULL GROUP BY st, sp)
SELECT state, specialty, prescribers, """ + ", ".join(
    f"CAST(round_even({c}, 4) AS DOUBLE) AS {c}" if c in EXACT_SUMS
    else f"CAST({c} AS BIGINT) AS {c}" for c in PRESCRIBER_SUMS) + """,
       round_even(avg_bene_age, 4) AS avg_bene_age, round_even(avg_risk_score, 4) AS avg_risk_score,
       CASE WHEN tot_clms > 0 THEN """ + exact_ratio_sql("tot_drug_cst", "tot_clms", 4) + """ END AS cost_per_claim,
       """ + _ratio_sql("brnd_tot_clms", "tot_clms") + """ AS brand_share,
       """ + _ratio_sql("opioid_tot_clms", "tot_clms") + """ AS opioid_share,
       """ + _ratio_sql("antbtc_tot_clms", "tot_clms") + """ AS antibiotic_share,
       CASE WHEN tot_benes > 0 THEN """ + exact_ratio_sql("tot_drug_cst", "tot_benes", 4) + """ END AS cost_per_bene
FROM g
"""
