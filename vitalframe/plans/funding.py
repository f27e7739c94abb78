"""Money received from industry and from research funders: typed landing and rollups of both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_day
from ..functions.text import upper_trim
from ..sources.sinks import publish
from ..sources.tables import read_table
from . import etl


def land_payments(funding: DataFrame) -> DataFrame:
    """Industry payments as typed records, in two stored tables.

    Records with a readable payment date form the typed table. The others keep their original text in a quarantine table,
    where someone can look at them. Returns the records of both, marked by ``set_aside``.
    """
    state = upper_trim("state")
    payments = funding.where(F.col("feed") == "payments").select(
        "record_id", calendar_day("payment_date").alias("paid_on"), F.when(state != "", state).alias("recipient_state"), "amount_usd",
        "recipient_id", "manufacturer_id", "nature", "payment_date")
    dated = publish(payments.where(F.col("paid_on").isNotNull()).drop("payment_date"), "payments")
    undated = publish(payments.where(F.col("paid_on").isNull()), "payments_quarantine")
    columns = ["record_id", "paid_on", "recipient_state", "amount_usd"]
    return (dated.select(*columns, F.lit(False).alias("set_aside"))
            .union(undated.select(*columns, F.lit(True).alias("set_aside"))))


def payments_land_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_payments(read_table(spark, tables_dir, "funding"))


def payments_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, distinct recipients, distinct manufacturers and dollars for each state or territory."""
    payments = read_table(spark, tables_dir, "funding").where(F.col("feed") == "payments")
    return etl.payments_by_state(payments.select(
        F.col("state").alias("recipient_state"), "recipient_id", F.col("manufacturer_id").alias("manufacturer"), F.col("amount_usd").alias("amount")))


def grants_by_institute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awarded dollars and number of grants for each fiscal year, state and institute."""
    grants = read_table(spark, tables_dir, "funding").where(F.col("feed") == "grants")
    return etl.grants_by_institute(grants.select(
        F.col("year").alias("fiscal_year"), "state", F.col("institute_code").alias("institute"), F.col("amount_usd").alias("award")))


# Reference SQL (DuckDB dialect) for the typed payment records.
PAYMENTS_TYPED_SQL = r"""
WITH p AS (
  SELECT record_id, trim(payment_date) AS d, upper(trim(state)) AS s, amount_usd FROM funding WHERE feed = 'payments'),
t AS (
  SELECT *, CASE WHEN regexp_full_match(d, '\d\d/\d\d/\d{4}') THEN try_strptime(d, '%m/%d/%Y')
                 WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') THEN try_strptime(d, '%Y-%m-%d') END AS paid_on
  FROM p)
SELECT record_id, paid_on, nullif(s, '') AS recipient_state, amount_usd, paid_on IS NULL AS set_aside FROM t
"""

# Reference SQL (DuckDB dialect) for the payment rollup.
PAYMENTS_BY_STATE_SQL = """
SELECT upper(trim(state)) AS state, count(*) AS payments, count(DISTINCT recipient_id) AS recipients,
       count(DISTINCT manufacturer_id) AS manufacturers, coalesce(round(sum(amount_usd), 2), 0) AS total_usd
FROM funding WHERE feed = 'payments' AND state IS NOT NULL GROUP BY 1
"""

# Reference SQL (DuckDB dialect) for the grant rollup.
GRANTS_BY_INSTITUTE_SQL = """
SELECT year AS fiscal_year, upper(trim(state)) AS state, coalesce(nullif(upper(trim(institute_code)), ''), 'UNK') AS institute,
       round(sum(coalesce(amount_usd, 0)), 2) AS award_total, count(*) AS grants
FROM funding WHERE feed = 'grants' GROUP BY 1, 2, 3
"""
