"""Customer recency, frequency and monetary (RFM) scores, and purchase cohorts.

RFM, per customer: days from the last dated sale to the latest sale date in the
data, distinct invoices, and revenue.  Each measure is split into five
equal-count scores along (measure, customer key) with the distributed tile
routine, 5 being best: most recent, most frequent, highest spend.  A customer
with no dated sale has no recency and gets the lowest recency score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.money import money_sum, percent
from shopfloor.operators.ranking import add_ntile
from shopfloor.sources import tables
from shopfloor.sources.storage import ensure_checkpoint_dir

SCORES = 5


def customer_rfm(fact: DataFrame, scores: int = SCORES) -> DataFrame:
    ensure_checkpoint_dir(fact.sparkSession)
    latest = fact.select(F.max("date_key")).scalar()
    per = fact.groupBy("customer_key").agg(
        F.max("date_key").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("revenue").alias("monetary"))
    per = per.select("customer_key", F.datediff(latest, F.col("_last")).alias("recency_days"),
                     "frequency", "monetary")
    # Three tilings read the per-customer table; store it once.
    per = per.checkpoint(eager=True)
    scored = add_ntile(per, [F.col("recency_days").desc_nulls_first(), "customer_key"],
                       scores, "r_score")
    scored = add_ntile(scored, ["frequency", "customer_key"], scores, "f_score")
    scored = add_ntile(scored, ["monetary", "customer_key"], scores, "m_score")
    cell = F.concat(*[F.col(c).cast("string") for c in ["r_score", "f_score", "m_score"]])
    return scored.select("customer_key", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score", cell.alias("rfm_cell"))


def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per customer key."""
    return customer_rfm(tables.read(spark, root, tables.FACT))


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again, and for how much.

    One row per cohort and month with sales.  Undated sales are left out.  Sales are
    summed per customer and month first, so a frequent customer is a few rows.
    """
    monthly = (fact.where("date_key IS NOT NULL")
               .groupBy("customer_key", F.trunc("date_key", "MM").alias("month"))
               .agg(money_sum("revenue").alias("revenue")))
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    groups = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers"), money_sum("revenue").alias("revenue")))
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers")))
    since = F.months_between("month", "cohort_month").cast("int")
    return (groups.withColumn("cohort_customers", size.over(Window.partitionBy("cohort_month")))
            .select("cohort_month", since.alias("months_since"), "cohort_customers", "active_customers",
                    percent(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"),
                    "revenue"))


def customer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohorts(tables.read(spark, root, tables.FACT))


# --- reference SQL (DuckDB) -------------------------------------------------

CUSTOMER_RFM_SQL = """
WITH l AS (SELECT max(date_key) AS latest FROM wh_fact_sales),
p AS (SELECT customer_key, (SELECT latest FROM l) - max(date_key) AS recency_days,
             CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
             CAST(sum(revenue) AS DECIMAL(28,2)) AS monetary
      FROM wh_fact_sales GROUP BY 1),
s AS (SELECT *,
        CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_key) AS INTEGER)
          AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
      FROM p)
SELECT customer_key, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary,
       r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
         AS rfm_cell
FROM s
"""

CUSTOMER_COHORTS_SQL = """
WITH s AS (SELECT *, date_trunc('month', date_key) AS month,
                  date_trunc('month', min(date_key) OVER (PARTITION BY customer_key)) AS cohort
           FROM wh_fact_sales WHERE date_key IS NOT NULL),
c AS (SELECT cohort, count(DISTINCT customer_key) AS customers FROM s GROUP BY 1),
a AS (SELECT cohort, month, count(DISTINCT customer_key) AS active, sum(revenue) AS revenue
      FROM s GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       customers AS cohort_customers, active AS active_customers,
       ((active * 20000 + customers) // (2 * customers)) / 100 AS retention_pct,
       CAST(revenue AS DECIMAL(28,2)) AS revenue
FROM a JOIN c USING (cohort)
"""
