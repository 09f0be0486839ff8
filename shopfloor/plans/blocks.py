"""Reports that expose one building block each over the stored tables:
cancellation flags, date parsing and arithmetic, week numbers, keyword
categories, most frequent descriptions, surrogate keys, spend deciles,
running totals and shares of total.  They let a data team inspect exactly
what each rule does to its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import (is_cancelled, keyword_category, parse_date,
                                 shift_months, week_number)
from shopfloor.operators.ranking import (add_cumulative_desc, add_ntile, add_row_number,
                                         add_share, most_frequent)
from shopfloor.plans.analyses import duck_percent
from shopfloor.plans.warehouse import DUCK_CATEGORY, SEGMENT_TILES, segment_of
from shopfloor.sources import tables


def cancellation_flags(stg: DataFrame) -> DataFrame:
    return stg.select("invoice").distinct().select("invoice",
                                                   is_cancelled("invoice").alias("is_cancelled"))


def parsed_dates(stg: DataFrame) -> DataFrame:
    return stg.select("invoice_date").distinct() \
        .select("invoice_date", parse_date("invoice_date").alias("invoice_day"))


def shifted_dates(fact: DataFrame, months: int = -6) -> DataFrame:
    days = fact.select("date_key").where(F.col("date_key").isNotNull()).distinct()
    return days.select("date_key", shift_months("date_key", months).alias("shifted_date"))


def week_numbers(fact: DataFrame) -> DataFrame:
    days = fact.select("date_key").where(F.col("date_key").isNotNull()).distinct()
    return days.select("date_key", week_number("date_key").alias("week_number"))


def description_categories(stg: DataFrame) -> DataFrame:
    return stg.select("description").distinct() \
        .select("description", keyword_category("description").alias("category_bucket"))


def usual_descriptions(stg: DataFrame) -> DataFrame:
    """Per stock code (null is one code), the description on most raw lines."""
    return most_frequent(stg, ["stock_code"], "description", count_name="line_count")


def stock_code_keys(stg: DataFrame) -> DataFrame:
    """Gapless keys 1..N for the distinct stock codes, binary order, null first."""
    codes = stg.select("stock_code").distinct()
    return add_row_number(codes, [F.col("stock_code").asc_nulls_first()], "product_key") \
        .select("stock_code", "product_key")


def spend_deciles(fact: DataFrame, tiles: int = SEGMENT_TILES) -> DataFrame:
    """Lifetime spend per customer key, its equal-count decile by
    (spend, key) and the segment the decile implies."""
    spend = fact.groupBy("customer_key").agg(F.sum("revenue").alias("total_spend"))
    tiled = add_ntile(spend, ["total_spend", "customer_key"], tiles, "decile")
    return tiled.select("customer_key", "total_spend", "decile",
                        segment_of("decile").alias("customer_segment"))


def product_running_total(fact: DataFrame) -> DataFrame:
    per = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
           .agg(F.sum("revenue").alias("revenue")))
    return add_cumulative_desc(per, "revenue", "cumulative_revenue") \
        .withColumn("cumulative_revenue", F.col("cumulative_revenue").cast("decimal(28,2)"))


def customer_share(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("customer_key").agg(F.sum("revenue").alias("revenue"))
    return add_share(per, "revenue", "pct_of_total")


# --- jobs -----------------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, tables.RAW_LINES)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, tables.FACT)


def cancellation_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw invoice number with its cancellation flag."""
    return cancellation_flags(_raw(spark, root))


def parse_date_job(spark: SparkSession, root: str) -> DataFrame:
    return parsed_dates(_raw(spark, root))


def shift_months_job(spark: SparkSession, root: str) -> DataFrame:
    return shifted_dates(_fact(spark, root))


def week_number_job(spark: SparkSession, root: str) -> DataFrame:
    return week_numbers(_fact(spark, root))


def keyword_category_job(spark: SparkSession, root: str) -> DataFrame:
    return description_categories(_raw(spark, root))


def most_frequent_job(spark: SparkSession, root: str) -> DataFrame:
    return usual_descriptions(_raw(spark, root))


def surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Gapless keys 1..N for the distinct raw stock codes."""
    return stock_code_keys(_raw(spark, root))


def spend_deciles_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_deciles(_fact(spark, root))


def running_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Descending running total of revenue per product key; ties share it."""
    return product_running_total(_fact(spark, root))


def share_of_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Each customer key's revenue and rounded share of all revenue."""
    return customer_share(_fact(spark, root))


# --- reference SQL (DuckDB) -------------------------------------------------

CANCELLATION_FLAG_SQL = """
SELECT invoice, substr(invoice, 1, 1) IN ('C', 'c') AS is_cancelled
FROM (SELECT DISTINCT invoice FROM retail_lines)
"""

PARSE_DATE_SQL = """
SELECT invoice_date,
       CASE WHEN regexp_matches(invoice_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(invoice_date, 1, 10) AS DATE) END AS invoice_day
FROM (SELECT DISTINCT invoice_date FROM retail_lines)
"""

SHIFT_MONTHS_SQL = """
SELECT date_key, (date_trunc('month', date_key) - INTERVAL 6 MONTH)::DATE
                 + CAST(day(date_key) - 1 AS INTEGER) AS shifted_date
FROM (SELECT DISTINCT date_key FROM wh_fact_sales WHERE date_key IS NOT NULL)
"""

WEEK_NUMBER_SQL = """
SELECT date_key, CAST(strftime(date_key, '%W') AS INTEGER) AS week_number
FROM (SELECT DISTINCT date_key FROM wh_fact_sales WHERE date_key IS NOT NULL)
"""

KEYWORD_CATEGORY_SQL = f"""
SELECT description, {DUCK_CATEGORY('description')} AS category_bucket
FROM (SELECT DISTINCT description FROM retail_lines)
"""

MOST_FREQUENT_SQL = """
SELECT stock_code, description, CAST(n AS BIGINT) AS line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_code
                               ORDER BY n DESC, description ASC NULLS LAST) AS rn
  FROM (SELECT stock_code, description, count(*) AS n FROM retail_lines GROUP BY ALL))
WHERE rn = 1
"""

SURROGATE_KEYS_SQL = """
SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code ASC NULLS FIRST) AS BIGINT)
       AS product_key
FROM (SELECT DISTINCT stock_code FROM retail_lines)
"""

SPEND_DECILES_SQL = """
WITH s AS (SELECT customer_key, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_spend
           FROM wh_fact_sales GROUP BY 1),
t AS (SELECT *, CAST(ntile(10) OVER (ORDER BY total_spend, customer_key) AS INTEGER) AS decile
      FROM s)
SELECT *, CASE WHEN decile >= 9 THEN 'High Value' WHEN decile >= 6 THEN 'Mid Value'
               ELSE 'Low Value' END AS customer_segment
FROM t
"""

RUNNING_TOTAL_SQL = """
WITH p AS (SELECT product_key, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
           FROM wh_fact_sales WHERE product_key IS NOT NULL GROUP BY 1)
SELECT product_key, revenue,
       CAST(sum(revenue) OVER (ORDER BY revenue DESC) AS DECIMAL(28,2)) AS cumulative_revenue
FROM p
"""

SHARE_OF_TOTAL_SQL = f"""
WITH c AS (SELECT customer_key, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
           FROM wh_fact_sales GROUP BY 1),
g AS (SELECT *, sum(revenue) OVER () AS grand FROM c)
SELECT customer_key, revenue, {duck_percent('revenue', 'grand')} AS pct_of_total FROM g
"""
