"""End-to-end refresh and ad-hoc SQL over the stored tables.

``end_to_end_refresh`` is the nightly entry point: load the current export
files into staging, rebuild the star schema in full from staging, and store
the five analyses computed on the star just built.

``register_views`` exposes stored tables under their names so analysts and
BI tools can query them with Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans import analyses, staging, warehouse
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root

# Tables exposed to ad-hoc SQL, under their stored names.
VIEW_TABLES = [tables.RAW_LINES, tables.FACT, tables.DIM_PRODUCT, tables.DIM_CUSTOMER]

# A typical ad-hoc question: revenue, orders and customers by customer
# segment and product category, over the whole star.
EXAMPLE_SQL = """
SELECT c.customer_segment, p.category_bucket,
       sum(f.revenue) AS revenue,
       count(DISTINCT f.invoice) AS orders,
       count(DISTINCT f.customer_key) AS customers
FROM wh_fact_sales f
JOIN wh_dim_product p ON f.product_key = p.product_key
JOIN wh_dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_segment, p.category_bucket
"""


def end_to_end_refresh(exports: DataFrame, root: str) -> DataFrame:
    """Load staging from the latest deliveries, rebuild the star from it,
    store the five analyses, and return each stored table's row count."""
    spark = exports.sparkSession
    root = root.rstrip("/")
    stg = staging.load_staging(exports, f"{root}/stg_retail")
    star_paths = warehouse.store_star(stg, f"{root}/warehouse")
    stored_star = {n: warehouse.read_stored(spark, n, p) for n, p in star_paths.items()}
    star = tables.Star(stored_star["fact_sales"], stored_star["dim_product"],
                       stored_star["dim_customer"])
    analysis_paths = analyses.store_analyses(star, stg, f"{root}/analyses")
    stored = {"stg_retail": stg,
              **stored_star,
              **{n: spark.read.parquet(p) for n, p in analysis_paths.items()}}
    return warehouse.row_counts(stored)


def register_views(spark: SparkSession, root: str, names=VIEW_TABLES) -> list[str]:
    """Register each stored table as a temporary view under its own name."""
    for name in names:
        tables.read(spark, root, name).createOrReplaceTempView(name)
    return list(names)


def run_sql(spark: SparkSession, root: str, sql: str = EXAMPLE_SQL) -> DataFrame:
    register_views(spark, root)
    return spark.sql(sql)


# --- jobs -----------------------------------------------------------------

def end_to_end_refresh_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_root(spark, "refresh")
    counts = end_to_end_refresh(tables.read(spark, root, tables.EXPORTS), out)
    return spark.createDataFrame(counts.collect(), counts.schema)


def sql_over_views_job(spark: SparkSession, root: str, sql: str = EXAMPLE_SQL) -> DataFrame:
    """Register the stored tables as views and run an ad-hoc SQL query."""
    return run_sql(spark, root, sql)


# --- reference SQL (DuckDB) -------------------------------------------------

SQL_OVER_VIEWS_SQL = """
SELECT c.customer_segment, p.category_bucket,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT f.invoice) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM wh_fact_sales f
JOIN wh_dim_product p ON f.product_key = p.product_key
JOIN wh_dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_segment, p.category_bucket
"""
