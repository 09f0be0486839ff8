"""Bring a stored star up to date with newly arrived extracts.

An extract is all raw lines loaded on one day (UTC).  A run cleans the extracts
that aren't loaded yet, gives their new products and customers the next free
keys and adds their sales to the fact; keys given earlier never change.  Main
countries, usual descriptions and the like can change with every extract, so
each run stores how often each value was used and derives the two dimensions
from the counts of all runs.

A run writes to a folder of its own and counts only once it is listed in the
log.  One that stopped half-way is ignored and its extracts are loaded by the
next.  Only one run may be at work at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import keyword_category, utc_date
from shopfloor.operators.ranking import add_ntile, add_row_number
from shopfloor.plans import cleaning
from shopfloor.plans.warehouse import DUCK_CATEGORY, SEGMENT_TILES, build_fact_sales, segment_of
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table

LOG = "loaded_runs"
# What each run stores of its own extracts.
ADDED = {
    "extracts": "load_day date",
    "fact_sales": ("date_key date, product_key bigint, customer_key bigint, invoice string, "
                   "quantity bigint, price decimal(12,3), revenue decimal(18,2)"),
    "product_keys": "stock_code string, product_key bigint",
    "customer_keys": "customer_id bigint, customer_key bigint",
    "descriptions": "stock_code string, description string, lines bigint",
    "countries": "customer_id bigint, country string, lines bigint, revenue decimal(28,2)",
}


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of the runs in the log, the oldest first."""
    try:
        log = spark.read.schema("run string, stored_at bigint").json(f"{root}/{LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.run for r in log.orderBy("stored_at").collect()]


def added(spark: SparkSession, runs: list[str], name: str) -> DataFrame:
    """One of the tables in ``ADDED``, from all of ``runs``."""
    if not runs:
        return spark.createDataFrame([], ADDED[name])
    return spark.read.schema(ADDED[name]).parquet(*(f"{run}/{name}" for run in runs))


def new_keys(lines: DataFrame, held: DataFrame, natural: str, key: str) -> DataFrame:
    """Keys for the values of ``natural`` that have none yet: the next free numbers,
    by first load day and value."""
    first = (lines.where(F.col(natural).isNotNull()).groupBy(natural)
             .agg(F.min("load_day").alias("load_day")).join(held, natural, "left_anti"))
    last = held.agg(F.max(key)).first()[0] or 0
    return add_row_number(first, ["load_day", natural], key).select(
        natural, (F.col(key) + last).alias(key))


def main_value(usage: DataFrame, key: str, value: str, **sums: str) -> DataFrame:
    """Each key's value with the most lines (null can win; ties to the smallest, null last)."""
    totals = usage.groupBy(key, value).agg(
        F.sum("lines").alias("lines"), *(F.sum(c).alias(name) for name, c in sums.items()))
    order = F.struct(-F.col("lines"), F.col(value).isNull(), value)
    return totals.groupBy(key).agg(F.min_by(F.struct(value), order).alias("best"),
                                   *(F.sum(name).alias(name) for name in sums)
                                   ).select(key, f"best.{value}", *sums)


def load_extracts(lines: DataFrame, root: str) -> bool:
    """Add the extracts in ``lines`` that the star at ``root`` doesn't hold yet.

    Returns whether there were any.  Extracts must arrive whole and in the order of
    their days; how they are split into runs makes no difference.
    """
    spark, root = lines.sparkSession, root.rstrip("/")
    runs, run = finished_runs(spark, root), f"{root}/run-{uuid.uuid4().hex[:12]}"
    dated = lines.withColumn("load_day", utc_date("loaded_at")).join(
        added(spark, runs, "extracts"), "load_day", "left_anti")
    write_table(dated.select("load_day").distinct(), f"{run}/extracts")
    if added(spark, [run], "extracts").isEmpty():
        return False
    write_table(cleaning.clean_sales(dated, extra=["load_day"]), f"{run}/lines")
    clean = spark.read.parquet(f"{run}/lines")

    for name, natural, key in [("product_keys", "stock_code", "product_key"),
                               ("customer_keys", "customer_id", "customer_key")]:
        write_table(new_keys(clean, added(spark, runs, name), natural, key), f"{run}/{name}")
    runs = [*runs, run]
    products, customers = (added(spark, runs, name) for name in ("product_keys", "customer_keys"))
    write_table(build_fact_sales(clean, products, customers), f"{run}/fact_sales", sort_within=["date_key"])

    write_table(clean.where("stock_code IS NOT NULL").groupBy("stock_code", "description")
                .agg(F.count("*").alias("lines")), f"{run}/descriptions")
    write_table(clean.groupBy("customer_id", "country").agg(
        F.count("*").alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")), f"{run}/countries")
    usual = main_value(added(spark, runs, "descriptions"), "stock_code", "description")
    write_table(usual.join(products, "stock_code").select(
        "product_key", "stock_code", "description",
        keyword_category("description").alias("category_bucket")), f"{run}/dim_product")
    spend = main_value(added(spark, runs, "countries"), "customer_id", "country", spend="revenue")
    tiled = add_ntile(spend, ["spend", "customer_id"], SEGMENT_TILES, "tile")
    write_table(tiled.join(customers, "customer_id").select(
        "customer_key", "customer_id", "country", segment_of("tile").alias("customer_segment")),
        f"{run}/dim_customer")

    spark.createDataFrame([(run, time.time_ns())], "run string, stored_at bigint").coalesce(1) \
        .write.mode("append").json(f"{root}/{LOG}")
    return True


def read_star(spark: SparkSession, root: str) -> tables.Star:
    """The star as of the last finished run; at least one must have finished."""
    runs = finished_runs(spark, root.rstrip("/"))
    return tables.Star(added(spark, runs, "fact_sales"),
                       *(spark.read.parquet(f"{runs[-1]}/{name}") for name in ("dim_product", "dim_customer")))


# --- jobs -----------------------------------------------------------------

def incremental_warehouse_load_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add newly arrived extracts to the stored star without changing its keys, and
    return the whole fact."""
    out = (out or output_root(spark, "incremental_star")).rstrip("/")
    load_extracts(tables.read(spark, root, tables.RAW_LINES), out)
    return added(spark, finished_runs(spark, out), "fact_sales")


# --- reference SQL (DuckDB) -------------------------------------------------

INCREMENTAL_FACT_SQL = f"""
WITH l AS (
  SELECT *, epoch_us(loaded_at) // 86400000000 AS load_day
  FROM retail_lines WHERE {cleaning.DUCK_CLEAN_FILTER}),
p AS (SELECT stock_code, row_number() OVER (ORDER BY min(load_day), stock_code) AS product_key
      FROM l WHERE stock_code IS NOT NULL GROUP BY stock_code),
c AS (SELECT customer_id, row_number() OVER (ORDER BY min(load_day), customer_id) AS customer_key
      FROM l GROUP BY customer_id)
SELECT {cleaning.DUCK_PARSE_DATE.format('invoice_date')} AS date_key, product_key, customer_key,
       invoice, quantity, price, CAST(round(quantity * price, 2) AS DECIMAL(18,2)) AS revenue
FROM l LEFT JOIN p USING (stock_code) LEFT JOIN c USING (customer_id)
"""

# Products of the incremental star, once every extract is loaded.
INCREMENTAL_PRODUCTS_SQL = f"""
WITH l AS (
  SELECT *, epoch_us(loaded_at) // 86400000000 AS load_day
  FROM retail_lines WHERE {cleaning.DUCK_CLEAN_FILTER} AND stock_code IS NOT NULL),
n AS (SELECT stock_code, description, count(*) AS n FROM l GROUP BY ALL),
k AS (SELECT stock_code, row_number() OVER (ORDER BY min(load_day), stock_code) AS product_key
      FROM l GROUP BY stock_code)
SELECT product_key, stock_code, description, {DUCK_CATEGORY('description')} AS category_bucket
FROM k JOIN n USING (stock_code)
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description ASC NULLS LAST) = 1
"""
