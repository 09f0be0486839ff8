"""Raw lines that must not count twice: lines sent again and cancelled sales."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import is_cancelled, parse_date
from shopfloor.plans import cleaning
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table

log = logging.getLogger("shopfloor")


def drop_resent_lines(stg: DataFrame) -> DataFrame:
    """The raw lines without those that another extract has sent again.

    Equal lines in one extract are separate lines, so each distinct line stays as
    often as in the extract that holds most copies of it.  Nulls compare equal.
    Lines are moved once, to where all their copies are; both counts are made there.
    """
    copies = stg.repartition(*tables.LINE_COLUMNS).groupBy(*tables.LINE_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return (copies.groupBy(*tables.LINE_COLUMNS).agg(F.max("_n").alias("_n"))
            .select(*tables.LINE_COLUMNS, F.explode(F.sequence(F.lit(1), "_n")).alias("_copy"))
            .drop("_copy"))


def cancellation_match(stg: DataFrame) -> DataFrame:
    """Every cancelled line with the sale it most likely cancels.

    That is the customer's latest clean sale of the product, on or before the day
    of the cancellation, of at least the units given back; of several on that day,
    the one with the largest invoice number.  Without such a sale, or without a
    customer, product, readable date or units given back, the sale is null.

    A customer's sales of a product are first reduced to the largest quantity of
    each day.  So a hot product of a frequent customer has one entry per calendar
    day to search, and lines only meet the sales of the day that was found.
    """
    keys = ["customer_id", "stock_code"]
    cancelled = stg.where(is_cancelled("invoice")).select(
        "invoice", "stock_code", "customer_id", "quantity", parse_date("invoice_date").alias("cancel_date"))
    sales = (cleaning.clean_sales(stg).where("invoice_date IS NOT NULL AND stock_code IS NOT NULL")
             .groupBy(*keys, F.col("invoice_date").alias("sale_date"), F.col("quantity").alias("sold"))
             .agg(F.max("invoice").alias("sale_invoice")))
    days = (sales.groupBy(*keys, "sale_date").agg(F.max("sold").alias("sold"))
            .groupBy(*keys).agg(F.collect_list(F.struct("sale_date", "sold")).alias("days")))
    wanted = cancelled.where("quantity < 0 AND cancel_date IS NOT NULL").select(
        *keys, "quantity", "cancel_date").distinct()
    fits = F.filter("days", lambda d: (d["sale_date"] <= F.col("cancel_date"))
                    & (d["sold"] + F.col("quantity") >= 0))
    found = (wanted.join(days, keys).withColumn("sale_date", F.array_max(fits)["sale_date"])
             .join(sales, [*keys, "sale_date"]).where("sold + quantity >= 0")
             .groupBy(*keys, "quantity", "cancel_date", "sale_date")
             .agg(F.max("sale_invoice").alias("sale_invoice")))
    return cancelled.join(found, [*keys, "quantity", "cancel_date"], "left").select(
        "invoice", "stock_code", "customer_id", "quantity", "cancel_date", "sale_invoice", "sale_date")


# --- jobs -----------------------------------------------------------------

def drop_resent_lines_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the raw lines without resent ones, and report how many were removed."""
    stg, out = tables.read(spark, root, tables.RAW_LINES), out or output_root(spark, "stg_unique")
    write_table(drop_resent_lines(stg), out)
    stored = spark.read.parquet(out)
    log.info("resent lines removed: %d", stg.count() - stored.count())
    return stored


def cancellation_match_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_match(tables.read(spark, root, tables.RAW_LINES))


# --- reference SQL (DuckDB) -------------------------------------------------

_LINE = ", ".join(tables.LINE_COLUMNS)

DROP_RESENT_LINES_SQL = f"""
SELECT {_LINE} FROM (
  SELECT DISTINCT {_LINE}, row_number() OVER (PARTITION BY {_LINE}, source_file) AS copy
  FROM retail_lines)
"""

CANCELLATION_MATCH_SQL = f"""
WITH s AS ({cleaning.CLEAN_SALES_SQL}),
c AS (SELECT row_number() OVER () AS line, invoice, stock_code, customer_id, quantity,
             {cleaning.DUCK_PARSE_DATE.format('invoice_date')} AS cancel_date
      FROM retail_lines WHERE {cleaning.DUCK_CANCELLED}),
m AS (SELECT c.*, s.invoice AS sale_invoice, s.invoice_date AS sale_date,
             row_number() OVER (PARTITION BY line
                                ORDER BY s.invoice_date DESC NULLS LAST, s.invoice DESC) AS place
      FROM c LEFT JOIN s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
        AND s.invoice_date <= c.cancel_date AND c.quantity < 0 AND s.quantity >= -c.quantity)
SELECT invoice, stock_code, customer_id, quantity, cancel_date, sale_invoice, sale_date
FROM m WHERE place = 1
"""
