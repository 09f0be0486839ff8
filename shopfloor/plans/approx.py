"""Approximate variants of reports for very large fact tables.

Revenue stays exact; distinct counts come from mergeable sketches (exact when
small), and customer deciles come from approximate quantiles instead of a
global sort.  See ``shopfloor.operators.approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import percent
from shopfloor.operators.approx import (EXACT_BELOW, approx_ntile, estimate,
                                        exact_small_counts, sketch, union_estimate)
from shopfloor.operators.topk import desc_then_keys, top_k
from shopfloor.plans.warehouse import SEGMENT_TILES, segment_of
from shopfloor.sources import tables
from shopfloor.sources.storage import ensure_checkpoint_dir


def approx_yearly_kpis(fact: DataFrame) -> DataFrame:
    """Exact revenue and estimated distinct orders and customers per year."""
    dated = fact.where(F.col("date_key").isNotNull()).select(
        F.year("date_key").alias("year"), "invoice", "customer_key", "revenue")
    approx = dated.groupBy("year").agg(F.sum("revenue").alias("revenue"),
                                       sketch("invoice").alias("_si"),
                                       sketch("customer_key").alias("_sc"))
    approx = approx.select("year", "revenue", estimate("_si").alias("orders"),
                           estimate("_sc").alias("customers"))
    out = exact_small_counts(approx, dated, ["year"],
                             {"orders": "invoice", "customers": "customer_key"})
    return out.select("year", "revenue", "orders", "customers").orderBy("year")


def approx_country_concentration(star: tables.Star, limit: int = 20) -> DataFrame:
    """Country concentration with exact revenue and shares and estimated
    distinct customers and orders.

    The fact is reduced to one row per customer key carrying a sketch of its
    invoices; those rows join the customer dimension and the sketches are
    unioned per country.  No shuffle keyed by invoice happens.
    """
    per_cust = star.fact.groupBy("customer_key").agg(F.sum("revenue").alias("_rev"),
                                                     sketch("invoice").alias("_si"))
    joined = per_cust.join(star.dim_customer.select("customer_key", "customer_id", "country"),
                           "customer_key")
    per_country = joined.groupBy("country").agg(
        F.sum("_rev").cast("decimal(28,2)").alias("total_revenue"),
        union_estimate("_si").alias("num_orders"),
        F.hll_sketch_estimate(sketch("customer_id")).cast("long").alias("num_customers"))
    grand = per_country.agg(F.sum("total_revenue").alias("_grand"))
    # One-row table of the grand total.
    shared = per_country.crossJoin(F.broadcast(grand)).withColumn(
        "pct_of_total_revenue", percent(F.col("total_revenue"), F.col("_grand")))
    top = top_k(shared, limit, desc_then_keys("total_revenue", ["country"]))
    # Exact recount input: only the customers of countries whose estimate is
    # small, and only their fact rows.
    small = top.where(F.least("num_customers", "num_orders") < EXACT_BELOW) \
        .select(F.col("country").alias("_c"))
    customers = star.dim_customer.select("customer_key", "customer_id", "country") \
        .join(small, F.col("country").eqNullSafe(F.col("_c")), "left_semi")
    lines = star.fact.select("customer_key", "invoice").join(customers, "customer_key")
    exact = exact_small_counts(top, lines, ["country"],
                               {"num_customers": "customer_id", "num_orders": "invoice"})
    return exact.select("country", "num_customers", "num_orders", "total_revenue",
                        "pct_of_total_revenue")


def approx_customer_segments(fact: DataFrame, tiles: int = SEGMENT_TILES) -> DataFrame:
    """Exact lifetime spend per customer key, with deciles and segments from
    approximate quantiles along (spend, key)."""
    ensure_checkpoint_dir(fact.sparkSession)
    # Several aggregation passes read the per-customer table; materialise it
    # once in the checkpoint folder instead of re-aggregating the fact.
    spend = (fact.groupBy("customer_key").agg(F.sum("revenue").alias("total_spend"))
             .checkpoint(eager=True))
    tiled = approx_ntile(spend, "total_spend", "customer_key", tiles, "decile")
    return tiled.select("customer_key", "total_spend", "decile",
                        segment_of("decile").alias("customer_segment"))


# --- jobs -----------------------------------------------------------------

def approx_yearly_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_yearly_kpis(tables.read(spark, root, tables.FACT))


def approx_country_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_country_concentration(tables.Star.load(spark, root))


def approx_customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_customer_segments(tables.read(spark, root, tables.FACT))
