"""Stock levels at which products must be reordered, from the demand of the last year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table

YEAR = 365
DELIVERY = 28  # days from an order to its delivery
SERVICE = (95, 100)  # share of delivery periods that the stock should outlast


def reorder_points(fact: DataFrame, delivery: int = DELIVERY, service: tuple[int, int] = SERVICE) -> DataFrame:
    """Per product sold in the last 365 days of data, the stock that covers its demand in
    ``service`` of all delivery periods within them, and how far that is above the mean.

    Sales are summed per product and day first.  A day counts in every period that
    holds it, so no product has more rows than the year has periods, however much it sells.
    """
    sales = fact.where("date_key IS NOT NULL AND product_key IS NOT NULL")
    periods = YEAR - delivery + 1
    # Days and periods are numbered from 0; period k holds the days k to k + delivery - 1.
    last = sales.agg(F.max("date_key").alias("last"))
    days = (sales.join(F.broadcast(last), F.col("date_key") > F.date_sub("last", YEAR))
            .groupBy("product_key", (F.datediff("date_key", "last") + (YEAR - 1)).alias("day"))
            .agg(F.sum("quantity").alias("units")))
    sold = days.groupBy("product_key").agg(F.sum("units").alias("units_sold"))
    held = F.sequence(F.greatest(F.lit(0), F.col("day") - (delivery - 1)),
                      F.least(F.lit(periods - 1), F.col("day")))
    demand = (days.select("product_key", F.explode(held).alias("period"), "units")
              .groupBy("product_key", "period").agg(F.sum("units").alias("demand"))
              .groupBy("product_key").agg(F.collect_list("demand").alias("found"), F.sum("demand").alias("total")))
    covered = -(-periods * service[0] // service[1])
    ordered = F.array_sort(F.concat("found", F.array_repeat(F.lit(0).cast("bigint"), periods - F.size("found"))))
    points = demand.select("product_key", (F.col("total") / periods).alias("mean_demand"),
                           F.element_at(ordered, covered).alias("reorder_point"))
    return sold.join(points, "product_key").select(
        "product_key", "units_sold", "mean_demand", "reorder_point",
        (F.col("reorder_point") - F.col("mean_demand")).alias("safety_stock"))


def reorder_points_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every product's reorder point."""
    out = out or output_root(spark, "reorder_points")
    write_table(reorder_points(tables.read(spark, root, tables.FACT)), out)
    return spark.read.parquet(out)


# --- reference SQL (DuckDB) -------------------------------------------------

REORDER_POINTS_SQL = """
WITH s AS (SELECT * FROM wh_fact_sales WHERE date_key IS NOT NULL AND product_key IS NOT NULL),
y AS (SELECT product_key, date_key, sum(quantity) AS q FROM s
      WHERE date_key > (SELECT max(date_key) FROM s) - 365 GROUP BY 1, 2),
e AS (SELECT CAST((SELECT max(date_key) FROM s) - CAST(k AS INTEGER) AS DATE) AS last_day FROM range(338) AS t(k)),
d AS (SELECT p.product_key, e.last_day, coalesce(sum(y.q), 0) AS demand
      FROM (SELECT DISTINCT product_key FROM y) p CROSS JOIN e
      LEFT JOIN y ON y.product_key = p.product_key AND y.date_key BETWEEN e.last_day - 27 AND e.last_day
      GROUP BY 1, 2),
r AS (SELECT product_key, sum(demand)::DOUBLE / 338 AS mean_demand,
             list_sort(list(demand))[322]::BIGINT AS reorder_point FROM d GROUP BY 1)
SELECT product_key, (SELECT sum(q) FROM y WHERE y.product_key = r.product_key)::BIGINT AS units_sold,
       mean_demand, reorder_point, reorder_point - mean_demand AS safety_stock
FROM r
"""
