"""Why a category's revenue changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import money_sum
from shopfloor.sources import tables


def revenue_bridge(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per year and category, the revenue of the year before, the effects of new products,
    dropped products, units sold and prices, and the revenue of the year.

    Units count at the earlier year's average price, price changes at the later year's
    units.  Only years whose preceding year has sales too are compared.  Sales are summed
    per product and year before anything is joined.
    """
    sales = (fact.where("date_key IS NOT NULL").groupBy("product_key", F.year("date_key").alias("year"))
             .agg(F.sum("quantity").alias("q"), money_sum("revenue").alias("r"))
             .join(products.select("product_key", "category_bucket"), "product_key"))
    # Each year's sales stand once as the later and once as the earlier side of a comparison.
    side = lambda name, year: F.struct(F.lit(name).alias("side"), (F.col("year") + year).alias("compared"))
    sides = sales.select("product_key", "category_bucket", "q", "r",
                         F.inline(F.array(side("later", 0), side("earlier", 1))))
    both = sides.select("compared", "side").distinct().groupBy("compared").count().where("count = 2")
    value = lambda column, name: F.max(F.when(F.col("side") == name, F.col(column)))
    pairs = (sides.join(both.select("compared"), "compared").groupBy("compared", "category_bucket", "product_key")
             .agg(value("q", "earlier").alias("q0"), value("r", "earlier").alias("r0"),
                  value("q", "later").alias("q1"), value("r", "later").alias("r1")))
    money = lambda total: F.coalesce(money_sum(total), F.lit(0).cast("decimal(28,2)"))
    effect = lambda each: F.coalesce(F.round(F.sum(F.expr(each)), 2), F.lit(0.0))
    return pairs.groupBy(F.col("compared").alias("year"), "category_bucket").agg(
        money("r0").alias("revenue_before"), money("r1").alias("revenue_after"),
        money(F.when(F.col("r0").isNull(), F.col("r1"))).alias("new_products"),
        money(F.when(F.col("r1").isNull(), -F.col("r0"))).alias("dropped_products"),
        effect("(q1 - q0) * double(r0) / q0").alias("volume_effect"),
        effect("double(r1) - q1 * double(r0) / q0").alias("price_effect"))


def revenue_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_bridge(tables.read(spark, root, tables.FACT), tables.read(spark, root, tables.DIM_PRODUCT))


# --- reference SQL (DuckDB) -------------------------------------------------

REVENUE_BRIDGE_SQL = """
WITH s AS (SELECT CAST(year(date_key) AS INTEGER) AS y, category_bucket AS c, product_key AS p,
                  sum(quantity) AS q, sum(revenue) AS r
           FROM wh_fact_sales JOIN wh_dim_product USING (product_key) WHERE date_key IS NOT NULL GROUP BY ALL),
b AS (SELECT coalesce(n.y, o.y + 1) AS year, coalesce(n.c, o.c) AS category_bucket,
             o.q AS q0, o.r AS r0, n.q AS q1, n.r AS r1
      FROM s n FULL JOIN s o ON n.y = o.y + 1 AND n.p = o.p)
SELECT year, category_bucket, CAST(coalesce(sum(r0), 0) AS DECIMAL(28,2)) AS revenue_before,
       CAST(coalesce(sum(r1), 0) AS DECIMAL(28,2)) AS revenue_after,
       CAST(coalesce(sum(r1) FILTER (WHERE r0 IS NULL), 0) AS DECIMAL(28,2)) AS new_products,
       CAST(coalesce(-sum(r0) FILTER (WHERE r1 IS NULL), 0) AS DECIMAL(28,2)) AS dropped_products,
       coalesce(round(sum((q1 - q0) * r0::DOUBLE / q0), 2), 0) AS volume_effect,
       coalesce(round(sum(r1::DOUBLE - q1 * r0::DOUBLE / q0), 2), 0) AS price_effect
FROM b WHERE year IN (SELECT y FROM s) AND year - 1 IN (SELECT y FROM s) GROUP BY 1, 2
"""
