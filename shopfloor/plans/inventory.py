"""ABC-XYZ inventory classes: revenue weight (ABC) against demand
variability (XYZ).

XYZ uses the coefficient of variation (CV) of each SKU's monthly quantity
over every calendar month in the data, months without a sale counting as
zero.  The CV comes from three sums per SKU (months, units, squared monthly
units) and the number of months in the data, so no SKU-by-month grid is ever
built.  The class thresholds are tested in exact integer arithmetic:
CV <= t  <=>  (M * sum(q^2) - sum(q)^2) <= t^2 * sum(q)^2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.analyses import abc_classes, duck_percent, sku_revenue
from shopfloor.sources import tables

# XYZ thresholds on the coefficient of variation, as (numerator, denominator)
# so the tests stay exact: X up to 1/2, Y up to 1, Z above.
X_LIMIT = (1, 2)
Y_LIMIT = (1, 1)


def _within(spread: Column, total_sq: Column, limit: tuple[int, int]) -> Column:
    num, den = limit
    return spread * (den * den) <= total_sq * (num * num)


def abc_xyz_classes(star: tables.Star) -> DataFrame:
    """Per SKU (stock code; null is one SKU): revenue and ABC class as in the
    ABC summary, months with sales, units, demand CV (4 decimals) and XYZ
    class.  SKUs with no dated sale have no CV and no XYZ class."""
    classed = abc_classes(sku_revenue(star, ["stock_code"])) \
        .select("stock_code", "total_revenue", "abc_class")
    dated = (star.fact.where(F.col("date_key").isNotNull() & F.col("product_key").isNotNull())
             .join(star.dim_product.select("product_key", "stock_code"), "product_key"))
    monthly = dated.groupBy("stock_code", F.trunc("date_key", "MM").alias("month")) \
        .agg(F.sum("quantity").cast("decimal(38,0)").alias("q"))
    months = monthly.agg(F.count_distinct("month").alias("_m"))
    per_sku = monthly.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("months_sold"),
        F.sum("q").alias("_sq"),
        F.sum(F.col("q") * F.col("q")).alias("_sq2"))
    # One-row table holding the number of months in the data.
    per_sku = per_sku.crossJoin(F.broadcast(months))
    spread = F.col("_m").cast("decimal(38,0)") * F.col("_sq2") - F.col("_sq") * F.col("_sq")
    total_sq = F.col("_sq") * F.col("_sq")
    cv = F.round(F.sqrt(spread.cast("double") / total_sq.cast("double")), 4)
    xyz = (F.when(_within(spread, total_sq, X_LIMIT), "X")
           .when(_within(spread, total_sq, Y_LIMIT), "Y").otherwise("Z"))
    demand = per_sku.select("stock_code", "months_sold", F.col("_sq").cast("long").alias("total_qty"),
                            cv.alias("demand_cv"), xyz.alias("xyz_class"))
    out = classed.join(demand, classed["stock_code"].eqNullSafe(demand["stock_code"]), "left") \
        .select(classed["stock_code"], "total_revenue", "abc_class", "months_sold",
                "total_qty", "demand_cv", "xyz_class")
    return out


def abc_xyz_classes_job(spark: SparkSession, root: str) -> DataFrame:
    return abc_xyz_classes(tables.Star.load(spark, root))


# --- reference SQL (DuckDB) -------------------------------------------------

ABC_XYZ_CLASSES_SQL = f"""
WITH fp AS (SELECT f.*, p.stock_code FROM wh_fact_sales f
            JOIN wh_dim_product p ON f.product_key = p.product_key),
s AS (SELECT stock_code, sum(revenue) AS total_revenue FROM fp GROUP BY 1),
w AS (SELECT *, sum(total_revenue) OVER (ORDER BY total_revenue DESC) AS cum,
             sum(total_revenue) OVER () AS grand FROM s),
abc AS (SELECT stock_code, CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue,
               CASE WHEN {duck_percent('cum', 'grand')} <= 80 THEN 'A - Top 80%'
                    WHEN {duck_percent('cum', 'grand')} <= 95 THEN 'B - Next 15%'
                    ELSE 'C - Bottom 5%' END AS abc_class FROM w),
mq AS (SELECT stock_code, date_trunc('month', date_key) AS month,
              CAST(sum(quantity) AS HUGEINT) AS q
       FROM fp WHERE date_key IS NOT NULL GROUP BY 1, 2),
m AS (SELECT count(DISTINCT month) AS mm FROM mq),
d AS (SELECT stock_code, count(*) AS months_sold, sum(q) AS sq, sum(q * q) AS sq2
      FROM mq GROUP BY 1),
x AS (SELECT d.*, m.mm * d.sq2 - d.sq * d.sq AS spread, d.sq * d.sq AS total_sq FROM d, m)
SELECT abc.stock_code, abc.total_revenue, abc.abc_class,
       CAST(x.months_sold AS BIGINT) AS months_sold, CAST(x.sq AS BIGINT) AS total_qty,
       round(sqrt(CAST(x.spread AS DOUBLE) / CAST(x.total_sq AS DOUBLE)), 4) AS demand_cv,
       CASE WHEN x.sq IS NULL THEN NULL
            WHEN x.spread * 4 <= x.total_sq THEN 'X'
            WHEN x.spread <= x.total_sq THEN 'Y' ELSE 'Z' END AS xyz_class
FROM abc LEFT JOIN x ON abc.stock_code IS NOT DISTINCT FROM x.stock_code
"""
