"""The five supply-chain analyses over the star schema and staging lines.

* ABC (Pareto) ranking of SKUs by revenue,
* slow movers over the last six months of data,
* monthly seasonality,
* country concentration of revenue,
* cancellation rates per product spelling.

The star's product dimension holds at most 5,000 rows however large the data
grows, so it is broadcast; the customer dimension grows with the data, so the
fact is first reduced to customer grain and the join is left to adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import is_cancelled, money_sum, month_name, percent, shift_months
from shopfloor.operators.ranking import add_cumulative_desc
from shopfloor.operators.topk import desc_then_keys, top_k
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, run_concurrently, write_table

CLASS_A = "A - Top 80%"
CLASS_B = "B - Next 15%"
CLASS_C = "C - Bottom 5%"


def year_key_revenue(fact: DataFrame, key: str) -> DataFrame:
    """Revenue per (year of sale, ``key``) over rows with a key; the year is
    null for undated sales.  Small, and the start of most reports."""
    return (fact.where(F.col(key).isNotNull())
            .groupBy(F.year("date_key").alias("year"), key)
            .agg(F.sum("revenue").alias("_rev")))


def key_revenue(star: tables.Star, key: str) -> DataFrame:
    """Revenue per ``key`` over rows with a key, from the star's shared
    per-(year, key) aggregate when it has one."""
    shared = star.shared.get(key)
    if shared is not None:
        return shared.groupBy(key).agg(F.sum("_rev").alias("_rev"))
    return star.fact.where(F.col(key).isNotNull()).groupBy(key) \
        .agg(F.sum("revenue").alias("_rev"))


def sku_revenue(star: tables.Star, by: list[str]) -> DataFrame:
    """Revenue per SKU (product attributes ``by``) over sales whose product
    key matches the dimension.  The fact is summed per product key first,
    so only one partial row per key and task reaches the join."""
    joined = key_revenue(star, "product_key").join(star.dim_product, "product_key")
    return joined.groupBy(*by).agg(money_sum("_rev").alias("total_revenue"))


def abc_classes(skus: DataFrame, a: float = 80, b: float = 95) -> DataFrame:
    """Add grand-total shares and the ABC class to per-SKU revenue.

    ``cumulative_pct`` covers every SKU whose revenue is at least this one's
    (ties share it), and the class uses that rounded share, so the SKU that
    crosses ``a`` is already class B.
    """
    cum = add_cumulative_desc(skus, "total_revenue", "_cum")
    grand = cum.agg(F.sum("total_revenue").alias("_grand"))
    # One-row table of the grand total.
    out = cum.crossJoin(F.broadcast(grand))
    cum_pct = percent(F.col("_cum"), F.col("_grand"))
    out = out.withColumn("pct_of_total", percent(F.col("total_revenue"), F.col("_grand"))) \
        .withColumn("cumulative_pct", cum_pct)
    cls = (F.when(F.col("cumulative_pct") <= a, CLASS_A)
           .when(F.col("cumulative_pct") <= b, CLASS_B).otherwise(CLASS_C))
    return out.withColumn("abc_class", cls).drop("_cum", "_grand")


def abc_analysis(star: tables.Star, a: float = 80, b: float = 95, limit: int = 50) -> DataFrame:
    """Pareto ranking: the ``limit`` SKUs with the most revenue, with share,
    cumulative share and class computed over all SKUs."""
    classed = abc_classes(sku_revenue(star, ["stock_code", "description"]), a, b)
    top = top_k(classed, limit, desc_then_keys("total_revenue", ["stock_code", "description"]))
    return top.select("stock_code", "description", "total_revenue", "pct_of_total",
                      "cumulative_pct", "abc_class")


def slow_movers(star: tables.Star, months: int = 6, limit: int = 30) -> DataFrame:
    """The ``limit`` products with the lowest quantity sold since the window
    start: ``months`` before the latest sale date, with day overflow rolling
    forward.  Products with no sale in the window do not appear."""
    fact = star.fact
    # One scalar subquery: the window start computed from the latest date.
    start = fact.select(shift_months(F.max("date_key"), -months)).scalar()
    recent = fact.where(F.col("date_key") >= start)
    joined = recent.join(star.dim_product, "product_key")
    per_sku = (joined.groupBy("stock_code", "description", "category_bucket")
               .agg(F.sum("quantity").alias("total_qty_sold"),
                    F.count_distinct("invoice").alias("num_orders"),
                    F.sum("revenue").alias("total_revenue"))
               .where(F.col("total_qty_sold") > 0))
    order = [F.col("total_qty_sold").asc()] + [F.col(c).asc_nulls_last() for c in
                                               ["stock_code", "description", "category_bucket"]]
    return top_k(per_sku, limit, order)


def monthly_seasonality(fact: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month of sales with a date."""
    dated = fact.where(F.col("date_key").isNotNull())
    per_month = (dated.groupBy(F.year("date_key").alias("year"),
                               F.month("date_key").alias("month_number"))
                 .agg(F.count_distinct("invoice").alias("num_orders"),
                      F.sum("quantity").alias("total_qty"),
                      F.sum("revenue").alias("total_revenue")))
    name = month_name(F.make_date("year", "month_number", F.lit(1)))
    return per_month.select("year", "month_number", name.alias("month_name"),
                            "num_orders", "total_qty", "total_revenue") \
        .orderBy("year", "month_number")


def country_concentration(star: tables.Star, limit: int = 20) -> DataFrame:
    """Countries by revenue with customers, orders and share of all revenue.

    A customer's sales all count for the dimension's country.  The fact is
    first reduced to (customer, invoice) grain, which is all the distinct
    counts need, before joining the customer dimension.
    """
    per_inv = (star.fact.groupBy("customer_key", "invoice")
               .agg(F.sum("revenue").alias("_rev")))
    joined = per_inv.join(star.dim_customer.select("customer_key", "customer_id", "country"),
                          "customer_key")
    per_country = joined.groupBy("country").agg(
        F.count_distinct("customer_id").alias("num_customers"),
        F.count_distinct("invoice").alias("num_orders"),
        money_sum("_rev").alias("total_revenue"))
    return with_share_and_top(per_country, limit)


def with_share_and_top(per_country: DataFrame, limit: int) -> DataFrame:
    grand = per_country.agg(F.sum("total_revenue").alias("_grand"))
    # One-row table of the grand total.
    shared = per_country.crossJoin(F.broadcast(grand)).withColumn(
        "pct_of_total_revenue", percent(F.col("total_revenue"), F.col("_grand")))
    top = top_k(shared, limit, desc_then_keys("total_revenue", ["country"]))
    return top.select("country", "num_customers", "num_orders", "total_revenue",
                      "pct_of_total_revenue")


def cancellation_by_product(stg: DataFrame, min_lines: int = 10, limit: int = 30) -> DataFrame:
    """Product spellings (stock code, raw description) with the highest share
    of cancelled raw lines, among spellings with at least ``min_lines``."""
    flag = is_cancelled("invoice")
    per_spelling = (stg.where(F.col("stock_code").isNotNull())
                    .groupBy("stock_code", "description")
                    .agg(F.count(F.lit(1)).alias("total_lines"),
                         F.count(F.when(flag, 1)).alias("cancelled_lines"),
                         F.count(F.when(~flag, 1)).alias("completed_lines"))
                    .where(F.col("total_lines") >= min_lines))
    rated = per_spelling.withColumn(
        "cancellation_rate_pct", percent(F.col("cancelled_lines"), F.col("total_lines"), scale=0))
    return top_k(rated, limit, desc_then_keys("cancellation_rate_pct",
                                              ["stock_code", "description"]))


def product_return_rate(stg: DataFrame) -> DataFrame:
    """Per stock code: units sold on clean lines, units given back on
    cancelled lines (negative quantities), and the returned share of sold
    units (2 decimals).  Only codes with sold units appear.  Lines are
    matched per code, not to the invoice a cancellation reverses, which the
    staging lines do not record."""
    from shopfloor.plans.cleaning import is_clean
    flag = is_cancelled("invoice")
    per_code = (stg.where(F.col("stock_code").isNotNull()).groupBy("stock_code")
                .agg(F.sum(F.when(is_clean(), F.col("quantity"))).alias("sold_units"),
                     F.coalesce(F.sum(F.when(flag & (F.col("quantity") < 0), -F.col("quantity"))),
                                F.lit(0)).alias("returned_units"))
                .where(F.col("sold_units") > 0))
    return per_code.withColumn("return_rate_pct",
                               percent(F.col("returned_units"), F.col("sold_units"), scale=0))


# --- jobs -----------------------------------------------------------------

def store_analysis(df: DataFrame, path: str) -> DataFrame:
    """Store an analysis result (replacing an earlier one) and read it back."""
    write_table(df.coalesce(1), path)
    return df.sparkSession.read.parquet(path)


def _stored(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    return store_analysis(df, out or output_root(spark, name))


def store_analyses(star: tables.Star, stg: DataFrame, root: str) -> dict[str, str]:
    """Run the five analyses and store each under ``root``; returns paths."""
    results = {
        "abc_analysis": abc_analysis(star),
        "slow_movers": slow_movers(star),
        "monthly_seasonality": monthly_seasonality(star.fact),
        "country_concentration": country_concentration(star),
        "cancellation_by_product": cancellation_by_product(stg),
    }
    paths = {name: f"{root.rstrip('/')}/{name}" for name in results}

    def store(df: DataFrame, path: str):
        return lambda: write_table(df.coalesce(1), path)

    run_concurrently({name: store(df, paths[name]) for name, df in results.items()})
    return paths


def abc_analysis_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(spark, abc_analysis(tables.Star.load(spark, root)), "abc_analysis", out)


def slow_movers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(spark, slow_movers(tables.Star.load(spark, root)), "slow_movers", out)


def monthly_seasonality_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    fact = tables.read(spark, root, tables.FACT)
    return _stored(spark, monthly_seasonality(fact), "monthly_seasonality", out) \
        .orderBy("year", "month_number")


def country_concentration_job(spark: SparkSession, root: str,
                              out: str | None = None) -> DataFrame:
    return _stored(spark, country_concentration(tables.Star.load(spark, root)),
                   "country_concentration", out)


def product_return_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Returned share of sold units per stock code, from the raw lines."""
    return product_return_rate(tables.read(spark, root, tables.RAW_LINES))


def cancellation_by_product_job(spark: SparkSession, root: str,
                                out: str | None = None) -> DataFrame:
    stg = tables.read(spark, root, tables.RAW_LINES)
    return _stored(spark, cancellation_by_product(stg), "cancellation_by_product", out)


# --- reference SQL (DuckDB) -------------------------------------------------

def duck_percent(num: str, den: str, digits: int = 2, scale: int = 2) -> str:
    """Exact half-up percentage in DuckDB, matching ``functions.percent``."""
    unit = 10 ** scale
    n = f"CAST(({num}) * {unit} AS HUGEINT)"
    d = f"CAST(({den}) * {unit} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((({2 * 100 * 10 ** digits}) * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
            f"::DOUBLE / {10 ** digits}")


def _duck_abc(source: str, keys: str) -> str:
    return f"""
s AS (SELECT {keys}, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS total_revenue
      FROM {source} GROUP BY ALL),
w AS (SELECT *, sum(total_revenue) OVER (ORDER BY total_revenue DESC) AS cum,
             sum(total_revenue) OVER () AS grand FROM s),
abc AS (SELECT *, {duck_percent('total_revenue', 'grand')} AS pct_of_total,
               {duck_percent('cum', 'grand')} AS cumulative_pct FROM w),
classed AS (SELECT *, CASE WHEN cumulative_pct <= 80 THEN 'A - Top 80%'
                          WHEN cumulative_pct <= 95 THEN 'B - Next 15%'
                          ELSE 'C - Bottom 5%' END AS abc_class FROM abc)"""


_FACT_PRODUCT = "wh_fact_sales f JOIN wh_dim_product p ON f.product_key = p.product_key"

ABC_ANALYSIS_SQL = f"""
WITH {_duck_abc(_FACT_PRODUCT, 'p.stock_code, p.description')}
SELECT stock_code, description, total_revenue, pct_of_total, cumulative_pct, abc_class
FROM classed
ORDER BY total_revenue DESC, stock_code ASC NULLS LAST, description ASC NULLS LAST
LIMIT 50
"""

SLOW_MOVERS_SQL = """
WITH l AS (SELECT max(date_key) AS d FROM wh_fact_sales),
st AS (SELECT (date_trunc('month', d) - INTERVAL 6 MONTH)::DATE
              + CAST(day(d) - 1 AS INTEGER) AS s FROM l)
SELECT p.stock_code, p.description, p.category_bucket,
       CAST(sum(f.quantity) AS BIGINT) AS total_qty_sold,
       CAST(count(DISTINCT f.invoice) AS BIGINT) AS num_orders,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS total_revenue
FROM wh_fact_sales f JOIN wh_dim_product p ON f.product_key = p.product_key
WHERE f.date_key >= (SELECT s FROM st)
GROUP BY ALL HAVING sum(f.quantity) > 0
ORDER BY total_qty_sold, stock_code ASC NULLS LAST, description ASC NULLS LAST,
         category_bucket ASC NULLS LAST
LIMIT 30
"""

MONTHLY_SEASONALITY_SQL = """
SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month_number,
       strftime(min(date_key), '%B') AS month_name,
       CAST(count(DISTINCT invoice) AS BIGINT) AS num_orders,
       CAST(sum(quantity) AS BIGINT) AS total_qty,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM wh_fact_sales WHERE date_key IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

COUNTRY_CONCENTRATION_SQL = f"""
WITH c AS (
  SELECT d.country, CAST(count(DISTINCT d.customer_id) AS BIGINT) AS num_customers,
         CAST(count(DISTINCT f.invoice) AS BIGINT) AS num_orders,
         CAST(sum(f.revenue) AS DECIMAL(28,2)) AS total_revenue
  FROM wh_fact_sales f JOIN wh_dim_customer d ON f.customer_key = d.customer_key
  GROUP BY d.country),
g AS (SELECT *, sum(total_revenue) OVER () AS grand FROM c)
SELECT country, num_customers, num_orders, total_revenue,
       {duck_percent('total_revenue', 'grand')} AS pct_of_total_revenue
FROM g ORDER BY total_revenue DESC, country ASC NULLS LAST LIMIT 20
"""

PRODUCT_RETURN_RATE_SQL = f"""
WITH g AS (
  SELECT stock_code,
         CAST(sum(quantity) FILTER (WHERE invoice IS NOT NULL
              AND substr(invoice, 1, 1) NOT IN ('C', 'c') AND customer_id IS NOT NULL
              AND quantity > 0 AND price > 0) AS BIGINT) AS sold_units,
         CAST(coalesce(sum(-quantity) FILTER (WHERE substr(invoice, 1, 1) IN ('C', 'c')
              AND quantity < 0), 0) AS BIGINT) AS returned_units
  FROM retail_lines WHERE stock_code IS NOT NULL GROUP BY 1)
SELECT *, {duck_percent('returned_units', 'sold_units', scale=0)} AS return_rate_pct
FROM g WHERE sold_units > 0
"""

CANCELLATION_BY_PRODUCT_SQL = f"""
WITH g AS (
  SELECT stock_code, description, CAST(count(*) AS BIGINT) AS total_lines,
         CAST(count(*) FILTER (WHERE substr(invoice, 1, 1) IN ('C', 'c')) AS BIGINT)
           AS cancelled_lines,
         CAST(count(*) FILTER (WHERE invoice IS NOT NULL
                               AND substr(invoice, 1, 1) NOT IN ('C', 'c')) AS BIGINT)
           AS completed_lines
  FROM retail_lines WHERE stock_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 10)
SELECT *, {duck_percent('cancelled_lines', 'total_lines', scale=0)} AS cancellation_rate_pct
FROM g ORDER BY cancellation_rate_pct DESC, stock_code ASC NULLS LAST,
                description ASC NULLS LAST
LIMIT 30
"""
