"""Which customers are active, for how long, and when they lapse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.money import money_sum
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table

PERIODS = [1, 7, 30, 365]


def rolling_active_customers(fact: DataFrame, periods: list[int] = PERIODS) -> DataFrame:
    """Different customers of the last N days, for every date with sales and every N.

    Distinct counts of days don't add up, but arrivals and departures do.  A customer
    enters a period on a day with a sale, unless still in it from the one before, and
    leaves N days after the last sale.  So each customer's days give a few changes per
    period, which are summed by date and then along the calendar.
    """
    days = fact.where("date_key IS NOT NULL").select("customer_key", "date_key").distinct()
    own = Window.partitionBy("customer_key").orderBy("date_key")
    changes = days.withColumn("next", F.lead("date_key").over(own)).select(F.explode(F.array(
        F.struct("date_key", F.lit(1).alias("sales"), *(F.lit(1).alias(f"n{n}") for n in periods)),
        *(F.struct(F.least(F.date_add("date_key", n), F.coalesce("next", F.date_add("date_key", n))).alias("date_key"),
                   F.lit(0).alias("sales"), *(F.lit(-int(n == m)).alias(f"n{m}") for m in periods))
          for n in periods))).alias("c")).select("c.*")
    by_date = changes.groupBy("date_key").agg(F.max("sales").alias("sales"), *(F.sum(f"n{n}").alias(f"n{n}") for n in periods))
    calendar = Window.orderBy("date_key")  # one row per calendar day
    return (by_date.select("date_key", "sales", *(F.sum(f"n{n}").over(calendar).alias(f"customers_{n}_days")
                                                  for n in periods))
            .where("sales = 1").drop("sales"))


def daily_customers(star: tables.Star) -> DataFrame:
    """The different customers of each day, category and country.

    It answers how many customers any period and selection had, exactly, by a distinct
    count over a table much smaller than the sales.  Sales without a product or
    customer row have a null category or country.
    """
    sales = star.fact.where("date_key IS NOT NULL").select("date_key", "product_key", "customer_key").distinct()
    return (sales.join(star.dim_product.select("product_key", "category_bucket"), "product_key", "left")
            .join(star.dim_customer.select("customer_key", "country"), "customer_key", "left")
            .select("date_key", "category_bucket", "country", "customer_key").distinct())


def count_customers(daily: DataFrame, first: str, last: str, **selection: str) -> int:
    """Different customers from ``first`` to ``last`` (dates), where the given columns
    of the daily summary have the given values."""
    chosen = daily.where(F.col("date_key").between(first, last))
    for column, value in selection.items():
        chosen = chosen.where(F.col(column) == value)
    return chosen.select("customer_key").distinct().count()


def rolling_active_customers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the daily summary and return the rolling counts."""
    out = out or output_root(spark, "daily_customers")
    star = tables.Star.load(spark, root)
    write_table(daily_customers(star), out, sort_within=["date_key"])
    return rolling_active_customers(star.fact)


def buying_streaks(fact: DataFrame) -> DataFrame:
    """Each customer's unbroken runs of months with a sale, and the months without one
    that follow, up to the next run or to the last month of the data."""
    sales = fact.where("date_key IS NOT NULL")
    month = F.year("date_key") * 12 + F.month("date_key") - 1
    own = Window.partitionBy("customer_key").orderBy("month")
    # An invoice can span months, so the streak is found first and its invoices counted after.
    months = sales.select("customer_key", month.alias("month")).distinct()
    placed = months.withColumn("streak", F.col("month") - F.row_number().over(own))
    invoices = sales.groupBy("customer_key", month.alias("month"), "invoice").agg(money_sum("revenue").alias("revenue"))
    streaks = invoices.join(placed, ["customer_key", "month"]).groupBy("customer_key", "streak").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count_distinct("invoice").alias("orders"),
        money_sum("revenue").alias("revenue"))
    following = F.lead("first").over(Window.partitionBy("customer_key").orderBy("first"))
    latest = sales.agg(F.max(month).alias("latest"))  # one row
    day = lambda m: F.make_date(F.floor(F.col(m) / 12).cast("int"), F.col(m) % 12 + 1, F.lit(1))
    return streaks.withColumn("following", following).crossJoin(F.broadcast(latest)).select(
        "customer_key", day("first").alias("first_month"), day("last").alias("last_month"),
        (F.col("last") - F.col("first") + 1).alias("months"), "orders", "revenue",
        (F.coalesce(F.col("following") - 1, "latest") - F.col("last")).alias("lapse_months"),
        F.col("following").isNotNull().alias("came_back"))


def buying_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return buying_streaks(tables.read(spark, root, tables.FACT))


# --- reference SQL (DuckDB) -------------------------------------------------

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
SELECT d.date_key, {', '.join(
    f"count(DISTINCT customer_key) FILTER (s.date_key > d.date_key - {n}) AS customers_{n}_days" for n in PERIODS)}
FROM (SELECT DISTINCT date_key FROM wh_fact_sales WHERE date_key IS NOT NULL) d
JOIN (SELECT DISTINCT date_key, customer_key FROM wh_fact_sales) s
  ON s.date_key BETWEEN d.date_key - {max(PERIODS) - 1} AND d.date_key
GROUP BY d.date_key
"""

BUYING_STREAKS_SQL = """
WITH s AS (SELECT *, year(date_key) * 12 + month(date_key) - 1 AS m FROM wh_fact_sales WHERE date_key IS NOT NULL),
g AS (SELECT customer_key, m, invoice, revenue,
             m - dense_rank() OVER (PARTITION BY customer_key ORDER BY m) AS streak FROM s),
k AS (SELECT customer_key, min(m) AS a, max(m) AS b, count(DISTINCT invoice) AS orders,
             CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM g GROUP BY customer_key, streak),
n AS (SELECT *, lead(a) OVER (PARTITION BY customer_key ORDER BY a) AS following FROM k)
SELECT customer_key, make_date(a // 12, a % 12 + 1, 1) AS first_month, make_date(b // 12, b % 12 + 1, 1) AS last_month,
       b - a + 1 AS months, orders, revenue,
       coalesce(following - 1, (SELECT max(m) FROM s)) - b AS lapse_months, following IS NOT NULL AS came_back
FROM n
"""
