"""Dashboard datasets over the stored star and the staging lines.

``revenue`` is summed line revenue; ``orders`` and ``customers`` are exact
distinct counts of invoices and customers.  Year-sliced datasets carry a
``year`` column instead of being recomputed once per year.  The product
dimension is bounded (at most 5,000 rows) and broadcast; the fact is summed
to (year, dimension key) grain before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import is_cancelled, money_sum, month_name, percent, week_number
from shopfloor.operators.topk import desc_then_keys, top_k, top_k_per_group
from shopfloor.plans.analyses import (CLASS_A, CLASS_B, CLASS_C, abc_classes,
                                      duck_percent, key_revenue,
                                      sku_revenue, year_key_revenue)
from shopfloor.plans.warehouse import YEAR_PARTITION
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, run_concurrently

PRODUCT_ATTRS = {"stock_code", "description", "category_bucket"}
CUSTOMER_ATTRS = {"customer_id", "country", "customer_segment"}
# Calendar attributes, as in the date dimension; they follow from the date itself.
DATE_ATTRS = {"year": F.year, "month_number": F.month, "quarter": F.quarter,
              "month_name": month_name, "week_number": week_number,
              "is_weekend": lambda d: F.dayofweek(d).isin(1, 7).cast("int")}
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Recommended action per ABC class.
CLASS_ACTIONS = {CLASS_A: "focus", CLASS_B: "monitor", CLASS_C: "evaluate"}


def _year() -> Column:
    return F.year("date_key").alias("year")


def _in_year(year: int) -> Column:
    """A date-range test (not ``year(date_key) = y``) so it reaches the scan."""
    return F.col("date_key").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                     F.make_date(F.lit(year), F.lit(12), F.lit(31)))


def year_slice(fact: DataFrame, year: int) -> DataFrame:
    """Sales dated in ``year``.  When the fact is stored partitioned by sale
    year, the partition column is tested too, so other years' folders are
    never listed or read."""
    sliced = fact.where(_in_year(year))
    if YEAR_PARTITION in fact.columns:
        sliced = sliced.where(F.col(YEAR_PARTITION) == year)
    return sliced


def kpi_totals(fact: DataFrame) -> DataFrame:
    """Total revenue, distinct orders and distinct customers over every fact
    row, with no dimension join."""
    return fact.agg(F.sum("revenue").alias("total_revenue"),
                    F.count_distinct("invoice").alias("total_orders"),
                    F.count_distinct("customer_key").alias("total_customers"))


def monthly_revenue(fact: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue per (year, month); with ``year``, that year's months only."""
    dated = fact.where(F.col("date_key").isNotNull()) if year is None else year_slice(fact, year)
    per = dated.groupBy(_year(), F.month("date_key").alias("month_number")) \
        .agg(F.sum("revenue").alias("revenue"))
    name = month_name(F.make_date("year", "month_number", F.lit(1))).alias("month_name")
    if year is None:
        return per.select("year", "month_number", name, "revenue").orderBy("year", "month_number")
    return per.select("month_number", name, "revenue").orderBy("month_number")


def _per_key(star: tables.Star, key: str, by_year: bool) -> DataFrame:
    """Revenue per key, or per (year, key) over dated sales."""
    if not by_year:
        return key_revenue(star, key)
    shared = star.shared.get(key)
    if shared is None:
        shared = year_key_revenue(star.fact.where(F.col("date_key").isNotNull()), key)
    return shared.where(F.col("year").isNotNull())


def _revenue_by(star: tables.Star, attr: str, by_year: bool) -> DataFrame:
    if attr in PRODUCT_ATTRS:
        joined = _per_key(star, "product_key", by_year).join(star.dim_product, "product_key")
    else:
        joined = _per_key(star, "customer_key", by_year).join(star.dim_customer,
                                                               "customer_key")
    groups = (["year"] if by_year else []) + [attr]
    return joined.groupBy(*groups).agg(money_sum("_rev").alias("revenue"))


def _top(per: DataFrame, attr: str, k: int, by_year: bool) -> DataFrame:
    order = desc_then_keys("revenue", [attr])
    if not by_year:
        return top_k(per, k, order)
    return top_k_per_group(per, ["year"], k, order).orderBy(
        "year", F.col("revenue").desc(), F.col(attr).asc_nulls_last())


def top_products(star: tables.Star, k: int = 10, by_year: bool = False) -> DataFrame:
    """Top ``k`` product descriptions by revenue; products sharing a
    description merge.  ``by_year`` gives the top ``k`` within each year."""
    return _top(_revenue_by(star, "description", by_year), "description", k, by_year)


def top_countries(star: tables.Star, k: int = 10, by_year: bool = False) -> DataFrame:
    """Top ``k`` customer countries (the dimension's country) by revenue."""
    return _top(_revenue_by(star, "country", by_year), "country", k, by_year)


def category_revenue(star: tables.Star, by_year: bool = False) -> DataFrame:
    """Revenue per stored product category, largest first (within year)."""
    per = _revenue_by(star, "category_bucket", by_year)
    order = (["year"] if by_year else []) + [F.col("revenue").desc(),
                                             F.col("category_bucket").asc_nulls_last()]
    return per.orderBy(*order)


def segment_revenue(star: tables.Star, by_year: bool = False) -> DataFrame:
    """Revenue and distinct customers per stored (lifetime) segment."""
    joined = _per_key(star, "customer_key", by_year).join(
        star.dim_customer.select("customer_key", "customer_id", "customer_segment"),
        "customer_key")
    groups = (["year"] if by_year else []) + ["customer_segment"]
    per = joined.groupBy(*groups).agg(money_sum("_rev").alias("revenue"),
                                      F.count_distinct("customer_id").alias("num_customers"))
    order = (["year"] if by_year else []) + [F.col("revenue").desc(),
                                             F.col("customer_segment").asc_nulls_last()]
    return per.orderBy(*order)


def abc_summary(star: tables.Star) -> DataFrame:
    """SKU count and revenue per ABC class over all SKUs (null code is one
    SKU); only classes with a SKU appear, in class order."""
    classed = abc_classes(sku_revenue(star, ["stock_code"]))
    return (classed.groupBy("abc_class")
            .agg(F.count(F.lit(1)).alias("sku_count"), money_sum("total_revenue").alias("revenue"))
            .orderBy("abc_class"))


def abc_sku_share(star: tables.Star) -> DataFrame:
    """``abc_summary`` plus each class's share of SKUs (1 decimal) and its
    recommended action."""
    summary = abc_summary(star)
    total = summary.agg(F.sum("sku_count").alias("_skus"))
    action = F.create_map(*[F.lit(x) for kv in CLASS_ACTIONS.items() for x in kv])
    # One-row table of the SKU total.
    return (summary.crossJoin(F.broadcast(total))
            .select("abc_class", "sku_count", "revenue",
                    percent(F.col("sku_count"), F.col("_skus"), digits=1, scale=0)
                    .alias("pct_of_skus"),
                    action[F.col("abc_class")].alias("action"))
            .orderBy("abc_class"))


def cancellation_summary(stg: DataFrame) -> DataFrame:
    """Share of all raw lines (repeats, null codes and customers included)
    that are cancellations."""
    counts = stg.agg(F.count(F.lit(1)).alias("total_lines"),
                     F.count(F.when(is_cancelled("invoice"), 1)).alias("cancelled"))
    return counts.withColumn("cancel_rate", percent(F.col("cancelled"), F.col("total_lines"),
                                                    scale=0))


def yearly_kpis(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers within each year."""
    return (fact.where(F.col("date_key").isNotNull()).groupBy(_year())
            .agg(F.sum("revenue").alias("revenue"),
                 F.count_distinct("invoice").alias("orders"),
                 F.count_distinct("customer_key").alias("customers"))
            .orderBy("year"))


def monthly_pivot(fact: DataFrame) -> DataFrame:
    """One row per year, one revenue column per month (null when no sale).

    The month values are given to ``pivot``, so Spark needs no extra pass to
    find them.
    """
    dated = fact.where(F.col("date_key").isNotNull())
    piv = (dated.withColumn("m", F.month("date_key")).groupBy(_year())
           .pivot("m", list(range(1, 13))).agg(F.sum("revenue")))
    return piv.select("year", *[F.col(str(i + 1)).alias(m) for i, m in enumerate(MONTHS)]) \
        .orderBy("year")


def star_query(star: tables.Star, by: Sequence[str],
               measures: Sequence[str] = ("revenue", "orders", "customers"),
               year: int | None = None, top_n: int | None = None) -> DataFrame:
    """Slice and dice the star: measures grouped by any dimension attributes.

    ``by`` may name product attributes (stock_code, description,
    category_bucket), customer attributes (customer_id, country,
    customer_segment) and those of the calendar in ``DATE_ATTRS``.  A sale counts only
    if the key of every joined dimension matches.  ``year`` filters on the
    sale date; ``top_n`` keeps the groups with the most of the first measure,
    ties by the grouping columns ascending, nulls last.
    """
    fact = star.fact
    if year is not None:
        fact = year_slice(fact, year)
    needed = set(by)
    if needed & PRODUCT_ATTRS:
        fact = fact.join(star.dim_product, "product_key")
    if needed & CUSTOMER_ATTRS:
        fact = fact.join(star.dim_customer, "customer_key")
    for name in needed & DATE_ATTRS.keys():
        fact = fact.withColumn(name, DATE_ATTRS[name]("date_key"))
    aggs = {"revenue": F.sum("revenue"), "orders": F.count_distinct("invoice"),
            "customers": F.count_distinct("customer_key"),
            "quantity": F.sum("quantity"), "lines": F.count(F.lit(1))}
    out = fact.groupBy(*by).agg(*[aggs[m].alias(m) for m in measures])
    if top_n is not None:
        out = top_k(out, top_n, desc_then_keys(measures[0], list(by)))
    return out


DATASETS = ["kpi_totals", "monthly_revenue", "top_products", "top_countries",
            "category_revenue", "segment_revenue", "abc_summary", "cancellation_summary",
            "yearly_kpis", "monthly_revenue_by_year", "top_products_by_year",
            "top_countries_by_year", "category_revenue_by_year", "segment_revenue_by_year"]


def with_shared_aggregates(star: tables.Star) -> tables.Star:
    """A copy of ``star`` whose reports share two small aggregates, revenue
    per (year, product key) and per (year, customer key), each computed once
    from the fact and cached.  The dashboard's product and customer datasets
    then read the fact twice in all instead of once each.  Cached blocks
    lost with an executor are recomputed from the same deterministic
    aggregation."""
    shared = tables.Star(star.fact, star.dim_product, star.dim_customer)
    for key in ["product_key", "customer_key"]:
        shared.shared[key] = year_key_revenue(star.fact, key).persist()
    return shared


# Dataset name -> builder, as exported for the dashboard.
def dashboard_datasets(star: tables.Star, stg: DataFrame) -> dict[str, DataFrame]:
    monthly = monthly_revenue(star.fact)
    return {
        "kpi_totals": kpi_totals(star.fact),
        "monthly_revenue": monthly,
        "top_products": top_products(star),
        "top_countries": top_countries(star),
        "category_revenue": category_revenue(star),
        "segment_revenue": segment_revenue(star),
        "abc_summary": abc_summary(star),
        "cancellation_summary": cancellation_summary(stg),
        "yearly_kpis": yearly_kpis(star.fact),
        "monthly_revenue_by_year": monthly,
        "top_products_by_year": top_products(star, by_year=True),
        "top_countries_by_year": top_countries(star, by_year=True),
        "category_revenue_by_year": category_revenue(star, by_year=True),
        "segment_revenue_by_year": segment_revenue(star, by_year=True),
    }


def export_dashboard(star: tables.Star, stg: DataFrame, root: str) -> DataFrame:
    """Write each dashboard dataset as JSON in its own folder under ``root``
    (replacing earlier exports, null fields written out) and return
    ``dataset, row_count`` read back from the written files."""
    spark = stg.sparkSession
    paths = {name: f"{root.rstrip('/')}/{name}" for name in DATASETS}
    shared = with_shared_aggregates(star)
    cached = list(shared.shared.values())
    # Fill the caches first, so the concurrent exports all read them.
    run_concurrently({str(i): df.count for i, df in enumerate(cached)})

    def export(df: DataFrame, path: str):
        return lambda: (df.coalesce(1).write.mode("overwrite")
                        .option("ignoreNullFields", "false").json(path))

    try:
        run_concurrently({name: export(df, paths[name])
                          for name, df in dashboard_datasets(shared, stg).items()})
    finally:
        for df in cached:
            df.unpersist()
    counts = [spark.read.text(paths[name]).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("dataset"), "row_count") for name in DATASETS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- jobs -----------------------------------------------------------------

def _star(spark: SparkSession, root: str) -> tables.Star:
    return tables.Star.load(spark, root)


def kpi_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_totals(tables.read(spark, root, tables.FACT))


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue(tables.read(spark, root, tables.FACT))


def monthly_revenue_for_year_job(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """One year's monthly revenue (default 2022)."""
    return monthly_revenue(tables.read(spark, root, tables.FACT), year=year)


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products(_star(spark, root))


def top_countries_job(spark: SparkSession, root: str) -> DataFrame:
    return top_countries(_star(spark, root))


def category_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue(_star(spark, root))


def segment_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_revenue(_star(spark, root))


def abc_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return abc_summary(_star(spark, root))


def abc_sku_share_job(spark: SparkSession, root: str) -> DataFrame:
    return abc_sku_share(_star(spark, root))


def cancellation_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_summary(tables.read(spark, root, tables.RAW_LINES))


def yearly_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_kpis(tables.read(spark, root, tables.FACT))


def top_products_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten product descriptions by revenue within each year."""
    return top_products(_star(spark, root), by_year=True)


def top_countries_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten customer countries by revenue within each year."""
    return top_countries(_star(spark, root), by_year=True)


def category_revenue_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per stored product category within each year."""
    return category_revenue(_star(spark, root), by_year=True)


def segment_revenue_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct customers per lifetime segment within each year."""
    return segment_revenue(_star(spark, root), by_year=True)


def monthly_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_pivot(tables.read(spark, root, tables.FACT))


def star_query_job(spark: SparkSession, root: str, by=("category_bucket", "country"),
                   year: int = 2022, top_n: int = 20) -> DataFrame:
    """Revenue, orders and customers by category and country for one year."""
    return star_query(_star(spark, root), list(by), year=year, top_n=top_n)


def dashboard_export_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the dashboard datasets as JSON folders; return their row counts."""
    out = out or output_root(spark, "dashboard")
    counts = export_dashboard(_star(spark, root), tables.read(spark, root, tables.RAW_LINES), out)
    return spark.createDataFrame(counts.collect(), counts.schema)


# --- reference SQL (DuckDB) -------------------------------------------------

_FP = "wh_fact_sales f JOIN wh_dim_product p ON f.product_key = p.product_key"
_FC = "wh_fact_sales f JOIN wh_dim_customer c ON f.customer_key = c.customer_key"
_REV = "CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue"
_YEAR = "CAST(year(f.date_key) AS INTEGER) AS year"

KPI_TOTALS_SQL = """
SELECT CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers
FROM wh_fact_sales
"""

MONTHLY_REVENUE_SQL = f"""
SELECT {_YEAR}, CAST(month(f.date_key) AS INTEGER) AS month_number,
       strftime(min(f.date_key), '%B') AS month_name, {_REV}
FROM wh_fact_sales f WHERE f.date_key IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_REVENUE_FOR_YEAR_SQL = f"""
SELECT CAST(month(f.date_key) AS INTEGER) AS month_number,
       strftime(min(f.date_key), '%B') AS month_name, {_REV}
FROM wh_fact_sales f WHERE year(f.date_key) = 2022 GROUP BY 1 ORDER BY 1
"""

TOP_PRODUCTS_SQL = f"""
SELECT p.description, {_REV} FROM {_FP} GROUP BY 1
ORDER BY revenue DESC, description ASC NULLS LAST LIMIT 10
"""

TOP_COUNTRIES_SQL = f"""
SELECT c.country, {_REV} FROM {_FC} GROUP BY 1
ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 10
"""

CATEGORY_REVENUE_SQL = f"""
SELECT p.category_bucket, {_REV} FROM {_FP} GROUP BY 1 ORDER BY revenue DESC
"""

SEGMENT_REVENUE_SQL = f"""
SELECT c.customer_segment, {_REV},
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS num_customers
FROM {_FC} GROUP BY 1 ORDER BY revenue DESC
"""

_ABC_SKUS = f"""
s AS (SELECT p.stock_code, sum(f.revenue) AS total_revenue FROM {_FP} GROUP BY 1),
w AS (SELECT *, sum(total_revenue) OVER (ORDER BY total_revenue DESC) AS cum,
             sum(total_revenue) OVER () AS grand FROM s),
k AS (SELECT *, CASE WHEN {duck_percent('cum', 'grand')} <= 80 THEN 'A - Top 80%'
                     WHEN {duck_percent('cum', 'grand')} <= 95 THEN 'B - Next 15%'
                     ELSE 'C - Bottom 5%' END AS abc_class FROM w),
summary AS (SELECT abc_class, CAST(count(*) AS BIGINT) AS sku_count,
                   CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue
            FROM k GROUP BY 1)"""

ABC_SUMMARY_SQL = f"WITH {_ABC_SKUS}\nSELECT * FROM summary ORDER BY abc_class"

ABC_SKU_SHARE_SQL = f"""
WITH {_ABC_SKUS}, t AS (SELECT *, sum(sku_count) OVER () AS skus FROM summary)
SELECT abc_class, sku_count, revenue,
       {duck_percent('sku_count', 'skus', digits=1, scale=0)} AS pct_of_skus,
       CASE abc_class WHEN 'A - Top 80%' THEN 'focus' WHEN 'B - Next 15%' THEN 'monitor'
                      ELSE 'evaluate' END AS action
FROM t ORDER BY abc_class
"""

CANCELLATION_SUMMARY_SQL = f"""
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS total_lines,
                  CAST(count(*) FILTER (WHERE substr(invoice, 1, 1) IN ('C', 'c')) AS BIGINT)
                    AS cancelled
           FROM retail_lines)
SELECT *, {duck_percent('cancelled', 'total_lines', scale=0)} AS cancel_rate FROM c
"""

YEARLY_KPIS_SQL = f"""
SELECT {_YEAR}, {_REV}, CAST(count(DISTINCT f.invoice) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM wh_fact_sales f WHERE f.date_key IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_PRODUCTS_BY_YEAR_SQL = f"""
SELECT year, description, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC,
                                                description ASC NULLS LAST) AS rn
  FROM (SELECT {_YEAR}, p.description, {_REV} FROM {_FP}
        WHERE f.date_key IS NOT NULL GROUP BY 1, 2))
WHERE rn <= 10 ORDER BY year, revenue DESC, description ASC NULLS LAST
"""

TOP_COUNTRIES_BY_YEAR_SQL = f"""
SELECT year, country, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC,
                                                country ASC NULLS LAST) AS rn
  FROM (SELECT {_YEAR}, c.country, {_REV} FROM {_FC}
        WHERE f.date_key IS NOT NULL GROUP BY 1, 2))
WHERE rn <= 10 ORDER BY year, revenue DESC, country ASC NULLS LAST
"""

CATEGORY_REVENUE_BY_YEAR_SQL = f"""
SELECT {_YEAR}, p.category_bucket, {_REV} FROM {_FP}
WHERE f.date_key IS NOT NULL GROUP BY 1, 2 ORDER BY 1, revenue DESC
"""

SEGMENT_REVENUE_BY_YEAR_SQL = f"""
SELECT {_YEAR}, c.customer_segment, {_REV},
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS num_customers
FROM {_FC} WHERE f.date_key IS NOT NULL GROUP BY 1, 2 ORDER BY 1, revenue DESC
"""

MONTHLY_PIVOT_SQL = "SELECT CAST(year(date_key) AS INTEGER) AS year,\n" + ",\n".join(
    f"  CAST(sum(revenue) FILTER (WHERE month(date_key) = {i + 1}) AS DECIMAL(28,2)) AS {m}"
    for i, m in enumerate(MONTHS)) + \
    "\nFROM wh_fact_sales WHERE date_key IS NOT NULL GROUP BY 1 ORDER BY 1\n"

STAR_QUERY_SQL = """
SELECT p.category_bucket, c.country, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT f.invoice) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM wh_fact_sales f JOIN wh_dim_product p ON f.product_key = p.product_key
JOIN wh_dim_customer c ON f.customer_key = c.customer_key
WHERE year(f.date_key) = 2022
GROUP BY 1, 2
ORDER BY revenue DESC, category_bucket ASC NULLS LAST, country ASC NULLS LAST LIMIT 20
"""
