"""Customers as they were: country and segment at the end of each sales month.

The customer dimension holds today's values.  Reports on old sales need those of
the day, so this module keeps one row per customer and period in which neither
changed, and joins it to the sale lines by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.money import money_sum
from shopfloor.operators.ranking import add_row_number, ntile_of
from shopfloor.plans import cleaning
from shopfloor.plans.warehouse import SEGMENT_TILES, segment_of
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table


def monthly_states(dated: DataFrame) -> DataFrame:
    """Country and segment of each customer at the end of each month with sales,
    from the customer's first on, by the rules of the customer dimension.

    Lines are first summed per customer, month and country.  What a customer has
    left then is bounded by the calendar, so windows per customer stay small.
    """
    cells = dated.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month"), "country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("customer_id", "country").orderBy("month")
    # The most lines up to a month; of several countries, the smallest, and null last.
    leader = F.min(F.struct((-F.col("lines")).alias("lines"), F.col("country").isNull().alias("none"), "country"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    active = (cells.withColumn("lines", F.sum("lines").over(so_far))
              .withColumn("leader", leader.over(by_month)).withColumn("spend", F.sum("revenue").over(by_month))
              .groupBy("customer_id", "month").agg(F.first("leader.country").alias("country"), F.first("spend").alias("spend"))
              .withColumn("until", F.lead("month").over(by_month)))
    # One row with all months that have sales: as many as the calendar allows.
    months = dated.agg(F.sort_array(F.collect_set(F.trunc("invoice_date", "month"))).alias("months"))
    states = active.crossJoin(F.broadcast(months)).select(
        "customer_id", "country", "spend",
        F.explode(F.filter("months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
                  ).alias("month"))
    ranked = add_row_number(states, ["month", "spend", "customer_id"], "row")
    sizes = ranked.groupBy("month").agg(F.min("row").alias("first"), F.count("row").alias("total"))
    tile = ntile_of(F.col("row") - F.col("first") + 1, F.col("total"), SEGMENT_TILES)
    return ranked.join(F.broadcast(sizes), "month").select(
        "customer_id", "month", "country", segment_of(tile).alias("customer_segment"))


def customer_history(dated: DataFrame) -> DataFrame:
    """One row per customer and unbroken run of sales months with the same country and
    segment.  ``valid_to`` is the day before the next row's ``valid_from``, and null on
    the latest row, so each dated line falls into exactly one row of its customer."""
    months = Window.partitionBy("customer_id").orderBy("month")
    state = F.struct("country", "customer_segment")
    changed = ~F.lag(state).over(months).eqNullSafe(state)
    starts = monthly_states(dated).withColumn("changed", changed).where("changed")
    return starts.select("customer_id", "country", "customer_segment", F.col("month").alias("valid_from"),
                         F.date_sub(F.lead("month").over(months), 1).alias("valid_to"))


def lines_as_of(dated: DataFrame, history: DataFrame) -> DataFrame:
    """Dated lines with ``country_then`` and ``segment_then``, valid on the line's date."""
    then = history.select("customer_id", F.col("country").alias("country_then"),
                          F.col("customer_segment").alias("segment_then"), "valid_from", "valid_to")
    valid = F.col("invoice_date").between(F.col("valid_from"), F.coalesce("valid_to", "invoice_date"))
    return dated.join(then, "customer_id").where(valid).drop("valid_from", "valid_to")


def revenue_then(lines: DataFrame) -> DataFrame:
    """Revenue per month, country and segment as they were when the sales were made."""
    return lines.groupBy(F.trunc("invoice_date", "month").alias("month"), "country_then", "segment_then").agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def customer_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the history, the lines with their values of the day and the monthly revenue
    by those values; return the stored history."""
    out = out or output_root(spark, "customer_history")
    dated = cleaning.clean_sales(tables.read(spark, root, tables.RAW_LINES)).where("invoice_date IS NOT NULL")
    write_table(customer_history(dated), f"{out}/dim_customer_history")
    history = spark.read.parquet(f"{out}/dim_customer_history")
    write_table(lines_as_of(dated, history), f"{out}/sales_as_of")
    write_table(revenue_then(spark.read.parquet(f"{out}/sales_as_of")), f"{out}/revenue_as_of")
    return history


# --- reference SQL (DuckDB) -------------------------------------------------

CUSTOMER_HISTORY_SQL = f"""
WITH s AS (SELECT *, date_trunc('month', invoice_date) AS m FROM ({cleaning.CLEAN_SALES_SQL})
           WHERE invoice_date IS NOT NULL),
months AS (SELECT DISTINCT m AS month FROM s),
counts AS (SELECT month, customer_id, country, count(*) AS n, sum(revenue) AS r
           FROM months JOIN s ON m <= month GROUP BY ALL),
main AS (SELECT month, customer_id, country FROM counts QUALIFY row_number() OVER (
           PARTITION BY month, customer_id ORDER BY n DESC, country NULLS LAST) = 1),
spend AS (SELECT month, customer_id, sum(r) AS spend FROM counts GROUP BY ALL),
tiles AS (SELECT month, customer_id, ntile(10) OVER (PARTITION BY month ORDER BY spend, customer_id) AS t FROM spend),
states AS (SELECT month, customer_id, country, CASE WHEN t >= 9 THEN 'High Value' WHEN t >= 6 THEN 'Mid Value'
             ELSE 'Low Value' END AS customer_segment FROM main JOIN tiles USING (month, customer_id)),
starts AS (SELECT * FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY month)
           QUALIFY row_number() OVER w = 1 OR lag(country) OVER w IS DISTINCT FROM country
             OR lag(customer_segment) OVER w <> customer_segment)
SELECT customer_id, country, customer_segment, CAST(month AS DATE) AS valid_from,
       CAST(lead(month) OVER (PARTITION BY customer_id ORDER BY month) AS DATE) - 1 AS valid_to
FROM starts
"""
