"""Forecast of each product's monthly units, for ordering stock ahead of the season.

A product's forecast for a month is its level, the mean monthly units of its last
twelve months, times the month's seasonal factor.  The factor comes from all
products together, since one product's months are few and vary widely, and from
numbers of sale lines, which a few very large orders don't distort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table

AHEAD = 3  # months
LEVEL_MONTHS = 12


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Units and sale lines per product and month; sales without a date or product don't count."""
    return (fact.where("date_key IS NOT NULL AND product_key IS NOT NULL")
            .groupBy("product_key", F.trunc("date_key", "month").alias("month_start"))
            .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines")))


def fit_model(monthly: DataFrame, until) -> DataFrame:
    """``product_key``, ``level`` and ``season``, a map from month number to factor.

    Only months before ``until`` are used.  Factors cover the whole years before
    it, so that every month has equal weight; a month without sales has factor 0,
    and with less than a year of sales all factors are 1.
    """
    past = monthly.where(F.col("month_start") < F.lit(until))
    age = F.months_between(F.lit(until), "month_start").cast("int")
    level = past.groupBy("product_key").agg((F.coalesce(F.sum(F.when(
        age <= LEVEL_MONTHS, F.col("units"))), F.lit(0)) / LEVEL_MONTHS).alias("level"))
    years = F.floor(past.agg(F.max(age)).first()[0] / F.lit(12)) if not past.isEmpty() else F.lit(0)
    by_month = past.where(age <= years * 12).groupBy(F.month("month_start").alias("m")).agg(F.sum("lines").alias("n"))
    season = by_month.agg(F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("n"), F.sum("n").alias("all"))
    factors = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.struct(
        m, F.when(F.col("all") > 0, F.coalesce(F.try_element_at("n", m), F.lit(0)) * 12 / F.col("all")).otherwise(1.0)))
    # The season is a single row.
    return level.crossJoin(F.broadcast(season.select(F.map_from_entries(factors).alias("season"))))


def forecast(model: DataFrame, first) -> DataFrame:
    """``product_key``, ``month_start`` and ``forecast_units`` for ``AHEAD`` months from ``first`` on."""
    months = F.explode(F.transform(F.sequence(F.lit(0), F.lit(AHEAD - 1)), lambda i: F.add_months(F.lit(first), i)))
    return model.withColumn("month_start", months).select(
        "product_key", "month_start",
        (F.col("level") * F.element_at("season", F.month("month_start"))).alias("forecast_units"))


def backtest(monthly: DataFrame, first) -> DataFrame:
    """Forecasts for the ``AHEAD`` months from ``first`` on, made from earlier sales only, beside
    what was sold."""
    made = forecast(fit_model(monthly, first), first)
    sold = monthly.select("product_key", "month_start", F.col("units").alias("actual_units"))
    return made.join(sold, ["product_key", "month_start"], "left").select(
        "product_key", "month_start", F.coalesce("actual_units", F.lit(0)).cast("bigint").alias("actual_units"),
        "forecast_units")


# --- jobs -----------------------------------------------------------------

def demand_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the fitted model and a forecast for the three months after the data ends;
    return forecasts for the last three whole months beside what was sold."""
    out = (out or output_root(spark, "demand_forecast")).rstrip("/")
    write_table(monthly_sales(tables.read(spark, root, tables.FACT)), f"{out}/monthly")
    monthly = spark.read.parquet(f"{out}/monthly")
    last, tested = monthly.agg(F.max("month_start").alias("m")).select(
        "m", F.add_months("m", -AHEAD)).first()
    if last is None:
        return spark.createDataFrame(
            [], "product_key bigint, month_start date, actual_units bigint, forecast_units double")
    # The last month may be incomplete, so the model stops before it.
    write_table(fit_model(monthly, last), f"{out}/model")
    following = spark.range(1).select(F.add_months(F.lit(last), 1)).first()[0]
    write_table(forecast(spark.read.parquet(f"{out}/model"), following), f"{out}/forecast")
    return backtest(monthly, tested)
