"""Predict what each customer will still spend.

A linear model takes a customer's mean spend per day since the first sale and the
revenue of the last half and whole year.  It is fitted on earlier half-years, whose
outcome is known.  Only sums over customers leave the executors, so the fit costs one
pass, whatever the number of customers.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table

MONTHS = 6  # length of the period to predict
PAST_PERIODS = 3  # earlier periods to learn from
FEATURES = ["usual", "half_year", "year"]
CAUTION = 5.0  # weight of the customer's usual spend against what the data say


def months_later(day: dt.date, months: int) -> dt.date:
    """First day of the month so many months after that of ``day``."""
    month = day.year * 12 + day.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, 1)


def spend_at(daily: DataFrame, start: dt.date) -> DataFrame:
    """Per customer with an earlier sale: the features on the day ``start``, scaled to the
    period that begins there, and ``actual``, the revenue in it."""
    end = months_later(start, MONTHS)
    day, first, begins = F.col("date_key"), F.min("date_key"), F.lit(start)
    before, during = day < begins, (day >= begins) & (day < F.lit(end))
    lately = lambda months: before & (day >= F.lit(months_later(start, -months)))
    revenue = lambda when: F.coalesce(F.sum(F.when(when, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)")
    return daily.groupBy("customer_key").agg(
        first.alias("first"), revenue(during).alias("actual"),
        (revenue(before).cast("double") / F.datediff(begins, first) * (end - start).days).alias("usual"),
        revenue(lately(MONTHS)).cast("double").alias("half_year"),
        (revenue(lately(2 * MONTHS)).cast("double") / 2).alias("year")).where(F.col("first") < begins)


def fit(daily: DataFrame, start: dt.date) -> list[float]:
    """Weights of the features, from the periods that ended by ``start``.

    Least squares, drawn towards the usual spend alone; with no past period it is that.
    """
    names = [*FEATURES, "actual"]
    total = np.zeros((len(names), len(names)))
    for i in range(1, PAST_PERIODS + 1):
        past = spend_at(daily, months_later(start, -i * MONTHS))
        row = past.agg(*(F.coalesce(F.sum(F.col(a).cast("double") * F.col(b)), F.lit(0.0)) for a in names for b in names)).first()
        total += np.reshape(row, total.shape)
    products, outcome = total[:-1, :-1], total[:-1, -1]
    pull = CAUTION * np.trace(products) / len(FEATURES) + 1e-9
    usual = np.eye(len(FEATURES))[0]
    return np.linalg.solve(products + pull * np.eye(len(FEATURES)), outcome + pull * usual).tolist()


def expected(weights: list[float]) -> Column:
    """The model's prediction, never below 0."""
    return F.greatest(sum((F.col(f) * w for f, w in zip(FEATURES, weights)), F.lit(0.0)), F.lit(0.0))


def customer_lifetime_value(spark: SparkSession, fact: DataFrame, out: str) -> DataFrame:
    """Expected and actual revenue of each customer in the last six whole months.

    The prediction uses only sales before them.  Stored under ``out``: the fitted
    weights, and each customer's expected revenue for the twelve months after the data.
    """
    daily = fact.where("date_key IS NOT NULL").groupBy("customer_key", "date_key").agg(F.sum("revenue").alias("revenue"))
    write_table(daily, f"{out}/daily_spend")
    daily = spark.read.parquet(f"{out}/daily_spend")
    latest = daily.agg(F.max("date_key")).first()[0] or dt.date(2000, 1, 1)  # without sales, any date will do
    test, ahead = months_later(latest, -MONTHS), months_later(latest, 1)
    weights = {"test": fit(daily, test), "ahead": fit(daily, ahead)}
    write_table(spark.createDataFrame([(name, *w) for name, w in weights.items()],
                                      "model string, " + ", ".join(f"{f} double" for f in FEATURES)), f"{out}/model")
    write_table(spend_at(daily, ahead).select(
        "customer_key", (2 * expected(weights["ahead"])).alias("expected_revenue")), f"{out}/next_year")
    return spend_at(daily, test).select(
        "customer_key", F.col("actual").alias("actual_revenue"), expected(weights["test"]).alias("expected_revenue"))


def customer_lifetime_value_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return customer_lifetime_value(spark, tables.read(spark, root, tables.FACT), out or output_root(spark, "lifetime_value"))
