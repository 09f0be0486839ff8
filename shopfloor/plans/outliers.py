"""Days on which a product sold far more than usual for the season."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import tables

SEASON = 45  # days before and after that count as the same season
LEAST_DAYS = 8
SCORE = 20


def middle(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Median of the first ``n`` values of each sorted row; of an even number, the mean of the middle two."""
    row = np.arange(len(n))
    return (values[row, (n - 1) // 2] + values[row, n // 2]) / 2


def compare_with_season(day: np.ndarray, units: np.ndarray, season: int, least_days: int) -> tuple[np.ndarray, ...]:
    """Places of the days with enough others in their season, and the others' median and spread.

    ``day`` has one product's sale days in ascending order.
    """
    first, end = np.searchsorted(day, day - season), np.searchsorted(day, day + season, side="right")
    places = np.flatnonzero(end - first > least_days)
    first, end = first[places, None], end[places, None]
    near = first + np.arange((end - first).max(initial=0))
    other = (near < end) & (near != places[:, None])
    n = other.sum(axis=1)
    others = np.sort(np.where(other, units[np.minimum(near, len(day) - 1)], np.nan))  # NaN comes last
    expected = middle(others, n)
    spread = middle(np.sort(np.abs(others - expected[:, None])), n)
    return places, expected, np.fmax(spread, 1)


def unusual_sales_days(fact: DataFrame, season: int = SEASON, least_days: int = LEAST_DAYS,
                       score: float = SCORE) -> DataFrame:
    """Sale days whose units are over ``score`` spreads above the season's median.

    The season is the product's other sale days within ``season`` days; the spread is the
    median distance from their median, at least 1.  Medians keep one odd day from hiding
    the next.  Sales are first summed per product and day, so the days compared are
    bounded by the calendar, however often a product sells.
    """
    orders = (fact.where("date_key IS NOT NULL AND product_key IS NOT NULL")
              .groupBy("product_key", "date_key", "invoice").agg(F.sum("quantity").alias("units")))
    days = orders.groupBy("product_key", "date_key").agg(
        F.sum("units").alias("units"), F.max("units").alias("largest_order"))

    def compare(product: pa.Table) -> pa.Table:
        product = product.sort_by("date_key")
        day, units = product["date_key"].cast(pa.int32()).to_numpy(), product["units"].to_numpy().astype(float)
        places, expected, spread = compare_with_season(day, units, season, least_days)
        scores = (units[places] - expected) / spread
        high = scores > score
        found = product.take(pa.array(places[high]))
        return pa.table({"product_key": found["product_key"], "date_key": found["date_key"], "units": found["units"],
                         "expected_units": expected[high], "spread": spread[high], "score": scores[high],
                         "largest_order": found["largest_order"]})

    return days.groupBy("product_key").applyInArrow(
        compare, f"product_key {dict(fact.dtypes)['product_key']}, date_key date, units bigint, expected_units double, "
                 "spread double, score double, largest_order bigint")


def unusual_sales_days_job(spark: SparkSession, root: str) -> DataFrame:
    return unusual_sales_days(tables.read(spark, root, tables.FACT))


# --- reference SQL (DuckDB) -------------------------------------------------

UNUSUAL_SALES_DAYS_SQL = """
WITH o AS (SELECT product_key, date_key, invoice, sum(quantity) AS u FROM wh_fact_sales
           WHERE date_key IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL),
d AS (SELECT product_key, date_key, CAST(sum(u) AS BIGINT) AS units, CAST(max(u) AS BIGINT) AS largest_order
      FROM o GROUP BY ALL),
p AS (SELECT a.product_key, a.date_key, a.units, a.largest_order, b.units AS other,
             median(b.units) OVER (PARTITION BY a.product_key, a.date_key) AS expected_units
      FROM d a JOIN d b ON a.product_key = b.product_key AND a.date_key <> b.date_key
       AND abs(a.date_key - b.date_key) <= 45),
s AS (SELECT product_key, date_key, units, expected_units, greatest(median(abs(other - expected_units)), 1) AS spread,
             largest_order FROM p GROUP BY ALL HAVING count(*) >= 8)
SELECT product_key, date_key, units, expected_units, spread, (units - expected_units) / spread AS score, largest_order
FROM s WHERE (units - expected_units) / spread > 20
"""
