"""Predicted spend against what customers then spent."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import lifetime
from shopfloor.sources import tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_is_close_to_that_of_the_usual_spend_or_better(spark, scratch, folder):
    fact = tables.read(spark, data_dir(folder), tables.FACT).where("date_key IS NOT NULL")
    got = {r.customer_key: r for r in lifetime.customer_lifetime_value(spark, fact, scratch).collect()}
    latest = fact.agg(F.max("date_key")).first()[0]
    end, start = latest.replace(day=1), lifetime.months_later(latest, -6)
    first, before, after = {}, {}, {}
    for r in fact.select("customer_key", "date_key", "revenue").collect():
        k = r.customer_key
        if r.date_key < start:
            first[k] = min(first.get(k, r.date_key), r.date_key)
            before[k] = before.get(k, 0) + r.revenue
        elif r.date_key < end:
            after[k] = after.get(k, 0) + r.revenue
    assert got.keys() == first.keys() and all(r.expected_revenue >= 0 for r in got.values())
    assert all(r.actual_revenue == after.get(k, 0) for k, r in got.items())
    usual = {k: float(before[k]) / (start - first[k]).days * (end - start).days for k in first}
    error = lambda p: sum((p(k) - float(after.get(k, 0))) ** 2 for k in first)
    ratio = error(lambda k: got[k].expected_revenue) / error(usual.get)
    print(folder, "squared error relative to the usual spend:", ratio)
    assert ratio <= 1.1


def test_without_past_periods_the_usual_spend_counts(spark, scratch):
    rows = [(1, dt.date(2022, 12, 1), 10), (1, dt.date(2023, 7, 31), 5), (2, dt.date(2023, 7, 31), 5)]
    fact = spark.createDataFrame(rows, "customer_key long, date_key date, revenue int")
    row, = lifetime.customer_lifetime_value(spark, fact, scratch).collect()
    assert (row.customer_key, row.actual_revenue) == (1, 0)
    assert lifetime.customer_lifetime_value(spark, fact.limit(0), scratch + "/empty").count() == 0
