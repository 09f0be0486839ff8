"""Refreshes that run again, stop half-way or fail their checks."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import utc_date
from shopfloor.plans import forecast, increments, warehouse
from shopfloor.sources import tables
from tests.conftest import data_dir
from tests.oracle import duck_rows, rows_of


def test_extracts_may_be_split_into_runs_and_sent_again(spark, scratch, monkeypatch):
    root = data_dir("odd")
    lines = tables.read(spark, root, tables.RAW_LINES)
    day = utc_date("loaded_at")
    assert increments.load_extracts(lines.where(day < "2022-01-10"), scratch)
    early = {r.stock_code: r.product_key for r in increments.read_star(spark, scratch).dim_product.collect()}

    with monkeypatch.context() as stopped:  # a run that ends before its last table
        stopped.setattr(increments, "segment_of", None)
        with pytest.raises(TypeError):
            increments.load_extracts(lines.where(day < "2022-06-01"), scratch)
    assert increments.load_extracts(lines, scratch)
    assert not increments.load_extracts(lines, scratch)

    star = increments.read_star(spark, scratch)
    assert rows_of(star.fact) == duck_rows(root, increments.INCREMENTAL_FACT_SQL)[1]
    assert rows_of(star.dim_product) == duck_rows(root, increments.INCREMENTAL_PRODUCTS_SQL)[1]
    assert early.items() <= {r.stock_code: r.product_key for r in star.dim_product.collect()}.items()
    # Keys aside, customers are those of a full build.
    kept = ["customer_id", "country", "customer_segment"]
    full = [r[1:] for r in duck_rows(root, warehouse.DIM_CUSTOMER_SQL)[1]]
    assert rows_of(star.dim_customer.select(kept)) == sorted(full, key=lambda r: [(x is None, x or "") for x in r])


def test_an_unsound_star_is_not_published(spark, scratch, monkeypatch):
    stg = tables.read(spark, data_dir("sf0.001"), tables.RAW_LINES)
    warehouse.refresh_validated(stg, scratch)
    before = warehouse.load_current_star(spark, scratch)["fact_sales"].inputFiles()
    whole = warehouse.build_dim_product
    monkeypatch.setattr(warehouse, "build_dim_product", lambda ods: whole(ods).unionByName(
        whole(ods).where("product_key = 2").withColumn("stock_code", F.lit("again"))))
    checks = {r.relationship: r for r in warehouse.refresh_validated(stg, scratch).collect()}
    assert checks["fact_sales.product_key -> dim_product"].duplicate_keys == 1
    assert warehouse.load_current_star(spark, scratch)["fact_sales"].inputFiles() == before


def test_links_with_missing_and_unknown_keys(spark):
    fact = spark.sql("""SELECT * FROM VALUES (DATE'2022-01-01', 1L, 1L, 5.00BD), (NULL, 1L, 9L, 2.00BD),
        (DATE'2022-01-01', NULL, 9L, 1.50BD) AS t(date_key, product_key, customer_key, revenue)""")
    star = {"fact_sales": fact, "dim_date": spark.sql("SELECT DATE'2022-01-01' AS date_key"),
            "dim_product": spark.sql("SELECT explode(array(1L, 1L, 2L)) AS product_key"),
            "dim_customer": spark.sql("SELECT 1L AS customer_key")}
    got = [[float(x) for x in r[1:]] for r in warehouse.check_star(star).collect()]
    assert got == [[1, 0, 1, 0, 2], [3, 1, 1, 0, 1.5], [1, 0, 0, 2, 3.5]]


def test_forecast_follows_level_and_season(spark):
    # Ten units in most months, forty each December; the second product is no longer sold.
    months = [dt.date(2020 + i // 12, i % 12 + 1, 5) for i in range(36)]
    sales = [(m, 1, 10) for m in months for _ in range(4 if m.month == 12 else 1)] + [(months[0], 2, 7), (None, 1, 9)]
    fact = spark.createDataFrame(sales, "date_key date, product_key long, quantity long")
    got = {(r.product_key, r.month_start.month): (r.actual_units, round(r.forecast_units, 6))
           for r in forecast.backtest(forecast.monthly_sales(fact), dt.date(2022, 10, 1)).collect()}
    assert got == {(1, 10): (10, 10), (1, 11): (10, 10), (1, 12): (40, 40),
                   (2, 10): (0, 0), (2, 11): (0, 0), (2, 12): (0, 0)}
