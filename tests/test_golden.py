"""A twelve-line staging table with results worked out by hand."""
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import analyses, cleaning, dashboard, warehouse
from shopfloor.sources import tables
from tests.conftest import data_dir

STG_SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
              "invoice_date string, price decimal(12,3), customer_id bigint, country string")

# Invented invoice lines covering cancellations (both cases), a missing
# customer, zero quantity and price, a missing invoice and a null description.
LINES = [
    ("1001", "A1", "XMAS MUG", 10, "2010-01-03 09:00:00", "5.00", 1, "United Kingdom"),
    ("1001", "B2", "STEAM TRAIN", 3, "2010-01-03 09:00:00", "5.00", 1, "United Kingdom"),
    ("1002", "A1", "XMAS MUG", 4, "2010-01-04 10:30:00", "5.00", 2, "France"),
    ("1002", "A1", "RED MUG", 2, "2010-01-04 10:30:00", "5.00", 2, "France"),
    ("1003", "C3", "WALLET", 1, "2010-03-02 12:00:00", "3.00", 3, "United Kingdom"),
    ("1004", "D4", None, 1, "2010-08-31 12:00:00", "2.00", 3, "Spain"),
    ("C1005", "A1", "XMAS MUG", -1, "2010-09-01 08:00:00", "5.00", 1, "United Kingdom"),
    ("c1006", "A1", "XMAS MUG", 1, "2010-09-01 08:00:00", "5.00", 1, "United Kingdom"),
    ("1007", "A1", "XMAS MUG", 1, "2010-09-01 08:00:00", "5.00", None, "United Kingdom"),
    ("1008", "A1", "XMAS MUG", 0, "2010-09-01 08:00:00", "5.00", 1, "United Kingdom"),
    ("1009", "A1", "XMAS MUG", 1, "2010-09-01 08:00:00", "0.00", 1, "United Kingdom"),
    (None, "A1", "XMAS MUG", 1, "2010-09-01 08:00:00", "5.00", 1, "United Kingdom"),
]


@pytest.fixture(scope="module")
def stg(spark):
    rows = [r[:5] + (Decimal(r[5]),) + r[6:] for r in LINES]
    return spark.createDataFrame(rows, STG_SCHEMA)


@pytest.fixture(scope="module")
def star(spark, stg, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    paths = warehouse.store_star(stg, root)
    return tables.Star(*(spark.read.parquet(paths[n])
                         for n in ["fact_sales", "dim_product", "dim_customer"])), paths


def test_clean_sales(stg):
    got = sorted(float(r.revenue) for r in cleaning.clean_sales(stg).collect())
    assert got == sorted([50.0, 15.0, 20.0, 10.0, 3.0, 2.0])


def test_dim_date(stg):
    rows = {r.date_key: r for r in warehouse.build_dim_date(cleaning.clean_sales(stg)).collect()}
    assert rows[dt.date(2010, 1, 3)].week_number == 0
    assert rows[dt.date(2010, 1, 3)].is_weekend == 1
    assert rows[dt.date(2010, 1, 4)].week_number == 1
    assert rows[dt.date(2010, 3, 2)].week_number == 9
    assert rows[dt.date(2010, 8, 31)].week_number == 35
    assert rows[dt.date(2010, 8, 31)].quarter == 3


def test_dim_product(stg):
    got = sorted(tuple(r) for r in warehouse.build_dim_product(cleaning.clean_sales(stg)).collect())
    assert got == [(1, "A1", "XMAS MUG", "Seasonal"), (2, "B2", "STEAM TRAIN", "Kitchen"),
                   (3, "C3", "WALLET", "Home & Garden"), (4, "D4", None, "Other")]


def test_dim_customer(stg):
    got = sorted(tuple(r) for r in warehouse.build_dim_customer(cleaning.clean_sales(stg)).collect())
    assert got == [(1, 1, "United Kingdom", "Low Value"), (2, 2, "France", "Low Value"),
                   (3, 3, "Spain", "Low Value")]


def test_abc(star):
    s, _ = star
    got = [(r.stock_code, r.cumulative_pct, r.abc_class[0])
           for r in analyses.abc_analysis(s).collect()]
    assert got == [("A1", 80.0, "A"), ("B2", 95.0, "B"), ("C3", 98.0, "C"), ("D4", 100.0, "C")]
    summary = [(r.abc_class[0], r.sku_count, float(r.revenue))
               for r in dashboard.abc_summary(s).collect()]
    assert summary == [("A", 1, 80.0), ("B", 1, 15.0), ("C", 2, 5.0)]


def test_slow_movers_window_rolls_forward(star):
    s, _ = star
    assert [r.stock_code for r in analyses.slow_movers(s).collect()] == ["D4"]


def test_monthly_seasonality(star):
    s, _ = star
    got = [(r.month_name, r.num_orders, r.total_qty, float(r.total_revenue))
           for r in analyses.monthly_seasonality(s.fact).collect()]
    assert got == [("January", 2, 19, 95.0), ("March", 1, 1, 3.0), ("August", 1, 1, 2.0)]


def test_country_concentration(star):
    s, _ = star
    got = [(r.country, r.pct_of_total_revenue, r.num_orders)
           for r in analyses.country_concentration(s).collect()]
    assert got == [("United Kingdom", 65.0, 1), ("France", 30.0, 1), ("Spain", 5.0, 2)]


def test_cancellations(stg):
    assert analyses.cancellation_by_product(stg).count() == 0
    got = [tuple(r) for r in analyses.cancellation_by_product(stg, min_lines=2).collect()]
    assert got == [("A1", "XMAS MUG", 8, 2, 5, 25.0)]
    assert tuple(dashboard.cancellation_summary(stg).first()) == (12, 2, 16.67)


def test_kpis(star):
    s, _ = star
    r = dashboard.kpi_totals(s.fact).first()
    assert (float(r.total_revenue), r.total_orders, r.total_customers) == (100.0, 4, 3)


def test_fact_keeps_every_clean_line(star, stg):
    s, _ = star
    assert s.fact.count() == cleaning.clean_sales(stg).count()
    assert s.fact.agg(F.sum("revenue")).first()[0] == \
        cleaning.clean_sales(stg).agg(F.sum("revenue")).first()[0]


def test_quality_report_accounts_for_every_line(stg):
    got = {r.outcome: r.line_count for r in cleaning.staging_quality_report(stg).collect()}
    assert got == {"no_invoice": 1, "cancelled": 2, "no_customer": 1, "bad_quantity": 1,
                   "bad_price": 1, "kept_no_date": 0, "kept": 6}
    rejects = cleaning.clean_sales_rejects(stg.withColumn("source_file", F.lit("f"))
                                           .withColumn("loaded_at", F.current_timestamp()))
    assert rejects.count() + cleaning.clean_sales(stg).count() == len(LINES)


def test_empty_staging(spark):
    empty = spark.createDataFrame([], STG_SCHEMA)
    assert tuple(dashboard.cancellation_summary(empty).first()) == (0, 0, None)
    kpi = dashboard.kpi_totals(empty.select(F.lit(None).cast("decimal(18,2)").alias("revenue"),
                                            "invoice", F.col("customer_id").alias("customer_key")))
    assert tuple(kpi.first()) == (None, 0, 0)


def test_rebuild_gives_same_tables_and_moves_pointer(spark, stg, tmp_path):
    root = str(tmp_path / "wh")
    first = warehouse.store_star(stg, root)
    first_rows = {n: sorted(map(repr, spark.read.parquet(p).collect())) for n, p in first.items()}
    second = warehouse.store_star(stg, root)
    current = warehouse.load_current_star(spark, root)
    assert first["fact_sales"] != second["fact_sales"]
    for name, df in current.items():
        assert sorted(map(repr, df.collect())) == first_rows[name]
    assert current["fact_sales"].inputFiles()[0].startswith(
        "file:" + second["fact_sales"]) or second["fact_sales"] in current["fact_sales"].inputFiles()[0]


def test_refresh_replaces_a_partitioned_table(spark, tmp_path):
    out = str(tmp_path / "ods")
    # A stale, differently shaped and partitioned table left at the location.
    spark.createDataFrame([(1, "x"), (2, "y")], "a int, part string") \
        .write.partitionBy("part").parquet(out)
    root = data_dir("sf0.001")
    stored = cleaning.table_refresh_job(spark, root, out=out)
    want = cleaning.clean_sales(tables.read(spark, root, tables.RAW_LINES)) \
        .select(*cleaning.STORED_COLUMNS)
    assert stored.columns == cleaning.STORED_COLUMNS
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, want.collect()))


def test_dashboard_export_writes_nulls(spark, star, stg, tmp_path):
    s, _ = star
    out = str(tmp_path / "dash")
    counts = {r.dataset: r.row_count for r in dashboard.export_dashboard(s, stg, out).collect()}
    assert set(counts) == set(dashboard.DATASETS)
    assert counts["kpi_totals"] == 1 and counts["abc_summary"] == 3
    lines = [r.value for r in spark.read.text(f"{out}/top_products").collect()]
    assert any('"description":null' in line for line in lines)
    again = {r.dataset: r.row_count for r in dashboard.export_dashboard(s, stg, out).collect()}
    assert again == counts


def test_empty_staging_builds_an_empty_star(spark, tmp_path):
    empty = spark.createDataFrame([], STG_SCHEMA)
    counts = {r.table_name: r.row_count
              for r in warehouse.build_warehouse(empty, str(tmp_path)).collect()}
    assert counts == {"stg_retail": 0, "ods_retail": 0, "dim_date": 0, "dim_product": 0,
                      "dim_customer": 0, "fact_sales": 0}
    star = warehouse.load_current_star(spark, str(tmp_path))
    s = tables.Star(star["fact_sales"], star["dim_product"], star["dim_customer"])
    assert analyses.abc_analysis(s).count() == 0
    assert analyses.slow_movers(s).count() == 0
    assert analyses.country_concentration(s).count() == 0
    assert analyses.monthly_seasonality(s.fact).count() == 0
    assert dashboard.abc_summary(s).count() == 0
    assert tuple(dashboard.kpi_totals(s.fact).first()) == (None, 0, 0)
