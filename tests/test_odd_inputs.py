"""Cases that once gave wrong results: null groups, repeated deliveries, blank lines."""
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopfloor.plans import approx, dashboard, warehouse
from shopfloor.sources import tables
from tests.conftest import data_dir

EXPORT = "export_id long, file_name string, exported_at timestamp, content binary"
HEADER = b"Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
LINE = b"1,A,MUG,2,2023-01-02 10:00:00,1.5,7.0,France"


def test_null_country_is_counted_exactly(spark):
    day = dt.date(2023, 1, 2)
    fact = spark.createDataFrame(
        [(day, 1, 1, "i1", 1, Decimal("2.000"), Decimal("2.00")), (day, 1, 2, "i2", 1, Decimal("3.000"), Decimal("3.00"))],
        "date_key date, product_key long, customer_key long, invoice string, quantity long, "
        "price decimal(12,3), revenue decimal(18,2)")
    customers = spark.createDataFrame([(1, 10, None, "Low Value"), (2, 20, "France", "Low Value")],
                                      "customer_key long, customer_id long, country string, customer_segment string")
    products = spark.createDataFrame([(1, "A", "MUG", "Kitchen")],
                                     "product_key long, stock_code string, description string, category_bucket string")
    got = approx.approx_country_concentration(tables.Star(fact, products, customers)).collect()
    assert {(r.country, r.num_customers, r.num_orders) for r in got} == {(None, 1, 1), ("France", 1, 1)}
    quarters = dashboard.star_query(tables.Star(fact, products, customers),
                                    ["quarter", "month_name", "is_weekend", "week_number"], ["lines"]).collect()
    assert [tuple(r) for r in quarters] == [(1, "January", 0, 1, 2)]


def test_stored_fact_files_are_in_date_order(spark, scratch):
    lines = tables.read(spark, data_dir("sf0.001"), tables.RAW_LINES).orderBy(F.rand(3))
    paths = warehouse.store_star(lines, scratch)
    fact = spark.read.parquet(paths["fact_sales"])
    for file in fact.inputFiles():
        days = [r[0] for r in spark.read.parquet(file).select("date_key").collect()]
        assert days == sorted(days, key=lambda d: d or dt.date.min)
    warehouse.store_star(lines, scratch)
    assert warehouse.load_current_star(spark, scratch)["fact_sales"].count() == fact.count()
