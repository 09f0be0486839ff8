"""Edge cases worked out by hand, one rule each, on small invented tables."""
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopfloor.plans import analyses, cleaning, dashboard, warehouse
from shopfloor.sources import tables

FACT = ("date_key date, product_key long, customer_key long, invoice string, "
        "quantity long, price decimal(12,3), revenue decimal(18,2)")
PRODUCT = "product_key long, stock_code string, description string, category_bucket string"
CUSTOMER = "customer_key long, customer_id long, country string, customer_segment string"
STG = ("invoice string, stock_code string, description string, quantity bigint, "
       "invoice_date string, price decimal(12,3), customer_id bigint, country string")


def _star(spark, fact_rows, products, customers=((1, 1, "UK", "Low Value"),)):
    return tables.Star(spark.createDataFrame(fact_rows, FACT),
                       spark.createDataFrame(list(products), PRODUCT),
                       spark.createDataFrame(list(customers), CUSTOMER))


def _sale(day, product, revenue, qty=1, invoice="i1", customer=1):
    return (day, product, customer, invoice, qty, Decimal("1.000"), Decimal(revenue))


D = dt.date(2022, 5, 1)


def test_deciles_of_twelve_customers(spark):
    rows = [(i, i, "UK", Decimal(i * 10)) for i in range(1, 13)]
    ods = spark.createDataFrame(rows, "customer_id long, customer_key long, country string, "
                                      "revenue decimal(18,2)")
    dim = warehouse.build_dim_customer(ods)
    segments = [r.customer_segment for r in dim.orderBy("customer_id").collect()]
    assert segments.count("Low Value") == 7
    assert segments.count("Mid Value") == 3
    assert segments.count("High Value") == 2


def test_abc_ties_share_a_class(spark):
    products = [(k, f"S{k}", f"D{k}", "Other") for k in range(1, 5)]
    star = _star(spark, [_sale(D, 1, "50"), _sale(D, 2, "20"), _sale(D, 3, "20"),
                         _sale(D, 4, "10")], products)
    got = [(r.stock_code, r.cumulative_pct, r.abc_class[0])
           for r in analyses.abc_analysis(star).collect()]
    assert got == [("S1", 50.0, "A"), ("S2", 90.0, "B"), ("S3", 90.0, "B"), ("S4", 100.0, "C")]
    star2 = _star(spark, [_sale(D, 1, "90"), _sale(D, 2, "10")], products[:2])
    assert [r.abc_class[0] for r in analyses.abc_analysis(star2).collect()] == ["B", "C"]


def test_slow_mover_window_includes_its_first_day(spark):
    latest = dt.date(2023, 8, 31)
    products = [(1, "IN", "x", "Other"), (2, "OUT", "y", "Other"), (3, "LAST", "z", "Other")]
    star = _star(spark, [_sale(dt.date(2023, 3, 3), 1, "1"), _sale(dt.date(2023, 3, 2), 2, "1"),
                         _sale(latest, 3, "1")], products)
    assert sorted(r.stock_code for r in analyses.slow_movers(star).collect()) == ["IN", "LAST"]


def test_minimum_lines_apply_per_spelling(spark):
    rows = [("C1" if i % 2 else "1", "A1", spelling, 1, "2022-01-01", Decimal("1"), 1, "UK")
            for spelling in ["MUG", "Mug"] for i in range(9)]
    assert analyses.cancellation_by_product(spark.createDataFrame(rows, STG)).count() == 0


def test_shared_description_merges_in_top_products(spark):
    products = [(1, "A", "SAME", "Other"), (2, "B", "SAME", "Other")]
    star = _star(spark, [_sale(D, 1, "5"), _sale(D, 2, "7")], products)
    top = dashboard.top_products(star).collect()
    assert [(r.description, r.revenue) for r in top] == [("SAME", Decimal("12.00"))]
    assert analyses.abc_analysis(star).count() == 2


def test_line_without_stock_code(spark):
    rows = [("1", None, "GIFT", 2, "2022-01-01 10:00", Decimal("3"), 1, "UK"),
            ("2", "P", "MUG", 1, "2022-01-01 10:00", Decimal("4"), 1, "UK")]
    ods = cleaning.clean_sales(spark.createDataFrame(rows, STG))
    dp, dc = warehouse.build_dim_product(ods), warehouse.build_dim_customer(ods)
    fact = warehouse.build_fact_sales(ods, dp, dc)
    keys = {r.invoice: r.product_key for r in fact.collect()}
    assert keys["1"] is None and keys["2"] == 2
    assert [r.stock_code for r in dp.orderBy("product_key").collect()] == [None, "P"]
    star = tables.Star(fact, dp, dc)
    assert dashboard.kpi_totals(fact).first().total_revenue == Decimal("10.00")
    assert [r.stock_code for r in analyses.abc_analysis(star).collect()] == ["P"]


def test_ties_at_a_limit_go_to_the_lowest_codes(spark):
    products = [(k, f"S{k:02d}", "x", "Other") for k in range(1, 32)]
    star = _star(spark, [_sale(D, k, "1") for k in range(1, 32)], products)
    got = [r.stock_code for r in analyses.slow_movers(star).collect()]
    assert got == [f"S{k:02d}" for k in range(1, 31)]


def test_identical_lines_are_all_kept(spark):
    row = ("1", "A", "MUG", 1, "2022-01-01 10:00", Decimal("2"), 1, "UK")
    stg = spark.createDataFrame([row, row], STG)
    assert cleaning.clean_sales(stg).count() == 2
    assert cleaning.clean_sales(stg).agg(F.sum("revenue")).first()[0] == Decimal("4.00")
