"""ABC-XYZ classes on a small star with demand worked out by hand."""
import datetime as dt
from decimal import Decimal

from shopfloor.plans.inventory import abc_xyz_classes
from shopfloor.sources import tables


def test_xyz_from_monthly_demand(spark):
    d = [dt.date(2022, m, 10) for m in (1, 2, 3, 4)]
    # Invented sales: product 1 sells 5 units every month, product 2 sells
    # 20 units in one month only, product 3 has a sale with no date.
    fact = [(d[i], 1, 1, f"i{i}", 5, Decimal("1.000"), Decimal("5.00")) for i in range(4)]
    fact += [(d[0], 2, 1, "j", 20, Decimal("1.000"), Decimal("20.00")),
             (None, 3, 1, "k", 1, Decimal("1.000"), Decimal("1.00"))]
    fact_df = spark.createDataFrame(fact, "date_key date, product_key long, customer_key long, "
                                          "invoice string, quantity long, price decimal(12,3), "
                                          "revenue decimal(18,2)")
    prod = spark.createDataFrame([(1, "P1", "MUG", "Kitchen"), (2, "P2", "BAG", "Bags"),
                                  (3, "P3", "PEN", "Stationery")],
                                 "product_key long, stock_code string, description string, "
                                 "category_bucket string")
    cust = spark.createDataFrame([(1, 10, "France", "Low Value")],
                                 "customer_key long, customer_id long, country string, "
                                 "customer_segment string")
    rows = {r.stock_code: r for r in abc_xyz_classes(tables.Star(fact_df, prod, cust)).collect()}
    assert (rows["P1"].months_sold, rows["P1"].demand_cv, rows["P1"].xyz_class) == (4, 0.0, "X")
    assert (rows["P2"].months_sold, rows["P2"].demand_cv, rows["P2"].xyz_class) == \
        (1, round(3 ** 0.5, 4), "Z")
    assert rows["P3"].xyz_class is None and rows["P3"].demand_cv is None
    # P1 and P2 tie at 20 of 41 in revenue, so both sit at a cumulative 97.56%.
    assert {r.abc_class for r in rows.values()} == {"C - Bottom 5%"}
