"""Worked examples for corrections of raw lines, cohorts and baskets, all made up for the tests."""
import datetime as dt

from shopfloor.plans import baskets, corrections, customers

LINE = ("invoice string, stock_code string, description string, quantity bigint, invoice_date string, "
        "price decimal(12,3), customer_id bigint, country string, source_file string")


def line(invoice, quantity, day, source="a", code="X", customer=1):
    return invoice, code, None, quantity, day, 1, customer, "UK", source


def lines(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(*r[:5], Decimal(r[5]), *r[6:]) for r in rows], LINE)


def test_resent_lines_leave_the_largest_number_of_copies(spark):
    stg = lines(spark, [line("1", 2, None), line("1", 2, None), line("1", 2, None, "b"),
                        line("2", 2, None, "b"), line("2", 2, None, "c")])
    got = corrections.drop_resent_lines(stg)
    assert sorted(r.invoice for r in got.collect()) == ["1", "1", "2"]


def test_cancellation_takes_the_latest_sale_that_is_large_enough(spark):
    stg = lines(spark, [
        line("1", 5, "2022-01-01"), line("2", 9, "2022-01-03"), line("3", 9, "2022-01-03"),
        line("4", 2, "2022-01-05"), line("5", 9, "2022-02-01"),
        line("C1", -4, "2022-01-09"), line("C2", -4, "2022-01-02"), line("c3", -10, "2022-01-09"),
        line("C4", 4, "2022-01-09"), line("C5", -1, "no date"), line("C6", -1, "2022-01-09", customer=None)])
    got = {r.invoice: r.sale_invoice for r in corrections.cancellation_match(stg).collect()}
    assert got == {"C1": "3", "C2": "1", "c3": None, "C4": None, "C5": None, "C6": None}


def test_cohorts_and_baskets(spark):
    day = dt.date
    fact = spark.sql("""SELECT * FROM VALUES
        (DATE'2022-01-31', 1L, 1L, 'a', 10.00BD), (DATE'2022-01-01', 2L, 2L, 'b', 5.00BD),
        (DATE'2022-03-01', 2L, 1L, 'c', 7.00BD), (DATE'2022-03-01', 1L, 1L, 'c', 1.00BD),
        (NULL, 1L, 2L, 'd', 9.00BD) AS t(date_key, product_key, customer_key, invoice, revenue)""")
    got = sorted(tuple(r)[:5] for r in customers.customer_cohorts(fact).collect())
    assert got == [(day(2022, 1, 1), 0, 2, 2, 100.0), (day(2022, 1, 1), 2, 2, 1, 50.0)]
    products = spark.createDataFrame([(1, "one"), (2, "two")], "product_key long, description string")
    pair, = baskets.product_affinity(fact, products).collect()
    assert tuple(pair) == (1, 2, "one", "two", 1, 1 / 3, 1 / 2, 4 / 6)
