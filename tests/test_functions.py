"""Column expressions on hand-made edge cases."""
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
import random


from shopfloor.functions import (is_cancelled, keyword_category, line_revenue, parse_date,
                                 percent, shift_months, week_number)


def test_parse_date(spark):
    rows = [("2022-03-05 07:45:00",), ("3/5/2022 7:45",), ("2022-3-5",), ("2022-03",),
            ("2022-02-30",), ("not a date",), (None,), ("2024-02-29x",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_date("s")).collect()]
    assert got == [dt.date(2022, 3, 5), None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_shift_months_rolls_forward(spark):
    days = [dt.date(2023, 8, 31), dt.date(2022, 8, 29), dt.date(2010, 8, 31), dt.date(2024, 3, 15)]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d date")
           .select(shift_months("d", -6)).collect()]
    assert got == [dt.date(2023, 3, 3), dt.date(2022, 3, 1), dt.date(2010, 3, 3),
                   dt.date(2023, 9, 15)]


def test_week_number_matches_monday_weeks(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 13149, 7)] + \
        [dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2024, 12, 31)]
    got = spark.createDataFrame([(d,) for d in days], "d date") \
        .select("d", week_number("d").alias("w")).collect()
    for r in got:
        assert r.w == int(r.d.strftime("%W")), r.d


def test_keyword_category(spark):
    rows = [("ßtamp",), ("xmas mug",), ("STEAM TRAIN",), ("WALLET",), ("pink purse",),
            (None,), ("paper party",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(keyword_category("s")).collect()]
    assert got == ["Other", "Seasonal", "Kitchen", "Home & Garden", "Bags & Accessories",
                   "Other", "Stationery", "Other"]


def test_cancellation_flag(spark):
    rows = [("C123",), ("c123",), ("A123",), ("12C",), (" C1",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(is_cancelled("s")).collect()]
    assert got == [True, True, False, False, False, None]


def test_line_revenue_rounds_half_up(spark):
    df = spark.createDataFrame([(3, Decimal("0.415")), (1, Decimal("0.005"))],
                               "q bigint, p decimal(12,3)")
    got = [r[0] for r in df.select(line_revenue("q", "p")).collect()]
    assert got == [Decimal("1.25"), Decimal("0.01")]


def test_percent_is_exact(spark):
    rnd = random.Random(7)
    pairs = [(Decimal(rnd.randint(0, 10**9)) / 100, Decimal(rnd.randint(1, 10**9)) / 100)
             for _ in range(300)]
    pairs += [(Decimal("1"), Decimal("8")), (Decimal("0.5"), Decimal("0")), (Decimal("2"), Decimal("3"))]
    df = spark.createDataFrame(pairs, "n decimal(28,2), d decimal(28,2)")
    for r in df.select("n", "d", percent("n", "d").alias("p")).collect():
        if r.d == 0:
            assert r.p is None
            continue
        expected = float((Decimal(int(r.n * 100)) * 10000 / Decimal(int(r.d * 100)))
                         .quantize(Decimal("1"), rounding=ROUND_HALF_UP) / 100)
        assert r.p == expected, (r.n, r.d)


def test_percent_counts_one_decimal(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 5), (1, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(percent("n", "d", digits=1, scale=0)).collect()]
    assert got == [33.3, 66.7, 0.0, None]
