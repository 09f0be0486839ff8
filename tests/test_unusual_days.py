"""Unusual sales days against the definition; the sales are made up for the test."""
import datetime as dt
import random
from statistics import median

from shopfloor.plans.outliers import unusual_sales_days
from tests.test_plans import _plan


def test_unusual_days_follow_the_definition(spark):
    rng = random.Random(3)
    days = {(p, d): rng.choice([1, 2, 3, 900]) for p in (1, 2) for d in rng.sample(range(200), 60)}
    date = lambda d: dt.date(2022, 1, 1) + dt.timedelta(d)
    fact = spark.createDataFrame([(p, date(d), "a", n) for (p, d), n in days.items()],
                                 "product_key long, date_key date, invoice string, quantity long")
    wanted = set()
    for (p, d), n in days.items():
        others = [m for (q, e), m in days.items() if q == p and 0 < abs(e - d) <= 45]
        if len(others) >= 8:
            usual = median(others)
            spread = max(median(abs(m - usual) for m in others), 1)
            if (n - usual) / spread > 20:
                wanted.add((p, date(d), n, usual, spread, (n - usual) / spread, n))
    found = unusual_sales_days(fact)
    assert wanted and {tuple(r) for r in found.collect()} == wanted
    assert "collect_list" not in _plan(found)  # a list per day and neighbour takes too long
