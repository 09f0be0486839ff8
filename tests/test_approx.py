"""Approximate reports stay within their stated error of the exact ones."""
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.plans import analyses, approx, blocks, dashboard
from shopfloor.sources import tables
from tests.conftest import data_dir


def _within(est, exact):
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_yearly_kpis(spark):
    fact = tables.read(spark, data_dir("sf0.01"), tables.FACT)
    exact = {r.year: r for r in dashboard.yearly_kpis(fact).collect()}
    got = approx.approx_yearly_kpis(fact).collect()
    assert sorted(exact) == [r.year for r in got]
    for r in got:
        assert r.revenue == exact[r.year].revenue
        assert _within(r.orders, exact[r.year].orders)
        assert _within(r.customers, exact[r.year].customers)


def test_country_concentration(spark):
    star = tables.Star.load(spark, data_dir("sf0.01"))
    exact = {r.country: r for r in analyses.country_concentration(star).collect()}
    got = approx.approx_country_concentration(star).collect()
    assert sorted(exact, key=str) == sorted((r.country for r in got), key=str)
    for r in got:
        e = exact[r.country]
        assert (r.total_revenue, r.pct_of_total_revenue) == (e.total_revenue,
                                                             e.pct_of_total_revenue)
        assert _within(r.num_customers, e.num_customers)
        assert _within(r.num_orders, e.num_orders)


def test_customer_segments_err_only_near_boundaries(spark):
    fact = tables.read(spark, data_dir("sf0.01"), tables.FACT)
    exact = blocks.spend_deciles(fact)
    n = exact.count()
    ranked = exact.withColumn("i", F.row_number().over(Window.orderBy("total_spend",
                                                                       "customer_key")))
    got = {r.customer_key: r.decile for r in approx.approx_customer_segments(fact).collect()}
    ends = [r.i for r in ranked.groupBy("decile").agg(F.max("i").alias("i")).collect()]
    for r in ranked.collect():
        if got[r.customer_key] != r.decile:
            assert min(abs(r.i - e) for e in ends) <= 0.01 * n
    by_spend = sorted((r.total_spend, r.customer_key) for r in ranked.collect())
    deciles = [got[k] for _, k in by_spend]
    assert deciles == sorted(deciles)


def test_customer_segments_with_a_hot_spend_value(spark):
    import random
    from decimal import Decimal
    rnd = random.Random(5)
    # Invented sales: a third of the customers spend exactly the same amount.
    rows = []
    for key in range(1, 3001):
        if key % 3 == 0:
            rows.append((key, Decimal("50.00")))
        else:
            rows.append((key, Decimal(rnd.randint(1, 10000)) / 100))
    fact = spark.createDataFrame(rows, "customer_key long, revenue decimal(18,2)")
    exact = blocks.spend_deciles(fact)
    n = exact.count()
    ranked = exact.withColumn("i", F.row_number().over(Window.orderBy("total_spend",
                                                                       "customer_key")))
    ends = [r.i for r in ranked.groupBy("decile").agg(F.max("i").alias("i")).collect()]
    got = {r.customer_key: r.decile for r in approx.approx_customer_segments(fact).collect()}
    wrong = 0
    for r in ranked.collect():
        if got[r.customer_key] != r.decile:
            wrong += 1
            assert min(abs(r.i - e) for e in ends) <= 0.01 * n
    order = sorted(ranked.collect(), key=lambda r: (r.total_spend, r.customer_key))
    deciles = [got[r.customer_key] for r in order]
    assert deciles == sorted(deciles)


def test_few_customers_get_exact_deciles(spark):
    from decimal import Decimal
    for n in [1, 5, 9, 12, 37]:
        # Invented spends, some tied.
        rows = [(k, Decimal(k % 4 + 1)) for k in range(1, n + 1)]
        fact = spark.createDataFrame(rows, "customer_key long, revenue decimal(18,2)")
        exact = {r.customer_key: r.decile for r in blocks.spend_deciles(fact).collect()}
        got = {r.customer_key: r.decile for r in approx.approx_customer_segments(fact).collect()}
        assert got == exact, n
