"""Plan checks: no Python in the hot path, filters reach the scan, hot keys
are combined early."""
import pytest

from shopfloor.plans import analyses, cleaning, dashboard
from shopfloor.sources import tables
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, r: cleaning.clean_sales(tables.read(s, r, tables.RAW_LINES)),
    lambda s, r: analyses.slow_movers(tables.Star.load(s, r)),
    lambda s, r: analyses.country_concentration(tables.Star.load(s, r)),
    lambda s, r: dashboard.top_products(tables.Star.load(s, r), by_year=True),
    lambda s, r: dashboard.star_query(tables.Star.load(s, r), ["category_bucket", "country"],
                                      year=2022, top_n=20),
])
def test_no_python_udf(spark, build):
    plan = _plan(build(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clean_filters_reach_scan(spark):
    df = cleaning.clean_sales(tables.read(spark, data_dir("sf0.001"), tables.RAW_LINES))
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [", 1)[1]
    for f in ["IsNotNull(invoice)", "IsNotNull(customer_id)", "GreaterThan(q"]:
        assert f in pushed


def test_year_slice_prunes_at_scan(spark):
    df = dashboard.monthly_revenue(tables.read(spark, data_dir("sf0.001"), tables.FACT), 2022)
    plan = _plan(df)
    assert "GreaterThanOrEqual(date_key,2022-01-01)" in plan
    assert "ReadSchema: struct<date_key:date,revenue:decimal(18,2)>" in plan


def test_hot_keys_are_combined_before_the_shuffle(spark):
    from shopfloor.operators.ranking import most_frequent
    lines = tables.read(spark, data_dir("sf0.001"), tables.RAW_LINES)
    for df in [most_frequent(lines, ["stock_code"], "description"),
               analyses.cancellation_by_product(lines)]:
        plan = _plan(df)
        first_exchange = plan.rfind("Exchange hashpartitioning")
        assert first_exchange > 0
        assert "HashAggregate" in plan[first_exchange:] and "partial_count" in plan[first_exchange:]


def test_stored_fact_prunes_years(spark, tmp_path):
    from shopfloor.plans import warehouse
    paths = warehouse.store_star(tables.read(spark, data_dir("sf0.001"), tables.RAW_LINES),
                                 str(tmp_path))
    fact = spark.read.parquet(paths["fact_sales"])
    assert warehouse.YEAR_PARTITION in fact.columns
    plan = _plan(dashboard.monthly_revenue(fact, 2022))
    assert "PartitionFilters: [isnotnull(sale_year" in plan and "(sale_year" in plan
    assert "= 2022)" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
