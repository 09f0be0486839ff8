"""Invariants across jobs: breakdowns add up, keys are gapless and unique,
and results do not depend on the number of shuffle partitions."""
from pyspark.sql import functions as F

from shopfloor.plans import analyses, cleaning, dashboard, warehouse
from shopfloor.sources import tables
from tests.conftest import data_dir
from tests.oracle import rows_of


def _total(df, col="revenue"):
    return df.agg(F.sum(col)).first()[0]


def test_breakdowns_add_up(spark):
    star = tables.Star.load(spark, data_dir("sf0.01"))
    fact = star.fact
    with_product = fact.join(star.dim_product.select("product_key"), "product_key")
    with_customer = fact.join(star.dim_customer.select("customer_key"), "customer_key")
    dated = fact.where(F.col("date_key").isNotNull())
    assert _total(dashboard.category_revenue(star)) == _total(with_product)
    assert _total(dashboard.segment_revenue(star)) == _total(with_customer)
    assert _total(dashboard.monthly_revenue(fact)) == _total(dated)
    assert _total(dashboard.yearly_kpis(fact)) == _total(dated)
    assert _total(dashboard.abc_summary(star)) == _total(with_product)
    pivot = dashboard.monthly_pivot(fact)
    assert sum(v for r in pivot.collect() for v in list(r)[1:] if v is not None) == _total(dated)
    shares = analyses.country_concentration(star, limit=1000).collect()
    # Each share is rounded to 2 places, so the sum is off by at most 0.005 each.
    assert abs(sum(r.pct_of_total_revenue for r in shares) - 100) <= 0.005 * len(shares) + 1e-9


def test_warehouse_keys_gapless_and_fact_complete(spark, tmp_path):
    stg = tables.read(spark, data_dir("sf0.01"), tables.RAW_LINES)
    paths = warehouse.store_star(stg, str(tmp_path))
    ods = spark.read.parquet(paths["ods_retail"])
    fact = spark.read.parquet(paths["fact_sales"])
    assert fact.count() == ods.count()
    assert _total(fact) == _total(ods)
    for name, key in [("dim_product", "product_key"), ("dim_customer", "customer_key")]:
        dim = spark.read.parquet(paths[name])
        n = dim.count()
        stats = dim.agg(F.min(key), F.max(key), F.count_distinct(key)).first()
        assert tuple(stats) == (1, n, n)
    assert fact.where(F.col("customer_key").isNull()).count() == 0


def test_same_result_for_any_partition_count(spark):
    star = tables.Star.load(spark, data_dir("sf0.01"))
    stg = tables.read(spark, data_dir("sf0.01"), tables.RAW_LINES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ["3", "17"]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([rows_of(analyses.abc_analysis(star)),
                            rows_of(warehouse.build_dim_customer(cleaning.clean_sales(stg))),
                            rows_of(dashboard.top_products(star, by_year=True))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_shared_aggregates_change_no_dataset(spark):
    root = data_dir("sf0.01")
    star = tables.Star.load(spark, root)
    stg = tables.read(spark, root, tables.RAW_LINES)
    plain = dashboard.dashboard_datasets(star, stg)
    shared_star = dashboard.with_shared_aggregates(star)
    try:
        shared = dashboard.dashboard_datasets(shared_star, stg)
        for name in dashboard.DATASETS:
            assert rows_of(shared[name]) == rows_of(plain[name]), name
    finally:
        for df in shared_star.shared.values():
            df.unpersist()
