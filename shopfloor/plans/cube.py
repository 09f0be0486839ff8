"""Precomputed subtotals for dashboards with slicers.

Orders and customers are distinct counts, which don't add up over groups.  So
every combination of slicers gets its own totals, told apart by ``grouped_by``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import month_name, week_number
from shopfloor.functions.money import money_sum
from shopfloor.operators.groups import whole_groups
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table

TIME_LEVELS = {"all": [], "year": ["year"], "quarter": ["year", "quarter"],
               "month": ["year", "month_name"], "week": ["year", "week_number"]}
TIME_COLUMNS = ["year", "quarter", "month_name", "week_number"]
SLICERS = ["is_weekend", "category_bucket", "country"]


def groupings() -> list[list[str]]:
    """Columns of each grouping: every time level with every subset of slicers."""
    subsets = list(chain.from_iterable(combinations(SLICERS, n) for n in range(len(SLICERS) + 1)))
    return [[*level, *subset] for level in TIME_LEVELS.values() for subset in subsets]


def first_rows(names: pa.Table) -> np.ndarray:
    """Per row a number whose bit i says whether it is its key's first row in its group of grouping i.

    ``names`` has the key and then the columns that are grouped by; all rows of a key are in it.
    """
    n = names.num_rows
    codes = {c: names[c].combine_chunks().dictionary_encode("encode").indices.to_numpy() for c in names.column_names}
    groups, first = {(): codes[names.column_names[0]].astype(np.int64)}, np.zeros(n, np.int64)
    for i, grouping in enumerate(groupings()):
        for end in range(1, len(grouping) + 1):
            if (columns := tuple(grouping[:end])) not in groups:
                groups[columns] = pd.factorize(groups[columns[:-1]] * n + codes[columns[-1]])[0]
        # Groups are numbered as they appear, so a group's first row has a new highest number.
        highest = np.maximum.accumulate(groups[tuple(grouping)])
        first |= (np.diff(highest, prepend=-1) > 0).astype(np.int64) << i
    return first


def distinct_counts(sales: DataFrame, key: str, name: str) -> DataFrame:
    """How many values of ``key`` each combination of the columns adds to its group, per grouping.

    A value counts in the first of its rows in each group only, so the counts in the
    list ``name`` add up over combinations.  Rows are not multiplied by the groupings.
    """
    columns = TIME_COLUMNS + SLICERS

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            yield from table.select(columns).append_column("first", pa.array(first_rows(table))).to_batches()

    rows = sales.select(key, *columns).distinct()
    schema = ", ".join(f"{c} {kind}" for c, kind in rows.select(columns).dtypes)
    counts = [F.sum(F.getbit("first", F.lit(i))) for i in range(len(groupings()))]
    return (rows.repartition(key).sortWithinPartitions(key).mapInArrow(work, f"{schema}, first bigint")
            .groupBy(*columns).agg(F.array(*counts).alias(name)))


def sales_cube(star: tables.Star) -> DataFrame:
    """Revenue, distinct orders and distinct customers of every grouping and group.

    Undated sales and those without a product or customer row are left out.  A null
    country is a group; columns that a grouping doesn't use are null as well.  Sales
    are first summed per combination of all columns.  Only these combinations, whose
    number is bounded by the calendar, categories and countries, are multiplied by the
    groupings.
    """
    sales = (star.fact.where("date_key IS NOT NULL")
             .join(star.dim_product.select("product_key", "category_bucket"), "product_key")
             .join(star.dim_customer.select("customer_key", "country"), "customer_key")
             .select("category_bucket", "country", "invoice", "customer_key", "revenue",
                     F.year("date_key").alias("year"), F.quarter("date_key").alias("quarter"),
                     month_name("date_key").alias("month_name"), week_number("date_key").alias("week_number"),
                     F.dayofweek("date_key").isin(1, 7).cast("int").alias("is_weekend")))
    columns = TIME_COLUMNS + SLICERS
    parts = [sales.groupBy(*columns).agg(money_sum("revenue").alias("revenue")),
             distinct_counts(sales, "invoice", "orders"), distinct_counts(sales, "customer_key", "customers")]
    cells = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    level_of = {tuple(level): name for name, level in TIME_LEVELS.items()}
    groups = []
    for i, grouping in enumerate(groupings()):
        level = level_of[tuple(c for c in grouping if c in TIME_COLUMNS)]
        name = "+".join([level, *(c for c in grouping if c in SLICERS)])
        groups.append(F.struct(
            F.lit(name).alias("grouped_by"),
            *(F.when(F.lit(c in grouping), F.col(c)).alias(c) for c in columns), "revenue",
            F.get("orders", F.lit(i)).alias("orders"), F.get("customers", F.lit(i)).alias("customers")))
    return (cells.select(F.inline(F.array(*groups))).groupBy("grouped_by", *columns)
            .agg(money_sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
                 F.sum("customers").alias("customers")))


def sales_cube_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the cube from the stored star, store it and return the stored table."""
    out = out or output_root(spark, "sales_cube")
    write_table(sales_cube(tables.Star.load(spark, root)), out)
    return spark.read.parquet(out)


# --- reference SQL (DuckDB) -------------------------------------------------

SALES_CUBE_SQL = """
WITH s AS (
  SELECT f.*, category_bucket, country, CAST(year(date_key) AS INTEGER) AS year,
         CAST(quarter(date_key) AS INTEGER) AS quarter, strftime(date_key, '%B') AS month_name,
         CAST(strftime(date_key, '%W') AS INTEGER) AS week_number,
         CASE WHEN dayofweek(date_key) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM wh_fact_sales f JOIN wh_dim_product USING (product_key) JOIN wh_dim_customer USING (customer_key)
  WHERE date_key IS NOT NULL)
SELECT CASE WHEN grouping(quarter) = 0 THEN 'quarter' WHEN grouping(month_name) = 0 THEN 'month'
            WHEN grouping(week_number) = 0 THEN 'week' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END
       || CASE WHEN grouping(is_weekend) = 0 THEN '+is_weekend' ELSE '' END
       || CASE WHEN grouping(category_bucket) = 0 THEN '+category_bucket' ELSE '' END
       || CASE WHEN grouping(country) = 0 THEN '+country' ELSE '' END AS grouped_by,
       year, quarter, month_name, week_number, is_weekend, category_bucket, country,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(DISTINCT invoice) AS orders,
       count(DISTINCT customer_key) AS customers
FROM s
GROUP BY GROUPING SETS ((), (year), (year, quarter), (year, month_name), (year, week_number)),
         CUBE (is_weekend, category_bucket, country)
HAVING count(*) > 0
"""
