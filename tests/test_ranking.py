"""Whole-table rankings computed without a one-task window equal Spark's
plain windows, whatever the partitioning and with many ties."""
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.operators.ranking import (add_cumulative_desc, add_ntile, add_row_number,
                                         most_frequent)


@pytest.fixture(scope="module")
def table(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice([None, "a", "b", "B", "a ", "ä"]), rnd.randint(0, 30))
            for i in range(1, 2001)]
    return spark.createDataFrame(rows, "id long, code string, v long")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_row_number(table, parts):
    df = table.repartition(parts)
    got = add_row_number(df, [F.col("v").desc(), "id"], "rn")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


@pytest.mark.parametrize("n", [1, 7, 10, 12, 123, 2000])
def test_ntile(table, n):
    df = table.where(F.col("id") <= n).repartition(5)
    got = add_ntile(df, ["v", "id"], 10, "t")
    want = df.withColumn("t", F.ntile(10).over(Window.orderBy("v", "id")))
    assert sorted(got.select("id", "t").collect()) == sorted(want.select("id", "t").collect())


def test_cumulative_desc_shares_ties(table):
    df = table.repartition(7)
    got = add_cumulative_desc(df, "v", "cum")
    want = df.withColumn("cum", F.sum("v").over(Window.orderBy(F.col("v").desc())))
    assert sorted(got.select("id", "cum").collect()) == sorted(want.select("id", "cum").collect())


def test_most_frequent_null_wins_and_ties_go_low(spark):
    rows = [("k", None), ("k", None), ("k", "MUG"), ("t", "b"), ("t", "a"),
            ("u", None), ("u", "z"), (None, "x")]
    df = spark.createDataFrame(rows, "k string, v string")
    got = sorted(tuple(r) for r in most_frequent(df, ["k"], "v", "n").collect()
                 if r.k is not None)
    assert got == [("k", None, 2), ("t", "a", 1), ("u", "z", 1)]


def test_surrogate_keys_fixed_by_data(spark, table):
    a = add_row_number(table.select("code").distinct().repartition(1),
                       [F.col("code").asc_nulls_first()], "k").collect()
    b = add_row_number(table.select("code").distinct().repartition(9),
                       [F.col("code").asc_nulls_first()], "k").collect()
    assert sorted(a, key=lambda r: r.k) == sorted(b, key=lambda r: r.k)
    assert [r.code for r in sorted(a, key=lambda r: r.k)] == [None, "B", "a", "a ", "b", "ä"]
