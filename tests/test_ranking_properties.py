"""Property tests: the distributed rankings equal Spark's plain windows on
random inputs with ties and nulls, for any number of input partitions."""
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.operators.ranking import add_cumulative_desc, add_ntile, add_row_number

values = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
                  min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, vals, parts):
    rows = [(i, v) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "id long, v long").repartition(parts)


@SETTINGS
@given(vals=values, parts=st.integers(min_value=1, max_value=6))
def test_row_number_property(spark, vals, parts):
    df = _frame(spark, vals, parts)
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    got = add_row_number(df, order, "r").select("id", "r").collect()
    want = df.withColumn("r", F.row_number().over(Window.orderBy(*order))) \
        .select("id", "r").collect()
    assert sorted(got) == sorted(want)


@SETTINGS
@given(vals=values, parts=st.integers(min_value=1, max_value=6),
       tiles=st.integers(min_value=1, max_value=12))
def test_ntile_property(spark, vals, parts, tiles):
    df = _frame(spark, vals, parts)
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    got = add_ntile(df, order, tiles, "t").select("id", "t").collect()
    want = df.withColumn("t", F.ntile(tiles).over(Window.orderBy(*order))) \
        .select("id", "t").collect()
    assert sorted(got) == sorted(want)


@SETTINGS
@given(vals=values, parts=st.integers(min_value=1, max_value=6))
def test_cumulative_property(spark, vals, parts):
    df = _frame(spark, vals, parts)
    got = add_cumulative_desc(df, "v", "c").select("id", "c").collect()
    w = Window.orderBy(F.col("v").desc())
    want = df.withColumn("c", F.when(F.col("v").isNotNull(), F.sum("v").over(w))) \
        .select("id", "c").collect()
    assert sorted(got) == sorted(want)
