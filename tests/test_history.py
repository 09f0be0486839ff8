"""Customers' values of the day, and summaries that answer for any period."""
import datetime as dt

from pyspark.sql import functions as F

from shopfloor.plans import activity, cleaning, history
from shopfloor.sources import tables
from tests.conftest import data_dir


def test_lines_get_the_country_of_their_day(spark):
    """A customer moves: old sales stay in the old country."""
    lines = [(1, "2022-01-05", "France", 3), (1, "2022-02-01", "Spain", 5), (1, "2022-02-20", "Spain", 5),
             (2, "2022-03-01", None, 9)]
    dated = spark.createDataFrame(lines, "customer_id long, day string, country string, revenue int").select(
        "customer_id", F.to_date("day").alias("invoice_date"), "country", F.col("revenue").cast("decimal(18,2)"))
    periods = history.customer_history(dated)
    got = {(r.customer_id, r.country, r.valid_from, r.valid_to) for r in periods.collect() if r.customer_id == 1}
    assert {(c, f) for _, c, f, _ in got} >= {("France", dt.date(2022, 1, 1)), ("Spain", dt.date(2022, 2, 1))}
    then = history.lines_as_of(dated, periods).orderBy("invoice_date").collect()
    assert [r.country_then for r in then] == ["France", "Spain", "Spain", None]
    assert sum(r.lines for r in history.revenue_then(history.lines_as_of(dated, periods)).collect()) == 4


def test_every_dated_line_has_one_period(spark):
    dated = cleaning.clean_sales(tables.read(spark, data_dir("odd"), tables.RAW_LINES)).where("invoice_date IS NOT NULL")
    assert history.lines_as_of(dated, history.customer_history(dated)).count() == dated.count()


def test_daily_summary_answers_for_any_period_and_selection(spark):
    star = tables.Star.load(spark, data_dir("sf0.001"))
    daily = activity.daily_customers(star).cache()
    sales = star.fact.join(star.dim_customer, "customer_key").where("date_key BETWEEN '2022-02-03' AND '2022-08-09'")
    country, want = sales.groupBy("country").agg(F.count_distinct("customer_key")).where("country IS NOT NULL").first()
    assert activity.count_customers(daily, "2022-02-03", "2022-08-09", country=country) == want
    everyone = star.fact.where("date_key IS NOT NULL").select("customer_key").distinct().count()
    assert activity.count_customers(daily, "2000-01-01", "2100-01-01") == everyone
