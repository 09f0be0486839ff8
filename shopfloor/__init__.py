"""shopfloor: sales and supply-chain analytics for an online gift shop, on Spark.

Raw invoice lines (or the CSV export files they come from) are cleaned into
sale lines, shaped into a star schema (date, product and customer dimensions
around a sales fact) and analysed: ABC (Pareto) classes, slow movers,
seasonality, country concentration, cancellation rates and dashboard datasets.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans, prunes and distributes the work.  The
``*_job(spark, root)`` functions next to them read the stored tables under a
root folder and run one job end to end.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
