"""Jobs of the shop warehouse: cleaning, star schema, analyses, dashboard,
staging loads and load checks.  Each module holds pure DataFrame functions,
the ``*_job(spark, root)`` entry points that run them over stored tables, and
reference SQL (DuckDB dialect) stating what each job returns."""
