"""Raw staging lines -> cleaned sale lines, rejects and a load report.

A clean line has an invoice that is not a cancellation (a leading C or c), a
customer, and a positive quantity and price.  Everything else is rejected
with the first rule it breaks.  Repeated lines are all kept: sale lines are
a bag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import is_cancelled, line_revenue, parse_date
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, report_count, write_table

# Reject reasons, in the order the rules are tested.
REJECT_REASONS = ["no_invoice", "cancelled", "no_customer", "bad_quantity", "bad_price"]
# Outcomes of a load: the reject reasons, then the two kinds of kept lines.
OUTCOMES = REJECT_REASONS + ["kept_no_date", "kept"]

CLEAN_COLUMNS = ["invoice", "stock_code", "description", "quantity", "price",
                 "customer_id", "country", "invoice_date", "revenue"]
# The stored table of cleaned lines keeps the staging column order.
STORED_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date",
                  "price", "customer_id", "country", "revenue"]


def is_clean() -> Column:
    """Predicate for a clean line; written as a conjunction of simple
    comparisons so the null tests and ranges reach the Parquet scan."""
    return (F.col("invoice").isNotNull() & ~is_cancelled("invoice")
            & F.col("customer_id").isNotNull()
            & (F.col("quantity") > 0) & (F.col("price") > 0))


def reject_reason() -> Column:
    """The first cleaning rule a raw line breaks, or null for a clean line."""
    return (F.when(F.col("invoice").isNull(), "no_invoice")
            .when(is_cancelled("invoice"), "cancelled")
            .when(F.col("customer_id").isNull(), "no_customer")
            .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
            .when(F.col("price").isNull() | (F.col("price") <= 0), "bad_price"))


def clean_sales(stg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean lines with a parsed date and line revenue.

    Raw values are kept exactly (no trimming or case change).  The date is
    the leading ``YYYY-MM-DD`` of the text, or null when unreadable; such
    lines are still kept.  ``extra`` names raw columns to carry along.
    """
    return stg.where(is_clean()).select(
        "invoice", "stock_code", "description", "quantity", "price",
        "customer_id", "country",
        parse_date("invoice_date").alias("invoice_date"),
        line_revenue("quantity", "price").alias("revenue"),
        *(extra or []))


def clean_sales_rejects(stg: DataFrame) -> DataFrame:
    """Every raw line that cleaning drops, unchanged, with its reason."""
    return (stg.withColumn("reject_reason", reject_reason())
            .where(F.col("reject_reason").isNotNull())
            .select(*tables.LINE_COLUMNS, "source_file", "loaded_at", "reject_reason"))


def staging_quality_report(stg: DataFrame) -> DataFrame:
    """Raw line counts per cleaning outcome: always seven rows.

    One pass with a conditional count per outcome (partial aggregation, no
    shuffle of lines), then the single result row is turned into rows.
    """
    outcome = F.coalesce(reject_reason(),
                         F.when(parse_date("invoice_date").isNull(), "kept_no_date")
                         .otherwise("kept"))
    marked = stg.select(outcome.alias("outcome"))
    counts = marked.agg(*[F.count(F.when(F.col("outcome") == o, 1)).alias(o)
                          for o in OUTCOMES])
    rows = F.array(*[F.struct(F.lit(o).alias("outcome"),
                              F.col(f"`{o}`").cast("long").alias("line_count"))
                     for o in OUTCOMES])
    return counts.select(F.inline(rows))


# --- jobs -----------------------------------------------------------------

def clean_sales_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean ``retail_lines`` under ``root``, store the cleaned lines
    (replacing an earlier table) and return the stored table."""
    out = out or output_root(spark, "ods_retail")
    write_table(clean_sales(tables.read(spark, root, tables.RAW_LINES)), out)
    stored = spark.read.parquet(out)
    report_count(stored, "ods_retail")
    return stored


def clean_sales_rejects_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rejected raw lines, with reasons, to a quarantine table."""
    out = out or output_root(spark, "ods_rejects")
    write_table(clean_sales_rejects(tables.read(spark, root, tables.RAW_LINES)), out)
    return spark.read.parquet(out)


def staging_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return staging_quality_report(tables.read(spark, root, tables.RAW_LINES))


def table_refresh_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the cleaned lines twice at one location and read them back.

    The write is a drop-and-recreate, so the second run leaves exactly the
    same rows, with nothing doubled and nothing left from earlier contents.
    """
    out = out or output_root(spark, "table_refresh")
    ods = clean_sales(tables.read(spark, root, tables.RAW_LINES)).select(*STORED_COLUMNS)
    for _ in range(2):
        write_table(ods, out)
    return spark.read.parquet(out)


# --- reference SQL (DuckDB) -------------------------------------------------

DUCK_PARSE_DATE = ("CASE WHEN regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                    "THEN TRY_CAST(substr({0}, 1, 10) AS DATE) END")
DUCK_CANCELLED = "(substr(invoice, 1, 1) IN ('C', 'c'))"
DUCK_CLEAN_FILTER = (f"invoice IS NOT NULL AND NOT {DUCK_CANCELLED} AND customer_id IS NOT NULL "
               "AND quantity > 0 AND price > 0")

CLEAN_SALES_SQL = f"""
SELECT invoice, stock_code, description, quantity, price, customer_id, country,
       {DUCK_PARSE_DATE.format('invoice_date')} AS invoice_date,
       CAST(round(quantity * price, 2) AS DECIMAL(18,2)) AS revenue
FROM retail_lines WHERE {DUCK_CLEAN_FILTER}
"""

_DUCK_REASON = f"""CASE WHEN invoice IS NULL THEN 'no_invoice'
     WHEN {DUCK_CANCELLED} THEN 'cancelled'
     WHEN customer_id IS NULL THEN 'no_customer'
     WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
     WHEN price IS NULL OR price <= 0 THEN 'bad_price' END"""

CLEAN_SALES_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id,
         country, source_file, loaded_at, {_DUCK_REASON} AS reject_reason
  FROM retail_lines) WHERE reject_reason IS NOT NULL
"""

STAGING_QUALITY_REPORT_SQL = f"""
WITH o AS (
  SELECT coalesce({_DUCK_REASON},
                  CASE WHEN {DUCK_PARSE_DATE.format('invoice_date')} IS NULL
                       THEN 'kept_no_date' ELSE 'kept' END) AS outcome
  FROM retail_lines),
k(outcome) AS (VALUES ('no_invoice'), ('cancelled'), ('no_customer'), ('bad_quantity'),
                      ('bad_price'), ('kept_no_date'), ('kept'))
SELECT k.outcome, CAST(count(o.outcome) AS BIGINT) AS line_count
FROM k LEFT JOIN o ON o.outcome = k.outcome GROUP BY k.outcome
"""

TABLE_REFRESH_SQL = f"""
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       revenue
FROM ({CLEAN_SALES_SQL})
"""
