"""Star schema builders: date, product and customer dimensions and the fact.

Surrogate keys are gapless ranks in natural-key order and customer segments
come from lifetime-spend deciles; both need an order over a whole table, which
``shopfloor.operators.ranking`` computes without funnelling rows into one
task.  Keys are ranks, so a new product or customer can renumber the others:
the dimensions and the fact are always rebuilt and replaced together.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import keyword_category, month_name, week_number
from shopfloor.functions.text import CATEGORY_RULES
from shopfloor.operators.ranking import add_ntile, add_row_number, most_frequent
from shopfloor.plans import cleaning
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, run_concurrently, write_table

log = logging.getLogger("shopfloor")
SEGMENT_TILES = 10
# Pointer to the complete snapshot readers should use.
CURRENT = "_current_snapshot"
STAR_TABLES = ["ods_retail", "dim_date", "dim_product", "dim_customer", "fact_sales"]
# Partition column of the stored fact (the sale year), and the stored fact's
# schema: it is read with it, so an empty fact (no data files) still reads.
YEAR_PARTITION = "sale_year"
STORED_FACT_SCHEMA = ("date_key date, product_key bigint, customer_key bigint, invoice string, "
                      "quantity bigint, price decimal(12,3), revenue decimal(18,2), "
                      f"{YEAR_PARTITION} int")


def read_stored(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one stored warehouse table."""
    if name == "fact_sales":
        return spark.read.schema(STORED_FACT_SCHEMA).parquet(path)
    return spark.read.parquet(path)
MID_TILE = 6
HIGH_TILE = 9


def build_dim_date(ods: DataFrame) -> DataFrame:
    """One row per date with a cleaned sale, with calendar attributes.
    Dates without sales are not filled in; null dates get no row."""
    days = ods.select(F.col("invoice_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    return days.select(
        F.col("d").alias("date_key"), F.col("d").alias("full_date"),
        week_number("d").alias("week_number"),
        month_name("d").alias("month_name"),
        F.month("d").alias("month_number"),
        F.quarter("d").alias("quarter"),
        F.year("d").alias("year"),
        F.dayofweek("d").isin(1, 7).cast("int").alias("is_weekend"))


def build_dim_product(ods: DataFrame, rules=CATEGORY_RULES) -> DataFrame:
    """One row per stock code (null is one code): key 1..N in binary code
    order with null first, the description on most of the code's lines
    (null can win; ties to the smallest), and that description's category."""
    usual = most_frequent(ods, ["stock_code"], "description")
    keyed = add_row_number(usual, [F.col("stock_code").asc_nulls_first()], "product_key")
    return keyed.select("product_key", "stock_code", "description",
                        keyword_category("description", rules).alias("category_bucket"))


def segment_of(tile, mid: int = MID_TILE, high: int = HIGH_TILE) -> F.Column:
    """Segment label of a spend tile: ``high`` and above is High Value,
    ``mid`` and above Mid Value, the rest Low Value."""
    tile = F.col(tile) if isinstance(tile, str) else tile
    return (F.when(tile >= high, "High Value")
            .when(tile >= mid, "Mid Value").otherwise("Low Value"))


def build_dim_customer(ods: DataFrame, tiles: int = SEGMENT_TILES, mid: int = MID_TILE,
                       high: int = HIGH_TILE) -> DataFrame:
    """One row per customer: key 1..N by customer id, main country (most
    lines; null can win; ties to the smallest) and a segment from the
    customer's lifetime-spend decile (ties in spend broken by customer id)."""
    # Main country and lifetime spend come from the same two aggregations.
    customers = most_frequent(ods, ["customer_id"], "country", sums={"spend": "revenue"})
    keyed = add_row_number(customers, ["customer_id"], "customer_key")
    tiled = add_ntile(keyed, ["spend", "customer_id"], tiles, "tile")
    return tiled.select("customer_key", "customer_id", "country",
                        segment_of("tile", mid, high).alias("customer_segment"))


def build_fact_sales(ods: DataFrame, dim_product: DataFrame,
                     dim_customer: DataFrame) -> DataFrame:
    """Each cleaned line with surrogate keys in place of natural keys.

    Left joins keep every line; a null stock code matches no product.  The
    join strategy is left to adaptive execution: it broadcasts a dimension
    when its measured size allows and otherwise sort-merges, splitting hot
    keys such as the shipping-fee code.
    """
    product = dim_product.select("stock_code", "product_key")
    customer = dim_customer.select("customer_id", "customer_key")
    return (ods.join(product, "stock_code", "left")
            .join(customer, "customer_id", "left")
            .select(F.col("invoice_date").alias("date_key"), "product_key",
                    "customer_key", "invoice", "quantity", "price", "revenue"))


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table (0 for an empty one)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(fact: DataFrame, dim_product: DataFrame,
                        dim_customer: DataFrame) -> DataFrame:
    """Validate the fact's many-to-one links to its two dimensions.

    ``duplicate_keys`` counts key values on more than one dimension row;
    ``unmatched_rows`` counts fact rows whose non-null key has no dimension
    row.  The fact is pre-aggregated per key before the anti join, so a hot
    key costs one row.
    """
    def one(name: str, key: str, dim: DataFrame) -> DataFrame:
        dups = (dim.groupBy(key).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("duplicate_keys")))
        per_key = (fact.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("n")))
        unmatched = (per_key.join(dim.select(key).distinct(), key, "left_anti")
                     .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unmatched_rows")))
        return dups.crossJoin(unmatched).select(
            F.lit(name).alias("relationship"), "duplicate_keys", "unmatched_rows")

    return one("fact_sales.product_key -> dim_product", "product_key", dim_product) \
        .unionByName(one("fact_sales.customer_key -> dim_customer", "customer_key", dim_customer))


def check_star(star: dict[str, DataFrame]) -> DataFrame:
    """Validate the fact's links to its three dimensions, one row for each.

    ``null_keys`` and ``unmatched_rows`` count fact rows without a key and with
    one that no dimension row has; ``missed_revenue`` is what reports that join the
    dimension leave out because of them.  The fact is summed per key before the
    join, so a hot key costs one row.
    """
    def one(name: str, key: str) -> DataFrame:
        held = star[name].groupBy(F.col(key).alias("held")).count()
        dim = held.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("dimension_rows"),
                       F.count_if(F.expr("count > 1 AND held IS NOT NULL")).alias("duplicate_keys"))
        sales = star["fact_sales"].groupBy(key).agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))
        total = lambda column, test: F.coalesce(F.sum(F.when(F.expr(test), F.col(column))), F.lit(0))
        links = sales.join(held, F.col(key) == F.col("held"), "left").agg(
            total("n", f"{key} IS NULL").alias("null_keys"),
            total("n", f"{key} IS NOT NULL AND held IS NULL").alias("unmatched_rows"),
            total("revenue", "held IS NULL").cast("decimal(28,2)").alias("missed_revenue"))
        return dim.crossJoin(links).select(F.lit(f"fact_sales.{key} -> {name}").alias("relationship"), "*")

    return (one("dim_date", "date_key").unionByName(one("dim_product", "product_key"))
            .unionByName(one("dim_customer", "customer_key")))


def same_totals(star: dict[str, DataFrame]) -> bool:
    """Whether the fact has as many rows and as much revenue as the cleaned lines."""
    fact, lines = (star[name].agg(F.count("*"), F.sum("revenue")).first() for name in ("fact_sales", "ods_retail"))
    return fact == lines


def store_star(stg: DataFrame, root: str) -> dict[str, str]:
    """Write a new snapshot of the star (see ``write_star``) and make it the current one;
    returns the table paths by name."""
    paths = write_star(stg, root)
    publish(stg.sparkSession, root, paths)
    return paths


def refresh_validated(stg: DataFrame, root: str) -> DataFrame:
    """Write a new snapshot of the star and make it the current one only if it is sound.

    Sound means no duplicate dimension key, no unmatched fact row, and the totals of
    the cleaned lines.  Otherwise the earlier snapshot stays current.  Returns the rows
    of ``check_star``.
    """
    spark = stg.sparkSession
    paths = write_star(stg, root)
    star = {name: read_stored(spark, name, path) for name, path in paths.items()}
    checks = check_star(star)
    found = checks.collect()
    if same_totals(star) and not any(r.duplicate_keys or r.unmatched_rows for r in found):
        publish(spark, root, paths)
    else:
        log.error("star at %s is not sound and was not published: %s", root, found)
    return spark.createDataFrame(found, checks.schema)


def write_star(stg: DataFrame, root: str) -> dict[str, str]:
    """Clean, build the three dimensions and the fact, and store all five
    under one new snapshot folder; returns the table paths by name.

    Everything is written to ``<root>/<snapshot>/``: a snapshot is complete
    before anyone reads it, and its keys are consistent across its tables.
    The fact is built from the stored dimensions, so every stage reads
    materialised input and no lineage is recomputed.
    """
    spark = stg.sparkSession
    snap = f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    paths = {name: f"{snap}/{name}" for name in STAR_TABLES}
    write_table(cleaning.clean_sales(stg), paths["ods_retail"])
    ods = spark.read.parquet(paths["ods_retail"])
    run_concurrently({
        "dim_date": lambda: write_table(build_dim_date(ods), paths["dim_date"],
                                        sort_within=["date_key"]),
        "dim_product": lambda: write_table(build_dim_product(ods), paths["dim_product"],
                                           sort_within=["product_key"]),
        "dim_customer": lambda: write_table(build_dim_customer(ods), paths["dim_customer"],
                                            sort_within=["customer_key"]),
    })
    # The fact is partitioned by sale year, so year slices skip whole
    # folders, and sorted by date within each file, so date ranges skip row
    # groups.  Undated sales land in the null-year partition.
    fact = build_fact_sales(ods, spark.read.parquet(paths["dim_product"]),
                            spark.read.parquet(paths["dim_customer"]))
    # Rebalancing gathers a year's rows in tasks of even size, so that the
    # number of files follows the data, not tasks times years.
    dated = fact.withColumn(YEAR_PARTITION, F.year("date_key")).hint("rebalance", YEAR_PARTITION)
    write_table(dated, paths["fact_sales"], partition_by=[YEAR_PARTITION],
                sort_within=[YEAR_PARTITION, "date_key"])
    return paths


def publish(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make a complete snapshot the one that readers use.

    Readers follow the newest pointer; the earlier ones stay, so there is always one
    to follow.
    """
    snap = paths["fact_sales"].rsplit("/", 1)[0]
    spark.createDataFrame([(snap, time.time_ns())], "snapshot string, stored_at bigint").coalesce(1) \
        .write.mode("append").json(f"{root.rstrip('/')}/{CURRENT}")


def load_current_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the snapshot that ``root`` currently points to."""
    snap = spark.read.json(f"{root.rstrip('/')}/{CURRENT}") \
        .agg(F.max_by("snapshot", "stored_at").alias("snapshot")).first()["snapshot"]
    return {name: read_stored(spark, name, f"{snap}/{name}") for name in STAR_TABLES}


def build_warehouse(stg: DataFrame, root: str) -> DataFrame:
    """Full refresh (see ``store_star``), then the row counts of staging and
    the five stored tables."""
    spark = stg.sparkSession
    paths = store_star(stg, root)
    return row_counts({"stg_retail": stg,
                       **{n: read_stored(spark, n, p) for n, p in paths.items()}})


# --- jobs -----------------------------------------------------------------

def _ods(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sales(tables.read(spark, root, tables.RAW_LINES))


def _store(spark: SparkSession, df: DataFrame, name: str, out: str | None,
           key: str | None = None) -> DataFrame:
    out = out or output_root(spark, name)
    write_table(df, out, sort_within=[key] if key else None)
    return spark.read.parquet(out)


def dim_date_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the calendar dimension from the raw lines."""
    return _store(spark, build_dim_date(_ods(spark, root)), "dim_date", out, "date_key")


def dim_product_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the product dimension from the raw lines."""
    return _store(spark, build_dim_product(_ods(spark, root)), "dim_product", out, "product_key")


def dim_customer_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the customer dimension from the raw lines."""
    return _store(spark, build_dim_customer(_ods(spark, root)), "dim_customer", out,
                  "customer_key")


def fact_sales_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the dimensions and the fact together under one snapshot and
    return the stored fact."""
    out = out or output_root(spark, "star")
    paths = store_star(tables.read(spark, root, tables.RAW_LINES), out)
    return read_stored(spark, "fact_sales", paths["fact_sales"]).drop(YEAR_PARTITION)


def build_warehouse_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full refresh from ``retail_lines``; returns the six row counts."""
    out = out or output_root(spark, "warehouse")
    counts = build_warehouse(tables.read(spark, root, tables.RAW_LINES), out)
    return spark.createDataFrame(counts.collect(), counts.schema)


def validated_warehouse_refresh_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the star from ``retail_lines`` and publish it only if its links and totals are sound."""
    return refresh_validated(tables.read(spark, root, tables.RAW_LINES), out or output_root(spark, "warehouse"))


def relationship_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate dimension keys and unmatched fact rows of the stored star."""
    star = tables.Star.load(spark, root)
    return check_relationships(star.fact, star.dim_product, star.dim_customer)


def row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    names = [tables.RAW_LINES, tables.EXPORTS, tables.FACT, tables.DIM_PRODUCT,
             tables.DIM_CUSTOMER]
    return row_counts({n: tables.read(spark, root, n).select() for n in names})


# --- reference SQL (DuckDB) -------------------------------------------------

_ODS = f"ods AS ({cleaning.CLEAN_SALES_SQL})"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _duck_category(col: str) -> str:
    up = f"translate({col}, '{_LOWER}', '{_LOWER.upper()}')"
    whens = "\n".join(
        f"  WHEN {' OR '.join(f'contains({up}, {chr(39)}{k}{chr(39)})' for k in kws)} "
        f"THEN '{cat}'" for cat, kws in CATEGORY_RULES)
    return f"CASE\n{whens}\n  ELSE 'Other' END"


DUCK_CATEGORY = _duck_category

DIM_DATE_SQL = f"""
WITH {_ODS}, d AS (SELECT DISTINCT invoice_date AS d FROM ods WHERE invoice_date IS NOT NULL)
SELECT d AS date_key, d AS full_date,
       CAST(strftime(d, '%W') AS INTEGER) AS week_number,
       strftime(d, '%B') AS month_name, CAST(month(d) AS INTEGER) AS month_number,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM d
"""

_DUCK_DIM_PRODUCT = f"""
c AS (SELECT stock_code, description, count(*) AS n FROM ods GROUP BY ALL),
b AS (SELECT stock_code, description FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code
                                     ORDER BY n DESC, description ASC NULLS LAST) AS rn
        FROM c) WHERE rn = 1),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY stock_code ASC NULLS FIRST) AS BIGINT) AS product_key,
         stock_code, description, {_duck_category('description')} AS category_bucket
  FROM b)"""

DIM_PRODUCT_SQL = f"WITH {_ODS}, {_DUCK_DIM_PRODUCT}\nSELECT * FROM dim_product"

_DUCK_DIM_CUSTOMER = """
s AS (SELECT customer_id, sum(revenue) AS spend FROM ods GROUP BY 1),
cc AS (SELECT customer_id, country FROM (
         SELECT customer_id, country, row_number() OVER (PARTITION BY customer_id
                ORDER BY n DESC, country ASC NULLS LAST) AS rn
         FROM (SELECT customer_id, country, count(*) AS n FROM ods GROUP BY ALL))
       WHERE rn = 1),
t AS (SELECT s.customer_id, cc.country,
             row_number() OVER (ORDER BY s.customer_id) AS customer_key,
             ntile(10) OVER (ORDER BY s.spend, s.customer_id) AS tile
      FROM s JOIN cc USING (customer_id)),
dim_customer AS (
  SELECT CAST(customer_key AS BIGINT) AS customer_key, customer_id, country,
         CASE WHEN tile >= 9 THEN 'High Value' WHEN tile >= 6 THEN 'Mid Value'
              ELSE 'Low Value' END AS customer_segment
  FROM t)"""

DIM_CUSTOMER_SQL = f"WITH {_ODS}, {_DUCK_DIM_CUSTOMER}\nSELECT * FROM dim_customer"

FACT_SALES_SQL = f"""
WITH {_ODS}, {_DUCK_DIM_PRODUCT}, {_DUCK_DIM_CUSTOMER}
SELECT o.invoice_date AS date_key, p.product_key, c.customer_key, o.invoice, o.quantity,
       o.price, o.revenue
FROM ods o LEFT JOIN dim_product p ON o.stock_code = p.stock_code
LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
"""

BUILD_WAREHOUSE_SQL = f"""
WITH {_ODS}, {_DUCK_DIM_PRODUCT}, {_DUCK_DIM_CUSTOMER}
SELECT 'stg_retail' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM retail_lines
UNION ALL SELECT 'ods_retail', count(*) FROM ods
UNION ALL SELECT 'dim_date', count(DISTINCT invoice_date) FROM ods
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', count(*) FROM ods
"""

_LINKS = [("date_key", "dim_date"), ("product_key", "dim_product"), ("customer_key", "dim_customer")]
VALIDATED_REFRESH_SQL = f"""
WITH {_ODS}, {_DUCK_DIM_PRODUCT}, {_DUCK_DIM_CUSTOMER},
dim_date AS (SELECT DISTINCT invoice_date AS date_key FROM ods WHERE invoice_date IS NOT NULL),
fact AS (SELECT o.invoice_date AS date_key, p.product_key, c.customer_key, o.revenue
         FROM ods o LEFT JOIN dim_product p ON o.stock_code = p.stock_code
         LEFT JOIN dim_customer c ON o.customer_id = c.customer_id)
""" + " UNION ALL ".join(f"""
SELECT 'fact_sales.{key} -> {dim}' AS relationship,
       (SELECT CAST(count(*) AS BIGINT) FROM {dim}) AS dimension_rows,
       (SELECT CAST(count({key}) - count(DISTINCT {key}) AS BIGINT) FROM {dim}) AS duplicate_keys,
       CAST(count(*) FILTER ({key} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER ({key} NOT IN (SELECT {key} FROM {dim})) AS BIGINT) AS unmatched_rows,
       CAST(coalesce(sum(revenue) FILTER ({key} IS NULL OR {key} NOT IN (SELECT {key} FROM {dim})), 0)
            AS DECIMAL(28,2)) AS missed_revenue
FROM fact""" for key, dim in _LINKS)

RELATIONSHIP_CHECK_SQL = """
SELECT 'fact_sales.product_key -> dim_product' AS relationship,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT product_key FROM wh_dim_product
     GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT CAST(count(*) AS BIGINT) FROM wh_fact_sales f WHERE f.product_key IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM wh_dim_product d WHERE d.product_key = f.product_key))
     AS unmatched_rows
UNION ALL
SELECT 'fact_sales.customer_key -> dim_customer',
  (SELECT count(*) FROM (SELECT customer_key FROM wh_dim_customer
     GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM wh_fact_sales f WHERE f.customer_key IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM wh_dim_customer d WHERE d.customer_key = f.customer_key))
"""

ROW_COUNTS_SQL = """
SELECT 'retail_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM retail_lines
UNION ALL SELECT 'retail_exports', count(*) FROM retail_exports
UNION ALL SELECT 'wh_fact_sales', count(*) FROM wh_fact_sales
UNION ALL SELECT 'wh_dim_product', count(*) FROM wh_dim_product
UNION ALL SELECT 'wh_dim_customer', count(*) FROM wh_dim_customer
"""
