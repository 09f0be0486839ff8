"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import tables
from shopfloor.sources.storage import ensure_checkpoint_dir

BASKETS_PER_PAIR = 200  # a pair counts if it is in one of so many baskets, 0.5%


def product_affinity(fact: DataFrame, dim_product: DataFrame,
                     per_pair: int = BASKETS_PER_PAIR) -> DataFrame:
    """Pairs of products that share at least one in ``per_pair`` baskets.

    A basket is an invoice's set of products.  ``confidence_ab`` is the share of the
    baskets with a that hold b too; ``lift`` compares the pair's baskets with what
    independent products would give.  A frequent pair has frequent products only, so
    all others leave the baskets before pairs are formed.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    products = dim_product.select("product_key", "description")
    items = (fact.select("invoice", "product_key").join(products, "product_key", "left_semi")
             .distinct().checkpoint(eager=True))
    total = items.select(F.count_distinct("invoice")).first()[0]
    frequent = (items.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") * per_pair >= total))
    baskets = (items.join(frequent, "product_key").groupBy("invoice")
               .agg(F.array_sort(F.collect_list("product_key")).alias("basket")))
    pairs = (baskets.select("basket", F.posexplode("basket").alias("place", "a"))
             .select("a", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") * per_pair >= total))
    known = frequent.join(products, "product_key")
    side = lambda s: known.select(F.col("product_key").alias(s), F.col("n").alias(f"n_{s}"),
                                  F.col("description").alias(f"description_{s}"))
    both = F.col("baskets").cast("double")
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.col("a").alias("product_key_a"), F.col("b").alias("product_key_b"),
        "description_a", "description_b", "baskets",
        (both / F.col("n_a")).alias("confidence_ab"), (both / F.col("n_b")).alias("confidence_ba"),
        (both * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def product_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    return product_affinity(tables.read(spark, root, tables.FACT),
                            tables.read(spark, root, tables.DIM_PRODUCT))


# --- reference SQL (DuckDB) -------------------------------------------------

PRODUCT_AFFINITY_SQL = f"""
WITH i AS (SELECT DISTINCT invoice, product_key, description
           FROM wh_fact_sales JOIN wh_dim_product USING (product_key)),
t AS (SELECT count(DISTINCT invoice) AS total FROM i),
n AS (SELECT product_key, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.product_key AS a, b.product_key AS b, any_value(a.description) AS da,
             any_value(b.description) AS db, count(*) AS baskets
      FROM i a JOIN i b ON a.invoice = b.invoice AND a.product_key < b.product_key GROUP BY 1, 2)
SELECT a AS product_key_a, b AS product_key_b, da AS description_a, db AS description_b, baskets,
       baskets / x.n AS confidence_ab, baskets / y.n AS confidence_ba,
       CAST(baskets * total AS DOUBLE) / (x.n * y.n) AS lift
FROM p JOIN n x ON x.product_key = a JOIN n y ON y.product_key = b, t
WHERE baskets * {BASKETS_PER_PAIR} >= total
"""
