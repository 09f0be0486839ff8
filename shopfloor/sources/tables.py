"""The shop's stored tables, addressed by name under a root folder.

``retail_lines`` and ``retail_exports`` are the raw inputs; ``wh_fact_sales``,
``wh_dim_product`` and ``wh_dim_customer`` are a stored star schema.  Each
table is one Parquet dataset named ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LINES = "retail_lines"
EXPORTS = "retail_exports"
FACT = "wh_fact_sales"
DIM_PRODUCT = "wh_dim_product"
DIM_CUSTOMER = "wh_dim_customer"

# Business columns of a raw invoice line, in staging order.
LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity",
                "invoice_date", "price", "customer_id", "country"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Star:
    """The stored star schema: fact table plus product and customer dimensions."""

    def __init__(self, fact: DataFrame, dim_product: DataFrame,
                 dim_customer: DataFrame):
        self.fact = fact
        self.dim_product = dim_product
        self.dim_customer = dim_customer
        # Optional shared aggregates by key column ("product_key",
        # "customer_key"): revenue per (year, key), computed once and reused
        # by every report that starts from it.
        self.shared: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, root: str,
             names: tuple[str, str, str] = (FACT, DIM_PRODUCT, DIM_CUSTOMER)) -> "Star":
        fact, product, customer = (read(spark, root, n) for n in names)
        return cls(fact, product, customer)
