"""Daily extracts appended to stored staging, and their small files merged into large ones."""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import utc_date
from shopfloor.sources import tables
from shopfloor.sources.appended import AppendedTable
from shopfloor.sources.storage import output_root, write_table

log = logging.getLogger("shopfloor")

MERGE_EVERY = 200  # extracts appended between two merges
WRITERS = 8  # extracts written at the same time


def append_extracts(lines: DataFrame, root: str, merge_every: int = MERGE_EVERY) -> AppendedTable:
    """Append each extract (the lines of one UTC load day) to the table at ``root`` by its own
    write, in the order of the days, and merge small files now and then and at the end.

    The lines are split by day in one pass first, so no extract scans the others.
    Later extracts are written while earlier ones are published or merged.
    """
    spark, schema = lines.sparkSession, lines.schema
    split = f"{root}/extracts-{uuid.uuid4().hex[:12]}"
    write_table(lines.withColumn("load_day", utc_date("loaded_at")).hint("rebalance", "load_day"),
                split, partition_by=["load_day"])
    days = [r[0] for r in spark.read.parquet(split).select(F.col("load_day").cast("string"))
            .distinct().orderBy("load_day").collect()]
    table = AppendedTable(spark, f"{root}/table", schema)

    def write(day: str | None) -> str:
        folder = f"{split}/load_day={day or '__HIVE_DEFAULT_PARTITION__'}"
        return table.write(spark.read.schema(schema).parquet(folder))

    with ThreadPoolExecutor(WRITERS) as pool:
        for done, part in enumerate(pool.map(write, days), 1):
            table.publish(part)
            if done % merge_every == 0:
                table.compact()
    table.compact()
    return table


def staging_compaction_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the extracts of ``retail_lines`` one by one, merging small files, and read the result."""
    out = f"{out or output_root(spark, 'stg_compacted')}/run-{uuid.uuid4().hex[:12]}"
    table = append_extracts(tables.read(spark, root, tables.RAW_LINES), out)
    log.info("%d replaced files removed", table.clean_up())
    return table.read()


# --- reference SQL (DuckDB) -------------------------------------------------

STAGING_COMPACTION_SQL = "SELECT * FROM retail_lines"
