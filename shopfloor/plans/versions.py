"""What corrected export files changed, and revenue figures kept current from the changes alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopfloor.functions import money_sum
from shopfloor.plans import cleaning
from shopfloor.sources import exports as ex
from shopfloor.sources import tables
from shopfloor.sources.storage import output_root, write_table


def file_versions(exports: DataFrame) -> DataFrame:
    """``export_id`` of every delivery with those of the file's version before and after it.

    Only the small columns are ordered; the contents stay where they are.
    """
    by_time = Window.partitionBy("file_name").orderBy("exported_at", "export_id")
    return exports.select("file_name", "export_id", F.lag("export_id").over(by_time).alias("previous_export_id"),
                          F.lead("export_id").over(by_time).alias("next_export_id"))


def export_corrections(exports: DataFrame) -> DataFrame:
    """Records whose number of copies differs between a file's version and the one before it.

    Every record is counted once per version.  The count is then what the next version
    started from and what its own version came to.
    """
    versions = file_versions(exports)
    several = versions.where("previous_export_id IS NOT NULL OR next_export_id IS NOT NULL")
    contents = exports.select("export_id", "content").join(several, "export_id")
    keep = ["file_name", "export_id", "previous_export_id", "next_export_id"]
    records = ex.parse_exports(ex.spread_deliveries(contents), keep=keep)
    counted = records.groupBy(*keep, *tables.LINE_COLUMNS).agg(F.count("*").alias("n"))
    none = F.lit(0).cast("bigint")
    change = lambda version, previous, before, after: F.struct(
        F.col(version).alias("version"), F.col(previous).alias("previous"),
        before.alias("copies_before"), after.alias("copies_after"))
    sides = counted.select("file_name", *tables.LINE_COLUMNS, F.inline(F.array(
        change("export_id", "previous_export_id", none, F.col("n")),
        change("next_export_id", "export_id", F.col("n"), none)))).where(
            "version IS NOT NULL AND previous IS NOT NULL")
    return (sides.groupBy("file_name", "version", "previous", *tables.LINE_COLUMNS)
            .agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
            .where("copies_before <> copies_after")
            .select("file_name", F.col("version").alias("export_id"), F.col("previous").alias("previous_export_id"),
                    *tables.LINE_COLUMNS, "copies_before", "copies_after"))


def first_versions(exports: DataFrame) -> DataFrame:
    """The records of each file's first version, as changes from nothing."""
    first = file_versions(exports).where("previous_export_id IS NULL").select("export_id")
    return (ex.parse_exports(ex.spread_deliveries(exports.join(first, "export_id", "left_semi")))
            .withColumn("copies_before", F.lit(0)).withColumn("copies_after", F.lit(1)))


def apply_changes(changes: DataFrame, path: str) -> None:
    """Add the revenue that ``changes`` bring to the figures at ``path``.

    What a version changes is stored under its ``export_id``, so one that is applied
    again replaces its own figures by the same ones.  ``changes`` must hold all changes
    of each version in it.
    """
    clean = cleaning.clean_sales(changes, ["export_id", "copies_before", "copies_after"])
    moved = F.col("revenue") * (F.col("copies_after") - F.col("copies_before"))
    (clean.groupBy("export_id", F.trunc("invoice_date", "MM").alias("month")).agg(money_sum(moved).alias("revenue"))
     .repartition("export_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("export_id").parquet(path))


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per month of sale (null: no readable date) from all changes applied so far."""
    changes = spark.read.schema("month date, revenue decimal(28,2), export_id bigint").parquet(path)
    return changes.groupBy("month").agg(money_sum("revenue").alias("revenue"))


def export_corrections_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store what each corrected export file changed, and bring monthly revenue up to date with it."""
    out, exports = out or output_root(spark, "export_corrections"), tables.read(spark, root, tables.EXPORTS)
    write_table(export_corrections(exports), f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    apply_changes(first_versions(exports), f"{out}/monthly_revenue")
    apply_changes(changes, f"{out}/monthly_revenue")
    return changes
