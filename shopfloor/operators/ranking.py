"""Ranking operators that need an order over a whole table.

A window with ``orderBy`` and no ``partitionBy`` runs in one task.  The
routines here give the same answers while keeping the work spread out:

* the rows are sorted with a range-partitioned global sort,
* each row is tagged with its partition and its position inside it,
* the tagged frame is written once to the checkpoint folder, so that later
  passes see exactly the same partitions (a range sort samples its bounds,
  and two evaluations could split differently),
* per-partition counts or sums (one row per partition) are prefix-summed
  and joined back as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions._util import as_col
from shopfloor.sources.storage import ensure_checkpoint_dir

_PART = "_sf_part"
_POS = "_sf_pos"


def most_frequent(df: DataFrame, keys: Sequence[str], value: str,
                  count_name: str | None = None,
                  sums: dict[str, str] | None = None) -> DataFrame:
    """For each key, the ``value`` that occurs on the most rows.

    Null counts as a value and can win.  Ties go to the smallest value in
    binary order, with null after every non-null value.  Counting happens per
    (key, value) with map-side partial aggregation, so a hot key costs no
    more than its number of distinct values; the winner is then picked with
    a ``min_by`` aggregate, also partially aggregated.  ``sums`` maps output
    names to columns summed over all of the key's rows, computed in the same
    two aggregations.
    """
    keys = list(keys)
    sums = sums or {}
    counts = df.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_sf_n"),
        *[F.sum(col).alias(f"_sf_s_{name}") for name, col in sums.items()])
    order = F.struct((-F.col("_sf_n")).alias("n"), F.col(value).isNull().alias("z"),
                     F.col(value).alias("v"))
    best = counts.groupBy(*keys).agg(
        F.min_by(F.struct(F.col(value).alias("v"), F.col("_sf_n").alias("n")),
                 order).alias("_sf_best"),
        *[F.sum(f"_sf_s_{name}").alias(name) for name in sums])
    cols = [F.col(k) for k in keys] + [F.col("_sf_best.v").alias(value)]
    if count_name:
        cols.append(F.col("_sf_best.n").alias(count_name))
    return best.select(*cols, *sums)


def _tag_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Globally sort ``df``, tag partition and in-partition position, and
    materialise the result in the checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    return tagged.checkpoint(eager=True)


def _exclusive_prefix(per_part: DataFrame, measure: str, out: str) -> DataFrame:
    """Offsets per partition: the sum of ``measure`` over earlier partitions.

    ``per_part`` has one row per partition, so this small window is cheap.
    """
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.withColumn(out, F.coalesce(F.sum(measure).over(w), F.lit(0)))


def add_row_number(df: DataFrame, order: Sequence, name: str,
                   total_name: str | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` over the whole table.

    ``order`` should be a total order (end with a unique key) so that the
    numbering is fixed by the data alone.  With ``total_name`` the row count
    N is added as well.
    """
    order = [as_col(c) for c in order]
    tagged = _tag_sorted(df, order)
    per_part = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_sf_cnt"),
                                         F.min(_POS).alias("_sf_base"))
    offsets = _exclusive_prefix(per_part, "_sf_cnt", "_sf_off")
    keep = [_PART, "_sf_off", "_sf_base"]
    if total_name:
        offsets = offsets.withColumn(
            total_name, F.sum("_sf_cnt").over(Window.partitionBy(F.lit(0))))
        keep.append(total_name)
    # One row per partition of the sort: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets.select(*keep)), _PART)
    rank = (F.col("_sf_off") + F.col(_POS) - F.col("_sf_base") + 1).cast("long")
    return out.withColumn(name, rank).drop(_PART, _POS, "_sf_off", "_sf_base")


def ntile_of(rank, total, tiles: int) -> Column:
    """Tile 1..``tiles`` of rank ``rank`` (1-based) among ``total`` rows.

    Tiles hold equal counts and the first ``total mod tiles`` tiles take one
    extra row each, as SQL ``NTILE`` does.
    """
    i = as_col(rank).cast("long")
    n = as_col(total).cast("long")
    q = F.floor(n / tiles).cast("long")
    r = (n % tiles).cast("long")
    big = r * (q + 1)
    return F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((i - 1 - big) / F.greatest(q, F.lit(1))) + 1) \
        .cast("int")


def add_ntile(df: DataFrame, order: Sequence, tiles: int, name: str) -> DataFrame:
    """Add ``name`` = equal-count tile 1..``tiles`` along a total ``order``."""
    ranked = add_row_number(df, order, "_sf_rank", total_name="_sf_total")
    return ranked.withColumn(name, ntile_of("_sf_rank", "_sf_total", tiles)) \
        .drop("_sf_rank", "_sf_total")


def add_cumulative_desc(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``measure`` over all rows whose value is >= this
    row's value, so equal values share one running total (a descending
    running total with a RANGE frame).

    Rows with equal measure are first collapsed to one row per distinct
    value, so a value shared by many rows cannot pile up in one task; the
    running total is computed over those distinct values and joined back.
    Rows with a null measure get a null total.  ``df`` is stored first, since the
    totals and the final join both read it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    levels = (df.where(F.col(measure).isNotNull())
              .groupBy(measure).agg(F.sum(measure).alias("_sf_level")))
    tagged = _tag_sorted(levels, [F.col(measure).desc()])
    per_part = tagged.groupBy(_PART).agg(F.sum("_sf_level").alias("_sf_ptot"))
    offsets = _exclusive_prefix(per_part, "_sf_ptot", "_sf_off")
    w = Window.partitionBy(_PART).orderBy(_POS) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = tagged.withColumn("_sf_run", F.sum("_sf_level").over(w))
    cumulative = (running.join(F.broadcast(offsets.select(_PART, "_sf_off")), _PART)
                  .select(F.col(measure).alias("_sf_m"),
                          (F.col("_sf_off") + F.col("_sf_run")).alias(name)))
    return df.join(cumulative, df[measure] == cumulative["_sf_m"], "left").drop("_sf_m")


def add_share(df: DataFrame, measure: str, name: str, digits: int = 2,
              total: Column | None = None) -> DataFrame:
    """Add ``name`` = 100 × measure / (sum of measure over all rows), rounded
    half-up to ``digits`` places and null when the total is 0."""
    from shopfloor.functions.money import percent
    totals = df.agg(F.sum(measure).alias("_sf_total"))
    # One-row table of totals: safe to broadcast.
    out = df.crossJoin(F.broadcast(totals))
    return out.withColumn(name, percent(F.col(measure), F.col("_sf_total"), digits)) \
        .drop("_sf_total")
