"""Approximate distinct counts and deciles for very large tables.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg`` /
``hll_union_agg``): a sketch is built per fine-grained key, shipped instead
of the distinct values, and unioned per group.  Groups whose estimate is
small are recounted exactly, so small counts are never approximate.

Deciles use approximate quantiles instead of a global sort; ties in the
ordering value are split by the key using a second approximate quantile
within the tied rows, so the answer stays monotone along (value, key).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# Groups estimated below this are recounted exactly.
EXACT_BELOW = 200
# Quantile accuracy: rank error at most N / ACCURACY.
ACCURACY = 10_000


def sketch(col: str) -> Column:
    return F.hll_sketch_agg(F.col(col), HLL_LG_K)


def estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.col(sketch_col)).cast("long")


def union_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(F.col(sketch_col))).cast("long")


def _same(groups: Sequence[str]) -> Column:
    """Whether a row's groups equal the ``_g_`` columns of another table."""
    return reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups))


def exact_small_counts(approx: DataFrame, rows: DataFrame, groups: Sequence[str],
                       counts: dict[str, str]) -> DataFrame:
    """Replace estimates below ``EXACT_BELOW`` with exact distinct counts.

    ``approx`` holds one row per group with estimated counts named as the
    keys of ``counts``; ``rows`` holds the group columns and the counted
    columns (the values of ``counts``).  Only rows of groups with a small
    estimate are recounted, so the exact pass handles small groups only.
    """
    groups = list(groups)
    small = approx.where(F.least(*[F.col(c) for c in counts], F.lit(EXACT_BELOW))
                         < EXACT_BELOW).select(*groups)
    # Groups are matched null-safely: a null group is a group like any other.
    small = small.select(*[F.col(g).alias(f"_g_{g}") for g in groups])
    exact = (rows.join(small, _same(groups), "left_semi").groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups])
             .agg(*[F.count_distinct(src).alias(f"_x_{name}") for name, src in counts.items()]))
    out = approx.join(exact, _same(groups), "left").drop(*[f"_g_{g}" for g in groups])
    for name in counts:
        out = out.withColumn(name, F.when(F.col(name) < EXACT_BELOW,
                                          F.coalesce(F.col(f"_x_{name}"), F.lit(0)))
                             .otherwise(F.col(name)).cast("long")).drop(f"_x_{name}")
    return out


def tile_boundaries(n: int, tiles: int) -> list[int]:
    """Last rank of each of the first ``tiles - 1`` equal-count tiles."""
    q, r = divmod(n, tiles)
    return [k * q + min(k, r) for k in range(1, tiles)]


def approx_ntile(df: DataFrame, value: str, key: str, tiles: int, name: str) -> DataFrame:
    """Tile 1..``tiles`` along (value, key) without sorting the table.

    Boundaries are the (value, key) pairs at the exact tile-end ranks, found
    with approximate quantiles; exact counts below and at each boundary
    value place the boundary inside a run of tied values.  Only a handful of
    boundary numbers reach the driver.  A row's tile may differ from the
    exact one only within N / ``ACCURACY`` ranks of a boundary.
    """
    n = df.count()
    if n == 0:
        return df.withColumn(name, F.lit(None).cast("int"))
    ends = tile_boundaries(n, tiles)
    fracs = [min(max(e / n, 0.0), 1.0) for e in ends]
    bounds = df.agg(F.percentile_approx(F.col(value), fracs, ACCURACY).alias("b")).first()["b"]
    counts = df.agg(*[F.count(F.when(F.col(value) < F.lit(b), 1)).alias(f"lt{i}")
                      for i, b in enumerate(bounds)],
                    *[F.count(F.when(F.col(value) == F.lit(b), 1)).alias(f"eq{i}")
                      for i, b in enumerate(bounds)]).first()
    key_bounds: list[object] = []
    tie_aggs, tie_slots = [], []
    for i, (b, end) in enumerate(zip(bounds, ends)):
        lt, eq = counts[f"lt{i}"], counts[f"eq{i}"]
        t = end - lt
        if eq == 0 or t < 1:
            key_bounds.append("-inf")
        elif t >= eq:
            key_bounds.append("+inf")
        else:
            key_bounds.append(None)
            tie_slots.append(i)
            tie_aggs.append(F.percentile_approx(F.when(F.col(value) == F.lit(b), F.col(key)),
                                                t / eq, ACCURACY).alias(f"k{i}"))
    if tie_aggs:
        row = df.agg(*tie_aggs).first()
        for i in tie_slots:
            key_bounds[i] = row[f"k{i}"]
    above = []
    for b, kb in zip(bounds, key_bounds):
        v, k = F.col(value), F.col(key)
        if kb == "-inf":
            test = v >= F.lit(b)
        elif kb == "+inf":
            test = v > F.lit(b)
        else:
            test = (v > F.lit(b)) | ((v == F.lit(b)) & (k > F.lit(kb)))
        above.append(F.when(test, 1).otherwise(0))
    tile = F.lit(1)
    for a in above:
        tile = tile + a
    return df.withColumn(name, tile.cast("int"))
