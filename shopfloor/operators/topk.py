"""Top-k over a whole table and within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions._util import as_col


def top_k(df: DataFrame, k: int, order: Sequence) -> DataFrame:
    """The first ``k`` rows along ``order``.

    Planned as a take-ordered: every partition keeps its own best ``k`` and
    only those are merged, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(*[as_col(c) for c in order]).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int,
                    order: Sequence, rank_name: str = "_sf_rn") -> DataFrame:
    """The first ``k`` rows along ``order`` within each group.

    A ``row_number() <= k`` filter lets Spark limit each group before the
    shuffle, so only ``k`` rows per group and partition move.
    """
    w = Window.partitionBy(*groups).orderBy(*[as_col(c) for c in order])
    return df.withColumn(rank_name, F.row_number().over(w)) \
        .where(F.col(rank_name) <= k).drop(rank_name)


def desc_then_keys(measure: str, keys: Sequence[str]) -> list[Column]:
    """``measure`` descending, then ``keys`` ascending with nulls last."""
    return [F.col(measure).desc()] + [F.col(k).asc_nulls_last() for k in keys]
