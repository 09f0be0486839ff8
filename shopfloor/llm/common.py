"""Helpers that several corpus operations share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.groups import whole_groups
from shopfloor.sources.storage import ensure_checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps
    read the same rows in the same partitions even after a lost executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def utf8(column: str) -> Column:
    """The text as UTF-8 bytes, null as empty; Python workers then skip decoding."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal neighbours in a sorted array."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return starts, np.r_[starts[1:], len(keys)]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slices with at most about ``size`` bytes in a binary column, unless one row is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        for start, end in zip(*runs(ends // size)):
            yield batch.slice(start, end - start)


class Words:
    """The words of some texts, numbered.

    ``gaps`` are the bytes that separate words.  ``distinct`` holds different
    words, ``ids`` the place in it of each word in turn, ``starts`` where the word
    begins in ``data``, the texts with a line feed before and after each.
    """

    def __init__(self, texts: list[bytes], gaps: bytes):
        self.data = b"\n" + b"\n".join(texts) + b"\n"
        is_gap = np.zeros(256, bool)
        is_gap[list(gaps)] = True
        inside = ~is_gap[np.frombuffer(self.data, np.uint8)]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # words and gaps in turn
        both = pa.Array.from_buffers(pa.binary(), max(len(edges) - 1, 0), [
            None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(self.data)]).dictionary_encode()
        self.distinct, self.starts = both.dictionary, edges[::2]
        self.ids = both.indices.to_numpy()[::2].astype(np.int64)
        self.text_ends = np.cumsum([len(t) + 1 for t in texts])

    def text_numbers(self) -> np.ndarray:
        """For each word, the place of its text."""
        return np.searchsorted(self.text_ends, self.starts, side="right")
