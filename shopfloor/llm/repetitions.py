"""Passages of a text that repeat the same words over and over.

A run is a stretch of words that equals itself shifted by its period, at least four
periods long.  Periods up to 4 are found by comparing each word with the one that
many places on.  Longer ones are found by scale: passages of 2, 4, 8 ... words get
numbers, equal ones the same; a window slides over the numbers and keeps the place
of its smallest.  Inside a run these places repeat at the distance of the period, so
two neighbouring places with equal numbers are a seed, which is then extended to
both sides by comparing ever shorter passages.  The work per text grows with
n log n, whatever the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import Words, runs, text_blocks, utf8

SPACE = b" \t\n\v\f\r"
REPEATS = 4  # least length of a run, in periods
LEAST = 6  # and in words
DIRECT = 4  # longest period found by direct comparison
FIRST_SCALE = 3  # passages of 2 ** 3 words find periods of 5 to 8

Found = tuple[np.ndarray, np.ndarray, np.ndarray]  # starts, lengths and periods


def number_pairs(names: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the passages of ``2 * size`` words, from those of ``size`` words.

    Passages that would reach beyond the end hold the last word, which is unique.
    """
    pairs = names.copy()
    pairs[:-size] = names[:-size] * len(names) + names[size:]
    pairs[-size:] = -1 - np.arange(min(size, len(names)))
    return np.unique(pairs, return_inverse=True)[1]


def direct_runs(words: np.ndarray) -> Found:
    """Stretches with a period of up to ``DIRECT`` words."""
    found = []
    for period in range(1, DIRECT + 1):
        same = words[:-period] == words[period:]
        starts, ends = runs(same)
        starts, ends = starts[same[starts]], ends[same[starts]]
        found.append((starts, ends - starts + period, np.full(len(starts), period)))
    return tuple(map(np.concatenate, zip(*found)))


def seeds(names: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and distance of window minima that come again within ``2 ** scale`` words."""
    least = names * len(names) + np.arange(len(names))
    for i in range(scale - 1):  # ends with windows of 2 ** (scale - 1) places
        least = np.minimum(least[:-2 ** i], least[2 ** i:])
    least = np.unique(least)
    name, place = np.divmod(least, len(names))
    distance = np.diff(place)
    good = (name[1:] == name[:-1]) & (distance > 2 ** (scale - 1)) & (distance <= 2 ** scale)
    return place[:-1][good], distance[good]


def extend(levels: list[np.ndarray], place: np.ndarray, period: np.ndarray) -> Found:
    """The longest stretches around the seeds that keep their period."""
    start, end = place.copy(), place.copy()  # words from start to end equal those a period on
    for scale in reversed(range(len(levels))):
        names, size = levels[scale], 2 ** scale
        end += size * (names[end] == names[end + period])
        before = np.maximum(start - size, 0)
        start -= size * ((start >= size) & (names[before] == names[before + period]))
    return start, end - start + period, period


def find_runs(words: np.ndarray, texts: np.ndarray) -> Found:
    """All runs in numbered words, sorted by start and period.

    ``texts`` numbers the text of each word.  Each text ends with a word that occurs
    nowhere else, and so do all the words together.
    """
    found = [direct_runs(words)]
    names = np.unique(words, return_inverse=True)[1]
    for scale in range(FIRST_SCALE):
        names = number_pairs(names, 2 ** scale)
    order = np.argsort(names, kind="stable")
    again = (names[order[1:]] == names[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    own = np.flatnonzero(np.isin(texts, texts[order[1:][again]]))  # words of texts in which a passage recurs
    if len(own):
        levels = [np.unique(words[own], return_inverse=True)[1]]
        while levels[-1].max() + 1 < len(own):  # until no passage occurs twice
            levels.append(number_pairs(levels[-1], 2 ** (len(levels) - 1)))
        for scale in range(FIRST_SCALE, len(levels)):
            start, length, period = extend(levels, *seeds(levels[scale], scale))
            found.append((own[start], length, period))
    start, length, period = map(np.concatenate, zip(*found))
    good = length >= np.maximum(LEAST, REPEATS * period)
    rows = np.unique(np.stack([start, length, period], axis=1)[good], axis=0)
    # A stretch also has every multiple of its period; the smallest comes first.
    first = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)][:len(rows)]
    rows = rows[first]
    return tuple(rows[np.lexsort((rows[:, 2], rows[:, 0]))].T)


def find_repetitions(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """For each row its id, its ``runs`` and its text without their repetitions.

    ``runs`` holds start (in words, from 0), length and period of every run, by start
    and period.  ``collapsed`` has the words outside runs and the first period of
    each run, joined by single spaces.  Null and empty texts have no runs and an
    empty ``collapsed``; repeated rows stay.  Words are separated by ASCII white space.
    """
    kind = dict(docs.dtypes)[id_column]
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = block.column("text").to_pylist()
            words = Words(texts, SPACE)
            number = words.text_numbers()
            ends = np.searchsorted(number, np.arange(len(texts)), side="right")
            marked = np.insert(words.ids, ends, len(words.distinct) + np.arange(len(texts)))
            number = np.insert(number, ends, np.arange(len(texts)))
            begins = np.r_[0, ends[:-1] + np.arange(1, len(texts))]
            start, length, period = find_runs(marked, number)
            owner = number[start]
            drop = np.zeros(len(marked) + 1, np.int64)
            np.add.at(drop, start + period, 1)
            np.add.at(drop, start + length, -1)
            keep = np.cumsum(drop) == 0
            collapsed = [t.split() for t in texts]
            for i in np.unique(owner):
                own = keep[begins[i]:begins[i] + len(collapsed[i])]
                collapsed[i] = [collapsed[i][k] for k in np.flatnonzero(own)]
            found = pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (start - begins[owner], length, period)], fields=list(run_type))
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                block.column(0), pa.ListArray.from_arrays(pa.array(bounds), found),
                pa.array([b" ".join(w) for w in collapsed], pa.binary())], names=[id_column, "runs", "collapsed"])

    found = docs.select(id_column, utf8(text).alias("text")).mapInArrow(
        work, f"`{id_column}` {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one and checksums of all runs and
    of the text without repetitions."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return find_repetitions(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
