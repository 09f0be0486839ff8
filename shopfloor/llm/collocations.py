"""Phrases whose words stand together far more often than apart.

Phrases are counted by length.  A phrase can only be frequent if the two phrases
one word shorter inside it are, so longer ones are counted only where a bitmap of
fixed size doesn't rule those out; the exact counts then settle what remains.

The counts are kept as sorted streams.  A phrase cut in two finds its left part in
a stream in prefix order and its right part in one in suffix order, by merge joins
that read both sides in step and hold no table in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import Words, read_table, stored, text_blocks, utf8

PIECE_ENDS = b".,;:!?\n\v\f\r"  # no phrase runs across them
LONGEST = 4  # words in a phrase
LEAST = 30  # occurrences of a phrase
TOP = 2000  # phrases per language
BITS = 27  # the bitmap of frequent phrases has 2 ** BITS bits (16 MB)


def phrase_bits(words: Words, language: str | None, length: int) -> np.ndarray:
    """For each word, the bit of the phrase of ``length`` words that begins there."""
    seed = crc32((language or "").encode())
    codes = np.fromiter((crc32(w, seed) for w in words.distinct.to_pylist()), np.uint64, len(words.distinct))
    codes = codes[words.ids]
    bits = codes[:max(len(codes) - length + 1, 0)]
    for i in range(1, length):
        bits = bits * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(bits)]
    return (bits * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - BITS)).astype(np.int64)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, list[bytes]]]:
    """Texts (second column) of one language (first column) at a time."""
    for block in text_blocks(batches, "text"):
        for language in block.column(0).unique():
            own = pc.equal(block.column(0), language)
            yield language.as_py(), block.column(1).filter(own).to_pylist()


def count_phrases(docs: DataFrame, length: int, least: int, shorter: np.ndarray | None) -> DataFrame:
    """Phrases of ``length`` words with at least ``least`` occurrences, per ``lang``.

    ``shorter`` has the bits of the frequent phrases one word shorter.  With
    single words comes a row with a null ``phrase``, which counts all words.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, texts in by_language(batches):
            words = Words([t.lower() for t in texts], b" \t" + PIECE_ENDS)
            at = np.arange(len(words.ids) - length + 1)
            if length > 1 and len(at):
                ends = np.zeros(256, np.int32)
                ends[list(PIECE_ENDS)] = 1
                piece = np.cumsum(ends[np.frombuffer(words.data, np.uint8)])[words.starts]
                bits = phrase_bits(words, language, length - 1)
                known = (shorter[bits >> 3] >> (bits & 7)) & 1 == 1
                at = np.flatnonzero(known[:-1] & known[1:] & (piece[:len(at)] == piece[length - 1:]))
            name = words.ids[at]  # equal phrases get equal numbers, word by word
            for i in range(1, length):
                name = np.unique(name * len(words.distinct) + words.ids[at + i], return_inverse=True)[1]
            _, first, counts = np.unique(name, return_index=True, return_counts=True)
            parts = [words.distinct.take(pa.array(words.ids[at[first] + i])) for i in range(length)]
            phrases = pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0]
            if length == 1:
                phrases = pa.concat_arrays([phrases, pa.nulls(1, pa.binary())])
                counts = np.append(counts, len(words.ids))
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(counts), pa.string()), phrases,
                                              pa.array(counts, pa.int64())], names=["lang", "phrase", "a"])

    counted = docs.mapInArrow(work, "lang string, phrase binary, a bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(
        (F.col("a") >= least) | F.col("phrase").isNull())


def frequent_bits(counts: DataFrame, length: int) -> np.ndarray:
    """Bitmap of the counted phrases; its size doesn't depend on their number."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, phrases in by_language(batches):
            bits = phrase_bits(Words(phrases, b" \n"), language, length)[::length]
            yield pa.RecordBatch.from_arrays([pa.array(bits + 1)], names=["bit"])

    rows = (counts.where("phrase IS NOT NULL").select("lang", F.col("phrase").alias("text"))
            .mapInArrow(work, "bit bigint").groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = np.zeros((2 ** BITS // 2 ** 15, 2 ** 12), np.uint8)
    for row in rows:
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST,
                  longest: int = LONGEST) -> DataFrame:
    """Occurrences ``a`` of every frequent word and phrase per language.

    ``words`` is the phrase's length, and 0 on the row (null ``phrase``) that counts
    all words of the language.  A null language is ``und``; null texts are empty.
    """
    texts = docs.select(F.coalesce(language, F.lit("und")).alias("lang"), utf8(text).alias("text"))
    found, bits = [], None
    for length in range(1, longest + 1):
        counts = stored(count_phrases(texts, length, least, bits))
        bits = frequent_bits(counts, length) if length < longest else None
        found.append(counts.select("lang", F.col("phrase").cast("string").alias("phrase"), "a", F.when(
            F.col("phrase").isNull(), 0).otherwise(length).alias("words")))
    return reduce(DataFrame.union, found)


def collocations(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``counts`` is what ``phrase_counts`` returns.  A phrase is cut where the score
    ``2000000 * a / (l + r)`` is lowest, with ``l`` and ``r`` the occurrences of its
    two parts.  Phrases that mostly stand inside a longer one are left out.  Ties go
    to the more frequent phrase, then to the smaller one.
    """
    phrases = counts.where("words > 1")
    parts = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("a").alias("n"))
    rest_after = "substr(phrase, length(substring_index(phrase, ' ', {0})) + 2)".format
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS first", rest_after("k") + " AS rest")
    # Prefix order: cuts by their first part.  Suffix order: cuts by the rest.
    in_prefix_order = parts.select("lang", F.col("part").alias("first"), F.col("n").alias("l"))
    in_suffix_order = parts.select("lang", F.col("part").alias("rest"), F.col("n").alias("r"))
    score = F.expr("2000000BD * a div (CAST(l AS DECIMAL(20)) + r)")
    scored = (cuts.join(in_prefix_order.hint("merge"), ["lang", "first"])
              .join(in_suffix_order.hint("merge"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # One word more to the right or left; still longer phrases are no more frequent than those.
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr(rest_after("1")))
    extended = (phrases.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "a")
                .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return (scored.join(extended.hint("merge"), ["lang", "phrase"], "left")
            .where("longer IS NULL OR 5BD * longer < 4BD * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the stored documents."""
    return collocations(phrase_counts(read_table(spark, root, "documents")))
