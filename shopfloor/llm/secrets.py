"""Find credentials in documents with Spark expressions only.

Three patterns find assignments to names such as ``password``, access keys and
long hexadecimal strings.  Beyond them, strings without spaces are searched for
random-looking stretches: a window slides over the string, the counts of its
characters are updated with each step, and a window whose Shannon entropy
reaches the limit of the string's character class is reported, unless the
allow-list knows the string as harmless.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_VALUE = 12  # shortest assigned value that counts
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

KINDS = ["assign", "access", "hex", "entropy"]  # in the order of their ranks 0 to 3

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
# Class of a string: pattern and least entropy of a window, in bits per character.
CLASSES = [(r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z]+$", 4.1), (r"^[^0-9]+$", 4.1), (r".", 3.7)]
# Strings that look random and are none: plain words, numbers, UUIDs, placeholders and runs of the
# alphabet.  So are words joined by signs, that is strings with a sign and without what no such word has.
ALLOWED = (r"^[A-Z]?[a-z]+$|^[A-Z]+$|^[0-9_/+-]+$|"
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|"
           r"(?i)example|placeholder|abcdefgh|12345678|(.)\2{5}")
NO_JOINED_WORDS = r"[A-Za-z0-9][A-Z]|[0-9][a-z]|[0-9]{5}"

SPAN = "array<struct<start:int,rank:int,end:int>>"


def spans(text: Column, pattern: str, rank: int) -> Column:
    """Start and end (code points, end exclusive) of the pattern's matches.

    The text between the matches gives their positions.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["0"])
        end = start + F.length(F.coalesce(x["1"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(s["found"], F.array(span)).cast(SPAN).alias("found"))

    placed = F.aggregate(F.arrays_zip(between, found), begin, step, lambda s: s["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), F.slice(placed, 1, F.size(found))
                  ).otherwise(F.array().cast(SPAN))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def random_stretch(string: Column) -> Column:
    """First and last place (``first``, ``last``; null if none) of the windows whose
    entropy reaches the limit of the string's class."""
    limit = F.lit(0.0)
    for pattern, bits in reversed(CLASSES):
        limit = F.when(F.regexp_like(string, F.lit(pattern)), bits).otherwise(limit)
    # n * log2(n): what a character that stands n times in the window adds to the sum.
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)))
    gain = lambda n: F.get(weights, n + 1) - F.get(weights, n)

    def slide(characters: Column, limit: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            # The window without the character that leaves it and the one that enters.
            rest = F.slice(characters, F.greatest(i - WINDOW + 2, F.lit(1)), F.least(i, F.lit(WINDOW - 1)))
            count = lambda at: named(F.get(characters, at), lambda c: F.size(F.filter(rest, lambda x: x == c)))
            total = s["total"] + gain(count(i)) - F.when(i >= WINDOW, gain(count(i - WINDOW))).otherwise(0.0)
            return named(total, lambda total: named(
                (i >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= limit), lambda hot: F.struct(
                    total.alias("total"),
                    F.when(hot & s["first"].isNull(), i - WINDOW + 1).otherwise(s["first"]).alias("first"),
                    F.when(hot, i + 1).otherwise(s["last"]).alias("last"))))

        none = F.lit(None).cast("int")
        begin = F.struct(F.lit(0.0).alias("total"), none.alias("first"), none.alias("last"))
        return F.aggregate(F.sequence(F.lit(0), F.size(characters) - 1), begin, step)

    return named(F.struct(F.split(string, "").alias("characters"), limit.alias("limit")),
                 lambda x: slide(x["characters"], x["limit"]))


def entropy_spans(text: Column, candidates: Column) -> Column:
    """Random-looking stretches of the candidate strings that the allow-list doesn't know."""
    def look(span: Column) -> Column:
        def search(string: Column) -> Column:
            joined = F.regexp_like(string, F.lit("[-_/+]")) & ~F.regexp_like(string, F.lit(NO_JOINED_WORDS))
            return F.when(~joined & ~F.regexp_like(string, F.lit(ALLOWED)), random_stretch(string))
        string = F.substr(text, span["start"] + 1, span["end"] - span["start"])
        return named(named(string, search), lambda found: F.struct(
            (span["start"] + found["first"]).alias("start"), span["rank"].alias("rank"),
            (span["start"] + found["last"]).alias("end")))
    return F.filter(F.transform(candidates, look), lambda s: s["start"].isNotNull())


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``secrets``: spans as arrays of (start, rank, end).

    ``rank`` is the place in ``KINDS``.  ``base`` holds what the three patterns
    find; ``secrets`` adds random-looking stretches outside them.  Both are in
    the order of start and rank, and empty for null and empty texts.  Existing
    columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    values = F.regexp_extract_all(whole, F.lit(ASSIGN), F.lit(2))
    inside = lambda s, base: F.exists(base, lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"]))
    return (docs.drop("base", "secrets")
            .withColumn("_assign", spans(whole, ASSIGN, 0))
            .withColumn("_values", F.when(F.size("_assign") > 0, values))
            .withColumn("_assign", F.when(F.size("_assign") > 0, F.filter(
                F.transform("_assign", lambda s, i: F.when(
                    F.length(F.get("_values", i)) >= ASSIGN_VALUE, s)), lambda s: s.isNotNull())
            ).otherwise(F.col("_assign")))
            .withColumn("base", F.array_sort(F.concat("_assign", spans(whole, ACCESS, 1), spans(whole, HEX, 2))))
            .withColumn("_more", spans(whole, CANDIDATE, 3))
            .withColumn("_more", F.when(F.size("_more") > 0, entropy_spans(whole, F.col("_more")))
                        .otherwise(F.col("_more")))
            .withColumn("secrets", F.array_sort(F.concat("base", F.filter(
                "_more", lambda s: ~inside(s, F.col("base"))))))
            .drop("_assign", "_values", "_more"))


def listed(found: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: str, found: str = "secrets", mark: str = "[secret]") -> Column:
    """The text with every span, or overlapping group of spans, replaced by ``mark``."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.coalesce(F.col(text), F.lit(""))
    cut = F.aggregate(found, begin, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(
            s["out"], F.substr(whole, s["at"] + 1, x["start"] - s["at"]), F.lit(mark))).alias("out")),
        lambda s: F.concat(s["out"], F.substr(whole, s["at"] + 1)))
    return F.when(F.size(found) > 0, cut).otherwise(F.col(text))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every stored document."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                        count(2).alias("n_hex"), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))
