"""Find licence notices in documents with a positional index of licence words.

Notices of common licences are the templates.  Each document's licence words
are kept with their positions.  How many documents hold a word gives its
weight (IDF).  The rarest word of a template's key phrase is looked up first; where
it stands, the template's other words are expected at their distances from it, and
the weight of those in place is the notice's score.  A notice counts only if every
word of its key phrase is in place, and if the phrase is no part of a longer one, as
that of a stricter licence.  Everything is Spark expressions and joins; only
documents with licence words take part in a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, stored

# (label, notice), with the mandatory key phrase between bars
TEMPLATES = [
    ("agpl", "licensed under the |gnu affero general public license| version 3"),
    ("apache-2.0", "licensed under the |apache license version 2 0|"),
    ("bsd", "|redistribution and use in source and binary forms| with or without modification are permitted"),
    ("gpl", "this work is licensed under the |gnu general public license| version 3"),
    ("lgpl", "licensed under the |gnu lesser general public license| version 3"),
    ("mit", "released under the |mit license|"),
    ("mit-text", "|permission is hereby granted free of charge| to any person obtaining a copy"),
    ("mpl-2.0", "subject to the terms of the |mozilla public license| v 2 0"),
    ("reserved", "copyright |all rights reserved|"),
    ("some-reserved", "copyright |some rights reserved|"),
    ("cc0", "|creative commons zero| v 1 0 universal"),
]
# Creative Commons licences: the conditions beside attribution, in words and in short.
CONDITIONS = {"": "", "-sa": "sharealike", "-nd": "noderivatives", "-nc": "noncommercial",
              "-nc-sa": "noncommercial sharealike", "-nc-nd": "noncommercial noderivatives"}
for short, words in CONDITIONS.items():
    TEMPLATES.append((f"cc-by{short}", f"this work is licensed under a |creative commons attribution {words}| 4 0 "
                                       "international license"))
    if short:
        TEMPLATES.append((f"cc-by{short}", f"licensed under |cc by {short.replace('-', ' ')}| 4 0"))
# Phrases whose places are reported whatever stands around them.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
# Words of the templates that are too common in any text to be indexed.
COMMON = "a all and any by in is of or person terms the this to use with without work".split()

KEYS = "array<struct<template:int,start:int,at:int,end:int>>"
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def template_words() -> list[tuple[int, int, str, bool]]:
    """(template, place, word, whether in the key phrase) for every indexed template word."""
    rows = []
    for template, (_, notice) in enumerate(TEMPLATES):
        before, key, after = (part.split() for part in notice.split("|"))
        for place, word in enumerate(before + key + after):
            if word not in COMMON:
                rows.append((template, place, word, len(before) <= place < len(before) + len(key)))
    return rows


def phrase_places(words: str, phrase: str) -> Column:
    """First word's place wherever the phrase stands."""
    parts = phrase.split()
    here = lambda i: reduce(Column.__and__, (F.get(words, i + k) == part for k, part in enumerate(parts)))
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1))
    return F.filter(places, here)


def key_phrases(words: str, known: str) -> Column:
    """Every key phrase in the text: ``template``, its ``start``, and the phrase's first
    (``at``) and last (``end``) word.  Phrases inside a longer one are left out."""
    found = []
    for template, (_, notice) in enumerate(TEMPLATES):
        before, key, _ = (part.split() for part in notice.split("|"))
        rare = [F.array_contains(known, word) for word in set(key).difference(COMMON)]
        places = F.transform(phrase_places(words, " ".join(key)), lambda at: F.struct(
            F.lit(template).alias("template"), (at - len(before)).alias("start"), at.alias("at"),
            (at + len(key) - 1).alias("end")))
        found.append(F.when(reduce(Column.__and__, rare), places).otherwise(F.array().cast(KEYS)))
    every = F.array(F.concat(*found))
    return F.transform(every, lambda own: F.filter(own, lambda x: ~F.exists(own, lambda y: (
        (y["at"] <= x["at"]) & (y["end"] >= x["end"]) & (y["end"] - y["at"] > x["end"] - x["at"])))))[0]


def licence_words(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Word count, phrase places, key phrases and positioned licence words of every document."""
    indexed = sorted({word for _, _, word, _ in template_words()})
    none = F.array().cast("array<int>")
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATOR, -1)
    found = (docs.select(F.struct(*keep).alias("doc"), F.array_remove(split, "").alias("words"))
             .withColumn("known", F.array_intersect("words", F.array(*map(F.lit, indexed)))))
    places = [F.when(F.array_contains("known", next(w for w in phrase.split() if w not in COMMON)),
                     phrase_places("words", phrase)).otherwise(none).alias(label)
              for label, phrase in PHRASES.items()]
    listed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda x: F.array_contains("known", x["word"]))
    return found.select("doc", F.size("words").cast("bigint").alias("n_words"), F.struct(*places).alias("phrases"),
                        F.when(F.size("known") > 0, key_phrases("words", "known")).alias("keys"),
                        F.when(F.size("known") > 0, listed).alias("postings"))


def find_licences(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Licence notices of every document.

    Returns the columns in ``keep``, ``n_words``, ``phrases`` (places of each
    phrase in ``PHRASES``), ``notices`` (label, first word's place and the share of
    the template's weight that is there) and ``score``, the largest share.  Texts
    without words, null ones included, have no notice and score 0.
    """
    spark = docs.sparkSession
    rows = stored(licence_words(docs, text, keep).withColumn("id", F.monotonically_increasing_id()))
    total = rows.count()
    # Without a key phrase there is no notice, so only the others' words are looked up.
    postings = rows.where("size(keys) > 0").select("id", F.explode("postings").alias("p")).select("id", "p.*")
    # The template index is a constant of some dozens of rows, and so are its words' weights.
    template = spark.createDataFrame(template_words(), "template int, place int, word string, key boolean")
    held = (rows.where("postings IS NOT NULL").select(F.explode(F.array_distinct("postings.word")).alias("word"))
            .groupBy("word").count())
    rarest = Window.partitionBy("template").orderBy(F.desc("key"), F.desc("idf"), "place")
    index = stored(template.join(F.broadcast(held), "word", "left")
                   .withColumn("idf", F.log((F.lit(float(total)) + 1) / (F.coalesce("count", F.lit(0)) + 0.5)))
                   .withColumn("rank", F.row_number().over(rarest))
                   .withColumn("all", F.sum("idf").over(Window.partitionBy("template"))).drop("count"))
    starts = postings.join(F.broadcast(index.where("rank = 1")), "word").select(
        "id", "template", (F.col("at") - F.col("place")).alias("start")).distinct()
    expected = starts.join(F.broadcast(index), "template").withColumn("at", F.col("start") + F.col("place"))
    weighed = (expected.join(postings, ["id", "at", "word"]).groupBy("id", "template", "start")
               .agg(F.least(F.sum("idf") / F.first("all"), F.lit(1.0)).alias("share"))
               .groupBy("id").agg(F.collect_list(F.struct("template", "start", "share")).alias("weighed")))
    labels = F.array(*(F.lit(label) for label, _ in TEMPLATES))
    whole = F.filter("weighed", lambda x: F.exists("keys", lambda k: (
        (k["template"] == x["template"]) & (k["start"] == x["start"]))))
    notices = F.array_sort(F.transform(whole, lambda x: F.struct(
        F.get(labels, x["template"]).alias("label"), x["start"].alias("start"), x["share"].alias("share"))))
    return (rows.join(weighed, "id", "left").withColumn("notices", notices)
            .withColumn("score", F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
            .select("doc.*", "n_words", "phrases", "notices", "score"))


def licences_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every stored document."""
    found = find_licences(read_table(spark, root, "documents"))
    places = F.concat(*(F.col(f"phrases.`{label}`") for label in PHRASES))
    base = F.filter(F.array(*(F.when(F.size(f"phrases.`{label}`") > 0, label) for label in PHRASES)),
                    lambda x: x.isNotNull())
    every = F.array_distinct(F.concat(base, F.coalesce("notices.label", F.array().cast("array<string>"))))
    return found.select("doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"),
                        F.array_min(places).cast("bigint").alias("first_word"),
                        F.array_max(places).cast("bigint").alias("last_word"),
                        F.array_join(F.array_sort(base), ",").alias("base_labels"),
                        F.array_join(F.array_sort(every), ",").alias("labels"), "score")
