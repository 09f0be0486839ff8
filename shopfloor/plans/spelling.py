"""Merge misspelt product descriptions into the usual spelling.

A rare description that is one typing mistake away from a frequent one is taken for a
mistake.  Comparing all pairs would be hopeless, so each description lists the texts
that one mistake can leave behind; two descriptions are one mistake apart exactly if
these lists meet in a matching way, which a join on equal texts finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans import cleaning
from shopfloor.sources import tables
from shopfloor.sources.storage import ensure_checkpoint_dir, output_root, write_table

RATIO = 10  # a spelling is a mistake only if the usual one is on so many times its lines


def spelling_form(description: Column | str) -> Column:
    """The text without differences that don't count: A-Z in lower case, each run of
    white space one space, none at the ends."""
    lower = F.translate(description, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"[ \t\n\x0B\f\r]+", " "))


def traces(form: str, own: list[str], places: str = "sequence(1, length({0}))") -> Column:
    """An array of (kind, text) from SQL expressions over the place ``i`` in ``form``."""
    made = ", ".join(f"transform({places.format(form)}, i -> named_struct('kind', {kind}, 'text', {text}))"
                     for kind, text in (e.split(" | ") for e in own))
    return F.expr(f"if(length({form}) = 0, array(), array_distinct(concat({made})))")


CUT = "concat(left({0}, i - 1), substr({0}, i + 1))"
SWAPPED = "concat(left({0}, i - 1), substr({0}, i + 1, 1), substr({0}, i, 1), substr({0}, i + 2))"


def misspellings(forms: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Pairs ``form``, ``better``: one edit apart, with the same digits in the same order,
    and ``better`` on at least ``ratio`` times as many lines.

    An edit adds, drops or replaces a character or swaps two neighbours.  ``kind`` keeps
    apart what may meet: a text cut at place i only meets another one cut there.
    """
    whole = lambda kind: F.array(F.struct(F.lit(kind).alias("kind"), F.col("form").alias("text")))
    cut, swapped = CUT.format("form"), SWAPPED.format("form")
    wrong = F.concat(whole("longer"), traces("form", [f"'shorter' | {cut}", f"string(i) | {cut}", f"'swapped' | {swapped}"]))
    right = F.concat(whole("shorter"), whole("swapped"), traces("form", [f"'longer' | {cut}", f"string(i) | {cut}"]))
    digits = F.regexp_replace("form", "[^0-9]", "").alias("digits")
    most = forms.agg((F.max("lines") / ratio).alias("most"))  # one row
    wrongs = forms.crossJoin(F.broadcast(most)).where("lines <= most").select(
        "form", "lines", digits, F.explode(wrong).alias("trace")).select("form", "lines", "digits", "trace.*")
    rights = forms.where(F.col("lines") >= ratio).select(
        F.col("form").alias("better"), F.col("lines").alias("better_lines"), digits, F.explode(right).alias("trace")
    ).select("better", "better_lines", "digits", "trace.*")
    return (wrongs.join(rights, ["digits", "kind", "text"])
            .where((F.col("form") != F.col("better")) & (F.col("better_lines") >= ratio * F.col("lines")))
            .select("form", "better", "better_lines").distinct())


def merge_misspelt_descriptions(lines: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each different description with the one to use instead, and its number of lines.

    A misspelt form goes to the most frequent form it misspells, and on from there.
    Every step leads to at least ``ratio`` times as many lines, so few are needed.
    Ties go to the smallest text.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    counts = (lines.where("description IS NOT NULL").groupBy("description").agg(F.count(F.lit(1)).alias("num_lines"))
              .withColumn("form", spelling_form("description")).checkpoint(eager=True))
    forms = counts.groupBy("form").agg(
        F.sum("num_lines").alias("lines"), F.min_by("description", F.struct(-F.col("num_lines"), "description")).alias("usual"))
    steps = misspellings(forms, ratio).groupBy("form").agg(
        F.min_by("better", F.struct(-F.col("better_lines"), "better")).alias("better")).checkpoint(eager=True)
    onward = steps.select(F.col("form").alias("better"), F.col("better").alias("next"))
    while True:  # each pass doubles the steps taken
        further = steps.join(onward, "better", "left").select(
            "form", F.coalesce("next", "better").alias("better"), "next").checkpoint(eager=True)
        if further.where("next IS NOT NULL").isEmpty():
            break
        steps = further.drop("next")
        onward = steps.select(F.col("form").alias("better"), F.col("better").alias("next"))
    usual = forms.select(F.col("form").alias("last"), F.col("usual").alias("merged_description"))
    return (counts.join(steps, "form", "left").withColumn("last", F.coalesce("better", "form")).join(usual, "last")
            .select("description", "merged_description", "num_lines"))


def merge_misspelt_descriptions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the merged spellings and the cleaned lines that use them; return the former."""
    out = out or output_root(spark, "merged_descriptions")
    lines = tables.read(spark, root, tables.RAW_LINES)
    write_table(merge_misspelt_descriptions(lines), f"{out}/spellings")
    spellings = spark.read.parquet(f"{out}/spellings")
    merged = cleaning.clean_sales(lines).join(spellings.drop("num_lines"), "description", "left").withColumn(
        "description", F.col("merged_description")).select(*cleaning.CLEAN_COLUMNS)
    write_table(merged, f"{out}/clean_sales")
    return spellings


# --- reference SQL (DuckDB) -------------------------------------------------

MERGE_MISSPELT_SQL = r"""
WITH RECURSIVE d AS (
  SELECT description, count(*) AS num_lines, trim(regexp_replace(translate(description,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\n\v\f\r]+', ' ', 'g')) AS form
  FROM retail_lines WHERE description IS NOT NULL GROUP BY description),
f AS (SELECT form, sum(num_lines) AS n, arg_min(description, (-num_lines, description)) AS usual FROM d GROUP BY form),
best AS (SELECT a.form, arg_min(b.form, (-b.n, b.form)) AS better
         FROM f a JOIN f b ON b.n >= 10 * a.n AND abs(length(a.form) - length(b.form)) <= 1
          AND regexp_replace(a.form, '[^0-9]', '', 'g') = regexp_replace(b.form, '[^0-9]', '', 'g')
          AND (damerau_levenshtein(a.form, b.form) = 1)
         GROUP BY a.form),
walk AS (SELECT form, form AS last FROM f
         UNION ALL SELECT walk.form, better FROM walk JOIN best ON best.form = walk.last),
ends AS (SELECT form, last FROM walk WHERE last NOT IN (SELECT form FROM best))
SELECT description, usual AS merged_description, num_lines
FROM d JOIN ends ON d.form = ends.form JOIN f ON f.form = ends.last
"""
