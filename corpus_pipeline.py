"""Clean a table of documents for language-model training, one stage after another.

Every stage takes and returns documents (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``); the last returns the packed token sequences.  Between stages the
documents are written as Parquet, so a stage never repeats the work before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import decontamination, packing, secrets, simhash, toxicity
from shopfloor.llm.common import read_table, stored
from shopfloor.sources.storage import output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, root, "labels"))
    scored = toxicity.score_documents(docs, toxicity.letter_model(docs), lexicon)
    return scored.where(F.col("score") < toxicity.TOXIC_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of repeated rows with that id, the first stored one stays.  The rows are stored with
    their numbers, so that every later step sees the same ones.
    """
    row = F.monotonically_increasing_id()
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.struct("doc_id", row.alias("row")).alias("id")))
    groups = simhash.near_duplicate_groups(numbered.select("id", "doc.text"), id_column="id")
    first = groups.where("id = component_id").select("id")
    return numbered.join(first, "id").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    found = decontamination.find_items(docs.select(F.struct("*").alias("doc"), "doc_id", "text"),
                                       read_table(spark, root, "benchmark"), keep=("doc",))
    return found.where(F.size("spans") == 0).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    found = secrets.find_secrets(docs).withColumn("text", secrets.redacted("text"))
    return found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(dict(docs.dtypes)["n_chars"])).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, cut and placed into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("benchmark leaks", drop_benchmark_leaks), ("secrets", redact_secrets),
          ("packing", pack_sequences)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences.

    Every run writes to a folder of its own, so earlier results stay.
    """
    docs, out = read_table(spark, root, "documents"), f"{output_root(spark, 'corpus')}/{uuid.uuid4().hex[:12]}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
