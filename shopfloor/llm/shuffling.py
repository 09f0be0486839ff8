"""Uniform shuffle into shards of exact size, with Spark expressions only.

How many rows each input partition sends to each shard is drawn first, from
the hypergeometric distribution that a shuffle of all rows would give.  Every
partition then puts its rows in random order and deals them out by these
counts, the shards exchange their rows, and each shard is put in random order
again.  The result is as random as a shuffle of the whole table, and shard
sizes differ by one row at most.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, stored

BUCKET_ROWS = 10_000  # rows put in order together, about
SPREAD = 12  # standard deviations searched on both sides of a count's mean


def uniform(*keys) -> Column:
    """A number from 0 to 1 that the keys decide."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


def hypergeometric(chance: Column, good: Column, bad: Column, taken: Column) -> Column:
    """How many of ``taken`` rows, drawn from ``good`` and ``bad`` ones, are good.

    ``chance`` picks the count from the cumulative distribution.  Weights come
    from the ratio of neighbouring probabilities and are scaled by their sum.
    """
    every = (good + bad).cast("double")
    mean = taken * good / F.greatest(every, F.lit(1.0))
    width = SPREAD * (F.sqrt(mean * bad / F.greatest(every, F.lit(1.0))) + 1)
    low = F.greatest(F.lit(0), taken - bad, F.floor(mean - width)).cast("bigint")
    high = F.greatest(low, F.least(good, taken, F.ceil(mean + width)).cast("bigint"))

    def after(k: Column, p: Column) -> Column:
        return p * (good - k) * (taken - k) / ((k + 1) * (bad - taken + k + 1)).cast("double")

    begin = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"))
    total = F.aggregate(F.sequence(low, high), begin, lambda s, k: F.struct(
        after(k, s["p"]).alias("p"), (s["sum"] + F.when(k < high, after(k, s["p"])).otherwise(0.0))
        .alias("sum")), lambda s: s["sum"])
    begin = F.struct(low.alias("k"), F.lit(1.0).alias("p"), (chance * total).alias("left"))
    return F.aggregate(F.sequence(low, high), begin, lambda s, k: F.when(
        (s["left"] > s["p"]) & (s["k"] < high),
        F.struct((s["k"] + 1).alias("k"), after(s["k"], s["p"]).alias("p"),
                 (s["left"] - s["p"]).alias("left"))).otherwise(s), lambda s: s["k"])


def deal(counts: Column, room: Column, seed: Column) -> Column:
    """For each source, in turn, how many of its rows go to each target.

    ``counts`` are the sources' rows and ``room`` the targets' free places; both
    have the same sum.
    """
    sum_of = lambda a: F.aggregate(a, F.lit(0).cast("bigint"), lambda s, x: s + x)
    none = F.array().cast("array<bigint>")

    def source(state: Column, i: Column) -> Column:
        def target(s: Column, j: Column) -> Column:
            free = F.get(state["room"], j)
            others = s["others"] - free
            n = hypergeometric(uniform(seed, i, j), free, others, s["left"])
            return F.struct((s["left"] - n).alias("left"), others.alias("others"),
                            F.concat(s["row"], F.array(n)).alias("row"))
        begin = F.struct(F.get(counts, i).alias("left"), sum_of(state["room"]).alias("others"),
                         none.alias("row"))
        row = F.aggregate(F.sequence(F.lit(0), F.size(room) - 1), begin, target, lambda s: s["row"])
        return F.struct(row.alias("row"), state["rows"].alias("rows"), state["room"].alias("room"))

    def add(state: Column, i: Column) -> Column:
        return F.transform(F.array(source(state, i)), lambda s: F.struct(
            F.zip_with(s["room"], s["row"], lambda a, b: a - b).alias("room"),
            F.concat(s["rows"], F.array(s["row"])).alias("rows")))[0]

    begin = F.struct(room.alias("room"), F.array().cast("array<array<bigint>>").alias("rows"))
    return F.aggregate(F.sequence(F.lit(0), F.size(counts) - 1), begin, add, lambda s: s["rows"])


def communication_matrix(counts: DataFrame, room: list[int], seed: int) -> DataFrame:
    """``part`` and ``row`` (rows to each shard) for the partitions in ``counts`` (part, n).

    Partitions are taken in groups, about as many as a group has members: the
    groups' rows are dealt out first, then each group's own among its members.
    """
    parts = counts.count()
    groups = counts.groupBy(F.expr(f"part div {isqrt(parts) + 1}").alias("g")).agg(
        F.array_sort(F.collect_list(F.struct("part", "n"))).alias("members"), F.sum("n").alias("n"))
    first = (groups.agg(F.array_sort(F.collect_list(F.struct("g", "n", "members"))).alias("all"))
             .select("all", deal(F.col("all.n"), F.array(*map(F.lit, room)).cast("array<bigint>"),
                                 F.lit(seed)).alias("rows"))
             .select(F.explode(F.arrays_zip("all", "rows")).alias("x"))
             .select("x.all.g", "x.all.members", F.col("x.rows").alias("room")))
    return (first.select("members", deal(F.col("members.n"), F.col("room"),
                                         F.xxhash64(F.lit(seed), "g")).alias("rows"))
            .select(F.explode(F.arrays_zip("members", "rows")).alias("x"))
            .select("x.members.part", F.col("x.rows").alias("row")))


def shuffle_into_shards(df: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in it (gapless from 0).

    Every order of the rows is equally likely for a random ``seed``; the same
    seed and input partitions give the same result.  Repeated rows and nulls are
    rows like any others.  Existing columns of these names are replaced.
    """
    rows = stored(df.drop("shard", "slot").select(F.struct("*").alias("row")))
    part = F.spark_partition_id().alias("part")
    counts = stored(rows.groupBy(part).agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if not total:
        return rows.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = stored(communication_matrix(counts, room, seed))

    # First permutation: local to each partition, so nothing is exchanged yet.
    local = (rows.select("row", part, F.monotonically_increasing_id().alias("id"))
             .withColumn("chance", uniform(F.lit(seed), F.lit(1), "id")).sortWithinPartitions("chance")
             .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    ends = F.transform("m.row", lambda n, j: F.aggregate(
        F.slice("m.row", 1, j + 1), F.lit(0).cast("bigint"), lambda s, x: s + x))
    buckets = max(1, room[0] // BUCKET_ROWS)
    dealt = (local.join(matrix.withColumn("m", F.struct("row")).select("part", "m"), "part")
             .withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("place"))))
             .withColumn("chance", uniform(F.lit(seed), F.lit(2), "id"))
             .withColumn("bucket", F.floor(F.col("chance") * buckets)))
    # Second permutation: shards are ordered by chance, one bucket of it at a time.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "bucket").count()
               .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    order = Window.partitionBy("shard", "bucket").orderBy("chance", "id")
    return (dealt.withColumn("n", F.row_number().over(order)).join(offsets, ["shard", "bucket"])
            .select("row.*", "shard", (F.col("offset") + F.col("n") - 1).alias("slot")))


def shuffled_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every stored document, in a uniform shuffle into eight shards."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
