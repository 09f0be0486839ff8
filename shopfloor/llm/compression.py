"""Score texts by how well a language model trained on the corpus compresses them.

The model is prediction by partial matching over bytes.  It knows how often each
byte followed each context of up to five bytes in the training texts.  A byte that
never followed the longest context is coded with an escape, priced by the number of
different bytes seen there, and the next shorter context is asked, without the bytes
that the longer one has already ruled out.  The price of a byte depends on nothing
but the byte and the five before it, so each such sequence is priced once.

The number of sequences grows with the corpus.  The most frequent ones, up to a fixed
number, are sent to all tasks.  For the others each text lists what it needs, and a
join with the stored counts answers that.  The word counts of the simpler base score
are looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import Words, read_table, runs, stored, text_blocks, utf8, whole_groups

SPACE = b" \t\n\v\f\r"
ORDER = 5  # bytes of context
END, BEGIN = 256, 257  # symbols after a text and, as context, before it
SYMBOL = 9  # bits of a symbol; a sequence of context and symbol is one integer
LOCAL = 3  # contexts that end in the same 3 symbols are priced together
KNOWN_SEQUENCES = 2 ** 21  # sequences and words sent to all tasks
KNOWN_WORDS = 2 ** 19
HELD = 4_000_000  # sequences that a task counts before it passes them on
BLOCK = 4_000_000  # bytes of text scored at once
SMOOTHING = 0.1


def last(symbols: int) -> int:
    """Bit mask of the last so many symbols of a sequence."""
    return (1 << SYMBOL * symbols) - 1


def sequences(texts: list[bytes], size: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every symbol of the texts with the ``ORDER`` symbols before it, and its text's place.

    They come in parts of ``size`` symbols, so that a very long text needs little memory.
    """
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + ORDER + 1)
    symbols = np.full(ends[-1], BEGIN, np.uint16)
    symbols[ends - 1] = END
    shift = np.repeat(ORDER * np.arange(1, len(texts) + 1) + np.arange(len(texts)), lengths)
    symbols[np.arange(len(shift)) + shift] = np.frombuffer(b"".join(texts), np.uint8)
    for start in range(0, len(symbols) - ORDER, size):
        part = symbols[start:start + size + ORDER].astype(np.int64)
        found = part[:-ORDER]
        for i in range(1, ORDER + 1):
            found = found << SYMBOL | part[i:len(found) + i]
        real = np.flatnonzero(part[ORDER:] != BEGIN)
        yield found[real], np.searchsorted(ends, real + start + ORDER, side="right")


def add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and the sum of ``n`` of each."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    starts, _ = runs(keys)
    return keys[starts], np.add.reduceat(n, starts) if len(starts) else n


def count_sequences(texts: DataFrame) -> DataFrame:
    """How often each sequence of ``ORDER`` symbols and one more occurs in ``text``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for block in text_blocks(batches, "text"):
            parts = [np.unique(part, return_counts=True) for part, _ in sequences(block.column("text").to_pylist())]
            found, n = add_up(np.concatenate([found, *(p[0] for p in parts)]), np.concatenate([n, *(p[1] for p in parts)]))
            if len(found) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["sequence", "n"])
                found, n = np.empty(0, np.int64), np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["sequence", "n"])

    return texts.select("text").mapInArrow(work, "sequence bigint, n bigint").groupBy("sequence").agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word, in lower case, occurs in ``text``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = Words([t.lower() for t in block.column("text").to_pylist()], SPACE)
            ids, counts = np.unique(words.ids, return_counts=True)
            yield pa.RecordBatch.from_arrays([words.distinct.take(pa.array(ids)), pa.array(counts)], names=["word", "n"])

    return texts.select("text").mapInArrow(work, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the highest ``n``, at most ``limit``.  Rows whose ``n`` lie within
    a few per cent of each other are taken or left together."""
    step = F.floor(F.log2(F.col("n").cast("double")) * 16)
    total, least = 0, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > limit:
            least = row["step"] + 1
            break
    return counts.where(step >= least)


def lookup(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Values by sorted key, 0 for unknown keys."""
    if not len(keys):
        return np.zeros(len(asked), values.dtype)
    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[place] == asked, values[place], 0)


class Contexts:
    """What was seen after each context of ``order`` symbols."""

    def __init__(self, found: np.ndarray, n: np.ndarray, order: int, shorter: Contexts | None):
        self.mask = last(order + 1)
        self.found, place = np.unique(found & self.mask, return_inverse=True)
        self.n = np.bincount(place, n)
        self.contexts, place = np.unique(self.found >> SYMBOL, return_inverse=True)
        self.total, self.types = np.bincount(place, self.n), np.bincount(place)
        # How often the symbols seen here followed the next shorter context.
        self.excluded = np.bincount(place, shorter.count(self.found) if shorter else np.zeros(len(place)))

    def count(self, asked: np.ndarray) -> np.ndarray:
        return lookup(self.found, self.n, asked & self.mask)


def build_levels(found: np.ndarray, n: np.ndarray, orders: range, shorter: Contexts | None = None) -> list[Contexts]:
    """Contexts of each of the ``orders``, which ascend from that of ``shorter``."""
    levels = []
    for order in orders:
        levels.append(shorter := Contexts(found, n, order, shorter))
    return levels


def log_probabilities(asked: np.ndarray, levels: list[Contexts]) -> np.ndarray:
    """Log10 probability of each sequence's last symbol after the others.

    ``levels`` has the contexts of 0 to ``ORDER`` symbols.  The probabilities of all
    symbols after a context add up to 1.
    """
    result, open_ = np.zeros(len(asked)), np.ones(len(asked), bool)
    excluded = excluded_types = np.zeros(len(asked))
    for level in reversed(levels):
        context = (asked & level.mask) >> SYMBOL
        n = level.count(asked)
        types = lookup(level.contexts, level.types, context)
        escapes = types - excluded_types
        total = lookup(level.contexts, level.total, context) - excluded + escapes
        price = np.where(n > 0, n, escapes)
        ask = open_ & (price > 0)
        result[ask] += np.log10(price[ask] / total[ask])
        open_ &= n == 0
        excluded, excluded_types = lookup(level.contexts, level.excluded, context), types
    result[open_] -= np.log10(END + 1 - excluded_types[open_])
    return result


def price_sequences(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """``sequence``, ``n`` and ``log_p`` (log10 probability) of the sequences in ``asked``.

    Contexts that end in the same three symbols are in one group: at most 258 ** 3
    sequences.  The contexts of up to two symbols, which all groups need, have the
    same bound and are sent to every task.  ``n`` is the count in training.
    """
    short = counts.groupBy(F.expr(f"sequence & {last(LOCAL)}").alias("s")).agg(F.sum("n").alias("n")).toArrow()
    short = [short.column(c).to_numpy() for c in ("s", "n")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = build_levels(*short, range(LOCAL))
        for table in whole_groups(batches, "context"):
            found, n, wanted = (table.column(c).to_numpy() for c in ("sequence", "n", "wanted"))
            high = build_levels(found[n > 0], n[n > 0], range(LOCAL, ORDER + 1), low[-1])
            prices = log_probabilities(found[wanted], low + high)
            yield pa.RecordBatch.from_arrays([pa.array(found[wanted]), pa.array(n[wanted]), pa.array(prices)],
                                             names=["sequence", "n", "log_p"])

    rows = (counts.select("sequence", "n", F.lit(False).alias("wanted"))
            .union(asked.select("sequence", F.lit(0).cast("bigint"), F.lit(True)))
            .groupBy("sequence").agg(F.sum("n").alias("n"), F.bool_or("wanted").alias("wanted")))
    context = F.expr(f"(sequence >> {SYMBOL}) & {last(LOCAL)}")
    return (rows.withColumn("context", context).repartition("context").sortWithinPartitions("context")
            .mapInArrow(work, "sequence bigint, n bigint, log_p double"))


class Slots:
    """Values by integer key, with one slot for all keys of one hash.

    The last key given for a slot keeps it; the others count as unknown.  Slots hold
    places in the given arrays, which are not copied, since every worker has its own.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = len(keys).bit_length() + 1
        self.keys, self.values = keys, values
        self.places = np.full(1 << self.bits, -1, np.int32)
        self.places[self.slots(keys)] = np.arange(len(keys), dtype=np.int32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key, and whether the key is known."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        places = self.places[self.slots(keys)]
        return self.values[places], (places >= 0) & (self.keys[places] == keys)


def lists(values: pa.Array, owners: np.ndarray, n: int) -> pa.ListArray:
    """For each of ``n`` owners its values, which come in the owners' order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32()), values)


def score_texts(docs: DataFrame, trained: Column, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Log10 probability of every text under a model of those for which ``trained`` holds.

    Returns one row per row of ``docs``: ``id_column``, ``trained`` (null counts as
    false), ``n_tokens`` (words and the text's end), ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (word frequencies with additive
    smoothing) and ``score`` (the compression model).  A null text is empty; an empty
    text still has its end.  Without any training text, all symbols are equally likely.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(trained, F.lit(False)).alias("trained"),
                        utf8(text).alias("text"))
    training = texts.where("trained")
    sequences_, words_ = stored(count_sequences(training)), stored(count_words(training))
    n_texts = training.count()
    n_words, n_distinct = words_.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    train_tokens, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    known = price_sequences(sequences_, most_frequent(sequences_, KNOWN_SEQUENCES)).toArrow().sort_by("n")
    known = [known.column(c).to_numpy() for c in ("sequence", "log_p")]
    frequent = most_frequent(words_, KNOWN_WORDS).toArrow().combine_chunks()
    end_price = np.log10(n_texts + SMOOTHING)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots(*known)
        prices = np.log10(frequent.column("n").to_numpy() + SMOOTHING)
        for block in text_blocks(batches, "text", BLOCK):
            texts, n = block.column("text").to_pylist(), block.num_rows
            score, rare, owners = np.zeros(n), [], []
            for found, owner in sequences(texts):
                price, hit = slots.get(found)
                score += np.bincount(owner, price * hit, n)
                rare.append(found[~hit])
                owners.append(owner[~hit])
            words = Words([t.lower() for t in texts], SPACE)
            place = pc.index_in(words.distinct, frequent.column("word")).fill_null(-1).to_numpy()[words.ids]
            owner, hit = words.text_numbers(), place >= 0
            base = np.bincount(owner[hit], prices[place[hit]], n) + end_price
            yield pa.RecordBatch.from_arrays([
                block.column("id"), block.column("trained"), pa.array(np.bincount(owner, minlength=n) + 1),
                pa.array(np.bincount(owner[hit], minlength=n) + (n_texts > 0)), pa.array(base), pa.array(score),
                lists(words.distinct.take(pa.array(words.ids[~hit])), owner[~hit], n),
                lists(pa.array(np.concatenate(rare)), np.concatenate(owners), n)],
                names=["id", "trained", "n_tokens", "n_known", "base", "score", "words", "sequences"])

    scored = stored(texts.mapInArrow(
        work, f"id {dict(texts.dtypes)['id']}, trained boolean, n_tokens bigint, n_known bigint, base double, "
              "score double, words array<binary>, sequences array<bigint>"
    ).withColumn("row", F.monotonically_increasing_id()))
    rare_words = (scored.select("row", F.explode("words").alias("word")).join(words_, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more_base"), F.count("n").alias("more_known")))
    asked = scored.select("row", F.explode("sequences").alias("sequence"))
    rare_sequences = (asked.join(price_sequences(sequences_, asked.select("sequence").distinct()), "sequence")
                      .groupBy("row").agg(F.sum("log_p").alias("more_score")))
    more = lambda name: F.coalesce(name, F.lit(0))
    smoothed_total = float(np.log10(train_tokens + SMOOTHING * (distinct + 1)))
    return (scored.drop("words", "sequences").join(rare_words, "row", "left").join(rare_sequences, "row", "left").select(
        F.col("id").alias(id_column), "trained", "n_tokens", (F.col("n_known") + more("more_known")).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more("more_base") - F.col("n_tokens") * smoothed_total).alias("base_score"),
        (F.col("score") + more("more_score")).alias("score")))


def text_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all stored documents; a tenth of them, by checksum of the id, is held
    out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(read_table(spark, root, "documents"), ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
