"""Toxicity scores that see through disguised spelling.

Three steps:

1. Character counts over all documents give a language model: how likely a
   letter is after the three before it.
2. Words learned from labelled documents make a lexicon: whole words, and word
   beginnings for words that are inflected or compounded.
3. Every word that may be disguised (digits or signs for letters, repeated
   letters, letters set apart) is decoded: the possible letters at each place
   form a lattice, and the Viterbi algorithm finds the path that the language
   model and the usual disguises make likeliest.  The restored words are then
   looked up in the lexicon, like plain ones.

A document's score is that of its most telling word, or what several different
words say together that are too weak alone, such as the forms of one stem.
"""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table

TOXIC_SCORE = 0.3
TRAINING_ROWS = 10_000  # labelled documents the lexicon is learned from, at most
PREFIXES = (4, 5, 6)
EVIDENCE = 20.0  # least log-likelihood ratio of a lexicon entry against chance
LEAST_DOCUMENTS = 3  # toxic documents that must hold a lexicon entry
LEAST_SHARE = 0.9  # of an entry's occurrences that must be in toxic documents for it to count alone
HINT_SHARE = 0.5  # the same for entries that count only together with other words
KNOWN_WORDS = 500_000  # words whose scores a worker keeps at once
LETTERS = 27  # a to z, and 0 for everything else

# Letters that a sign or digit can stand for.
STAND_INS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
             "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
             "€": "e", "£": "l"}
SEPARATORS = " .-_'~,"
# Log-likelihoods of the disguises, and of a word ending inside what looks like one.
SUBSTITUTED, REPEATED, DOUBLED, SPACED, MASKED, BROKEN = -1.0, -0.5, -5.0, -0.5, -2.0, -6.0
LONGEST_MASK = 12  # stars in a row; more stand between words, not for letters
GUESSES = 1_000  # likeliest beginnings that are followed up where every letter is possible

SPACED_LETTERS = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|])(?:[ .\-_*~](?:[^\W_]|[@$!|])){2,}(?![^\W_])")
DISGUISED = re.compile(r"[^\W\d_][\d@$!|+(€£.\-_*~]+[^\W\d_]|^[\d@$!|(€£]{1,3}[^\W\d_]|"
                       r"[^\W\d_][\d@$!|+€£]{1,3}$|([^\W\d_])\1\1")
TWICE = re.compile(r"(.)\1+")
LONG_ROW = re.compile(rf"\*{{{LONGEST_MASK + 1},}}")
EDGE = ".,;:?()[]{}<>\"'`…»«¡¿*#%&~=/\\"


def letter_table() -> np.ndarray:
    """Class of each 16-bit code: 1 to 26 for a to z with or without accents, else 0."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(0x250):
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        if "a" <= base <= "z":
            table[code] = ord(base) - 96
    return table


CLASS = letter_table()


def classes(text: str) -> np.ndarray:
    return CLASS[np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)]


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four-letter sequences; what stands before a word's start counts as blank."""
    total = np.zeros(LETTERS ** 4, np.int64)
    for batch in batches:
        for since in range(0, batch.num_rows, 500):
            texts = batch.column(0).slice(since, 500).to_pylist()
            c = classes("   " + "\n".join(filter(None, texts))).astype(np.int32)
            c3 = c[2:-1]
            c2 = np.where(c3 == 0, 0, c[1:-2])
            c1 = np.where(c2 == 0, 0, c[:-3])
            total += np.bincount(((c1 * LETTERS + c2) * LETTERS + c3) * LETTERS + c[3:],
                                 minlength=LETTERS ** 4)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of a letter after three others, from all documents.

    At most 27^4 counts reach the driver, whatever the size of the corpus.
    """
    counts = np.zeros(LETTERS ** 4)
    grams = docs.select(text).mapInArrow(count_letters, "gram bigint, n bigint")
    for gram, n in grams.groupBy("gram").sum("n").toPandas().itertuples(index=False):
        counts[gram] = n
    model, counts = np.full(LETTERS, 1 / LETTERS), counts.reshape([LETTERS] * 4)
    for order in (3, 2, 1, 0):  # longer contexts lean on the shorter ones where counts are few
        own = counts.sum(axis=tuple(range(order)))
        model = (own + 5 * model) / (own.sum(axis=-1, keepdims=True) + 5)
    return np.log(model).astype(np.float32).reshape(-1)


def readings(word: str) -> Iterator[list[tuple[int, float]]]:
    """For each character the letters it may stand for: (class, log-likelihood).

    Class -1 leaves the character out, 0 ends a word there.
    """
    last = ""
    rows = {i for m in LONG_ROW.finditer(word) for i in range(*m.span())}
    for i, ch in enumerate(word):
        letter = int(CLASS[ord(ch)]) if ord(ch) < len(CLASS) else 0
        if letter:
            found = [(letter, 0.0)]
            if ch == last:
                many = word[i - 2:i - 1] == ch or word[i + 1:i + 2] == ch
                found.append((-1, REPEATED if many else DOUBLED))
        elif ch in STAND_INS:
            found = [(ord(x) - 96, SUBSTITUTED) for x in STAND_INS[ch]] + [(0, BROKEN)]
            if ch == last:
                found.append((-1, DOUBLED))
        elif i in rows:
            found = [(0, 0.0)]
        elif ch == "*":  # a masked letter, or one more separator
            found = [(-1, SPACED), (0, BROKEN), *((x, MASKED) for x in range(1, LETTERS))]
        elif ch in SEPARATORS:
            found = [(-1, SPACED), (0, BROKEN)]
        else:
            found = [(0, 0.0)]
        last = ch
        yield found


def restore(word: str, model: np.ndarray) -> list[str]:
    """The likeliest plain words behind a disguised one, by the Viterbi algorithm."""
    paths = {0: (0.0, "")}  # by the last three letters
    for options in readings(word):
        new: dict[int, tuple[float, str]] = {}
        if len(options) > LETTERS and len(paths) > GUESSES:
            paths = dict(heapq.nlargest(GUESSES, paths.items(), key=lambda path: path[1]))
        for context, (score, text) in paths.items():
            for letter, cost in options:
                after, total, longer = context, score + cost, text
                if letter >= 0:
                    total += float(model[context * LETTERS + letter])
                    after = (context * LETTERS + letter) % LETTERS ** 3 if letter else 0
                    longer += chr(96 + letter) if letter else " "
                if after not in new or new[after][0] < total:
                    new[after] = total, longer
        paths = new
    ended = (score + float(model[context * LETTERS]) for context, (score, _) in paths.items())
    return max(zip(ended, (text for _, text in paths.values())))[1].split()


def features(word: str) -> Iterator[str]:
    """The word itself and its beginnings, marked with a dash."""
    yield word
    for n in PREFIXES:
        if len(word) > n:
            yield word[:n] + "-"


def plain(word: str) -> str:
    """Lower case without accents."""
    word = word.strip(EDGE).lower()
    return word if word.isascii() else "".join(
        c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many different words of clean and of toxic documents have each feature."""
    words_with, docs_with = (Counter(), Counter()), (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(map(plain, (text or "").split()))
            own = Counter(f for w in words if w for f in features(w))
            words_with[toxic].update(own)
            docs_with[toxic].update(own.keys())
    for toxic, found in enumerate(words_with):
        yield pa.RecordBatch.from_arrays([
            pa.array(found, pa.string()), pa.array(found.values(), pa.int64()),
            pa.array([docs_with[toxic][f] for f in found], pa.int64()),
            pa.array([toxic] * len(found), pa.int64())], names=["feature", "n", "docs", "toxic"])


def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three smallest hashes of each text's word triples, each under its own hash function."""
    factors = np.array([[1], [0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
    for batch in batches:
        least = []
        for text in batch.column("text").to_pylist():
            words = (text or "").encode().split()
            triples = map(b" ".join, zip(words, words[1:] or words, words[2:] or words))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, triples), np.uint64)
            least.append((factors * hashes).min(axis=1, initial=~np.uint64(0)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *map(pa.array, np.array(least, np.uint64).reshape(-1, 3).T.copy().view(np.int64))],
            names=[*batch.schema.names, "s0", "s1", "s2"])


def without_copies(rows: DataFrame) -> DataFrame:
    """One row of each group of near copies, whose shared words would pass for evidence.

    Rows (``doc_id``, ``text``, ``toxic``) are taken for copies if the smallest hash of
    their word triples is the same under one of three hash functions.
    """
    rows = rows.select("doc_id", "text", "toxic").mapInArrow(
        add_signatures, "doc_id bigint, text string, toxic int, s0 bigint, s1 bigint, s2 bigint")
    for signature in ("s0", "s1", "s2"):
        rows = (rows.groupBy(F.col(signature).alias("same"))
                .agg(F.min_by(F.struct(*rows.columns), "doc_id").alias("row")).select("row.*"))
    return rows


def hint(t: int, c: int, docs_t: int, docs_c: int, n: list[int]) -> tuple[float, float, float]:
    """Log-odds of a toxic document, and what the first and each further word of an entry add.

    The entry has ``t`` words in ``docs_t`` toxic and ``c`` in ``docs_c`` clean documents.
    The number of words in a document that has any is taken as geometrically distributed.
    """
    end_t, end_c = (docs_t + 1) / (t + 2), (docs_c + 1) / (c + 2)  # chance that no further word follows
    first = math.log((docs_t + 0.5) / n[1] * end_t) - math.log((docs_c + 0.5) / n[0] * end_c)
    return math.log(n[1] / n[0]), first, math.log((1 - end_t) / (1 - end_c))


def learn_lexicon(docs: DataFrame, labels: DataFrame,
                  max_rows: int = TRAINING_ROWS) -> dict[str, float | tuple[float, float, float]]:
    """Toxicity of words and word beginnings, from at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are left
    out.  An entry's score is the toxic documents' share of its occurrences, counted
    once for each different word in a document; weaker entries have a ``hint`` instead.  Only entries tied to the label beyond chance are kept, so few labels
    give a small lexicon, and none an empty one.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(max_rows))
    known = chosen.toPandas().drop_duplicates("doc_id")
    n = [int((known.toxic == 0).sum()), int((known.toxic == 1).sum())]
    if not all(n):
        return {}
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id"), F.col("text")).join(
        F.broadcast(spark.createDataFrame(known, "doc_id bigint, toxic int")), "doc_id")
    counts = (without_copies(rows).select("text", "toxic").mapInArrow(count_features, "feature string, n bigint, docs bigint, toxic bigint")
              .groupBy("feature").agg(F.sum(F.col("n") * F.col("toxic")).alias("t"),
                                      F.sum(F.col("n") * (1 - F.col("toxic"))).alias("c"),
                                      F.sum(F.col("docs") * F.col("toxic")).alias("docs"),
                                      F.sum(F.col("docs") * (1 - F.col("toxic"))).alias("clean")))
    share = n[1] / sum(n)
    part = F.col("t") / (F.col("t") + F.col("c"))
    gain = 2 * (F.col("t") * F.log(part / share) + F.when(F.col("c") > 0, F.col("c") * F.log(
        (1 - part) / (1 - share))).otherwise(0))
    rows = (counts.where((F.col("docs") >= LEAST_DOCUMENTS) & (gain > EVIDENCE) & (part >= HINT_SHARE))
            .withColumn("gain", gain).collect())
    found = {r.feature: (r.t, r.t / (r.t + r.c + 1)) for r in rows if r.t >= LEAST_SHARE * (r.t + r.c)}
    # A beginning that one word accounts for says nothing about other words.
    whole = Counter()
    for word, (t, _) in found.items():
        if not word.endswith("-"):
            for prefix in list(features(word))[1:]:
                whole[prefix] = max(whole[prefix], t)
    hints: dict[str, tuple[float, float, float]] = {}
    for r in sorted(rows, key=lambda r: (-r.gain, -len(r.feature), r.feature)):
        stem = r.feature.rstrip("-")
        nested = any(stem.startswith(h.rstrip("-")) or h.startswith(stem) for h in hints)
        if r.feature not in found and not nested and not 0.8 * r.t <= whole[r.feature]:
            hints[r.feature] = hint(r.t, r.c, r.docs, r.clean, n)
    # A form of a stem that clean documents use too says no more than the stem.
    stems = tuple(h[:-1] for h in hints if h.endswith("-"))
    return {w: round(p, 4) for w, (t, p) in found.items()
            if not 0.8 * t <= whole[w] and not w.startswith(stems)} | hints


class Scorer:
    """Scores texts; keeps the scores of words it has seen."""

    def __init__(self, model: np.ndarray, lexicon: dict[str, float | tuple[float, float, float]]):
        self.model, self.known = model, {}
        self.lexicon = {w: p for w, p in lexicon.items() if not isinstance(p, tuple)}
        self.hints = {w: p for w, p in lexicon.items() if isinstance(p, tuple)}
        self.hinting: dict[str, list[tuple[str, str]]] = {}  # known words' plain words with their hints
        self.whole = [w for w in self.lexicon if not w.endswith("-")]
        self.squeezed = {TWICE.sub(r"\1", w) for w in self.whole}

    def plain_score(self, word: str) -> float:
        return max((self.lexicon[f] for f in features(word) if f in self.lexicon), default=0.0)

    def word_score(self, word: str) -> float:
        low = plain(word)
        score, words = self.plain_score(low), [low]
        if not score and (DISGUISED.search(low) or TWICE.sub(r"\1", low) in self.squeezed):
            words = restore(low, self.model)
            score = max(map(self.plain_score, words), default=0.0)
        if found := [(w, f) for w in words for f in features(w) if f in self.hints]:
            self.hinting[word] = found
        return score

    def joint_score(self, words: set[str]) -> float:
        """Chance of a toxic document by its different weak words; a single one counts for nothing."""
        found = {pair for word in words if word in self.hinting for pair in self.hinting[word]}
        if len({word for word, _ in found}) < 2:
            return 0.0
        odds = 0.0
        for entry, n in Counter(entry for _, entry in found).items():
            prior, first, more = self.hints[entry]
            odds += first + (n - 1) * more
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, prior + odds))))

    def score(self, text: str) -> float:
        words = set(text.split())
        best = 0.0
        for word in words:
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = self.word_score(word)
            if found > best:
                best = found
        if self.hinting:
            best = max(best, self.joint_score(words))
        for spaced in SPACED_LETTERS.findall(text):
            # Where every letter stands alone, nothing shows where a word begins.
            letters = "".join(restore(spaced.lower(), self.model))
            best = max([best, *(self.lexicon[w] for w in self.whole if w in letters)])
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            self.hinting.clear()
        return best


def score_batches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(*shared.value)
    for batch in batches:
        scores = [scorer.score(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                         names=[*batch.schema.names, "score"])


def score_documents(docs: DataFrame, model: np.ndarray,
                    lexicon: dict[str, float | tuple[float, float, float]]) -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1; null and empty texts score 0.

    An existing column called ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast((model, lexicon))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(score_batches, shared=shared), f"{kinds}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction for every stored document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = score_documents(docs, letter_model(docs), lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
