"""Phrases, text scores and repetitions against brute-force versions.

All texts here are made up for the tests.
"""
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import collocations, compression, repetitions

ODD = [None, "", " \t\n", "one", ".", "naïve Ünicode 文字 🙂 text", "x" * 5000]
SCHEMA = "doc_id long, lang string, text string, phrase string, runs int"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of few words in two languages and none, with odd rows and a repeated one."""
    rng = np.random.default_rng(5)
    word = lambda: rng.choice(["a", "b", "C", "dd", "é", "f g", "h"], p=[.3, .2, .1, .1, .1, .1, .1])
    join = lambda: rng.choice([" ", ", ", "\n", "\t ", "!"], p=[.8, .05, .05, .05, .05])
    texts = ["".join(word() + join() for _ in range(rng.integers(1, 60))) for _ in range(60)] + ODD
    rows = [(i, ("en", "fr", None)[i % 3], t, None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "en", "a b", None, 0)], SCHEMA).repartition(3)


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def expected_phrases(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for r in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(r.text)):
            words = re.findall("[^ \t]+", piece)
            total[r.lang or "und"] += len(words)
            found[r.lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * counts[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            cuts = [(2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top]):
            yield lang, i + 1, p.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("least, top", [(3, 2000), (8, 5)])
def test_collocations_equal_brute_force(docs, least, top):
    got = collocations.collocations(collocations.phrase_counts(docs, least=least), top=top)
    want = sorted(expected_phrases(docs.collect(), least, top))
    assert len(want) > 5 and sorted(map(tuple, got.collect())) == want


def test_no_phrases_in_an_empty_table(docs):
    assert collocations.collocations(collocations.phrase_counts(docs.limit(0))).count() == 0


def expected_price(seen, context, symbol):
    """Escape to ever shorter contexts, without symbols that a longer one has seen."""
    price, excluded = 0.0, set()
    for k in range(len(context) + 1):
        counts = {x: n for x, n in seen.get(context[k:], {}).items() if x not in excluded}
        if not counts:
            continue
        total = sum(counts.values()) + len(counts)
        if symbol in counts:
            return price + math.log10(counts[symbol] / total)
        price += math.log10(len(counts) / total)
        excluded |= set(counts)
    return price - math.log10(257 - len(excluded))


@pytest.mark.parametrize("known", [2 ** 20, 40])
def test_text_scores_equal_brute_force(docs, known, monkeypatch):
    """With few or no sequences sent to all tasks, joins answer the rest."""
    monkeypatch.setattr(compression, "KNOWN_SEQUENCES", known)
    monkeypatch.setattr(compression, "KNOWN_WORDS", known // 8)
    rows = docs.collect()
    symbols = lambda text: (257,) * 5 + tuple((text or "").encode()) + (256,)
    seen, words, trained = defaultdict(Counter), Counter(), 0
    for r in rows:
        if r.doc_id and r.doc_id % 4:
            trained += 1
            words.update((r.text or "").encode().lower().split())
            s = symbols(r.text)
            for at in range(5, len(s)):
                for k in range(6):
                    seen[s[at - k:at]][s[at]] += 1
    total, distinct = sum(words.values()) + trained, len(words) + 1
    want = []
    for r in rows:
        s, own = symbols(r.text), (r.text or "").encode().lower().split()
        score = sum(expected_price(seen, s[i - 5:i], s[i]) for i in range(5, len(s)))
        counts = [words[w] for w in own] + [trained]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in counts)
        want.append((str(r.doc_id), bool(r.doc_id and r.doc_id % 4), len(counts), sum(c > 0 for c in counts), total,
                     round(base, 6), round(score, 6)))
    got = compression.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6), round(r.score, 6)) for r in got) == sorted(want)


def test_scores_without_training_texts(docs):
    got = compression.score_texts(docs.where("text = 'one'"), F.lit(None).cast("boolean")).first()
    assert (got.n_known, got.train_tokens) == (0, 0) and got.score == pytest.approx(-4 * math.log10(257))
    assert compression.score_texts(docs.limit(0), F.lit(True)).count() == 0


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_brute_force(spark):
    rng, texts = np.random.default_rng(0), [*ODD, "ab " * 9000, "a b c d e f g h i j k " * 700]
    for _ in range(400):
        parts = [(list(rng.choice(list("abcd")[:rng.integers(1, 5)], rng.integers(1, 14))) * int(rng.integers(1, 8)))
                 for _ in range(rng.integers(0, 5))]
        texts.append(" ".join(w for part in parts for w in part[:rng.integers(1, 90)]))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = repetitions.find_repetitions(docs.union(docs.limit(1))).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words = re.findall("[^ \t-\r]+", texts[r.doc_id] or "")
        runs = expected_runs(words) if len(words) < 5000 else [(0, len(words), len(set(words)))]
        assert [tuple(run) for run in r.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a z b b b b b b b b"), (2, "no run")], "doc_id long, text string")
    first, second = repetitions.repetition_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 7, 8, 1, 8000) and tuple(second)[:6] == (2, 0, None, None, None, None)
