"""Random-looking strings against a brute-force entropy scan, and texts that are one long string.

All strings here are made up for the tests.
"""
import math
import random
import string
from collections import Counter

from shopfloor.llm import packing, secrets


def expected_stretch(text, limit):
    """First and last place of the windows whose entropy reaches the limit."""
    size = secrets.WINDOW
    hot = [i for i in range(len(text) - size + 1)
           if -sum(n / size * math.log2(n / size) for n in Counter(text[i:i + size]).values()) >= limit - 1e-12]
    return (hot[0], hot[-1] + size) if hot else None


def test_random_stretches_equal_brute_force(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choices(string.ascii_letters[:pick.randint(8, 52)] + "0123456789", k=pick.randint(20, 90)))
             + pick.choice(["", "a" * 40]) + "9Zq" for _ in range(80)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r.found[k] for k in ("first", "last"))
           for r in df.select("t", secrets.random_stretch(df.t).alias("found")).collect()]
    assert got == [expected_stretch(t, 3.7) or (None, None) for t in texts]


def test_long_strings_and_joined_words_end_soon(spark):
    """Work per character is constant; with more, these would take hours."""
    mixed = "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=100_000))
    words = "http://example.test/" + "-".join(["word"] * 50_000)
    df = spark.createDataFrame([(1, mixed), (2, words)], "doc_id long, text string")
    first, second = secrets.find_secrets(df).orderBy("doc_id").select("secrets").collect()
    assert [(s.start, s.end) for s in first.secrets] == [(0, 100_000)] and second.secrets == []


def test_forgotten_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 5)
    words = packing.WordIds(packing.default_tokenizer())
    texts = ["The cat, the dog. The END.", "it's (a) dog's, end., x", "É é İ ß Å , .", "the Cat sat, 12 times. "] * 2
    for text in texts:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode([text]) == [b"".join(i.to_bytes(4, "little") for i in ids)]
