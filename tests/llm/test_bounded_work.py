"""Link trust against a direct solution, masked words, and an even shuffle.  All hosts and words are made up."""
import random
import time
from collections import Counter

import numpy as np

from shopfloor.llm import decontamination, shuffling, toxicity, urls


def test_trust_equals_the_solved_equations(spark):
    pick = random.Random(5)
    hosts = [f"h{i}.{'org' if i < 4 else 'com' if i < 8 else 'net'}" for i in range(20)]
    links = {h: sorted(pick.sample([x for x in hosts if x != h], pick.randint(0, 4))) for h in hosts}
    pages = [(i, f"http://{h}/", "".join(f"<a href='http://{t}/'>t</a>" for t in links[h]))
             for i, h in enumerate(hosts)]
    got = {r.host: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                              {"org/": "allow", "com/": "block"}).collect()}
    known = np.array([h.endswith(("org", "com")) for h in hosts], float)
    leads = np.array([[t in links[h] for t in hosts] for h in hosts], float)
    incoming = leads.T / (leads.sum(axis=0) + 1)[:, None]
    outgoing = leads / np.maximum(leads.sum(axis=1), 1)[:, None]
    for name, end, means in (("trust", "org", incoming), ("distrust", "com", outgoing)):
        seed = np.array([h.endswith(end) for h in hosts], float)
        want = np.linalg.solve(np.eye(20) - urls.FOLLOWED * (1 - known)[:, None] * means, seed)
        assert np.allclose([got[h][name] for h in hosts], want, atol=2e-3) and want.max() <= 1


def test_one_good_link_clears_no_bad_host(spark):
    link = "<a href='http://{}/'>x</a>"
    pages = [(1, "http://good.org/", link.format("shady.net") + link.format("fine.net")),
             (2, "http://shady.net/", link.format("bad.com")), (3, "http://fine.net/", ""),
             (4, "http://bad.com/", ""), *((i, f"http://g{i}.org/", link.format("good.org")) for i in range(5, 15))]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                          {"org/": "allow", "com/": "block"}).collect()
    assert {r.host for r in got if r.verdict == "block"} == {"shady.net", "bad.com"}


def test_masked_words_and_rows_of_stars(spark):
    docs = spark.createDataFrame([("the garden gate and the window of the garden house " * 20,)], "text string")
    model = toxicity.letter_model(docs)
    assert toxicity.restore("g*rd*n", model) == ["garden"] and toxicity.restore("w***ow", model) == ["window"]
    began = time.monotonic()
    toxicity.restore("g" + "*" * toxicity.LONGEST_MASK + "n", model)
    assert toxicity.restore("garden" + "*" * 50_000 + "gate", model) == ["garden", "gate"]
    assert time.monotonic() - began < 5


def test_benchmark_spans_equal_brute_force(spark):
    pick = random.Random(2)
    text = lambda n: " ".join(pick.choices("abcd", k=n))
    docs, items = [text(pick.randint(0, 400)) for _ in range(40)], [text(pick.choice([3, 9, 10, 14])) for _ in range(30)]
    docs += [f"{text(20)} {item} {text(20)}" for item in items[::3]] + [None, ""]
    frame = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    got = decontamination.find_items(frame(docs, "doc_id"), frame(items, "item_id"))
    for r in got.select("doc_id", "n_words", "spans").collect():
        words, hits, found = (docs[r.doc_id] or "").split(), set(), set()
        for item, own in enumerate(map(str.split, items)):
            width = min(len(own), decontamination.WINDOW)
            windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)}
            for i in range(len(words) - width + 1):
                if tuple(words[i:i + width]) in windows:
                    hits.update(range(i, i + width))
                    found.add(item)
        assert r.n_words == len(words) and {s.item for s in r.spans} == found
        assert {i for s in r.spans for i in range(s.first, s.last + 1)} == hits


def test_shuffle_is_even_over_shards_and_places(spark):
    docs = spark.range(4000, numPartitions=4).selectExpr("id AS doc_id", "string(id) AS text")
    tables = []
    for seed in (1, 2):
        rows = shuffling.shuffle_into_shards(docs, shards=4, seed=seed).select("doc_id", "shard", "slot").collect()
        cells = Counter((r.doc_id // 1000, r.shard) for r in rows)
        # Each cell is hypergeometric with mean 250 and standard deviation 11.9.
        assert len(cells) == 16 and all(abs(n - 250) < 60 for n in cells.values())
        assert abs(np.corrcoef([r.doc_id for r in rows], [r.slot for r in rows])[0, 1]) < 0.08
        tables.append(cells)
    assert tables[0] != tables[1]
