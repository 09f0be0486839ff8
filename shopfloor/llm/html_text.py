"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's tree of elements is aligned
with that of another page of the host by simple tree matching, which finds the
largest set of matching elements in the same order.  Text that is equal in both
pages and stands in most of the host's articles is template, the rest are slots.
The main text is in the smallest part of the page that holds the slots, apart
from parts whose element or class says that they are no article text, such as
menus or adverts.

How many articles hold a text is counted over all pages of the host.  Pages with
the same longest text are copies of one article and count once, so republished
articles are not taken for template.  Each host lends two of its pages for the
alignment, so a host with very many pages is spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, stored
from shopfloor.llm.urls import url_part

DEEPEST = 200  # levels of nesting that are aligned; what lies deeper is compared as a whole
BROADCAST_BYTES = 64_000_000  # sample pages up to this size are sent to every task
KNOWN_HOSTS = 2_000  # parsed sample pages a worker keeps
TEMPLATE_SHARE = 0.7  # of a host's articles that must hold a text of its template
PASSAGE = 80  # characters; from here on a text that only two articles share may be a quotation

TAG = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?"
                 r"(?:</\1\s*>|$)|<(/?)([a-z][a-z0-9:-]*)"
                 # As in browsers, a quote counts only after an equals sign.
                 r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*>",
                 re.S | re.I)
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr img br".split())
CONTAINERS = set("html body div section main article table tbody tr td center".split())
# Elements, and words in names (class, id and role), that mark parts outside the article.
OTHER_PARTS = set("aside button dialog footer form head header menu nav select".split())
OTHER_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                  "complementary consent contentinfo cookie cookies disqus footer header login masthead menu "
                  "modal nav navbar navigation newsletter notice pager pagination popup promo "
                  "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside those in a name; with any other word, the name means something else.
BESIDE_OTHER = set("area bar block body bottom box global inner item items left link links list page posts primary "
                   "reader reply right secondary section site slot text thread top unit user".split())
NEVER_AROUND = set("comment comments contentinfo disqus footer".split())  # parts that never enclose the article
WHOLE = set("html body main article".split())  # never outside the article, whatever their class
HEAD_PARTS = set("base link meta".split())  # anything else ends an open head
# An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


class Element:
    """An element with its parts in order: texts and other elements."""

    __slots__ = ("tag", "other", "firm", "parts", "fixed", "content", "slots")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.parts, self.fixed = tag, [], False
        self.content = self.slots = 0  # hash of what it holds; length of its slots' text
        self.other, self.firm = tag in OTHER_PARTS, tag in NEVER_AROUND
        if attributes and tag not in WHOLE:
            names = " ".join(map("".join, MARK.findall(attributes))).lower().split()
            for words in (set(re.findall(r"[a-z]+", name)) for name in names):
                if words & OTHER_WORDS and words <= OTHER_WORDS | BESIDE_OTHER:
                    self.other, self.firm = True, self.firm or bool(words & NEVER_AROUND)

    def own_text(self) -> str:
        return " ".join(" ".join(p for p in self.parts if isinstance(p, str)).split())

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def parse(html: str) -> list[Element]:
    """The page's elements in page order, the root first.

    Missing end tags are made up for, stray ones ignored.
    """
    root = Element("html")
    elements, open_elements, at = [root], [root], 0
    for m in TAG.finditer(html):
        if m.start() > at:
            if open_elements[-1].tag == "head" and html[at:m.start()].strip():
                open_elements.pop()
            open_elements[-1].parts.append(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].tag == tag:
                    del open_elements[i:]
                    break
            continue
        if open_elements[-1].tag == "head" and tag not in HEAD_PARTS:
            open_elements.pop()
        ended = ENDS.get(tag) or (() if tag in INLINE else {"p"})
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i].tag in ended:
                del open_elements[i:]
                break
            if open_elements[i].tag not in INLINE and open_elements[i].tag not in ended:
                break
        new = Element(tag, m[4])
        open_elements[-1].parts.append(new)
        elements.append(new)
        if tag not in VOID and not m[4].endswith("/"):
            open_elements.append(new)
    if open_elements[-1].tag == "head" and html[at:].strip():
        open_elements.pop()
    open_elements[-1].parts.append(html[at:])
    for e in reversed(elements):  # inner elements first
        e.content = hash(tuple(p if isinstance(p, str) else p.content for p in e.parts))
    return elements


def blocks_of(element: Element) -> list[Element]:
    return [c for c in element.children() if c.tag not in INLINE]


def align(a: Element, b: Element, depth: int = 0) -> tuple[int, list[Element]]:
    """Simple tree matching: size of the largest match, and the elements of ``a`` that
    hold the same as their match.

    Neighbours of one kind without inner blocks, such as paragraphs, are a single
    repeated slot of the template.
    """
    x, y = folded(a), folded(b)
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    inside: dict[tuple[int, int], list[Element]] = {}
    for i, (own, kids) in enumerate(x, 1):
        for j, (other, others) in enumerate(y, 1):
            size = 0
            if own[0].tag == other[0].tag:
                size = 1
                if kids and others and depth < DEEPEST:
                    size, inside[i, j] = align(own[0], other[0], depth + 1)
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + size)
    i, j, same = len(x), len(y), []
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            same += inside.get((i, j), [])
            i, j = i - 1, j - 1
            known = {e.content for e in y[j][0]}
            same += [e for e in x[i][0] if e.content in known]
    return best[-1][-1] + 1, same


def folded(element: Element) -> list[tuple[list[Element], bool]]:
    """Child blocks, with runs of simple ones of the same kind as one entry."""
    found: list[tuple[list[Element], bool]] = []
    for child in blocks_of(element):
        inner = bool(blocks_of(child))
        if found and not inner and not found[-1][1] and found[-1][0][0].tag == child.tag:
            found[-1][0].append(child)
        else:
            found.append(([child], inner))
    return found


def own_texts(root: Element) -> Iterator[tuple[Element, str, int]]:
    """Every element with text of its own, that text and its key.

    Keys of long texts and of texts in articles and sections are odd.
    """
    stack = [(root, False)]
    while stack:
        element, inside = stack.pop()
        inside = inside or element.tag in ("article", "main", "section")
        if text := element.own_text():
            key = xxhash.xxh64_intdigest(f"{element.tag} {text}".encode("utf-8", "surrogatepass")) >> 2 << 1
            yield element, text, key + (inside or len(text) >= PASSAGE)
        stack += [(c, inside) for c in element.children()]


def mark_template(elements: list[Element], sample: Element, template: frozenset[int]) -> None:
    """Mark the elements whose own text is the same in the sample and in the host's template."""
    for element in align(elements[0], sample)[1]:
        element.fixed = True
    for element in elements:  # outer elements first
        if element.fixed:
            for child in element.children():
                child.fixed = True
    for element, _, key in own_texts(elements[0]):
        element.fixed = element.fixed and key in template


def measure_slots(elements: list[Element]) -> None:
    """Set each element's length of text that is neither template nor of another part."""
    for e in reversed(elements):  # inner elements first
        e.slots = 0 if e.other else sum(
            p.slots if isinstance(p, Element) else 0 if e.fixed else len(p.strip()) for p in e.parts)


def keep_wrappers(elements: list[Element], any_kind: bool = False) -> None:
    """An element with inner blocks that holds most of the page's slots is no other part.

    Text of links doesn't count, so that a long menu stays one.  Nor do comments and
    footers, however long, unless ``any_kind`` is set because nothing else is left.
    """
    for e in reversed(elements):  # inner elements first
        e.slots = 0 if e.tag == "a" or e.firm and not any_kind else sum(
            p.slots if isinstance(p, Element) else 0 if e.fixed else len(p.strip()) for p in e.parts)
    for e in elements:
        if e.other and 2 * e.slots > elements[0].slots and blocks_of(e):
            e.other = False


def main_part(root: Element) -> Element:
    """The smallest container that holds all slots; articles are never taken apart."""
    part = root
    while part.tag not in ("article", "main"):
        held = [c for c in part.children() if c.slots]
        loose = any(isinstance(p, str) and p.strip() for p in part.parts)
        if loose or len(held) != 1 or held[0].tag not in CONTAINERS:
            break
        part = held[0]
    return part


def block_texts(element: Element) -> list[str]:
    """Texts of the element's blocks in page order, without other parts."""
    blocks, line = [], []

    def end() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    stack: list = [iter(element.parts)]
    kinds = [element.tag]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if kinds.pop() not in INLINE:
                end()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.other:
            if part.tag not in INLINE:
                end()
            stack.append(iter(part.parts))
            kinds.append(part.tag)
    return blocks


def main_text(html: str, sample: Element | None = None, template: frozenset[int] = frozenset()) -> str:
    """Article text of a page, given the tree of another page of its host and the keys
    of the host's template texts, if any."""
    elements = parse(html)
    if sample and template:
        mark_template(elements, sample, template)
    keep_wrappers(elements)
    measure_slots(elements)
    if not elements[0].slots:
        keep_wrappers(elements, any_kind=True)
        measure_slots(elements)
    if not elements[0].slots:  # nothing tells template from text
        for element in elements:
            element.fixed = False
        keep_wrappers(elements)
        measure_slots(elements)
    return "\n".join(block_texts(main_part(elements[0])))


def list_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's host, the key of its longest text and the keys of all its texts."""
    for batch in batches:
        articles, keys = [], []
        for html in batch.column("_html").to_pylist():
            found = [(len(text), key) for _, text, key in own_texts(parse(html)[0])]
            articles.append(max(found, default=(0, 0))[1])
            keys.append(sorted({key for _, key in found}))
        yield pa.RecordBatch.from_arrays(
            [batch.column("_host"), pa.array(articles, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            names=["_site", "article", "keys"])


def host_templates(rows: DataFrame) -> DataFrame:
    """Keys of the texts (``_template``) that most articles of a host (``_site``) hold.

    Every article also holds the key -1, whose count is the number of articles.
    """
    texts = rows.select("_host", "_html").mapInArrow(list_texts, "_site string, article bigint, keys array<bigint>")
    counts = (texts.groupBy("_site", "article").agg(F.min("keys").alias("keys"))
              .select("_site", F.explode(F.concat(F.array(F.lit(-1).cast("bigint")), "keys")).alias("key"))
              .groupBy("_site", "key").agg(F.count("*").alias("n")).where("n > 1"))
    usual = lambda x: (x["n"] >= F.col("articles") * TEMPLATE_SHARE) & (x["key"] >= 0) & (
        (F.col("articles") > 2) | (x["key"] % 2 == 0))
    return (counts.groupBy("_site")
            .agg(F.max("n").alias("articles"), F.collect_list(F.struct("key", "n")).alias("held"))
            .select("_site", F.transform(F.filter("held", usual), lambda x: x["key"]).alias("_template")))


PAGE = ("_html", "_one", "_two", "_template")  # a page, two of its host's pages, the host's template


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trees: dict[str, Element] = {}

    def tree(html: str) -> Element:
        if html not in trees:
            if len(trees) >= KNOWN_HOSTS:
                trees.clear()
            trees[html] = parse(html)[0]
        return trees[html]

    for batch in batches:
        texts = []
        for html, one, two, template in zip(*(batch.column(c).to_pylist() for c in PAGE)):
            other = one if one != html else two
            texts.append(main_text(html or "", tree(other) if template and other and other != html else None,
                                   frozenset(template or ())))
        kept = [i for i, n in enumerate(batch.schema.names) if n not in PAGE]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.string())],
                                         names=[*(batch.schema.names[i] for i in kept), "text"])


def extract_text(pages: DataFrame, html: str = "html", url: str = "url",
                 keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` and the main ``text`` of every page; null or empty HTML gives an empty text.

    Pages without a host, and a host's only page, are judged by their elements alone.
    """
    rows = pages.select(*keep, F.col(html).alias("_html"), url_part(url, 1).alias("_host"))
    order = F.xxhash64("_html")
    hosted = rows.where("_host <> '' AND _html <> ''")
    templates = stored(host_templates(hosted))
    samples = (hosted.groupBy(F.col("_host").alias("_of"))
               .agg(F.min_by("_html", order).alias("_one"), F.max_by("_html", order).alias("_two"))
               .join(templates, F.col("_of") == F.col("_site"), "left").drop("_site"))
    size = F.length("_one") + F.length("_two") + 8 * F.coalesce(F.size("_template"), F.lit(0))
    if (samples.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES:
        samples = F.broadcast(samples)
    joined = rows.join(samples, F.col("_host") == F.col("_of"), "left").drop("_host", "_of")
    kinds = ", ".join(f"`{c}` {dict(pages.dtypes)[c]}" for c in keep)
    return joined.mapInArrow(extract, f"{kinds}, text string")


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page and its length."""
    return extract_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
