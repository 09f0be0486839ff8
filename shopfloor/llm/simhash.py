"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set when more than half of the document's
word shingles have it set in their hash.  Documents whose fingerprints differ
in few bits are linked, and linked documents form groups.

Two fingerprints within three bits agree on at least two of five bit blocks.
So every distinct fingerprint goes to ten shards, one for each pair of blocks,
and fingerprints that share both blocks meet in one shard.  There a BK-tree
(children keyed by their Hamming distance to the parent) finds the links: a
search follows only children whose key is within the radius of the distance to
the parent.  A shard reports a spanning tree of its links instead of every
pair, so a large group of near copies gives as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, runs, signed, stored, utf8, whole_groups
from shopfloor.llm.components import connected_components

SEED = 42
LEAF = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of UTF-8 text; 0 for a text without words.

    ASCII letters are lower-cased and words split at ASCII white space.  A text
    shorter than one shingle is hashed as a whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64,
                         len(words) - shingle + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                     shingle: int = 3) -> DataFrame:
    """``id_column`` and its ``fingerprint`` (long) for every document; a null
    text counts as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed(prints))],
                                             names=[id_column, "fingerprint"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(id_column, utf8(text).alias("t")).mapInArrow(
        work, f"`{id_column}` {kind}, fingerprint bigint")


def block_masks(radius: int) -> list[int]:
    """Masks for the shards: two of ``radius + 2`` near-equal bit blocks."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class Links:
    """Disjoint sets over positions 0..n-1, joined by whole stars at once."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, members: np.ndarray) -> np.ndarray:
        found = self.parent[members]
        while not np.array_equal(up := self.parent[found], found):
            found = up
        self.parent[members] = found
        return found

    def star(self, centre: int, members: np.ndarray) -> None:
        tops = self.roots(np.append(members, centre))
        self.parent[tops] = tops.min()


class BKTree:
    """BK-tree over distinct fingerprints; small subtrees are kept as plain leaves."""

    def __init__(self, prints: np.ndarray, members: np.ndarray):
        self.members, self.children = members, {}
        if len(members) > LEAF:
            self.members, rest = members[:1], members[1:]
            far = np.bitwise_count(prints[rest] ^ prints[members[0]])
            self.children = {int(d): BKTree(prints, rest[far == d]) for d in np.unique(far)}

    def link(self, prints: np.ndarray, asked: np.ndarray, radius: int, links: Links) -> None:
        """Link every fingerprint in ``asked`` to those of the tree within the radius."""
        for m in self.members:
            far = np.bitwise_count(prints[asked] ^ prints[m])
            if (near := asked[far <= radius]).size:
                links.star(m, near)
        for key, child in self.children.items():  # far: distances to the only member
            if (onward := asked[np.abs(far.astype(np.int16) - key) <= radius]).size:
                child.link(prints, onward, radius, links)


def shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each shard, as a spanning forest."""
    for table in whole_groups(batches, "shard"):
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        starts, ends = runs(table.column("shard").to_numpy())
        size = ends - starts
        pairs = starts[size == 2]  # most shards with a link hold just two
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        a, b = [prints[pairs]], [prints[pairs + 1]]
        for s, e in zip(starts[size > 2], ends[size > 2]):
            own, every = prints[s:e], np.arange(e - s)
            links = Links(e - s)
            BKTree(own, every).link(own, every, radius, links)
            top = links.roots(every)
            a.append(own[top != every])
            b.append(own[top[top != every]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64))
                                          for x in (a, b)], names=["a", "b"])


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits."""
    shards = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(m))
                                 for i, m in enumerate(block_masks(radius))]))
    return (prints.select("fingerprint").distinct()
            .select("fingerprint", shards.alias("shard"))
            .repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(lambda batches: shard_links(batches, radius), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                          shingle: int = 3, radius: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents belong to one group if a chain of fingerprints, each within
    ``radius`` bits of the next, leads from one to the other.  Texts without
    words have fingerprint 0 and are linked like any others.
    """
    prints = stored(add_fingerprints(docs, text, id_column, shingle))
    first = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    roots = connected_components(near_fingerprints(first, radius))
    rooted = (first.join(roots, first.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "component_id"),
                       "fingerprint").select(id_column, "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every stored document, with its fingerprint in hex."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")
