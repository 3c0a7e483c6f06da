"""Near-duplicates by SimHash, found with BK-trees.

A document's fingerprint has 64 bits, each the majority vote of its shingles' hashes. Documents whose
fingerprints differ in few bits are linked, and linked documents form a component.

A BK-tree keeps each fingerprint below its parent under their Hamming distance, so a search follows
only the edges whose distance is within the radius of its own. On one tree over everything a search
still visits a share of all nodes. So the fingerprints are split into shards first: of eight bytes,
two differing bits leave at least six untouched, and each choice of six bytes is one key. Every
shard holds at most 65,536 fingerprints (for two bits), whatever the corpus, and its tree is built
and searched in the task that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import decided, map_texts, numbered, stored

SEED = 42
CHUNK = 65_536


def fingerprint(text: str, words: int = 3) -> int:
    """The SimHash of a whole text as a signed 64-bit number.

    A-Z count as a-z, blanks separate words, and repeated shingles vote each time. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, size = b" ".join(found), min(words, len(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(found) - size + 1]
    ends, votes, digest = ends[size - 1 :], np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


class BKTree:
    """Fingerprints by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Add ``value`` and return those added before it that lie within ``radius``."""
        if self.root is None:
            self.root = (value, {})
            return []
        near, left = [], [self.root]
        while left:
            other, children = left.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                near.append(other)
            if children:
                left += [child for d in range(distance - radius, distance + radius + 1) if (child := children.get(d))]
        node = self.root
        while (next_node := node[1].get(distance := (value ^ node[0]).bit_count())) is not None:
            node = next_node
        node[1][distance] = (value, {})
        return near


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``radius`` do, at most one for each fingerprint."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        unsigned = value & 0xFFFFFFFFFFFFFFFF
        parent[unsigned] = unsigned
        for other in tree.add(unsigned, radius):
            parent[top(other)] = top(unsigned)
    signed = lambda x: x - (x >> 63 << 64)
    return [(signed(x), signed(top(x))) for x in parent if top(x) != x]


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``a`` and ``b``: enough links between the distinct ``bits`` of ``prints`` to connect all that differ in at most ``radius`` bits."""
    masks = [~sum(0xFF << 8 * byte for byte in dropped) for dropped in combinations(range(8), radius)]
    signed = lambda x: (x + 2**63) % 2**64 - 2**63
    keys = F.explode(F.array(*(F.struct(F.lit(n).alias("choice"), F.col("bits").bitwiseAND(F.lit(signed(m))).alias("kept")) for n, m in enumerate(masks))))
    # The table is small but grows by each choice, so that is spread over as many tasks as any shuffle has.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bits")
    shards = spread.select("bits", keys.alias("key")).groupBy("key.choice", "key.kept").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for members in batch.column(0) for link in shard_links(members.as_py(), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return shards.select("members").mapInArrow(search, "a long, b long").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable from it) for every node of ``edges`` but the roots.

    Alternates two steps until nothing changes: neighbours above a node move to its smallest
    neighbour, then those below it do. Minima are aggregated before they are joined back, so a node
    with very many links is spread over tasks.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low")).select("n", F.least("n", "low").alias("low"))
        upper = both.join(least, both.a == least.n).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = upper.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        moved = upper.join(least, upper.a == least.n)
        lower = moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("n", "low"))
        edges = stored(lower.distinct(), "links")


def components(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Fingerprints that differ in at most ``radius`` bits are linked, zero ones like any other, and the
    component is named by its smallest id; ids that are null count only if there is no other. Null
    texts have no words.
    """
    prints = stored(map_texts(docs, lambda texts: [(fingerprint(text, words),) for text in texts], {"bits": "long"}), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected(links(distinct, radius))
    linked = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", F.coalesce("root", "bits").alias("root"), "first_id")
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(named, "root").select("bits", "component_id")
    return prints.join(classes, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, words: int = 3, radius: int = 2, in_files: bool = False) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``, with all its columns. Ids don't matter, so they may be repeated or null.

    For ``in_files`` see :func:`~fleetlens.llm.texts.numbered`.
    """
    rows, texts = numbered(docs, "near-duplicate-rows", in_files)
    return decided(rows, components(texts, words, radius).where("doc_id = component_id"), "left_semi")
