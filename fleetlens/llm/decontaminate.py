"""Finding benchmark items inside training documents by MinHash containment search.

A short item is a tiny part of a long document, so their MinHash signatures would never meet. The
items are partitioned by size instead, and the documents are read through overlapping windows of
twice the largest item of each partition: an item that occurs is then a fair share of some window, and
one of its 64 minima is nearly always a minimum of that window too (for a verbatim item with a chance
of at least 1 - 0.75^64, for one at 80 % containment at least 1 - 0.81^64). Each match is verified on
the document's own shingles.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import decided, numbered

#: Words are runs of ASCII letters and digits and of anything beyond ASCII, in UTF-8, with A-Z as a-z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MINIMA = 64
_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IN_WORD = np.array([bool(WORD.fullmatch(bytes([c]).lower())) for c in range(256)])
_MULTIPLIERS = _RANDOM.integers(0, 2**31, MINIMA, dtype=np.uint32) * 2 + 1
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed at once.
SPAN = 1 << 20


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(SPAN, _BASE), _powers(SPAN, pow(_BASE, -1, 2**64))


def word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in UTF-8 bytes, and where it starts."""
    up, down = (_UP, _DOWN) if len(raw) <= SPAN else (_powers(len(raw), _BASE), _powers(len(raw), pow(_BASE, -1, 2**64)))
    inside = np.concatenate([[False], _IN_WORD[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[: len(raw)], dtype=np.uint64)])
    hashes = (total[ends] - total[starts]) * down[np.minimum(starts, len(down) - 1)]
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), starts


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """32-bit hashes of each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + words[k : k + n]) * np.uint64(0x94D049BB133111EB)
        total ^= total >> np.uint64(31)
    return (total >> np.uint64(32)).astype(np.uint32)


def shingles(text: str, size: int) -> set[bytes]:
    """The distinct runs of ``size`` words in a text."""
    words = WORD.findall(text.encode("utf-8", "replace").lower())
    return {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


@dataclass
class Partition:
    """Items of similar size: at most ``largest`` shingles of ``size`` words each."""

    size: int
    largest: int
    items: np.ndarray
    minima: np.ndarray  # a row for each hash function, a column for each item

    def __post_init__(self) -> None:
        self.order = np.argsort(self.minima, axis=1)
        self.sorted = np.take_along_axis(self.minima, self.order, axis=1)
        self.seen = np.zeros((MINIMA, 1 << 16), bool)
        for row, values in zip(self.seen, self.minima, strict=True):
            row[values & 0xFFFF] = True

    def search(self, minima: np.ndarray, function: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items that share a minimum of one hash function."""
        windows = np.flatnonzero(self.seen[function][minima & 0xFFFF])
        low, high = (np.searchsorted(self.sorted[function], minima[windows], side) for side in ("left", "right"))
        counts = high - low
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return np.repeat(windows, counts), self.items[self.order[function][at]]


class Index:
    """MinHash signatures of benchmark items, partitioned by size. Items without words are never found."""

    def __init__(self, texts: list[str], words: int = 5) -> None:
        self.shingles: list[tuple[int, set[bytes]]] = []
        groups: dict[tuple[int, int], list[int]] = defaultdict(list)
        signatures = []
        for number, text in enumerate(texts):
            hashes, _ = word_hashes(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
            size = min(words, len(hashes))
            found = shingle_hashes(hashes, size) if size else np.zeros(0, np.uint32)
            self.shingles.append((size, shingles(text, size) if size else set()))
            signatures.append([(found * m).min() for m in _MULTIPLIERS] if size else None)
            if size:
                groups[size, 1 << (len(found) - 1).bit_length()].append(number)
        self.partitions = [Partition(*key, np.array(items), np.array([signatures[i] for i in items], np.uint32).T) for key, items in sorted(groups.items())]

    def candidates(self, raw: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that may match, for texts that lie one after the other in ``raw``."""
        found: set[tuple[int, int]] = set()
        hashes, starts = word_hashes(raw)
        for size in sorted({p.size for p in self.partitions}):
            own = [p for p in self.partitions if p.size == size]
            grain, runs = own[0].largest, shingle_hashes(hashes, size)
            if not len(runs):
                continue
            # Shingles are laid out in columns of the smallest stride; the last is filled up with its own last one.
            blocks = np.pad(runs, (0, -len(runs) % grain), mode="edge").reshape(-1, grain).T.copy()
            for function, multiplier in enumerate(_MULTIPLIERS):
                least = (blocks * multiplier).min(axis=0)
                for p in own:
                    wide = p.largest // grain
                    strides = np.minimum.reduceat(least, np.arange(0, len(least), wide))
                    windows = np.minimum(strides, np.append(strides[1:], strides[-1]))
                    for window, item in zip(*p.search(windows, function), strict=True):
                        first = starts[window * p.largest]
                        last = starts[min((window + 2) * p.largest + size, len(starts)) - 1]
                        texts = np.searchsorted(offsets, (first, last), "right") - 1
                        found.update((text, int(item)) for text in range(texts[0], texts[1] + 1))
        return found

    def verify(self, text: str, items: list[int], threshold: float) -> list[tuple[int, int, float]]:
        """The items whose shingles are contained in ``text`` by ``threshold`` or more, with how many and which share."""
        own = {size: shingles(text, size) for size in {self.shingles[i][0] for i in items}}
        shared = ((i, len(self.shingles[i][1] & own[self.shingles[i][0]])) for i in items)
        return [(i, n, share) for i, n in shared if (share := n / len(self.shingles[i][1])) >= threshold]


_KEPT: dict[str, Index] = {}


def _index(name: str, texts: list[str], words: int) -> Index:
    """The index of the block called ``name``; a Python worker keeps the last one from task to task."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = Index(texts, words)
    return _KEPT[name]


def _spans(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of texts that come to about ``SPAN`` bytes each."""
    first, total = 0, 0
    for n, size in enumerate(sizes):
        if total and total + size > SPAN:
            yield first, n
            first, total = n, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def find_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, threshold: float = 0.8, block_chars: int = 20_000_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared`` and ``containment``: each item found in each document.

    An item is found if at least ``threshold`` of its distinct shingles of ``words`` words (all words,
    if it has fewer) occur in the document. Null texts have no words. The benchmark is indexed in
    blocks of about ``block_chars`` characters, and each block is searched for in all documents, so
    an executor never holds more than one block's index for a task.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, [row.item_id for row in rows], [row.text for row in rows]))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            name, ids, item_texts = held.value
            index = _index(name, item_texts, words)
            for batch in batches:
                raw = [text.encode("utf-8", "replace") for text in batch.column(1).to_pylist()]
                matches = []
                for first, end in _spans([len(text) + 1 for text in raw]):
                    joined = np.frombuffer(b"\n".join(raw[first:end]), np.uint8)
                    offsets = np.cumsum([0, *(len(text) + 1 for text in raw[first : end - 1])])
                    wanted = defaultdict(list)
                    for text, item in index.candidates(joined, offsets):
                        wanted[first + text].append(item)
                    for text, numbers in sorted(wanted.items()):
                        own = batch.column(0)[text].as_py()
                        matches += [(own, ids[i], n, share) for i, n, share in index.verify(raw[text].decode(), sorted(numbers), threshold)]
                columns = list(zip(*matches, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["doc_id", "item_id", "n_shared", "containment"])

        found.append(texts.mapInArrow(search, "doc_id long, item_id long, n_shared long, containment double"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, threshold: float = 0.8, in_files: bool = False) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns. Each row is judged by itself, whatever its id.

    For ``in_files`` see :func:`~fleetlens.llm.texts.numbered`.
    """
    rows, texts = numbered(docs, "contamination-rows", in_files)
    return decided(rows, find_items(texts, benchmark, words, threshold).select("doc_id").distinct(), "left_anti")
