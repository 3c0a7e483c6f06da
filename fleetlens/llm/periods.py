"""Repeating stretches of words, found with a grammar that recompression builds.

A run is a stretch of words in which every word equals the one a period earlier. If a run has period
p, then two words that are p apart and lie in it are equal, so it is enough to look at a grid of places
for each period: the sparser, the longer the period. From a place where both words agree, the run's
exact ends are found by extending the match to both sides.

For those extensions the words are rewritten level by level. One level joins equal neighbours into a
block, the next joins pairs whose first symbol is in one half of the alphabet and whose second is in the other. Equal
stretches are rewritten alike except at their ends, so two places are compared in few steps on each
level: up the levels while the places are aligned, then down to the word that differs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose words are compared at once, unless a single text is longer.
SPAN = 6_000_000
#: Pairs of places that are extended at once.
PAIRS = 1_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass
class Level:
    """Symbols, the number of the next level's symbol that each belongs to, and where those start."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


class Grammar:
    """Symbols rewritten until few are left. The first and the last must occur nowhere else."""

    def __init__(self, symbols: np.ndarray, enough: int = 2) -> None:
        self.levels: list[Level] = []
        symbols, names, self.salt = symbols.astype(np.int64), int(symbols.max()) + 1, 0
        while len(symbols) > enough:
            self.salt += 1
            for blocks in (True, False):
                starts, names, renamed = self._blocks(symbols, names) if blocks else self._pairs(symbols, names)
                if not starts.all():
                    first = np.append(np.flatnonzero(starts), len(symbols))
                    self.levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
                    symbols = renamed[starts]
        self.top = symbols

    @staticmethod
    def _named(symbols: np.ndarray, at: np.ndarray, second: np.ndarray, names: int) -> tuple[int, np.ndarray]:
        """``symbols`` with a new name at each of ``at``, the same for equal pairs of symbol and ``second``."""
        distinct, number = np.unique(symbols[at] * (int(second.max(initial=0)) + 1) + second, return_inverse=True)
        renamed = symbols.copy()
        renamed[at] = names + number
        return names + len(distinct), renamed

    def _blocks(self, symbols: np.ndarray, names: int) -> tuple[np.ndarray, int, np.ndarray]:
        starts = np.append(True, symbols[1:] != symbols[:-1])
        if starts.all():
            return starts, names, symbols
        places = np.flatnonzero(starts)
        lengths = np.diff(places, append=len(symbols))
        return starts, *self._named(symbols, places[lengths > 1], lengths[lengths > 1], names)

    def _pairs(self, symbols: np.ndarray, names: int) -> tuple[np.ndarray, int, np.ndarray]:
        mixed = (symbols + 7919 * self.salt) * 0x9E3779B1
        left = (mixed ^ (mixed >> 15) ^ (mixed >> 31)) & 1 == 1
        pairs = np.flatnonzero(left[:-1] & ~left[1:])
        starts = np.ones(len(symbols), bool)
        starts[pairs + 1] = False
        return starts, *self._named(symbols, pairs, symbols[pairs + 1], names)

    def extend(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from the places ``a`` and ``b`` on (``step`` 1), or before them (-1)."""
        x, y, back = a.copy(), b.copy(), int(step < 0)
        turned = np.full(len(a), len(self.levels))  # the level on which a pair was found to differ
        left = np.arange(len(a))
        for n, level in enumerate(self.levels):
            if not len(left):
                break
            u, v = x[left], y[left]
            (p, near_u, rest_u), (q, near_v, rest_v) = (self._place(level, w, back) for w in (u, v))
            aligned = near_u & near_v
            same = ~aligned & (level.symbols[u - back] == level.symbols[v - back])
            moved = np.where(same, np.minimum(rest_u, rest_v), 0) * step
            up = aligned | (same & (rest_u == rest_v))
            x[left], y[left] = np.where(up, p + 1 - (aligned ^ bool(back)), u + moved), np.where(up, q + 1 - (aligned ^ bool(back)), v + moved)
            turned[left[~up]] = n
            left = left[up]
        while len(left):
            left = left[self.top[x[left] - back] == self.top[y[left] - back]]
            x[left] += step
            y[left] += step
        for n in range(len(self.levels) - 1, -1, -1):
            level, own = self.levels[n], np.flatnonzero(turned > n)
            u, v = level.first[x[own]], level.first[y[own]]
            same = level.symbols[u - back] == level.symbols[v - back]
            moved = np.minimum(self._place(level, u, back)[2], self._place(level, v, back)[2]) if level.blocks else 1
            x[own], y[own] = u + same * moved * step, v + same * moved * step
        return np.abs(x - a)

    @staticmethod
    def _place(level: Level, at: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parent of the symbol beside each place, whether the place is at its near end, and how many symbols reach to its far end."""
        parent = level.parent[at - back]
        near, far = level.first[parent + back], level.first[parent + 1 - back]
        return parent, at == near, np.abs(far - at)


def _candidates(words: np.ndarray, sizes: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, int]]:
    """Places and periods that may lie in a run, from texts that follow each other, the longest first, each with a symbol of its own before it."""
    ends = np.cumsum(sizes + 1)
    for period in range(1, int(sizes[0]) // times + 1):
        end = ends[np.searchsorted(-sizes, -times * period, "right") - 1]
        grid = max(least - period, (times - 1) * period)
        at = np.flatnonzero(words[: end - period : grid] == words[period:end:grid]) * grid
        if len(at):  # a neighbour of the place lies in the run too
            after, before = np.minimum(at + 1, len(words) - period - 1), np.maximum(at - 1, 0)
            at = at[(words[after] == words[after + period]) | (words[before] == words[before + period])]
            if len(at):
                yield at, period


def _joined(texts: list[np.ndarray]) -> np.ndarray:
    """All words one after the other, with a symbol that occurs only once before each text and after the last."""
    names = 1 + max((int(text.max(initial=0)) for text in texts), default=0)
    return np.concatenate([part for n, text in enumerate(texts) for part in ([names + n], text)] + [[names + len(texts)]]).astype(np.int64)


def find_runs(texts: list[np.ndarray], least: int = 24, times: int = 3) -> list[np.ndarray]:
    """The runs of each text of numbered words: rows of start, length and smallest period, by start, then period.

    A run is at least ``least`` words long and ``times`` its period, and no word beside it continues it.
    """
    found = [np.zeros((0, 3), np.int64) for _ in texts]
    order = sorted((n for n, text in enumerate(texts) if len(text) >= max(least, times)), key=lambda n: -len(texts[n]))
    if not order:
        return found
    sizes = np.array([len(texts[n]) for n in order])
    starts = np.cumsum(sizes + 1) - sizes
    places = list(_candidates(_joined([texts[n] for n in order]), sizes, least, times))
    if not places:
        return found
    at, period = np.concatenate([a for a, _ in places]), np.repeat([p for _, p in places], [len(a) for a, _ in places])
    text = np.maximum(np.searchsorted(starts, at, "right") - 1, 0)
    used, own = np.unique(text, return_inverse=True)  # only texts that may have runs are rewritten
    new_starts = np.cumsum(sizes[used] + 1) - sizes[used]
    grammar = Grammar(_joined([texts[order[n]] for n in used]), enough=2 * len(used) + 2)
    at = at - starts[text] + new_starts[own]
    inside = (at > 0) & (at + period < len(grammar.levels[0].symbols if grammar.levels else grammar.top) - 1)
    at, period = at[inside], period[inside]
    runs = []
    for k in range(0, len(at), PAIRS):
        a, p = at[k : k + PAIRS], period[k : k + PAIRS]
        before, after = grammar.extend(a, a + p, -1), grammar.extend(a, a + p, 1)
        length = before + after + p
        long = length >= np.maximum(least, times * p)
        runs.append(np.unique(np.stack([(a - before)[long], length[long], p[long]], axis=1), axis=0))
    rows = np.unique(np.concatenate(runs), axis=0)
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]]  # multiples of a period give the same ends
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    owner = np.searchsorted(new_starts, rows[:, 0], "right") - 1
    cuts = np.searchsorted(owner, np.arange(len(used) + 1))
    for n, number in enumerate(used):
        found[order[number]] = rows[cuts[n] : cuts[n + 1]] - [new_starts[n], 0, 0]
    return found


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words remain if every run is cut to its first period."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(depth[:-1]) == 0


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _spans(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(sizes):
        end = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), SPAN, "right")))
        yield first, end
        first = end


def periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are separated by blanks, tabs and line breaks and numbered from 0. ``runs`` has the start,
    length and smallest period of every run (see :func:`find_runs`). ``collapsed`` joins by one blank
    the words that remain when each run is cut to its first period. Null and empty texts have no words.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            raw = [text or b"" for text in whole.column(1).to_pylist()]
            for first, end in _spans(np.array([len(text) + 1 for text in raw])):
                numbers, split = _Numbers(), [text.split() for text in raw[first:end]]
                texts = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
                found = find_runs(texts, least, times)
                collapsed = [b" ".join([words[i] for i in np.flatnonzero(kept_words(len(words), runs))] if len(runs) else words) for words, runs in zip(split, found, strict=True)]
                runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in rows.tolist()] for rows in found]
                columns = [whole.column(0).slice(first, end - first), pa.array(map(len, split), pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text.cast("string").cast("binary").alias("text")).mapInArrow(search, SCHEMA)


def strongest_run(found: DataFrame) -> DataFrame:
    """One row for each document of :func:`periodic_runs`: its number of runs, the one with most repeats, and checksums.

    Most repeats means the greatest length / period, compared exactly; of equals, the first, then the one with the smaller
    period. Without a run its columns are null. ``runs_sha256`` is of the runs' lines ``start,length,period``.
    """
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    best = F.when(F.size("runs") > 0, F.aggregate("runs", F.get("runs", F.lit(0)), more))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
