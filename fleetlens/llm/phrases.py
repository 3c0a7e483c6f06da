"""Phrases whose words stand together more often than chance explains, by dynamic itemset counting.

The corpus is dealt into shards, which are scanned one after the other in a circle. Single words are
counted from the start. As soon as both parts of a longer phrase (all but its last word, all but its
first) have been seen often enough, the phrase is counted too, from the next shard on, until it has
met every shard once. So phrases of all lengths are counted in the same scans.

These counts are kept by hash, in a table of fixed size, so phrases that share a place there are counted
together. That may let a phrase in that is not frequent, but it never keeps one out. A last scan counts the
phrases that were let in by their words. So rare phrases, which are most of them, are never written out.
That scan has one task for each core, which reports a phrase once for all the text that it reads. With a task
for each file, a larger corpus would have both more phrases and more tasks that report each of them.

Texts are split into words once. What is scanned are the numbers of their words.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.texts import stored
from fleetlens.session import run_dir

#: Bytes of text that are stored as one block of word numbers, unless a single text is longer.
BLOCK = 6_000_000
#: Words that are counted at once, unless a single block has more.
SPAN = 1_500_000
#: Words and phrases whose counts a task keeps before it reports them.
CACHED_WORDS = 2_000_000
CACHED_PHRASES = 12_000_000
#: Phrases that are written out at once.
NAMED = 1 << 16
#: Occurrences that are tallied at once, unless a single block has more.
TALLIED = 4_000_000
#: Places of the table of counts. One bit for each tells which hold frequent phrases (16 MB).
BITS = 1 << 27
#: Places that are summed together.
PART = 1 << 16
#: A byte that UTF-8 never uses marks the end of a piece of text.
END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
COUNTS = "lang string, phrase string, size int, n long"
TALLIES = "part int, places binary, counts binary"
#: A block is a large row, so readers get few of them at a time.
ROW_GROUPS = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 4}
BLOCKS = "lang string, shard int, names binary, hashes binary, numbers binary, words long"


class _Words(dict):
    """Numbers words from 1 as they are first looked up, and keeps a hash of each; 0 is the end of a piece."""

    def __init__(self) -> None:
        self[END] = 0
        self.hashes = array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number


def _mixed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases that are one word longer."""
    out = (hashes ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(32))


def _language(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang, 1))


def places(hashes: np.ndarray) -> np.ndarray:
    """The place of each phrase in the table."""
    return (hashes & np.uint64(BITS - 1)).astype(np.int32)


def _holds(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def pack(texts: list[bytes]) -> tuple[bytes, bytes, bytes, int]:
    """The distinct words of some texts, their hashes, the number of each word in turn, and how many words there are."""
    words = _Words()
    split = END.join(texts).lower().translate(_PIECES).replace(END, b" \xff ").split()
    numbers = np.fromiter(map(words.__getitem__, split), np.uint32, len(split))
    return END.join(list(words)[1:]), np.array(words.hashes[1:], np.uint64).tobytes(), numbers.astype(_width(len(words))).tobytes(), np.count_nonzero(numbers)


def _width(words: int) -> type:
    return np.uint16 if words <= 1 << 16 else np.uint32


def unpack(names: bytes, hashes: bytes, numbers: bytes, words: _Words, lang: str, seen: np.ndarray) -> np.ndarray:
    """The numbers that ``words`` has for the words of a block, and 0 at its end.

    A word that isn't in the table ``seen`` is in no frequent phrase. It counts as the end of a piece.
    """
    split, hashed = names.split(END), np.frombuffer(hashes, np.uint64)
    wanted = np.flatnonzero(_holds(seen, places(_mixed(np.full(len(hashed), _language(lang)), hashed))))
    own = np.zeros(len(split) + 1, np.int32)
    own[wanted + 1] = [words[split[at]] for at in wanted.tolist()]
    return np.append(own[np.frombuffer(numbers, _width(len(own)))], np.int32(0))


def _blocks(dealt: DataFrame) -> DataFrame:
    """The words of ``lang, shard, text``, in blocks of texts that share language and shard."""

    def packed(held: dict[tuple[str, int], list[bytes]]) -> pa.RecordBatch:
        rows = [(*key, *pack(texts)) for key, texts in held.items()]
        columns = zip(*(row for row in rows if row[2]), strict=True)
        kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(list(columns) or [[]] * 6, kinds, strict=True)], names=["lang", "shard", "names", "hashes", "numbers", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, shard, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held[lang, shard].append(text)
                size += len(text)
                if size >= BLOCK:
                    yield packed(held)
                    held, size = defaultdict(list), 0
        yield packed(held)

    return dealt.select("lang", "shard", "text").mapInArrow(run, BLOCKS)


def candidates(numbers: np.ndarray, hashes: np.ndarray, lang: str, longest: int, single: bool, seen: np.ndarray, recent: np.ndarray) -> Iterator[np.ndarray]:
    """The places of all phrases to be counted in a block, each as often as it occurs.

    ``single`` words are all counted if asked for. A longer phrase is counted if both its parts are in the
    table ``seen`` and one of them is in ``recent``, that is, if it hasn't met every shard yet.
    """
    at = np.flatnonzero(numbers)
    words = np.append(np.uint64(0), hashes)[numbers]
    hashes = _mixed(np.full(len(at), _language(lang)), words[at])
    found = places(hashes)
    if single:
        yield found
    known, new = np.zeros(len(numbers) + 1, bool), np.zeros(len(numbers) + 1, bool)
    for size in range(2, longest + 1):
        known[:], new[:] = False, False
        known[at], new[at] = _holds(seen, found), _holds(recent, found)
        both = known[at] & known[at + 1]
        at, hashes = at[both], hashes[both]
        if not len(at):
            return
        hashes = _mixed(hashes, words[at + size - 1])
        found = places(hashes)
        yield found[new[at] | new[at + 1]]


def count_phrases(ids: np.ndarray, lang: str, words: _Words, longest: int, seen: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
    """Counts ``n`` of the phrases of each size that the table ``seen`` holds, in texts of one language. Words are given by their numbers.

    Of the ``longest`` phrases, which the table leaves out, those are counted whose parts it holds.
    """
    hashed = np.array(words.hashes, np.uint64)
    at, known = np.flatnonzero(ids), np.zeros(len(ids) + 1, bool)
    hashes = _mixed(np.full(len(at), _language(lang)), hashed[ids[at]])
    for size in range(1, longest + 1):
        if size > 1:
            known[:] = False
            known[at] = True
            both = known[at + 1]
            at, hashes = at[both], hashes[both]
            hashes = _mixed(hashes, hashed[ids[at + size - 1]])
        if size < longest:
            frequent = _holds(seen, places(hashes))
            at, hashes = at[frequent], hashes[frequent]
        if not len(at):
            return
        keys = [f"w{k}" for k in range(size)]
        grouped = pa.table([pa.array(ids[at + k]) for k in range(size)], names=keys).group_by(keys, use_threads=False).aggregate([([], "count_all")])
        yield size, grouped.select([*keys, "count_all"]).rename_columns([*keys, "n"])


def _merged(counts: list[pa.Table]) -> pa.Table:
    """One row for each phrase, with the sum of its counts."""
    *keys, n = counts[0].column_names
    return pa.concat_tables(counts).group_by(keys, use_threads=False).aggregate([(n, "sum")]).select([*keys, f"{n}_sum"]).rename_columns([*keys, n])


def _named(held: dict[tuple[str, int], list[pa.Table]], words: _Words) -> Iterator[pa.RecordBatch]:
    """The counts held for each language and size, with the words of the phrases."""
    names = pa.array(list(words), pa.binary())
    for (lang, size), counts in held.items():
        merged = _merged(counts).combine_chunks()
        for batch in merged.to_batches(max_chunksize=NAMED):
            phrases = pc.binary_join_element_wise(*(names.take(batch.column(k)) for k in range(size)), pa.scalar(b" ", pa.binary()))
            columns = [pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), phrases.cast(pa.string()), pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), batch.column(size)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n"])


@lru_cache(maxsize=2)
def _unpacked(table: bytes) -> np.ndarray:
    """Kept by a Python worker for the tasks of a scan."""
    return np.frombuffer(zlib.decompress(table), np.uint8)


def _shared(corpus: DataFrame, *tables: np.ndarray) -> Broadcast:
    return corpus.sparkSession.sparkContext.broadcast([zlib.compress(table.tobytes(), 1) for table in tables])  # most bits are 0


def _tallied(found: list[np.ndarray]) -> pa.RecordBatch:
    """How often each place occurs: for each part of the table that has any, the places in it and their counts."""
    at, counts = np.unique(np.concatenate(found), return_counts=True)
    parts, starts = np.unique(at // PART, return_index=True)
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(at)], strict=True)) if len(at) else []
    at, counts = (at % PART).astype(np.uint16), counts.astype(np.uint32)
    columns = [pa.array(parts, pa.int32()), *(pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()) for values in (at, counts))]
    return pa.RecordBatch.from_arrays(columns, names=["part", "places", "counts"])


def _scan(shard: DataFrame, longest: int, single: bool, seen: np.ndarray, recent: np.ndarray) -> DataFrame:
    """The tallies of one shard's :func:`candidates`, not yet summed."""
    held = _shared(shard, seen, recent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, found, size = [_unpacked(table) for table in held.value], [], 0
        for batch in batches:
            for at, lang in enumerate(batch.column(0).to_pylist()):
                hashes = np.frombuffer(batch.column(1)[at].as_py(), np.uint64)
                numbers = np.append(np.frombuffer(batch.column(2)[at].as_py(), _width(len(hashes) + 1)), 0).astype(np.int32)
                for more in candidates(numbers, hashes, lang, longest, single, *tables):
                    found.append(more)
                    size += len(more)
                if size >= TALLIED:
                    yield _tallied(found)
                    found, size = [], 0
        if size:
            yield _tallied(found)

    return shard.select("lang", "hashes", "numbers").mapInArrow(run, TALLIES)


def _summed(tallies: DataFrame, least: int) -> DataFrame:
    """One tally for each part of the table, and the bits of those of its places that have ``least`` or more."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PART, np.int64)
        for batch in batches:
            for at, counts in zip(batch.column("places").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[np.frombuffer(at, np.uint16)] += np.frombuffer(counts, np.uint32)
        at = np.flatnonzero(total)
        counts = np.minimum(total[at], 2**32 - 1).astype(np.uint32)
        bits = zlib.compress(np.packbits(total >= least, bitorder="little").tobytes(), 1)
        yield pa.RecordBatch.from_pylist([{"part": key[0].as_py(), "places": at.astype(np.uint16).tobytes(), "counts": counts.tobytes(), "frequent": bits}], pa.schema([("part", pa.int32()), ("places", pa.binary()), ("counts", pa.binary()), ("frequent", pa.binary())]))

    return tallies.groupBy("part").applyInArrow(run, f"{TALLIES}, frequent binary")


def _counted(corpus: DataFrame, longest: int, seen: np.ndarray) -> DataFrame:
    """The phrases that :func:`count_phrases` finds, with their counts in all of ``corpus``."""
    shared = _shared(corpus, seen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table, counted = _Words(), _unpacked(shared.value[0]), defaultdict(list)
        for batch in batches:
            blocks = defaultdict(list)
            for at, lang in enumerate(batch.column(0).to_pylist()):
                blocks[lang].append(at)
            for lang, places in blocks.items():
                own, size = [], 0
                for at in places:
                    own.append(unpack(*(batch.column(k)[at].as_py() for k in (1, 2, 3)), words, lang, table))
                    size += len(own[-1])
                    if size < SPAN and at != places[-1]:
                        continue
                    for length, more in count_phrases(np.concatenate(own), lang, words, longest, table):
                        counts = counted[lang, length]
                        counts.append(more)
                        if sum(map(len, counts[1:])) > len(counts[0]):
                            counts[:] = [_merged(counts)]
                    own, size = [], 0
                    if len(words) > CACHED_WORDS or sum(len(more) for counts in counted.values() for more in counts) > CACHED_PHRASES:
                        yield from _named(counted, words)
                        words, counted = _Words(), defaultdict(list)
        yield from _named(counted, words)

    cores = corpus.sparkSession.sparkContext.defaultParallelism
    return corpus.select("lang", "names", "hashes", "numbers").coalesce(cores).mapInArrow(run, COUNTS).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f"))


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, shards: int = 2) -> tuple[DataFrame, DataFrame]:
    """Words and phrases that occur ``least`` times or more in a language, and the number of words of each language.

    Returns ``lang, phrase, size, f`` and ``lang, n``. Phrases have up to ``longest`` words, joined by one
    blank, and don't reach across punctuation or line breaks. Overlapping occurrences count. A-Z count
    as a-z, a null language is ``und``, a null text is empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    dealt = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text.alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"))
    packed = run_dir(docs.sparkSession, "phrase-shards")
    _blocks(dealt).write.options(**ROW_GROUPS).parquet(packed, partitionBy="shard")
    corpus = docs.sparkSession.read.schema(BLOCKS).parquet(packed)
    seen, recent, step, tallies = np.zeros(BITS // 8, np.uint8), [], 0, None
    while step < shards or any(table.any() for table in recent):
        latest = np.bitwise_or.reduce(recent) if recent else seen
        found = _scan(corpus.where(F.col("shard") == step % shards), longest - 1, step < shards, seen, latest)
        # A phrase is counted in as many steps as there are shards, from when both its parts are known, so it meets each once.
        tallies = stored(_summed(found if tallies is None else found.union(tallies.drop("frequent")), least), "phrase-tallies")
        table = np.zeros(BITS // 8, np.uint8)
        for row in tallies.select("part", "frequent").collect():
            table[row.part * PART // 8 : (row.part + 1) * PART // 8] = np.frombuffer(zlib.decompress(row.frequent), np.uint8)
        seen, recent, step = table, [*recent, table & ~seen][-shards:], step + 1
    found = stored(_counted(corpus, longest, seen).where(F.col("f") >= least), "frequent-phrases")
    return found, corpus.groupBy("lang").agg(F.sum("words").alias("n"))


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int | None = 2000, absorb: int = 100, shards: int = 2) -> DataFrame:
    """The phrases of each language whose words attract each other most: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, ``n`` the number of words of the
    language, and ``score`` is floor(1000 a n / (l r)) at the cut where that is least (of equals, the
    first). A phrase inside a longer one that occurs at least ``absorb`` percent as often is left out. The
    ``top`` phrases of each language are returned, or all. See :func:`frequent_phrases` for what counts as a phrase.
    """
    found, sizes = frequent_phrases(docs, least, longest, shards)
    words = F.split("phrase", " ")
    phrases = found.where("size > 1").withColumn("words", words)

    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(k.alias("k"), _part(F.lit(1), k).alias("first"), _part(k + 1, F.col("size") - k).alias("rest"))))
    part = lambda name, f: found.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cut = phrases.select("lang", "phrase", "size", F.col("f").alias("a"), cuts.alias("cut")).select("lang", "phrase", "size", "a", "cut.*")
    cut = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(F.broadcast(sizes), "lang")
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    cut = cut.withColumns({"above": exact("a") * exact("n") * 1000, "below": exact("l") * exact("r")}).withColumn("score", F.expr("above div below"))
    scored = cut.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))

    inner = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(2), F.greatest(F.lit(2), F.col("size") - 1)), lambda length: F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("size") - length + 1)), lambda first: _part(first, length)))),
        lambda phrase: phrase != F.col("phrase"),
    )
    around = phrases.select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    own = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < absorb * F.col("a")))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", F.col("cut.score").cast("long").alias("score"))
    if top is not None:  # a language may hold most phrases, so its best are found in parts first
        piece = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
        rows = rows.withColumn("rank", F.row_number().over(piece)).where(F.col("rank") <= top)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (ranked if top is None else ranked.where(F.col("rank") <= top)).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
