"""Token ids of a corpus in a compressed table that is written and decoded in parallel.

The stored table has a row for each frame: the ids of consecutive documents, about two million at
a time, under one frequency table. A frame's ids are coded in blocks. Every block starts from its own
checkpoint (the coder's states) and carries a checksum, so blocks can be decoded apart.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import rans
from fleetlens.llm.texts import ARROW

FRAME_IDS = 1 << 21
BLOCK_IDS = 1 << 19
CACHED_WORDS = 1_000_000
#: A control character that texts hardly hold; those that do are encoded as texts beyond Latin-1 are.
MARK = "\x01"
TEXTS = 128

FRAME_SCHEMA = "part int, frame int, doc_ids array<long>, n_tokens array<long>, symbols binary, frequencies binary, blocks array<struct<n: int, states: binary, words: binary, crc32: long>>"
_BLOCK = pa.struct([("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
_FRAME = pa.schema([("part", pa.int32()), ("frame", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(_BLOCK))])


class _Words(dict):
    """Numbers words as they are first looked up, and keeps the new ones apart."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordCache:
    """Ids of texts, put together from those of their blank-separated words; each word is encoded once while it is remembered."""

    def __init__(self, encode) -> None:
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.lengths = _Words(), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        if len(self.words) > CACHED_WORDS:
            self.forget()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64)
        if self.words.new:
            ids, lengths = self.encode(self.words.new)
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            self.words.new.clear()
        ends = np.cumsum(self.lengths)
        lengths = self.lengths[numbers]
        total = np.cumsum(lengths)
        places = np.repeat(ends[numbers] - total, lengths) + np.arange(total[-1] if len(total) else 0)
        cuts = np.cumsum([len(words) for words in split])
        return np.split(self.ids[places], total[cuts - 1][:-1])


def drops_blanks(config: dict) -> bool:
    """Whether a tokenizer composes and lower-cases texts, and encodes what stands between white space apart."""
    steps = [step["type"] for step in (config.get("normalizer") or {}).get("normalizers", [])]
    split = (config.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    return steps == ["NFC", "Replace", "Lowercase"] and (split.get("behavior"), split.get("invert")) == ("Removed", True) and "[^\\s" in split["pattern"].get("Regex", "")


class Encoder:
    """A tokenizer for many texts.

    If the tokenizer drops white space, words are remembered. Texts within Latin-1 are composed as
    they are, so only their case is left to normalise. Their new words are encoded many at a time,
    with a mark between them that no such text holds.
    """

    def __init__(self, config: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.whole, self.plain = Tokenizer.from_str(config), Tokenizer.from_str(config)
        self.plain.normalizer = None
        self.mark = self.plain.encode(MARK, add_special_tokens=False).ids
        added = [token["content"] for token in json.loads(config).get("added_tokens", [])]
        # A text that holds an added token in any letter case must not be lower-cased before the tokenizer sees it.
        self.holds_added = re.compile("|".join(map(re.escape, added)), re.IGNORECASE).search if added else lambda text: None
        self.by_word = drops_blanks(json.loads(config)) and len(self.mark) == 1
        self.latin, self.other = WordCache(self._encode_marked), WordCache(self._encode)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        found = [x.ids for x in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [f" {MARK} ".join(words[at : at + 1000]) + f" {MARK}" for at in range(0, len(words), 1000)]
        ids = np.concatenate([np.array(found.ids, np.uint32) for found in self.plain.encode_batch_fast(joined, add_special_tokens=False)])
        marks = np.flatnonzero(ids == self.mark[0])
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        if not self.by_word:
            ids, lengths = self._encode(texts)
            return np.split(ids, np.cumsum(lengths)[:-1])
        latin = [not _BEYOND_LATIN(text) and not self.holds_added(text) for text in texts]
        found = {True: iter(self.latin([text.lower() for text, own in zip(texts, latin, strict=True) if own])), False: iter(self.other([text for text, own in zip(texts, latin, strict=True) if not own]))}
        return [next(found[own]) for own in latin]


_BEYOND_LATIN = re.compile(f"[^\\x00-\\xff]|{MARK}").search


@lru_cache(maxsize=1)
def _encoder(config: str) -> Encoder:
    """Kept by a Python worker from task to task, with the words that it remembers."""
    return Encoder(config)


def frame(part: int, number: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> dict:
    """A stored row for the documents' ids."""
    joined = np.concatenate(ids).astype("<u4")
    table = rans.Table.of(joined)
    blocks = []
    for at in range(0, len(joined), BLOCK_IDS):
        own = joined[at : at + BLOCK_IDS]
        states, words = rans.encode(own, table)
        blocks.append({"n": len(own), "states": states.astype("<u8").tobytes(), "words": words.tobytes(), "crc32": zlib.crc32(own.tobytes())})
    return {"part": part, "frame": number, "doc_ids": doc_ids, "n_tokens": [len(x) for x in ids], "symbols": table.symbols.tobytes(), "frequencies": table.frequencies.tobytes(), "blocks": blocks}


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, order: Sequence[str | Column] = ("doc_id",)) -> None:
    """Encode every whole text of ``docs``, with ``end_id`` after it, and write the frames to the new folder ``path``.

    ``tokenizer`` is the path of a file of the tokenizers library on the machine that calls this. The
    stored documents follow ``order``. Null texts are empty. Tasks hold one frame at a time.
    """
    config = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(config.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, total = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                for doc_id, found in zip(some.column(0).to_pylist(), encoder([t or "" for t in some.column(1).to_pylist()]), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.append(found, np.uint32(end_id)))
                    total += len(ids[-1])
                    if total >= FRAME_IDS:
                        yield pa.RecordBatch.from_pylist([frame(part, number, doc_ids, ids)], _FRAME)
                        doc_ids, ids, total, number = [], [], 0, number + 1
        if ids:
            yield pa.RecordBatch.from_pylist([frame(part, number, doc_ids, ids)], _FRAME)

    keys = [F.col(key) if isinstance(key, str) else key for key in order]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *(key.alias(f"order_{n}") for n, key in enumerate(keys)))
    names = [f"order_{n}" for n in range(len(keys))]
    ordered = rows.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    ordered.mapInArrow(code, FRAME_SCHEMA).write.parquet(path)


def decode_frame(row: dict) -> np.ndarray:
    """All ids of a stored row; damaged blocks are an error."""
    table = rans.Table(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4"))
    found = []
    for block in row["blocks"]:
        ids = rans.decode(block["n"], np.frombuffer(block["states"], "<u8"), np.frombuffer(block["words"], "<u4"), table)
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"a block of part {row['part']}, frame {row['frame']} is damaged")
        found.append(ids)
    return np.concatenate(found)


def _read(frames: DataFrame, name: str, kind: str, of_ids: Callable[[np.ndarray], object]) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and what ``of_ids`` makes of the ids, for every stored document."""
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), ARROW[kind])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, ends = decode_frame(row), np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                for first in range(0, len(ends), TEXTS):
                    some = slice(first, first + TEXTS)
                    own = [of_ids(ids[a:b]) for a, b in zip(starts[some], ends[some], strict=True)]
                    columns = ([row["part"]] * len(own), [row["frame"]] * len(own), row["doc_ids"][some], starts[some], row["n_tokens"][some], own)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["part", "frame", "doc_id", "inside", "n_tokens", name])

    sizes = frames.select("part", "frame", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    earlier = lambda *keys: F.coalesce(F.sum("size").over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.withColumn("inside_part", earlier("part", "frame")).drop("size").join(parts.select("part", earlier("part").alias("before")), "part")
    found = frames.mapInArrow(decode, f"part int, frame int, doc_id long, inside long, n_tokens long, {name} {kind}")
    return found.join(offsets, ["part", "frame"]).select("doc_id", (F.col("before") + F.col("inside_part") + F.col("inside")).alias("start"), "n_tokens", name)


def read_tokens(frames: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents stored before it), ``n_tokens`` and ``ids`` (little-endian 32-bit numbers) of every stored document."""
    return _read(frames, "ids", "binary", lambda ids: ids.tobytes())


def token_digest(frames: DataFrame) -> DataFrame:
    """:func:`read_tokens` with ``ids_crc32``, the unsigned CRC-32 of the ids, in their place."""
    return _read(frames, "ids_crc32", "long", lambda ids: zlib.crc32(ids.tobytes()))
