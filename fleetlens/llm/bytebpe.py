"""Byte-level BPE token ids of whole texts, and the bytes that ids stand for.

The ranks come from a local file. A long text is cut where no match of the split pattern can reach
across: before a blank that follows something else, or between a letter and a digit. So the pieces
have the ids that the whole text would have, and the library never works on more than one of them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from fleetlens.llm.texts import ROWS, map_texts

#: Contractions, words, numbers, other characters, and white space, of which the last blank goes with what follows.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are encoded at once.
SPAN = 200_000
_CUT = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
#: White space too long for the library's pattern matching.
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """Kept by a Python worker from task to task."""
    parts = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in parts}, special_tokens={})


def pieces(text: str) -> Iterator[str]:
    """``text`` in order, cut at safe boundaries into pieces that are little longer than ``SPAN`` wherever it has any."""
    at = 0
    while len(text) - at > SPAN:
        cut = _CUT.search(text, at + SPAN)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text without special tokens."""
    if len(text) < 10_000:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for piece in pieces(text):
        at = 0
        for blanks in _BLANKS.finditer(piece):
            end = blanks.end() - (blanks.end() < len(piece))  # the last blank goes with what follows
            ids += encoding.encode_ordinary(piece[at : blanks.start()])
            ids += encoding._encode_single_piece(piece[blanks.start() : end])
            at = end
        ids += encoding.encode_ordinary(piece[at:])
    return ids


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and the ``ids`` of every row of ``docs``.

    ``ranks`` is the path of a rank file on the machine that calls this. Each match of ``pattern`` is
    encoded apart; texts of 10,000 characters and more are cut as :data:`PATTERN` allows, so another
    pattern must not match across those places either. Null texts are empty and have no ids.
    """
    held = docs.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def compute(texts: list[str]) -> list[tuple]:
        encoding = _encoding(held.value, pattern)
        return [(encode_text(encoding, text),) for text in texts]

    return map_texts(docs, compute, {"ids": "array<int>"})


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of every row of ``tokens``; bytes, since ids may end inside a character. Null is no ids."""
    held = tokens.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(held.value, PATTERN)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                part = whole.slice(at, ROWS)
                decoded = [encoding.decode_bytes(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
