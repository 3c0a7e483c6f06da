"""Broadcast decisions backed by a measured size.

Every lookup this library broadcasts (rollups, reach sets, excluded
deployments, titles, categories, catalog text, collection names) is derived
from the catalog tables: updates, update categories, collections,
deployments, deployment contents and the error catalog. Their size does not
grow with the device count, but that is a property of the data, so it is
measured rather than assumed:

* :func:`measure_catalog` measures the catalog tables' rows and bytes in one
  job and :func:`catalog_sized` makes that verdict the broadcast decision for
  every lookup built inside the block; given the measurement as a function,
  it runs it at the first broadcast decision only, so a report without
  lookups runs no measuring job;
* outside such a block, :func:`broadcast_if_small` measures the lookup
  itself, reading at most ``max_rows + 1`` rows.

Both a row and a byte bound apply: a few wide rows (long titles, error
texts) can be as large as many narrow ones. The byte figure is the data's
own size (string and binary lengths, eight bytes for any other value), not
its compressed size on disk. Each lookup carries only some columns of one
or more catalog tables, so measuring whole tables over-counts; that errs
towards not broadcasting. Above either bound no hint is given and Spark
plans an ordinary shuffled join, with adaptive execution splitting skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

# Rows and bytes a lookup may have and still be copied to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

CATALOG_TABLES = (
    "updates",
    "update_categories",
    "collections",
    "deployments",
    "deployment_updates",
    "error_catalog",
)

class _Verdict:
    """A catalog verdict, given or measured once on first use."""

    def __init__(self, verdict: bool | Callable[[], bool]):
        self._verdict = verdict

    def get(self) -> bool:
        if callable(self._verdict):
            self._verdict = bool(self._verdict())
        return self._verdict


_catalog_small: ContextVar[_Verdict | None] = ContextVar("catalog_small", default=None)


def row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory size of one row of ``df``: string and binary
    lengths in bytes, array elements each counted, eight bytes for every
    other value.

    All text (string columns and string arrays) is measured by one
    ``octet_length`` of its concatenation, so the expression stays small
    however wide the table is.
    """
    text: list[str] = []
    parts: list[Column] = []
    fixed = 0
    for field in df.schema.fields:
        c, t = F.col(field.name), field.dataType
        if isinstance(t, StringType):
            text.append(field.name)
        elif isinstance(t, BinaryType):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(t, ArrayType):
            elem = t.elementType
            width = len(elem.fields) if isinstance(elem, StructType) else 1
            n = F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0))
            parts.append(n * F.lit(8 * width))
            if isinstance(elem, StringType):
                text.append(field.name)
        elif isinstance(t, StructType):
            fixed += 8 * len(t.fields)
        else:
            fixed += 8
    if text:
        parts.append(F.octet_length(F.concat_ws("", *text)))
    return reduce(lambda a, b: a + b, parts, F.lit(fixed)).cast("long")


def _measured(df: DataFrame, label: str) -> DataFrame:
    return df.select(F.lit(label).alias("t"), row_bytes(df).alias("b"))


def _within(rows: int, size: int | None, max_rows: int, max_bytes: int) -> bool:
    return rows <= max_rows and (size or 0) <= max_bytes


def measure_catalog(
    tables: dict[str, DataFrame],
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> bool:
    """Whether each catalog table is within the row bound, and all together within that of bytes (one job).

    A lookup may join columns of several tables, so their sizes are added up.
    """
    tallies = [_measured(tables[name], name) for name in CATALOG_TABLES]
    totals = (
        reduce(DataFrame.unionByName, tallies)
        .groupBy("t")
        .agg(F.count("*").alias("n"), F.sum("b").alias("b"))
        .collect()
    )
    return _within(max((row["n"] for row in totals), default=0), sum(row["b"] for row in totals), max_rows, max_bytes)


@contextmanager
def catalog_sized(small: bool | Callable[[], bool]) -> Iterator[None]:
    """Use a measured catalog verdict for every lookup built in the block.

    ``small`` is the verdict, or a function measuring it, called at most
    once and only if a lookup in the block needs a decision.
    """
    token = _catalog_small.set(_Verdict(small))
    try:
        yield
    finally:
        _catalog_small.reset(token)


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` is within both bounds, by a job that reads at most ``max_rows + 1`` of its rows."""
    head = _measured(df.limit(max_rows + 1), "lookup")
    total = head.agg(F.count("*").alias("n"), F.sum("b").alias("b")).first()
    return _within(total["n"], total["b"], max_rows, max_bytes)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """``broadcast(df)`` when the lookup is known or measured to be small, else ``df``.

    ``df`` must be derived from the catalog tables only, or have no more and
    no wider rows than the catalog table ``no_larger_than``, which is then
    measured in its place.
    """
    verdict = _catalog_small.get()
    known = None if verdict is None else verdict.get()
    if known is None:
        known = fits(df if no_larger_than is None else no_larger_than, max_rows, max_bytes)
    return F.broadcast(df) if known else df


def per_device(df: DataFrame) -> DataFrame:
    """``df``, which grows with the fleet, to be joined by sorting, so that no task holds all of it.

    Left to itself, Spark judges such a table by the size of its files. Those can be packed so well that
    it copies a table of millions of devices to every task.
    """
    return df.hint("merge")
