"""Helpers that the corpus operators share: mapping texts in batches, stored tables, decisions about rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import run_dir

ARROW = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "int": pa.int32(), "binary": pa.binary(), "array<float>": pa.list_(pa.float32()), "array<int>": pa.list_(pa.int32())}
ROWS = 256


def map_texts(docs: DataFrame, compute: Callable[[list[str]], list[tuple]], columns: dict[str, str]) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``compute`` returns, one tuple for each text.

    A null text is passed as an empty one. ``compute`` sees at most 256 texts at a time, so what it
    builds for them stays small beside the Arrow batch that holds them.
    """
    names, kinds = ["doc_id", *columns], [ARROW[k] for k in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                part = whole.slice(at, ROWS)
                rows = compute([t or "" for t in part.column(1).to_pylist()])
                made = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *made], names=names)

    schema = ", ".join(["doc_id long", *(f"{name} {kind}" for name, kind in columns.items())])
    return docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text.cast("string").alias("text")).mapInArrow(run, schema)


def stored(df: DataFrame, job: str, *parts: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared checkpoint folder and read back.

    What reads it later neither repeats the work nor depends on the executors that did it. A reader that
    asks for one value of the columns ``parts`` reads only its files.
    """
    path = f"{run_dir(df.sparkSession, job)}/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(parts) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str, in_files: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with a number for each, and the same as documents that have it for their ``doc_id``.

    What an operator decides about such a document then holds for one row, whatever ids are repeated or null.
    ``in_files`` says that ``docs`` are rows as read from stored files. Those are numbered by their place in
    the files; others are stored first, which takes as much space again.
    """
    columns = [name for name in ("text", "lang", "source") if name in docs.columns]
    if not in_files:
        rows = stored(docs.select(F.monotonically_increasing_id().alias("row_number"), F.struct("*").alias("row")), job)
        return rows, rows.select(F.col("row_number").alias("doc_id"), *(f"row.{name}" for name in columns))
    path = F.col("_metadata.file_path").alias("path")
    files = stored(docs.select(path).distinct().select("path", F.row_number().over(Window.orderBy("path")).cast("long").alias("file")), job)

    def placed(number: str, *kept: Column | str) -> DataFrame:
        found = docs.select(path, F.col("_metadata.row_index").alias("place"), F.struct(*kept).alias("kept")).join(F.broadcast(files), "path")
        return found.select((F.shiftleft("file", 40) + F.col("place")).alias(number), "kept")

    return placed("row_number", "*").withColumnRenamed("kept", "row"), placed("doc_id", *columns).select("doc_id", "kept.*")


def decided(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The ``rows`` of :func:`numbered` whose number is ("left_semi") or is not ("left_anti") a ``doc_id`` of ``found``, as they were."""
    return rows.join(found.select(F.col("doc_id").alias("row_number")), "row_number", how).select("row.*")
