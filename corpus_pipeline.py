"""From raw documents to token files: five stages, each stored before the next one reads it.

Every stage takes (spark, documents as read from files, folder of the input tables). The first three drop documents, the
fourth puts them in the order of the mixture, and the last encodes them in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontaminate, mixing, outliers, queries, simhash, tokens
from fleetlens.session import run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and are ordinary for their language and source."""
    return outliers.keep_ordinary(docs, in_files=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs, in_files=True)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontaminate.remove_contaminated(docs, queries.table(spark, folder, "benchmark"), in_files=True)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, sorted so that any stretch of them holds the sources in their target proportions."""
    return mixing.in_mixture_order(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes ``docs``, which must be read from files, in the order in which those hold them.

    Returns for each document where its ids start, how many they are, and their checksum, as read
    back from the token files.
    """
    path = run_dir(spark, "tokens")
    order = (F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    tokens.write_tokens(docs, queries.tokenizer_path(), path, queries.END_ID, order)
    return tokens.token_digest(spark.read.parquet(path))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``folder`` and returns the stored result of the last."""
    docs, out = queries.table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
