"""The corpus operators with production parameters, over a folder that holds ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import boilerplate, bytebpe, decontaminate, licenses, mixing, outliers, periods, personal, phrases, quality, secrets, simhash, tokens
from fleetlens.session import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, by a model that never saw the held-out fifth."""
    return quality.score_held_out(table(spark, folder, "documents"), table(spark, folder, "labels"))


def writing_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Writing statistics of each document, and whether it passes the rules for its language and source."""
    return outliers.judge(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in a mixture that evens out the sizes of the sources."""
    return mixing.mix(table(spark, folder, "documents"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in each document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal.scan_personal_data(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents' token ids in order of their id, and reports on what the files hold."""
    path = run_dir(spark, "tokens")
    tokens.write_tokens(table(spark, folder, "documents"), tokenizer_path(), path, END_ID)
    return tokens.token_digest(spark.read.parquet(path))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, and the group of near-duplicates that it belongs to."""
    return simhash.components(table(spark, folder, "documents"))


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each web page without the lines that much of its site repeats."""
    return boilerplate.drop_site_lines(table(spark, folder, "pages"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random tokens in each document."""
    documents = table(spark, folder, "documents")
    return secrets.scan_secrets(documents, secrets.train(secrets.training_samples(documents, counted=True)))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.collocations(table(spark, folder, "documents"))


def byte_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's byte-level token ids, and of the bytes that those decode to."""
    ranks = tokenizer_path(RANK_FILE)
    found = bytebpe.decode(bytebpe.encode(table(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """The most often repeated stretch of words in each document, with checksums of all runs and of the text without the repeats."""
    return periods.strongest_run(periods.periodic_runs(documents))
