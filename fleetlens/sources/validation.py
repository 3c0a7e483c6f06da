"""Load-time validation of the inventory.

Each table is read with its declared schema and every row is classified:

* rejected: a column that identifies the row is NULL, or the row refers to a
  device, update, deployment or collection that its parent table lacks;
* duplicate: an exact repeat of a kept row (one copy is kept);
* kept: everything else. Error codes unknown to the catalog are kept.

Kept rows are written as clean tables that the other jobs can read with
:func:`fleetlens.sources.inventory.load_fleet`; rejected rows go to one
quarantine table with the table name, the reason and the row as JSON.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.sizing import CATALOG_TABLES
from fleetlens.schemas import KEYS, REFERENCES, TABLES
from fleetlens.sources.inventory import check_columns, read_table, table_path

QUARANTINE = "quarantine"
COUNTS = "table_name string, rows_read long, rows_kept long, rows_duplicate long, rows_rejected long"


def referred_keys(raw: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """The distinct ids of each table and column that others refer to.

    Most tables refer to devices. Their ids are kept on the executors' disks once they are known, so that they are
    read and brought together only once. Reading the small catalog tables again costs less than keeping their ids.
    """
    parents = {(parent, column) for references in REFERENCES.values() for _, parent, column in references}
    ids = {(parent, column): raw[parent].where(F.col(column).isNotNull()).select(column).distinct() for parent, column in parents}
    return {key: df if key[0] in CATALOG_TABLES else df.persist(StorageLevel.DISK_ONLY) for key, df in ids.items()}


def _rejection_reason(df: DataFrame, name: str, referred: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Add ``_reason``: why the row is rejected, NULL when it is kept."""
    reasons: list[Column] = []
    for key in KEYS[name]:
        reasons.append(F.when(F.col(key).isNull(), F.lit(f"null {key}")))
    tagged = df
    for i, (column, parent, parent_column) in enumerate(REFERENCES.get(name, ())):
        marker = f"_ref{i}"
        # Distinct parent keys: one row per key, so the left join never
        # multiplies rows. Spark broadcasts the side when it is small and
        # shuffles both sides on the key otherwise.
        keys = referred[parent, parent_column].select(F.col(parent_column).alias(column), F.lit(True).alias(marker))
        tagged = tagged.join(keys, on=column, how="left")
        reasons.append(
            F.when(F.col(column).isNotNull() & F.col(marker).isNull(), F.lit(f"unknown {column}"))
        )
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    markers = [c for c in tagged.columns if c.startswith("_ref")]
    return tagged.withColumn("_reason", reason).drop(*markers).select(*df.columns, "_reason")


def validate_inventory(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate every table under ``root`` and write the results under ``out``.

    Writes ``out/<table>.parquet`` with the kept rows of each table and
    ``out/quarantine`` (partitioned by ``table_name``) with each distinct
    rejected row and its number of ``copies``. Returns one row per table:
    ``table_name, rows_read, rows_kept, rows_duplicate, rows_rejected``,
    where read = kept + duplicate + rejected.

    Each table is read, checked and shuffled once: equal rows are counted
    together, and both outputs and the counts are taken from the result,
    which Spark keeps on the executors' disks meanwhile and computes again
    where it is lost. The devices' ids are kept likewise.
    """
    for name in TABLES:
        check_columns(spark, root, name)
    raw = {name: read_table(spark, root, name) for name in TABLES}
    referred = referred_keys(raw)
    out = out.rstrip("/")
    counts = []
    for name in TABLES:
        columns = raw[name].columns
        checked = _rejection_reason(raw[name], name, referred).groupBy(*columns, "_reason").agg(F.count("*").alias("_copies"))
        checked.persist(StorageLevel.DISK_ONLY)
        kept, copies = F.col("_reason").isNull(), F.col("_copies")
        checked.where(kept).select(*columns).write.parquet(table_path(out, name))
        checked.where(~kept).select(
            F.col("_reason").alias("reason"), F.to_json(F.struct(*columns)).alias("row"), copies.alias("copies")
        ).write.parquet(f"{out}/{QUARANTINE}/table_name={name}")
        total = lambda value: F.coalesce(F.sum(value), F.lit(0))
        tally = checked.agg(
            total(copies), F.count_if(kept), total(F.when(kept, copies - 1)), total(F.when(~kept, copies))
        )
        counts.append((name, *tally.first()))
        checked.unpersist()
    for keys in referred.values():
        keys.unpersist()
    return spark.createDataFrame(counts, COUNTS)
