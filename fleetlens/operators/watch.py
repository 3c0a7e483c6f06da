"""Daily install failures per update, kept current while update states arrive.

The feed is read as a stream. A device counts once for an update and day,
however often and however late its rows arrive, so the stream remembers which
devices it has counted and never forgets them. Every batch appends the counts
it changed to a stored table. Counts only grow, so the largest of an update
and day is the current one, and a batch that is written again after a failure
changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.counts import failing
from fleetlens.policy import STATUS_MISSING

COUNTS = "update_id long, day date, reporting long, failing long"


def daily_failures(states: DataFrame) -> DataFrame:
    """``update_id, day, reporting, failing``: distinct devices with any row, and with a failing one; also of a stream."""
    failed = (F.col("status") == STATUS_MISSING) & failing(F.col("error_code"))
    seen = F.explode(F.when(failed, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    devices = states.select("update_id", F.to_date("status_time").alias("day"), "device_id", seen.alias("failed"))
    return (
        devices.dropDuplicates()
        .groupBy("update_id", "day")
        .agg(F.count_if(~F.col("failed")).alias("reporting"), F.count_if("failed").alias("failing"))
    )


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep what they remember on the executors' disks, since it outgrows their memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def watch_failures(states: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Start keeping the daily counts of the stream ``states`` below ``out``.

    ``trigger`` is passed to Spark: ``availableNow=True`` stops when all
    present rows are counted, ``processingTime="1 minute"`` goes on. Started
    again with the same ``out``, it resumes where it stopped.
    """

    def append(counts: DataFrame, batch: int) -> None:
        counts.write.mode("append").parquet(f"{out}/counts")

    writer = daily_failures(states).writeStream.outputMode("update").foreachBatch(append)
    with disk_state(states.sparkSession):
        return writer.option("checkpointLocation", f"{out}/progress").trigger(**trigger).start()


def watched_failures(spark: SparkSession, out: str) -> DataFrame:
    """The current counts below ``out`` with ``failing_pct``, the failing share of the reporting devices."""
    stored = spark.read.schema(COUNTS).parquet(f"{out}/counts")
    counts = stored.groupBy("update_id", "day").agg(F.max("reporting").alias("reporting"), F.max("failing").alias("failing"))
    return counts.withColumn("failing_pct", 100 * F.col("failing") / F.col("reporting"))
