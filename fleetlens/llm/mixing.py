"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source's text is cut into blocks of equal size, and the mixture into slots of one block. A
source with weight w may place its block k from slot ``floor(k / w)`` on and must have placed it by
``ceil((k + 1) / w)``. Each slot goes to the released block with the earliest deadline, so after any
number of slots every source is less than one block away from its target.

Weights are whole shares of a period, and the plan of one period repeats. Only that plan is worked
out slot by slot, from the weights; every document then finds its own slot from the text that precedes
it in its source. Beyond a thousand sources, light ones of like weight take turns in a lane of the
plan, so the plan stays small however many sources there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.texts import stored

#: Slices of the hash range, in each of which the running total of a stream is taken on its own.
SLICES = 4096
REST = "\x03rest"
PLAN_SCHEMA = "stream string, share long, period long, slot long, k long, release long, deadline long"


def tempered_lanes(sizes: DataFrame, exponent: float = 0.5, period: int = 1000, alone: int = 1000) -> DataFrame:
    """The lane of each source and its turn there, from the ``stream`` and ``size`` of each source.

    Weights follow the size to the power ``exponent``: 1 keeps the natural mixture, 0 gives each source
    the same. The ``alone`` heaviest sources have a lane each. The others share lanes with sources whose
    weights are within a tenth of theirs, and take turns there, so a few hundred more lanes hold any
    number of them. A lane weighs as much as its members. Returns ``stream, lane, share`` (whole, of the
    lane), ``members`` and ``member`` (from 0).
    """
    weights = stored(sizes.select("stream", F.pow("size", F.lit(exponent)).alias("weight")), "mixture-weights")
    heaviest = weights.orderBy(F.desc("weight"), "stream").limit(alone).select("stream", F.lit(True).alias("heavy"))
    lane = F.when(F.col("heavy"), F.concat(F.lit("="), "stream")).otherwise(F.concat(F.lit("~"), F.floor(F.log("weight") / F.log(F.lit(1.1)))))
    dealt = weights.join(F.broadcast(heaviest), "stream", "left").select("stream", "weight", lane.alias("lane"), F.pmod(F.xxhash64("stream"), F.lit(SLICES)).alias("slice"))

    # Members are numbered slice by slice, since most sources may be in one lane.
    slices = dealt.groupBy("lane", "slice").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    earlier = Window.partitionBy("lane").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("lane", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    every = Window.partitionBy(F.lit(0))  # one row for each lane
    slots = F.greatest(F.lit(period), 10 * F.count("*").over(every))
    share = F.greatest(F.lit(1), F.round(slots * F.col("weight") / F.sum("weight").over(every))).cast("long")
    lanes = slices.groupBy("lane").agg(F.sum("n").alias("members"), F.sum("weight").alias("weight")).select("lane", "members", share.alias("share"))
    number = F.row_number().over(Window.partitionBy("lane", "slice").orderBy("stream")) - 1
    return dealt.withColumn("number", number).join(offsets, ["lane", "slice"]).join(lanes, "lane").select("stream", "lane", "share", "members", (F.col("offset") + F.col("number")).alias("member"))


def period_slots(shares: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """For each slot of a period, the stream whose block it takes, that block's number, release and deadline.

    A stream's next block waits until its release, then among the released ones for the earliest
    deadline, so a slot costs the logarithm of the number of streams.
    """
    period = sum(shares)
    waiting: dict[int, list[tuple[int, int, int, int]]] = {}
    released: list[tuple[int, int, int, int]] = []

    def wait(i: int, k: int, slot: int) -> None:
        release, deadline = k * period // shares[i], -(-(k + 1) * period // shares[i])
        waiting.setdefault(max(release, slot), []).append((deadline, i, release, k))

    for i in range(len(shares)):
        wait(i, 0, 0)
    for slot in range(period):
        for block in waiting.pop(slot, ()):
            heappush(released, block)
        deadline, i, release, k = heappop(released)
        yield i, k, release, deadline
        wait(i, k + 1, slot + 1)


def period_plan(shares: DataFrame) -> DataFrame:
    """One row for each slot of a period: ``stream``, its block ``k``, ``slot``, ``release``, ``deadline``, ``share`` and ``period``."""
    streams = sorted((row.stream, row.share) for row in shares.select("stream", "share").collect())  # one row for each source
    period = sum(share for _, share in streams)
    slots = period_slots([share for _, share in streams])
    rows = [(*streams[i], period, slot, k, release, deadline) for slot, (i, k, release, deadline) in enumerate(slots)]
    return shares.sparkSession.createDataFrame(rows, PLAN_SCHEMA)


def _source(source: Column) -> Column:
    return F.coalesce(source.cast("string"), F.lit("\x02"))


def mix(docs: DataFrame, shares: DataFrame | None = None, block_chars: int = 65_536, alone: int = 1000) -> DataFrame:
    """The place of every document in the mixture: sorting by ``slot``, then ``before``, gives its order.

    Returns ``doc_id``, ``source``, ``block`` (of its stream), ``release``, ``deadline``, ``slot`` and
    ``before`` (characters that precede it in its stream). ``shares`` has the ``stream`` (a source) and
    whole ``share`` of each; sources that it doesn't name form one more stream with one share. Spark's
    driver plans as many slots as those shares add up to. Without ``shares``, :func:`tempered_lanes` of
    the documents' own sizes hold: the ``alone`` heaviest sources stay within one block of their targets,
    and those that take turns in a lane within one and a half, with release and deadline of the lane's block.
    A document starts in the block where the text before it ends; one longer than a block takes the
    place of its source's next blocks too. Once a source has run out, its slots stay empty and the
    others go on in their proportions. Within a source documents are shuffled by a hash of their id.
    Null is a source like any other.
    """
    size = (F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))) + 1).cast("long")
    rows = stored(docs.select("doc_id", "source", _source(F.col("source")).alias("stream"), size.alias("size"), F.xxhash64("doc_id").alias("spread")), "mixture-sizes")
    if shares is None:
        lanes = stored(tempered_lanes(rows.groupBy("stream").agg(F.sum("size").alias("size")), alone=alone), "mixture-lanes")
    else:
        named = shares.select(_source(F.col("stream")).alias("stream"), F.col("share").cast("long"))
        rows = rows.join(named.select("stream", F.lit(True).alias("named")), "stream", "left").withColumn("stream", F.when(F.col("named"), F.col("stream")).otherwise(REST))
        lanes = named.union(docs.sparkSession.sql(f"SELECT '{REST}', 1L")).select("stream", F.col("stream").alias("lane"), "share", F.lit(1).alias("members"), F.lit(0).alias("member"))
    plan = stored(period_plan(lanes.select(F.col("lane").alias("stream"), "share").distinct()), "mixture-plan")

    # The running total of a stream is taken slice by slice, so that a large source is spread over many tasks.
    rows = rows.withColumn("slice", F.floor((F.col("spread") / 2.0**64 + 0.5) * SLICES))
    earlier = Window.partitionBy("stream").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("stream", "slice").agg(F.sum("size").alias("size")).select("stream", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("stream", "slice").orderBy("spread", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["stream", "slice"])

    placed = rows.join(lanes, "stream").withColumns({"before": F.col("offset") + F.col("inside"), "block": F.expr(f"(offset + inside) div {block_chars}")})
    placed = placed.withColumn("turn", F.col("block") * F.col("members") + F.col("member"))  # the block's number in its lane
    placed = placed.select("doc_id", "source", "lane", "before", "block", F.expr("turn % share").alias("k"), F.expr("turn div share").alias("periods"))
    times = plan.select(F.col("stream").alias("lane"), "k", "slot", "release", "deadline", "period")
    past = F.col("periods") * F.col("period")
    return placed.join(times, ["lane", "k"]).select("doc_id", "source", "block", *((F.col(name) + past).alias(name) for name in ("release", "deadline", "slot")), "before")


def in_mixture_order(docs: DataFrame, shares: DataFrame | None = None, block_chars: int = 65_536) -> DataFrame:
    """All rows of ``docs`` with their columns, sorted as :func:`mix` places them; rows that share an id stay together."""
    places = mix(docs, shares, block_chars).groupBy(F.col("doc_id").alias("placed_id")).agg(F.min(F.struct("slot", "before")).alias("mixture_place"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(places, F.col("row.doc_id").eqNullSafe(F.col("placed_id"))).orderBy("mixture_place", "placed_id").select("row.*")
