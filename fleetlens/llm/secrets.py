"""Secrets in texts, in DataFrame functions only.

Known forms of credentials are matched by pattern. Other long tokens are judged by two character
Markov models, one of random strings and one of ordinary identifiers: a token whose characters follow
each other much more as in random strings is reported too.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.outliers import let

#: Kind: pattern, the group that must be long enough, and its least length. Two letters tell most places where no "assign" begins.
BASE = {
    "assign": (r"""(?=[AaPpSsTt][AaEeOoPp])(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Tokens that may be random: long, with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Every candidate has a digit with ten of its characters right before or after it. Texts without one are passed over quickly.
NEAR_DIGIT = r"[0-9](?:[A-Za-z0-9+/_=-]{10}|(?<=[A-Za-z0-9+/_=-]{10}[0-9]))"
WORD = "[A-Za-z_]{8,}"
SPAN = "array<struct<start: int, rank: int, end: int, kind: string, match: string>>"


def matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of the leftmost matches that don't overlap, less those whose ``group`` has under ``least`` characters.

    The pieces between the matches and the matches themselves add up to their places. Only texts with a long
    enough match are read again for those.
    """
    extract = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))

    def placed(values: Column) -> Column:
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), extract(0).alias("match"), values.alias("value"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def add(state: Column, part: Column) -> Column:
            begin = state["at"] + F.length(part["gap"])
            end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("match"))
            fits = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
            return F.struct(end.alias("at"), F.when(fits, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        return F.when(F.exists(values, lambda value: F.length(value) >= least), F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(F.array().cast(SPAN))

    return let(extract(group), placed)


def training_samples(docs: DataFrame, counted: bool = False) -> DataFrame:
    """``sample`` and whether it is ``random``: credentials and ordinary words of all documents, and encoded digests.

    There is a digest for every ten documents, 2,000 at least, so that their part doesn't depend on the corpus's size.
    ``counted`` gives equal words and credentials once, with their number ``n``, instead of a row for each.
    """
    every = lambda pattern, group: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    texts = docs.select(F.col("text").cast("string").alias("text"))
    texts = texts.select("text", every(*BASE["assign"][:2]).alias("secrets")).select("*", (F.size("secrets") > 0).alias("random"))
    found, number = texts.select(F.explode(F.when(F.col("random"), F.col("secrets")).otherwise(every(WORD, 0))).alias("sample"), "random"), []
    if counted:
        found, number = found.groupBy("sample", "random").agg(F.count("*").alias("n")), ["n"]
    joined = F.array("sample", F.concat("sample", F.initcap("sample")))  # as identifiers join words
    found = found.select(F.explode(F.when(F.col("random"), F.array("sample")).otherwise(joined)).alias("sample"), "random", *number)
    digest = F.sha2(F.col("id").cast("string"), 256)
    digests = docs.sparkSession.range(max(2000, docs.count() // 10)).select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("sample"), F.lit(True).alias("random"), F.lit(1).alias("n"))
    return found.union(digests.select(*found.columns))


def train(samples: DataFrame, smoothing: float = 1.0) -> list[float]:
    """For each pair of ASCII characters, how much likelier the second follows the first in random samples than in others, as a logarithm.

    Entry ``128 * first + second``. Samples that are null or have one character add nothing. Each counts ``n`` times if there is such a column.
    """
    if "n" not in samples.columns:
        samples = samples.groupBy("sample", "random").agg(F.count("*").alias("n"))  # words repeat a lot
    number = lambda kind: F.sum(F.when(kind, F.col("n")).otherwise(0))
    counted = samples.select(F.explode(pairs(F.col("sample"))).alias("pair"), "random", "n").groupBy("pair").agg(number(F.col("random")).alias("random"), number(~F.col("random")).alias("other"))
    counts = {128 * ord(row.pair[0]) + ord(row.pair[1]): (row.random, row.other) for row in counted.collect()}  # at most 128 * 128 rows
    ratios = []
    for first in range(128):
        row = [counts.get(128 * first + second, (0, 0)) for second in range(128)]
        totals = [sum(x) + 64 * smoothing for x in zip(*row, strict=True)]
        ratios += [log((a + smoothing) / totals[0]) - log((b + smoothing) / totals[1]) for a, b in row]
    return ratios


def pairs(text: Column) -> Column:
    """A text's pairs of neighbouring ASCII characters."""
    return F.regexp_extract_all(text, F.lit(r"(?=([\x00-\x7f]{2}))"), F.lit(1))


def scan_secrets(docs: DataFrame, model: list[float], least_ratio: float = 1.0) -> DataFrame:
    """Secrets of every row of ``docs``: counts of the base kinds, ``base_sha256`` of their spans, and all ``spans``.

    A span is kind:start:end in characters; they are ordered by start, then kind. Tokens whose mean
    log-likelihood ratio under ``model`` is over ``least_ratio``, and that no base span touches, are
    of kind "random". Null texts are empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.array_sort(F.concat(*(matches(text, *rule, kind, rank) for rank, (kind, rule) in enumerate(BASE.items()))))
    rows = docs.select("doc_id", text.alias("text"), base.alias("base"), F.when(text.rlike(NEAR_DIGIT), matches(text, CANDIDATE, 0, 20, "random", len(BASE))).otherwise(F.array().cast(SPAN)).alias("candidates"))
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")

    def is_random(span: Column) -> Column:
        entry = lambda pair: F.get(table, 128 * F.ascii(pair) + F.ascii(F.substring(pair, 2, 1)))
        ratio = F.aggregate(pairs(span["match"]), F.lit(0.0), lambda total, pair: total + entry(pair)) / (span["end"] - span["start"] - 1)
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"])) & (ratio > least_ratio)

    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = F.array_sort(F.concat("base", F.filter("candidates", is_random)))
    return rows.select("doc_id", *map(count, BASE), F.sha2(write(F.col("base")), 256).alias("base_sha256"), write(found).alias("spans"))
