"""Quality rules by robust outlier detection, in DataFrame functions only.

Every document gets a vector of writing statistics. Within each language and source, the minimum
covariance determinant describes the ordinary documents: starting from robust centres, the closest
three quarters are kept and described anew until the description settles, and of several starts the
tightest wins. Documents far from it by Mahalanobis distance are rejected.

A small source says little about how its documents vary, so its covariances are blended with those
that sources of its language have on average. Its centre stays its own, whatever its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import decided, numbered, stored
from fleetlens.operators.sizing import broadcast_if_small

BLANKS = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Transformed statistics, and the smallest spread that each is given: what differs by less is not odd.
SPREAD = {"word_size": 0.10, "symbol_rate": 0.08, "repeat_rate": 0.08, "line_rate": 0.10}


#: Largest table of sources that is copied to every executor, in bytes; a larger one is joined by shuffling.
COPIED = 32 * 1024 * 1024


def per_source(df: DataFrame, job: str) -> DataFrame:
    """``df``, which has a row or two for each source, stored and measured, so that no source's documents have to meet for a join."""
    return broadcast_if_small(stored(df, job), max_bytes=COPIED)


def let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur at least twice in the array.

    Windows are compared by 64-bit hash. Only arrays that hold a repeat are sorted; neighbours with
    equal hashes then give the places that repeat, and each place covers the words up to the next.
    """

    def covered(hashes: Column) -> Column:
        return let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), places)

    def places(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        found = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return let(F.array_sort(F.transform(found, lambda x: x["i"])), length)

    def length(starts: Column) -> Column:
        step = F.transform(starts, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(step, F.lit(0), lambda total, x: total + x)

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    hashed = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(hashed, counted)).cast("long")


def statistics(text: Column) -> Column:
    """Word, symbol and repetition counts of a whole text, as a struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return let(F.filter(F.split(text, BLANKS), lambda word: word != ""), counts)


def base_failed(stats: Column) -> Column:
    """Fewer than 20 words, or more than 30 % of them in repeated passages."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def vector(stats: Column) -> dict[str, Column]:
    """The statistics that are compared, on scales where ordinary texts vary about evenly.

    Each rate is taken as if 50 words without the trait were added, so that short texts do not stand
    out by chance.
    """
    n = stats["n_words"] + 50
    return {
        "word_size": F.log((stats["word_chars"] + 250) / n),
        "symbol_rate": F.sqrt(stats["n_symbols"] / n),
        "repeat_rate": F.sqrt(stats["n_repeat_words"] / n),
        "line_rate": F.sqrt(stats["n_dup_lines"] / n),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its fit, by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(SPREAD):
        rest = reduce(lambda total, j: total - F.col(f"l{i}{j}") * solved[j], range(i), F.col(name) - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, (x * x for x in solved))


def _factored(fits: DataFrame) -> DataFrame:
    """Replaces each group's covariances ``cij`` by their Cholesky factor ``lij``, and adds ``log_det``."""
    for i, floor in enumerate(SPREAD.values()):
        for j in range(i + 1):
            rest = reduce(lambda total, k: total - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            # With the floor added the last term is positive but for rounding.
            value = F.sqrt(F.greatest(rest + floor**2, F.lit(floor**2 / 4))) if i == j else rest / F.col(f"l{j}{j}")
            fits = fits.withColumn(f"l{i}{j}", value)
    log_det = reduce(lambda a, b: a + b, (F.log(f"l{i}{i}") for i in range(len(SPREAD))))
    return fits.withColumn("log_det", log_det).drop(*(f"c{i}{j}" for i in range(len(SPREAD)) for j in range(i + 1)))


def _steadied(fits: DataFrame, steady: int) -> DataFrame:
    """Blends each group's covariances ``cij`` of ``n`` rows with its language's, which count as ``steady`` rows.

    The language's are taken within its groups, so that differences between their centres don't widen them.
    """
    names = [f"c{i}{j}" for i in range(len(SPREAD)) for j in range(i + 1)]
    # A group's own centre takes up one of its rows. Languages whose groups have one row each have no covariances.
    free = F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    shared = fits.groupBy("lang").agg(*((F.sum(F.col("n") * F.col(name)) / free).alias(f"lang_{name}") for name in names))
    blended = {name: (F.col("n") * F.col(name) + steady * F.col(f"lang_{name}")) / (F.col("n") + steady) for name in names}
    return fits.join(shared, "lang").withColumns(blended).drop("n", *(f"lang_{name}" for name in names))


def describe_groups(vectors: DataFrame, core: float = 0.75, rounds: int = 3, steady: int = 30) -> DataFrame:
    """Minimum-covariance-determinant centre ``mi`` and factor ``lij`` of each ``pool`` of ``vectors``, each within one ``lang``.

    The starts are the medians and the lower quartiles, with the least spreads. Each round is two
    aggregates: a quantile of the distances, and the moments of the rows within it. Quantiles are
    taken of rounded values, which bounds their buffers, so no group is gathered in one place.
    """
    names, pairs = list(SPREAD), [(i, j) for i in range(len(SPREAD)) for j in range(i + 1)]
    quantile = lambda value, share: F.percentile(F.round(value, 3), F.lit(share))
    centres = vectors.groupBy("lang", "pool").agg(*(F.array(quantile(F.col(name), 0.5), quantile(F.col(name), 0.25)).alias(name) for name in names))
    vectors = vectors.drop("lang")
    starts = centres.select("lang", "pool", *names, F.explode(F.array(F.lit(0), F.lit(1))).alias("start"))
    fits = starts.select("lang", "pool", "start", *(F.get(name, F.col("start")).alias(f"m{i}") for i, name in enumerate(names)), *(F.lit(0.0).alias(f"c{i}{j}") for i, j in pairs))
    for _ in range(rounds):
        fits = per_source(_factored(fits), "outlier-fits")
        distance = F.log1p(_distance())
        radius = vectors.join(fits, "pool").groupBy("pool", "start").agg((quantile(distance, core) + 0.001).alias("radius"))
        fits = per_source(fits.join(radius, ["pool", "start"]), "outlier-fits")
        moments = vectors.join(fits, "pool").where(distance <= F.col("radius")).groupBy("lang", "pool", "start").agg(
            F.count("*").alias("n"),
            *(F.avg(name).alias(f"m{i}") for i, name in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs),
        )
        fits = _steadied(stored(moments, "outlier-moments"), steady)
    fits = _factored(fits)
    best = fits.groupBy("pool").agg(F.min_by(F.struct(*fits.columns[3:]), F.struct("log_det", "start")).alias("fit"))
    return per_source(best.select("pool", "fit.*"), "outlier-fits")


def judge(docs: DataFrame, cutoff: float = 6.5) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    A document is kept if it passes the base rules and lies within ``cutoff`` robust standard
    distances of its language and source; null is a language or source like any other. Documents that
    fail the base rules take no part in the description, and have no distance.
    """
    key = lambda *names: F.concat_ws("\x01", *(F.coalesce(F.col(name).cast("string"), F.lit("\x02")) for name in names))
    read = docs.select("doc_id", key("lang").alias("lang"), key("lang", "source").alias("pool"), statistics(F.col("text").cast("string")).alias("stats"))
    rows = stored(read.select("doc_id", "lang", "pool", "stats.*"), "outlier-statistics")
    rows = rows.withColumn("base_failed", base_failed({name: F.col(name) for name in rows.columns}))
    rows = rows.withColumns(vector({name: F.col(name) for name in rows.columns}))
    fits = describe_groups(rows.where(~F.col("base_failed")).select("lang", "pool", *SPREAD))
    apart = rows.join(fits, "pool", "left").withColumn("distance", F.when(~F.col("base_failed"), F.sqrt(_distance())))
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return apart.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")


def keep_ordinary(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns. Each row is judged by itself, whatever its id.

    For ``in_files`` see :func:`~fleetlens.llm.texts.numbered`.
    """
    rows, texts = numbered(docs, "outlier-rows", in_files)
    return decided(rows, judge(texts).where(~F.col("kept")), "left_anti")
