"""Boilerplate lines of web sites, by how many of a site's pages hold them, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import stored

#: What is never shown; without an end, it hides the rest of the page.
HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
BREAKS = r"(?i)</?(p|div|li|ul|ol|dl|dt|dd|h[1-6]|tr|td|th|table|br|hr|nav|article|section|header|footer|main|aside|title|head|body|pre|blockquote|form|option)\b[^>]*>"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def _without_tags(text: Column) -> Column:
    rest = F.substring_index(text, ">", -1)  # no tag ends here, so none is looked for
    tagged = F.when(F.contains(text, F.lit(">")), F.left(text, F.length(text) - F.length(rest))).otherwise("")
    return F.concat(F.regexp_replace(F.regexp_replace(tagged, BREAKS, "\n"), "<[^>]*>", ""), rest)


def text_lines(html: Column) -> Column:
    """The visible lines of a page, one for each block element or line break; a null page has none."""
    shown = F.regexp_replace(F.coalesce(html.cast("string"), F.lit("")), HIDDEN, " ")
    text = F.transform(F.array(shown), lambda one: _without_tags(one))[0]  # as a variable, it is worked out only once
    for entity, char in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    text = F.regexp_replace(text, r"[^\S\n]{2,}|[^\S\n ]", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_lines(pages: DataFrame, ratio: float = 0.3) -> DataFrame:
    """``page_id``, ``host``, ``text``, ``n_lines`` and ``n_dropped`` of every row of ``pages``.

    A line goes if more than ``ratio`` of the host's pages hold it; one that a single page holds stays.
    Pages without a readable host form a site of their own. Lines are compared by 64-bit hash. Pages
    are counted before anything meets by host, and a host has at most 1 / ``ratio`` times as many
    such lines as its pages have on average, so a site of any size leaves a short list.
    """
    host = F.coalesce(F.lower(F.try_parse_url(F.col("url").cast("string"), F.lit("HOST"))), F.lit(""))
    rows = stored(pages.select("page_id", host.alias("host"), text_lines(F.col("html")).alias("lines")), "page-lines")
    totals = rows.groupBy("host").agg(F.count("*").alias("pages"))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    seen = rows.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count("*").alias("holding")).where(F.col("holding") > 1)
    common = seen.join(totals, "host").where(F.col("holding") > ratio * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("common"))
    common = stored(common, "site-lines")  # its size is known then, and pages need not be shuffled for a short list
    found = rows.join(common, "host", "left").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    found = found.withColumn("kept", F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line))))
    return found.select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
