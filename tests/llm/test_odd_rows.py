"""Every operator and every pipeline stage takes odd rows and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import boilerplate, decontaminate, licenses, mixing, outliers, personal, quality, secrets, simhash, tokens


def write_and_read(docs, spark, path):
    tokens.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, 2)
    return tokens.token_digest(spark.read.schema(tokens.FRAME_SCHEMA).parquet(path))


def each_document(spark, path):
    labels = spark.createDataFrame([(i, 1) for i in range(1, 30)], "doc_id long, quality int")
    return {
        "quality": lambda docs: quality.score_held_out(docs, labels),
        "outliers": outliers.judge,
        "mixture": mixing.mix,
        "licenses": licenses.scan_licenses,
        "personal data": personal.scan_personal_data,
        "tokens": lambda docs: write_and_read(docs, spark, path),
        "near-duplicates": simhash.components,
        "secrets": lambda docs: secrets.scan_secrets(docs, secrets.train(secrets.training_samples(docs))),
        "mixture order": mixing.in_mixture_order,
    }


@pytest.mark.parametrize("name", ["quality", "outliers", "mixture", "licenses", "personal data", "tokens", "near-duplicates", "secrets", "mixture order"])
def test_one_row_for_each_document(spark, odd_docs, no_docs, tmp_path, name):
    ids = sorted(str(row.doc_id) for row in odd_docs.select("doc_id").collect())
    found = each_document(spark, f"{tmp_path}/a")[name](odd_docs).collect()
    assert sorted(str(row.doc_id) for row in found) == ids
    assert each_document(spark, f"{tmp_path}/b")[name](no_docs).count() == 0


def test_filters_keep_columns_and_whole_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, odd_docs.where("doc_id = 3").first().text), (2, None), (3, ""), (None, "two words")], "item_id long, text string")
    for keep in (outliers.keep_ordinary, simhash.keep_one, lambda docs: decontaminate.remove_contaminated(docs, items)):
        kept = keep(odd_docs)
        assert kept.columns == odd_docs.columns
        assert not set(kept.collect()) - set(odd_docs.collect())
        assert keep(no_docs).count() == 0
    assert simhash.keep_one(odd_docs).where("doc_id = 0").count() == 1
    assert {r.doc_id for r in odd_docs.collect()} - {r.doc_id for r in decontaminate.remove_contaminated(odd_docs, items).collect()} == {3}
    assert decontaminate.find_items(odd_docs, items.limit(0)).count() == 0


def test_site_lines(spark):
    page = lambda n: f"<script>hidden</script><p>Menu &amp; more</p><div>own line {n}</div>"
    rows = [(i, "https://A.example/x", page(i)) for i in range(5)] + [(9, "https://b.example/", page(9)), (10, None, None), (11, "not a url", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in boilerplate.drop_site_lines(pages).collect()}
    assert (got[0].host, got[0].text, got[0].n_lines, got[0].n_dropped) == ("a.example", "own line 0", 2, 1)
    assert got[9].text == "Menu & more\nown line 9"
    assert (got[10].text, got[11].text) == ("", "")
    assert boilerplate.drop_site_lines(pages.limit(0)).count() == 0


def test_lines_of_small_sites(spark):
    shared = {"two": 2, "four": 4, "seven": 7}
    rows = [(f"https://{host}.example/{i}", f"<p>{'Menu' if i < 2 else 'other'}{'' if i < 2 else i}</p><p>own {i}</p>") for host, n in shared.items() for i in range(n)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    dropped = {r.host: r.n for r in boilerplate.drop_site_lines(pages).groupBy("host").agg(F.sum("n_dropped").alias("n")).collect()}
    assert dropped == {"two.example": 2, "four.example": 2, "seven.example": 0}
