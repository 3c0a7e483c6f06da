"""Rows are judged by themselves whatever their id, and long texts take no longer for each character. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import boilerplate, decontaminate, licenses, outliers, secrets, simhash, tokens
from fleetlens.llm import texts as shared
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string"


def test_only_the_rejected_rows_of_a_shared_id_go(spark):
    item = prose(500, 30)
    good = [(i % 3 or None, prose(i, 80), "en", "s") for i in range(60)]  # three ids in all, one of them null
    short = [(1, "too short", "en", "s"), (None, "too short", "en", "s")]
    copied = [good[0], (7, good[1][1], "en", "s")]
    leaked = [(1, f"{prose(600, 40)} {item} {prose(601, 40)}", "en", "s"), (None, item, "en", "s")]
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    texts = lambda df: sorted(row.text for row in df.collect())
    expected = sorted(row[1] for row in good)
    assert texts(outliers.keep_ordinary(table(good + short))) == expected
    assert texts(simhash.keep_one(table(good + copied))) == expected
    assert texts(decontaminate.remove_contaminated(table(good + leaked), spark.createDataFrame([(1, item)], "item_id long, text string"))) == expected


def test_rows_read_from_files_are_judged_without_another_copy(spark, tmp_path, monkeypatch):
    item, written = prose(500, 30), []
    rows = [(i % 3 or None, prose(i, 80), "en", "s") for i in range(60)]
    odd = [(1, "too short", "en", "s"), rows[0], (None, f"{prose(600, 40)} {item}", "en", "s")]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/docs")
    docs, items = spark.read.parquet(f"{tmp_path}/docs"), spark.createDataFrame([(1, item)], "item_id long, text string")
    keep = shared.stored
    for module in (shared, outliers, simhash):
        monkeypatch.setattr(module, "stored", lambda df, job, *parts: written.append(df.columns) or keep(df, job, *parts))
    kept = lambda df: sorted(row.text for row in df.select(*docs.columns).collect())
    all_texts = sorted(row[1] for row in rows + odd)
    without = lambda gone: [text for text in all_texts if text != gone]
    assert kept(outliers.keep_ordinary(docs, in_files=True)) == without("too short")
    assert kept(simhash.keep_one(docs, in_files=True)) == sorted(set(all_texts))
    assert kept(decontaminate.remove_contaminated(docs, items, in_files=True)) == without(odd[2][1])
    assert written and not any({"row", "text"} & set(columns) for columns in written)


def test_ids_are_the_tokenizers_own_with_added_tokens_in_any_case():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as config:
        encoder = tokens.Encoder(config.read())
    own, rng = Tokenizer.from_file(path), random.Random(1)
    cased = lambda text: "".join(rng.choice([c.lower(), c.upper()]) for c in text)
    texts = ["<|EndOfText|>", "<|endoftext|>", "a<|STARTOFTEXT|>b"]
    for _ in range(400):
        pieces = [cased("<|endoftext|>"), cased("<|startoftext|>"), "<|endoftext|>", "<|", "|>", " ", "\n", "Word", "É", "漢", "it's", "7"]
        texts.append("".join(rng.choices(pieces, k=rng.randint(1, 12))))
    assert [ids.tolist() for ids in encoder(texts)] == [own.encode(text, add_special_tokens=False).ids for text in texts]


def seconds(work, size: int) -> float:
    begun = time.perf_counter()
    work(size)
    return time.perf_counter() - begun


def scan_page(spark, html):
    return spark.range(1).select(F.size(boilerplate.text_lines(F.lit("").cast("string") if html is None else F.concat(F.lit(html[0]), F.repeat(F.lit(html[1]), html[2]))))).first()


@pytest.mark.parametrize("name", ["licenses", "brackets", "scripts", "token"])
def test_time_grows_with_the_length_of_a_text(spark, name):
    model = [0.0] * 128**2
    token = lambda n: spark.createDataFrame([(1, "x7" * (n // 2))], "doc_id long, text string")
    work = {
        "licenses": lambda n: licenses.scan("GNU General Public License version 2, " * (n // 38)),
        "brackets": lambda n: scan_page(spark, ("<p>a</p>", "<", n)),
        "scripts": lambda n: scan_page(spark, ("<p>a</p>", "<script>", n // 8)),
        "token": lambda n: secrets.scan_secrets(token(n), model).collect(),
    }[name]
    work(1000)
    assert seconds(work, 1_000_000) < 3.5 * seconds(work, 500_000) + 2


def test_license_findings_inside_others_are_those_of_comparing_all():
    rng = random.Random(2)
    words = "gnu general public license version 2 3 lgpl cc by sa 4 0 or later apache creative commons attribution".split()
    for _ in range(300):
        text = " ".join(rng.choices(words, k=60))
        lowered = text.encode()
        present = licenses.KEYWORDS.intersection(licenses.WORD.findall(lowered))
        kept = []
        for r in licenses.RULES:
            for m in r.pattern.finditer(lowered) if r.keywords <= present else ():
                if r.base or not any(a <= m.start() and m.end() <= b for _, a, b in kept):
                    kept.append((r.label, *m.span()))
        assert licenses.scan(text)[5] == ",".join(sorted({label for label, *_ in kept}))
