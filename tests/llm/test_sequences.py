"""Phrases, byte-level ids and periodic runs against brute force and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetlens.llm import bytebpe, periods, phrases
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string"


def expected_phrases(rows, least, longest, top):
    """Counts of all phrases, then the rules for scores, inner phrases and ranks, one after the other."""
    counts, sizes = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    candidates = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    for (lang, *words), a in candidates.items():
        inner = lambda longer: longer[0] == lang and len(longer) > len(words) + 1 and any(list(longer[i : i + len(words)]) == words for i in range(1, len(longer) - len(words) + 1))
        if not any(n >= a and inner(longer) for longer, n in candidates.items()):
            cuts = [(1000 * a * sizes[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]], sizes[lang]))
    return {(lang, rank, p.decode(), -a, left, right, n, -score) for lang, own in found.items() for rank, (score, a, p, left, right, n) in enumerate(sorted(own)[:top], 1)}


def test_phrases_are_those_of_counting_everything(spark):
    rng, fixed = random.Random(1), ["Alpha beta gamma delta epsilon", "rare words here", "b a a a a a", "é\xa0x É y"]
    rows = []
    for i in range(300):
        words = rng.choices("a b c d e f g h".split(), weights=range(8, 0, -1), k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 2)):
            words.insert(rng.randint(0, len(words)), rng.choice(fixed))
        rows.append((i, "".join(w + rng.choice([" "] * 12 + [". ", "\n", "\t", "  ", ","]) for w in words), rng.choice(["x", "x", "y", None])))
    rows += [(None, None, "x"), (900, "", None), (901, " .\n", "z"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((12, 10_000), (30, 7)):
        found = phrases.collocations(docs, least, top=top, shards=3).collect()
        assert {tuple(row) for row in found} == expected_phrases(rows, least, 5, top)
        assert len(found) == len(set(found)) > 5
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_rare_phrases_are_not_written_out(spark, monkeypatch):
    words = [f"w{n}" for n in range(30)]  # each is frequent, but few of their 900 pairs are
    rows = [(n, " ".join(random.Random(n).choices(words, k=40)) + " . often together", "en") for n in range(40)]
    made, counted = [], phrases._counted
    monkeypatch.setattr(phrases, "_counted", lambda *given: made.append(counted(*given)) or made[-1])
    found, sizes = phrases.frequent_phrases(spark.createDataFrame(rows, "doc_id long, text string, lang string"), least=20)
    assert {row.phrase: row.f for row in found.where("size = 2").collect()} == {"often together": 40}
    assert made[0].where("size = 2").count() == 1
    assert sizes.first().n == 40 * 42


def test_more_files_of_text_report_no_phrase_more_often(spark, monkeypatch):
    rows = [(n, "one two three four", "en") for n in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(30)
    made, mapped = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *given: made.append(mapped(*given)) or made[-1])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # each file is read by itself
    try:
        found, _ = phrases.frequent_phrases(docs, least=150)
        assert {row.f for row in found.collect()} == {200}
        assert found.count() == 10
        assert made[-1].count() <= 10 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_scores_are_exact_beyond_64_bits(spark):
    rows = spark.createDataFrame([(10**15 + 7, 10**16 + 9, 10**15 + 11, 10**15 + 13)], "a long, n long, l long, r long")
    exact = rows.select(*(F.col(c).cast("decimal(38,0)").alias(c) for c in "anlr")).select(F.expr("a * n * 1000 div (l * r)")).first()[0]
    assert exact == 1000 * (10**15 + 7) * (10**16 + 9) // ((10**15 + 11) * (10**15 + 13))


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, ranks):
    with open(ranks, "rb") as lines:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    whole = tiktoken.Encoding("test", pat_str=bytebpe.PATTERN, mergeable_ranks=known, special_tokens={})
    rng = random.Random(2)
    texts = [None, "", " ", "<|endoftext|> isn't special", "naïve 漢字 🙂 ​\x1c\x00", "x" * 30_000, " " * 30_000, " " * 30_000 + "x", "a\n" + "  " * 9_000 + "b  "]
    texts += ["".join(rng.choices(["a", "B1", " ", "  ", "\n", "'s", "'re", "é", "7", "!?", "\t", "\x1c", "\x85"], k=k)) for k in (5, 50, 500, 20_000, 400_000)]
    texts.append(prose(4, 200_000))
    found = bytebpe.decode(bytebpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks), ranks).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        assert row.ids == whole.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_white_space_too_long_for_the_library(spark, ranks):
    text = "a" + " " * 2_000_000 + "b"
    row = bytebpe.decode(bytebpe.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks), ranks).first()
    assert bytes(row.decoded).decode() == text


def expected_runs(words, least=24, times=3):
    runs = {}
    for p in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= max(least, times * p) and i > start:
                    runs.setdefault((start, i + p - start), p)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda run: (run[0], run[2]))


def test_runs_are_those_of_comparing_all_words(spark):
    rng, texts = random.Random(3), []
    for _ in range(400):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 40]))) for _ in range(rng.choice([0, 10, 30, 100, 250]))]
        for _ in range(rng.randint(0, 3) if words else 0):
            start, period = rng.randrange(len(words)), rng.randint(1, 15)
            for i in range(start + period, min(len(words), start + rng.randint(1, 120))):
                words[i] = words[i - period]
        texts.append(words)
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(words), "x") for i, words in enumerate(texts)] + [(1000, None, None)]
    found = periods.periodic_runs(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert sum(len(row.runs) > 1 for row in found) > 10
    for row, words in zip(found, [*texts, []], strict=True):
        runs = expected_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)


def test_runs_of_long_texts():
    words, rng = np.random.default_rng(5).integers(0, 9, 120_000), np.random.default_rng(6)
    expected = []
    for start in range(1000, 110_000, 9000):
        period = int(rng.integers(50, 1500))
        words[start + period : start + 4 * period] = np.resize(words[start : start + period], 3 * period)
        words[[start - 1, start + 4 * period]] = [words[start + period - 1] + 1, words[start] + 1]
        expected.append([start, 4 * period, period])
    assert [run for run in periods.find_runs([words])[0].tolist() if run[2] >= 50] == expected


def test_the_strongest_run_is_compared_exactly(spark):
    runs = [[(0, 30, 10), (40, 60, 20), (200, 31, 10)], [(5, 90, 30), (200, 3 * 10**8 + 1, 10**8), (9, 3 * 10**8 + 3, 10**8 + 1)], []]
    rows = spark.createDataFrame([(i, r, "") for i, r in enumerate(runs)], "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    found = periods.strongest_run(rows).orderBy("doc_id").collect()
    assert [tuple(row)[1:6] for row in found] == [(3, 200, 31, 10, 3100), (3, 200, 3 * 10**8 + 1, 10**8, 3000), (0, None, None, None, None)]
