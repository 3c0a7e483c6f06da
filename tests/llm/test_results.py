"""Results of the corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import decontaminate, licenses, mixing, outliers, personal, quality, rans, secrets, simhash, tokens
from tests.conftest import data_root
from tests.llm.conftest import prose


def texts_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_quality_of_held_out_documents(spark):
    folder = f"{data_root()}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = quality.score_held_out(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.93


def test_writing_statistics(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a ", "b ", "cc ", "#| ", "\n", "\t", " "], k=n)) for n in (0, 5, 30, 80, 80, 300)] + [prose(1, 20) + "\n" + prose(1, 20)]

    def expected(text):
        words, windows = [w for w in re.split("[ \t-\r]+", text) if w], {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)

    stats = texts_of(spark, texts).select("doc_id", outliers.statistics(F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert [tuple(row.s) for row in stats] == [expected(text) for text in texts]


def test_outliers_leave_ordinary_documents(spark):
    rows = [(i, prose(i, 100), "en", "s") for i in range(300)] + [(1000 + i, " | ".join(prose(i, 100).split()), "en", "s") for i in range(20)]
    found = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {1000 + i for i in range(20)}


def test_small_sources_are_judged_by_their_own_style(spark):
    table = lambda seed: " | ".join(prose(seed, 100).split())
    rows = [(i, prose(i, 100), "en", "plain") for i in range(300)] + [(1000 + i, table(i), "en", "tables") for i in range(99)]
    rows += [(2000 + i, table(i), "en", "few tables") for i in range(5)] + [(3000 + i, prose(i, 100), "en", "few") for i in range(12)] + [(4000, table(1), "en", "few")]
    found = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {4000}


def test_every_prefix_of_a_period_is_within_one_block(spark):
    shares = {"a": 50, "b": 25, "c": 1, "d": 10, "e": 14}
    plan = mixing.period_plan(spark.createDataFrame(list(shares.items()), "stream string, share long")).orderBy("slot").collect()
    placed = Counter()
    for row in plan:
        placed[row.stream] += 1
        assert row.release <= row.slot < row.deadline
        assert all(abs(placed[s] - (row.slot + 1) * n / 100) < 1 for s, n in shares.items())


def test_every_source_has_its_own_target(spark):
    rows = [(200 * n + i, "x" * 99, f"s{n}") for n in range(150) for i in range(4)]
    placed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_chars=100).collect()
    seen = Counter()
    for row in sorted(placed, key=lambda r: r.slot):
        assert row.release <= row.slot < row.deadline
        seen[row.source] += 1
        assert seen[row.source] - 1 == row.slot // 150
    assert len(placed) == len({row.slot for row in placed}) == 600


def test_many_sources_take_turns_near_their_targets(spark):
    blocks = {f"s{n}": 40 if n < 3 else 10 if n < 40 else 4 for n in range(100)}
    names = [name for name, n in blocks.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "x" * 99, name) for i, name in enumerate(names)], "doc_id long, text string, source string")
    sizes = docs.groupBy(F.col("source").alias("stream")).agg(F.sum(F.lit(100)).alias("size"))
    lanes = {r.stream: r for r in mixing.tempered_lanes(sizes, alone=3).collect()}
    assert len({r.lane for r in lanes.values()}) == 5
    assert len({(r.lane, r.member) for r in lanes.values()}) == 100
    period = sum({r.lane: r.share for r in lanes.values()}.values())
    assert all(abs(lanes[name].share / lanes[name].members / period - n**0.5 / sum(n**0.5 for n in blocks.values())) < 0.001 for name, n in blocks.items())

    placed = sorted(mixing.mix(docs, block_chars=100, alone=3).collect(), key=lambda r: r.slot)
    assert len(placed) == len({r.slot for r in placed}) == len(names)
    seen = Counter()
    for row in placed:
        own = lanes[row.source]
        target = own.share / own.members / period
        assert row.release <= row.slot < row.deadline
        assert abs(seen[row.source] - row.slot * target) < (1 if own.members == 1 else 1.5)
        seen[row.source] += 1
        assert abs(seen[row.source] - (row.slot + 1) * target) < (1 if own.members == 1 else 1.5)


def test_official_creative_commons_names():
    names = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial"}
    names |= {"by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
    for label, name in [*names.items(), ("by-nc-nd", "Attribution-NoDerivs-NonCommercial"), ("by-nc", "Attribution Non-Commercial")]:
        assert licenses.scan(f"Creative Commons {name}")[5] == f"cc-{label}"
        for ending in ("4.0", "License 4.0", "4.0 International License"):
            assert licenses.scan(f"Creative Commons {name} {ending}")[5] == f"cc-{label}-4.0"


def test_license_phrases_and_suppression():
    found = licenses.scan("CC-BY. GNU Lesser General Public License, version 2.1; All\nrights reserved")
    assert found[:5] == (13, 3, 0, 10, "cc-by,gpl,reserved")
    assert "lgpl-2.1" in found[5] and "gpl-2," not in found[5].replace("lgpl-2", "")
    assert licenses.scan("plain words")[1:7] == (0, None, None, "", "", 0.0)


def test_personal_data_against_patterns():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def expected(text):
        spans = [("email", *m.span()) for m in email.finditer(text)]
        spans += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in card.finditer(text) if 13 <= len(digits(m)) <= 19 and personal.luhn(digits(m))]
        spans += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(digits(m)) <= 15]
        return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()

    rng = random.Random(2)
    for alphabet in ("12.+@a -", "1234567890. -", "+1 (2).-3x", "a@b.c+%@."):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert personal.scan(text)[4] == expected(text), text
    assert personal.luhn("4111111111111111") and not personal.luhn("4111111111111112")


def test_token_files_hold_every_id(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "Plain words, and more.", "“Quoted” İstanbul ΣΑΣ", "a \x01 b", "é ñ!! it's 12", prose(3, 3000)]
    tokens.write_tokens(texts_of(spark, texts), path, f"{tmp_path}/t", 2)
    start, tokenizer = 0, Tokenizer.from_file(path)
    for row, text in zip(tokens.read_tokens(spark.read.parquet(f"{tmp_path}/t")).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(3)
    for n in (1, rans.LANES - 1, rans.LANES + 1, 50_000):
        ids = (rng.zipf(1.3, n) % 49_000).astype("<u4")
        table = rans.Table.of(ids)
        assert (rans.decode(n, *rans.encode(ids, table), table) == ids).all()
    row = tokens.frame(0, 0, [1], [ids])
    row["blocks"][0]["crc32"] = zlib.crc32(b"")
    try:
        tokens.decode_frame(row)
    except ValueError:
        return
    raise AssertionError("damage was not noticed")


def test_items_are_found_as_by_comparing_all_shingles(spark):
    items = [prose(100 + i, n) for i, n in enumerate((1, 3, 5, 6, 12, 30, 59, 200))]
    docs = [prose(i, 3000) for i in range(30)]
    for i, item in enumerate(items):
        words = docs[i].split()
        docs[i] = " ".join([*words[: 300 * i], item.upper() + "!", *words[300 * i :]])
    damaged = items[7].split()
    docs.append(" ".join(["other", *damaged[:100], "changed", *damaged[101:], "words"]))
    index = decontaminate.Index(items)
    expected = {(d, i) for d, text in enumerate(docs) for i, (size, own) in enumerate(index.shingles) if len(own & decontaminate.shingles(text, size)) >= 0.8 * len(own)}
    found = decontaminate.find_items(texts_of(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block_chars=400)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert {(i, i) for i in range(8)} | {(30, 7)} <= expected


def test_fingerprints_and_components(spark):
    text = prose(5, 40).upper()
    words = text.lower().split()
    votes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(38)]
    assert simhash.fingerprint(text) % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in votes) > 38)
    rng, prints = random.Random(4), []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            prints.append(value - (value >> 63 << 64))
            for bit in rng.sample(range(64), rng.randint(0, 3)):
                value ^= 1 << bit
    prints = sorted(set(prints))
    root = dict(zip(prints, prints, strict=True))
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) % 2**64).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in simhash.connected(simhash.links(spark.createDataFrame([(p,) for p in prints], "bits long"))).collect()}
    assert {p: found.get(p, p) for p in prints} == root


def test_every_document_shapes_the_secret_model(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("ordinary").alias("text"))
    samples = secrets.training_samples(docs)
    assert {r.sample: r["count"] for r in samples.where("not random").groupBy("sample").count().collect()} == {"ordinary": 30_000, "ordinaryOrdinary": 30_000}
    assert samples.where("random").count() == 6_000


def test_secret_model_counts_all_pairs_in_one_read(spark, tmp_path):
    """The credentials are made up for the test."""
    texts = ["ordinary words, ordinaryly_Said", "ordinary words", "ordinary words", "Token: a1B2c3D4 password=x and unrelated", "", None, "größenordnung \x00 identifier"]
    spark.createDataFrame([(i % 3 or None, text) for i, text in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    digests = [hashlib.sha256(str(i).encode()) for i in range(2000)]
    counts = {True: Counter(), False: Counter()}
    words = ["ordinary", "ordinaryly_Said", "ordinary", "ordinary", "enordnung", "identifier"]
    for random_, samples in {True: ["a1B2c3D4", "x", *(d.hexdigest() for d in digests), *(base64.b64encode(d.digest()).decode() for d in digests)], False: words + [w + w.capitalize() for w in words]}.items():
        counts[random_].update(pair for sample in samples for pair in zip(sample, sample[1:]))
    totals = {kind: Counter() for kind in counts}
    for kind, found in counts.items():
        for (first, _), n in found.items():
            totals[kind][first] += n
    share = lambda kind, a, b: (counts[kind][a, b] + 1) / (totals[kind][a] + 64)
    expected = [math.log(share(True, chr(a), chr(b))) - math.log(share(False, chr(a), chr(b))) for a in range(128) for b in range(128)]
    samples = secrets.training_samples(docs, counted=True)
    assert secrets.train(samples) == pytest.approx(expected)
    assert secrets.train(secrets.training_samples(docs)) == secrets.train(samples)
    assert samples._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_every_candidate_is_near_a_digit():
    rng = random.Random(3)
    found = [m[0] for _ in range(20_000) if (m := re.search(secrets.CANDIDATE, "".join(rng.choices("abcdEFGH+/_=-1 ", [9] * 8 + [3] * 5 + [4, 4], k=60))))]
    assert len(found) > 1000
    assert all(re.search(secrets.NEAR_DIGIT, token) for token in found)


def test_secrets_against_patterns_and_random_tokens(spark):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    others = [("access", re.compile("AKIA[A-Z0-9]+"), 16), ("hex", re.compile("[0-9a-f]+"), 32)]

    def expected(text):
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), n, m.end(), kind) for n, (kind, pattern, least) in enumerate(others, 1) for m in pattern.finditer(text) if len(m[0]) >= least]
        return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)).encode()).hexdigest()

    rng = random.Random(5)
    pieces = ["token", "Secret", "api_key", "passwd", " ", "=", ":", '"', "abcdefgh", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "\n", "."]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(1500)] + ["xK9fQ2zLm8RtV4bNw7Yc3 here", prose(1, 50)]
    long_words = lambda seed: re.sub(r"(\w+) (\w+) (\w+)", r"\1\2\3", prose(seed, 600))
    docs = texts_of(spark, texts + [long_words(i) for i in range(50)])
    found = secrets.scan_secrets(docs, secrets.train(secrets.training_samples(docs))).orderBy("doc_id").collect()[: len(texts)]
    assert [r.base_sha256 for r in found] == [expected(text) for text in texts]
    assert (found[-2].spans, found[-1].spans) == ("random:0:21", "")
