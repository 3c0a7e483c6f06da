"""Documents for the corpus tests. All texts, credentials and personal data in them are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "na", "pe", "ro", "su", "ti") for b in ("", "lan", "mor", "nes", "rit", "vos", "gal", "tum")]


def prose(seed: int, n: int) -> str:
    """``n`` invented words, the same for each seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pool string, bits string, listed_id int, size int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns named like the operators' own."""
    rows = [(i, prose(i, 60), "en", f"s{i % 3}", 1, "p", "b", i, 0) for i in range(40)]
    rows += [(50, "", "en", "s1", 0, None, None, None, None), (51, None, None, None, None, None, None, None, None), (52, " \n\t ", "en", "s1", 3, "p", "b", 1, 1)]
    rows += [(None, prose(99, 30), "en", "s1", 1, "p", "b", 1, 1), rows[0], rows[0], (53, prose(7, 60_000), "de", "s2", 1, "p", "b", 1, 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
