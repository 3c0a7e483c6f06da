"""License statements, found by ordered signature rules.

Each rule is a pattern over words. It runs only on texts that hold all its keywords. Where findings
overlap, one that lies within a finding of higher priority is dropped, so that "GNU Lesser General
Public License version 2.1" doesn't also count as some unnamed public license.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetlens.llm.texts import map_texts

#: Words are runs of ASCII letters and digits and of anything beyond ASCII, in UTF-8, with A-Z as a-z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP, _BEFORE, _AFTER = r"(?:[^0-9a-z\x80-\xff]+)", r"(?<![0-9a-z\x80-\xff])", r"(?![0-9a-z\x80-\xff])"


@dataclass(frozen=True)
class Rule:
    """``pattern`` has one blank between words, whatever stands there in the text; " ?" lets them be joined too. ``confidence`` is also the priority."""

    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    confidence: float
    base: bool = False


def rule(label: str, keywords: str, pattern: str, confidence: float, base: bool = False) -> Rule:
    spread = _BEFORE + pattern.replace(" ", _GAP) + _AFTER
    return Rule(label, frozenset(keywords.encode().split()), re.compile(spread.encode("latin-1")), confidence, base)


#: Phrases whose every place is reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licenses with versions: label, keywords and pattern of the full name, keyword and pattern of the short one, versions.
VERSIONED = [
    ("apache", "apache license", r"apache (?:software )?license", "apache", "apache", "1.0 1.1 2.0"),
    ("gpl", "general public license", r"(?:gnu )?general public license", "gpl", "(?:gnu )?gpl", "1 2 3"),
    ("lgpl", "general public license", r"(?:gnu )?(?:lesser|library) general public license", "lgpl", "(?:gnu )?lgpl", "2 2.1 3"),
    ("agpl", "affero public license", r"(?:gnu )?affero general public license", "agpl", "(?:gnu )?agpl", "1 3"),
    ("fdl", "free documentation license", r"(?:gnu )?free documentation license", "gfdl", "gfdl", "1.1 1.2 1.3"),
    ("mpl", "mozilla public license", r"mozilla public license", "mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse public license", r"eclipse public license", "epl", "epl", "1.0 2.0"),
    ("eupl", "european public", r"european union public licen[cs]e", "eupl", "eupl", "1.0 1.1 1.2"),
    ("cddl", "common development distribution", r"common development and distribution license", "cddl", "cddl", "1.0 1.1"),
    ("ofl", "open font license", r"(?:sil )?open font license", "ofl", "(?:sil )?ofl", "1.0 1.1"),
    ("afl", "academic free license", r"academic free license", "afl", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software license", r"open software license", "osl", "osl", "1.0 1.1 2.0 2.1 3.0"),
    ("artistic", "artistic license", r"(?:the )?artistic license", "artistic", "artistic", "1.0 2.0"),
    ("lppl", "latex project license", r"latex project public license", "lppl", "lppl", "1.0 1.1 1.2 1.3"),
    ("php", "php license", r"php license", "php", "php", "3.0 3.01"),
    ("cecill", "cecill", r"(?:licence )?cecill(?: free software license agreement)?", "cecill", "cecill", "1.0 1.1 2.0 2.1"),
    ("odbl", "open database license", r"open (?:data commons )?(?:open )?database license", "odbl", "odbl", "1.0"),
    ("odc-by", "data commons attribution", r"open data commons attribution license", "odc", "odc by", "1.0"),
    ("cpl", "common public license", r"common public license", "cpl", "cpl", "1.0"),
    ("upl", "universal permissive license", r"universal permissive license", "upl", "upl", "1.0"),
    ("bsl", "boost software license", r"boost software license", "bsl", "bsl", "1.0"),
    ("zpl", "zope public license", r"zope public license", "zpl", "zpl", "1.1 2.0 2.1"),
    ("python", "python license", r"python (?:software foundation )?license", "psf", "psf", "2.0"),
]

#: Creative Commons conditions: label, short and long wording. Each comes in the versions below.
CREATIVE_COMMONS = [
    ("by", "by", "attribution"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by-nd", "by nd", "attribution no ?deriv(?:ative)?s(?: works)?"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "by nc nd", "attribution (?:non ?commercial no ?deriv(?:ative)?s(?: works)?|no ?deriv(?:ative)?s non ?commercial)"),
]
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

#: Licenses and notices without versions: label, keywords, pattern, confidence.
NAMED = [
    ("mit", "mit license", r"mit license", 0.8),
    ("mit", "permission granted charge software", r"permission is hereby granted free of charge to any person obtaining a copy", 0.97),
    ("isc", "isc license", r"isc license", 0.8),
    ("isc", "permission modify distribute software", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee", 0.97),
    ("bsd", "bsd license", r"bsd(?: style)? license", 0.7),
    ("bsd-2-clause", "bsd clause", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)", 0.9),
    ("bsd-3-clause", "bsd clause", r"(?:bsd 3 clause|3 clause bsd|three clause bsd)", 0.9),
    ("bsd-4-clause", "bsd clause", r"(?:bsd 4 clause|4 clause bsd|four clause bsd)", 0.9),
    ("bsd", "redistribution source binary permitted", r"redistribution and use in source and binary forms with or without modification are permitted", 0.97),
    ("zlib", "zlib license", r"zlib(?: libpng)? license", 0.8),
    ("unlicense", "unlicense", r"(?:the )?unlicense", 0.7),
    ("unlicense", "free unencumbered domain", r"this is free and unencumbered software released into the public domain", 0.97),
    ("wtfpl", "wtfpl", r"wtfpl", 0.8),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", 0.9),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|to|into) the public domain", 0.7),
    ("proprietary", "confidential proprietary", r"(?:confidential and proprietary|proprietary and confidential)", 0.7),
    ("proprietary", "reproduction prohibited", r"(?:unauthori[sz]ed )?reproduction (?:\w+ ){0,4}prohibited", 0.6),
]


def signatures() -> list[Rule]:
    """All rules, those of the highest priority first; of equals, the longer pattern."""
    rules = [rule(label, phrase, phrase, 0.6, base=True) for phrase, label in PHRASES.items()]
    rules += [rule(*named) for named in NAMED]
    for label, words, name, short_word, short, versions in VERSIONED:
        rules.append(rule(label, words, name, 0.8))
        for version in versions.split():
            number, tag = version.replace(".", " "), f"{label}-{version}"
            ending = "" if "." in version else "(?: 0)?"
            rules.append(rule(tag, words, f"{name}(?: (?:version|v))? v?{number}{ending}(?: or (?:any )?later(?: version)?)?", 0.95))
            rules.append(rule(tag, short_word, f"{short}(?: (?:version|v))? {number}{ending}(?: (?:only|or later))?", 0.9))
            rules.append(rule(tag, f"{short_word}v{number.split()[0]}", f"{short}v{number}{ending}", 0.9))
    for label, short, long in CREATIVE_COMMONS:
        rules.append(rule(f"cc-{label}", f"cc {short}", f"cc {short}", 0.8))
        rules.append(rule(f"cc-{label}", "creative commons attribution", f"creative commons {long}", 0.8))
        for version in CREATIVE_COMMONS_VERSIONS.split():
            number = version.replace(".", " ")
            rules.append(rule(f"cc-{label}-{version}", f"cc {short}", f"cc {short} {number}", 0.9 + len(label) / 1000))
            rules.append(rule(f"cc-{label}-{version}", "creative commons attribution", f"creative commons {long}(?: {number}| (?:\\w+ )?licen[cs]e(?: version)? {number})", 0.95 + len(label) / 1000))
    return sorted(rules, key=lambda r: (-r.confidence, -len(r.pattern.pattern)))


RULES = signatures()
KEYWORDS = frozenset().union(*(r.keywords for r in RULES))


class Reach:
    """How far the findings reach that start at or before a word, in steps that grow with the logarithm of the text's length."""

    def __init__(self, words: int) -> None:
        self.ends = [0] * (words + 1)

    def add(self, word: int, end: int) -> None:
        word += 1
        while word < len(self.ends):
            self.ends[word] = max(self.ends[word], end)
            word += word & -word

    def until(self, word: int) -> int:
        word, end = word + 1, 0
        while word:
            end = max(end, self.ends[word])
            word &= word - 1
        return end


def scan(text: str) -> tuple:
    """Word count; number, first and last place of the base phrases; their labels; all labels; confidence of the best finding; all findings."""
    lowered = text.encode("utf-8", "replace").lower()
    words = WORD.findall(lowered)
    present = KEYWORDS.intersection(words)
    found = [(r, *m.span()) for r in RULES if r.keywords <= present for m in r.pattern.finditer(lowered)] if present else []
    if not found:
        return len(words), 0, None, None, "", "", 0.0, ""
    starts = [m.start() for m in WORD.finditer(lowered)]
    reach = Reach(len(starts))
    kept: list[tuple[Rule, int, int]] = []
    for r, start, end in found:  # those of the highest priority first
        word = bisect_left(starts, start)
        if r.base or reach.until(word) < end:
            kept.append((r, start, end))
            reach.add(word, end)
    base = [(r.label, bisect_left(starts, start)) for r, start, _ in kept if r.base]
    places = [place for _, place in base] or [None]
    join = lambda labels: ",".join(sorted(set(labels)))
    spans = ",".join(dict.fromkeys(f"{r.label}:{bisect_left(starts, a)}:{bisect_left(starts, b)}" for r, a, b in sorted(kept, key=lambda x: x[1:])))
    return len(words), len(base), min(places), max(places), join(label for label, _ in base), join(r.label for r, _, _ in kept), max(r.confidence for r, _, _ in kept), spans


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License findings of every whole text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the phrases of
    :data:`PHRASES`, ``labels``, ``score`` (0 without a finding) and ``findings`` (label, first word
    and the word after the last) about all rules. Null texts are empty.
    """
    columns = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string", "labels": "string", "score": "double", "findings": "string"}
    return map_texts(docs, lambda texts: [scan(text) for text in texts], columns)
