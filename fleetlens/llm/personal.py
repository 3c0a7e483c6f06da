"""Personal data, found by expanding anchors.

One automaton finds every at-sign, plus sign, digit, URL scheme and account cue of a text in a single
pass. From each anchor a small parser finds the boundaries of what stands there and checks it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame

from fleetlens.llm.texts import map_texts

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "url", "account")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PARTS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"[^\s<>\"']+")
#: URLs that name a person: with credentials, or with a path to somebody's own page.
PERSON = re.compile(r"[^/\s]*@|[^/\s]+/(?:~|(?:user|users|profile|people|in|u)/)[\w.-]+")
ACCOUNT = re.compile(r"(?: ?(?:no|nr|number)\b\.?)? ?[:#=]? ?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])|[0-9](?:[ -]?[0-9]){7,17}(?![0-9]))")
#: Words in front of account numbers.
CUES = ("IBAN", "iban", "Iban", "account", "Account", "acct", "Acct", "Konto", "konto", "Kontonummer", "cuenta", "Cuenta", "compte", "Compte")

_ANCHORS = ahocorasick.Automaton()
for _word, _kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((str(d), "digit") for d in range(10)), *((cue, "cue") for cue in CUES)]:
    _ANCHORS.add_word(_word, _kind)
_ANCHORS.make_automaton()


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban(text: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


class _Finder:
    """Spans of one text. Each kind is read from left to right; what one reading took, valid or not, isn't read again."""

    def __init__(self, text: str) -> None:
        self.text, self.done = text, dict.fromkeys(KINDS, 0)
        self.spans: list[tuple[int, int, int]] = []

    def add(self, kind: str, start: int, end: int) -> None:
        self.spans.append((KINDS.index(kind), start, end))

    def at(self, end: int) -> None:
        start = end - 1
        while start > self.done["email"] and self.text[start - 1] in LOCAL:
            start -= 1
        if start < end - 1 and start >= self.done["email"] and (domain := DOMAIN.match(self.text, end)):
            self.done["email"] = domain.end()
            self.add("email", start, domain.end())

    def digit(self, end: int) -> None:
        if end > self.done["ip"]:
            chain = PARTS.match(self.text, end - 1)
            self.done["ip"], start, parts = chain.end(), chain.start(), chain.group().split(".")
            for n in range(0, len(parts) - 3, 4):
                address = parts[n : n + 4]
                size = sum(map(len, address)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in address):
                    self.add("ip", start, start + size)
                start += size + 1
        if end > self.done["card"]:
            run = DIGITS.match(self.text, end - 1)
            self.done["card"] = run.end()
            digits = run.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                self.add("card", *run.span())

    def plus(self, end: int) -> None:
        if (number := PHONE.match(self.text, end - 1)) and 9 <= sum(map(str.isdigit, number.group())) <= 15:
            self.add("phone", *number.span())

    def scheme(self, end: int) -> None:
        start = end - 3
        while start > self.done["url"] and self.text[start - 1].isalpha():
            start -= 1
        if start < end - 3 and (rest := ADDRESS.match(self.text, end)):
            self.done["url"] = rest.end()
            if PERSON.match(rest.group()):
                self.add("url", start, rest.end())

    def cue(self, end: int) -> None:
        number = ACCOUNT.match(self.text, end)
        if number and number.start(1) >= self.done["account"] and (number[1][0].isdigit() or iban(number[1])):
            self.done["account"] = number.end(1)
            self.add("account", *number.span(1))


def scan(text: str) -> tuple:
    """Counts of the base kinds, the digest of their spans, and all spans."""
    finder = _Finder(text)
    parsers: dict[str, Callable[[int], None]] = {name: getattr(finder, name) for name in ("at", "digit", "plus", "scheme", "cue")}
    for last, kind in _ANCHORS.iter(text):
        parsers[kind](last + 1)
    spans = sorted(finder.spans)
    write = lambda some: ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in some)
    base = [span for span in spans if span[0] < len(BASE)]
    counts = [sum(kind == n for kind, _, _ in base) for n in range(len(BASE))]
    return *counts, hashlib.sha256(write(base).encode()).hexdigest(), write(spans)


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text.

    Counts of e-mail addresses, IP addresses, card and phone numbers; ``base_sha256`` of their spans;
    and ``spans`` with personal URLs and account numbers as well, each as kind:start:end in
    characters, ordered by kind and start. Null texts are empty.
    """
    columns = {**{f"n_{kind}": "long" for kind in BASE}, "base_sha256": "string", "spans": "string"}
    return map_texts(docs, lambda texts: [scan(text) for text in texts], columns)
