"""Personal data: patterns propose spans, checks confirm them, context adjusts the score.

Kinds: ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits that pass the
Luhn check), ``phone`` (international form, 9 to 15 digits), ``iban`` (mod-97 check)
and ``local_phone`` (a grouped number without country code, which counts only when a
word about telephones stands shortly before it). Positions are code points, the end
exclusive; spans of one kind never overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import text_batches

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
BASE_KINDS = KINDS[:4]

# Score of a confirmed span, and what a context word shortly before it adds.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.5  # kinds outside BASE_KINDS need this score

# Words that usually introduce a value of the kind, in lower case.
CONTEXT = {
    "email": re.compile(r"mail|contact|write|kontakt|correo|courriel"),
    "ip": re.compile(r"\bip\b|address|server|host"),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta|payment"),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|telefon|llam|appel"),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta"),
    "local_phone": re.compile(r"phone|\btel|call\b|mobile|fax|telefon"),
}

# Repetitions are possessive and start where a run starts, so that long runs of
# digits or letters are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[ -][0-9]{2,5}(?:[ -][0-9]{2,5}){1,3}(?![0-9.-])")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters count as 10 to 35 in the checksum of account numbers.
_LETTER_VALUES = {ord("A") + k: str(10 + k) for k in range(26)}
# Characters of an account number by its country code.
_IBAN_LENGTHS = {code: int(n) for n, codes in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK",
    "21": "CH HR LI LV", "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL",
    "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR", "27": "BI DJ FR GR IT MC MR SM",
    "28": "AL AZ BY CY DO GT HN HU LB NI PL SV", "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC",
    "32": "LC", "33": "RU"}.items() for code in codes.split()}


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """The checksum of international bank account numbers."""
    return int((iban[4:] + iban[:4]).translate(_LETTER_VALUES)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` is extended to the left over its local part and to the right over
    its domain, which finds the leftmost matches without trying every letter."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _EMAIL_LOCAL:
            start -= 1
        m = _EMAIL_DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
        done = m.end() if m else at + 1
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Words in capitals and numbers can follow an account number, or stand before it,
    and look like a part of it. So a candidate may end after each of its words: where
    its country's length is reached or, for other country codes, at the last end that
    passes the checksum. The search goes on behind a number found, else at the next word."""
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        while end > start:
            iban = text[start:end].replace(" ", "")
            if len(iban) < 15:
                end = start
            elif len(iban) == _IBAN_LENGTHS.get(iban[:2], len(iban)) and mod97(iban):
                yield start, end
                break
            else:
                end = max(start, text.rfind(" ", start, end))
        m = _IBAN.search(text, max(end, start + 1))


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for a, b in _emails(text):
            yield "email", a, b
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        # int() of very long parts is never needed: they exceed 255 unless padded by zeros.
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    for a, b in _ibans(text):
        yield "iban", a, b
    for m in _LOCAL_PHONE.finditer(text):
        if 7 <= len(_NOT_DIGIT.sub("", m[0])) <= 12:
            yield "local_phone", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Confirmed spans (kind, start, end, score) by kind as in ``KINDS``, then start.
    Base kinds always stay; the others need ``MIN_SCORE``, and one inside a base
    span is left out. A NULL text is empty."""
    out: list[tuple[str, int, int, float]] = []
    for kind, a, b in _proposed(text or ""):
        near = text[max(0, a - CONTEXT_CHARS):a].lower()
        score = min(1.0, SCORES[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near)))
        if kind in BASE_KINDS or score >= MIN_SCORE:
            out.append((kind, a, b, score))
    base = sorted((a, b) for kind, a, b, _ in out if kind in BASE_KINDS)
    if len(base) < len(out):
        out = [s for s in out if s[0] in BASE_KINDS or not any(a < s[2] and s[1] < b for a, b in base)]
    return out


def redact(text: str | None) -> str | None:
    """The text with every found span replaced by its kind in angle brackets;
    overlapping spans of different kinds become one replacement."""
    spans = sorted((a, b, kind) for kind, a, b, _ in find_spans(text))
    if not spans:
        return text
    out, done = [], 0
    for a, b, kind in spans:
        if a >= done:
            out += [text[done:a], f"<{kind}>"]
        done = max(done, b)
    return "".join(out) + text[done:]


def spans(text: Column, df: DataFrame) -> Column:
    """A column array<struct<kind, start, end, score>>: see ``find_spans``."""
    text_batches(df.sparkSession)

    @F.pandas_udf("array<struct<kind string, start bigint, end bigint, score double>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(names, s)) for s in find_spans(t)] for t in texts], dtype=object)

    return find.asNondeterministic()(text)


def redacted(text: Column, df: DataFrame) -> Column:
    """The texts of ``df`` without their personal data: see ``redact``."""
    text_batches(df.sparkSession)

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return replace.asNondeterministic()(text)


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
