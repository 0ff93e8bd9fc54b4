"""Personal data in texts, also where it is disguised, with exact source positions.

Emails, IP addresses, card numbers and phone numbers are found as written.  Then a text
passes two transducers that undo disguises and remember where each character came from:
one replaces look-alike letters and digits by plain ones, the other replaces spelled
digits and words for "at" and "dot" (English, German, French and Spanish) and drops
characters without width.  What the same detectors find in the result is
mapped back to the characters of the source and added.

Positions count code points from 0, ends exclusive.  Each step is linear in the text's
length.  A null text has no personal data, like an empty one.  Other columns and repeated
rows do not matter, an input column named like the added one is replaced, and an empty
table gives an empty table.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters that look like Latin ones, each above its double.
LOOKALIKES = str.maketrans(
    "авсеԁһіјӏорԛѕԝхуАВСЕНІЈКМОРЅТХУαοινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abcedhijlopqswxyABCEHIJKMOPSTXYaoivpABEZHIKMNOPTYX",
)
#: Full-width forms stand at a fixed distance from ASCII.
LOOKALIKES |= {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
#: Digits of all other scripts, also mathematical ones, and other full stops.
LOOKALIKES |= {code: ord("0") + unicodedata.decimal(chr(code)) for code in range(0x80, 0x20000) if unicodedata.category(chr(code)) == "Nd"}
LOOKALIKES |= dict.fromkeys(map(ord, "\u2024\u3002\uff61"), ord("."))
#: Characters without a width, which can stand anywhere.
UNSEEN = "\u00ad\u200b-\u200d\u2060\ufeff"
#: A class of letters is searched fast only if it stays within the first 65,536 code points.
ODD_LETTER = re.compile(f"[{UNSEEN}" + "".join(chr(code) for code in LOOKALIKES if code < 1 << 16) + "]")
RARE_LETTER = re.compile("[\U00010000-\U0001ffff]")

#: Spelled digits in English, German, French and Spanish.
DIGITS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
} | {"oh": "0"}
#: All of them, grouped by their first letter so that most words are passed over at once.
_DIGIT = "(?:" + "|".join(
    f"{first}(?:{'|'.join(sorted((w[1:] for w in words), reverse=True))})" for first, words in groupby(sorted(DIGITS), lambda w: w[0])
) + ")"
_AT, _POINT, _PLUS = "(?:at|arroba|arobase|ät)", "(?:dot|punkt|point|punto)", "(?:plus|más)"
#: White space is only matched from its first character on, so a long run of it is read once.
_MAYBE_SPACE, _SPACE = r"(?:(?<!\s)\s++)?", r"(?<!\s)\s++"
_DOT = rf"(?:{_MAYBE_SPACE}[\[({{]\s*+(?:{_POINT}|\.)\s*+[\])}}]\s*+|{_SPACE}{_POINT}\s++)"
#: Disguises: a bracketed or spelled "at" (a plain one only before a spelled "dot"), a "dot", spelled digits in a row, and characters without width.
#: No address ends in a single letter, so a "dot" before one counts only if the address goes on after it.
DISGUISE = re.compile(
    rf"(?i)(?!(?<=\s)\s)(?:(?P<at>{_MAYBE_SPACE}[\[({{]\s*+(?:{_AT}|@)\s*+[\])}}]\s*+|{_SPACE}{_AT}\s++(?=[a-z0-9-]++{_DOT}))"
    rf"|(?P<dot>{_DOT})(?=[0-9]|[a-z](?:[a-z0-9-]|(?:\.|{_DOT})[a-z0-9]))"
    rf"|(?P<plus>\b{_PLUS}\s++)(?=[0-9]|{_DIGIT}\b)"
    rf"|\b(?P<digit>{_DIGIT})\b(?=[\s.-]++(?:{_DIGIT}\b|[0-9]))"
    rf"|(?<=[\s.-])(?P<last>{_DIGIT})\b"
    rf"|[{UNSEEN}]+)"
)
#: What a text, in lower case, holds if ``DISGUISE`` can change its personal data; a spelled digit counts only beside another digit.
HINTS = tuple(map(re.compile, (
    rf"[\[({{]\s*+(?:{_AT}|@|{_POINT}|\.)\s*+[\])}}]",
    rf"{_POINT}\s",
    rf"{_PLUS}\s++(?:[0-9]|{_DIGIT}\b)",
    rf"\b{_DIGIT}[\s.-]++(?:{_DIGIT}\b|[0-9])",
    rf"[0-9][\s().-]++{_DIGIT}\b",
)))


def may_be_disguised(text: str) -> bool:
    """Whether the text holds anything that :func:`undisguise` changes and that can matter."""
    lower = text.lower()
    if any(hint.search(lower) for hint in HINTS):
        return True
    return not text.isascii() and bool(ODD_LETTER.search(text) or RARE_LETTER.search(text) and text.translate(LOOKALIKES) != text)


Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    start, at = 0, text.find("@")
    while at >= 0:
        before = text[start:at]
        n = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if n else None
        start = domain.end() if domain else at + 1
        if domain:
            yield "email", at - n, start
        at = text.find("@", start)


def detect(text: str) -> Iterator[Span]:
    """Personal data as written, by kind and then by position."""
    yield from _emails(text)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := NO_DIGITS.sub("", m[0])) <= 19 and _passes_luhn(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(NO_DIGITS.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end()


class Plain(NamedTuple):
    """A text in plain writing, with the places where it shifts against its source.

    From position ``at[i]`` on, up to the next place, a character comes from its own
    position plus ``shift[i]``.  ``words`` holds each ``i`` whose character stands for a word.
    """

    text: str
    at: list[int]
    shift: list[int]
    words: set[int]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Where a span comes from.  A replaced word ends where the characters after it begin."""
        last = bisect_right(self.at, end - 1) - 1
        return start + self.shift[bisect_right(self.at, start) - 1], end + self.shift[last + (last in self.words)]


def undisguise(text: str) -> Plain:
    """The text with look-alikes, spelled digits and words for "at", "dot" and "plus" undone."""
    plain = text.translate(LOOKALIKES)
    out, at, shift, words, length, end = [], [0], [0], set(), 0, 0
    for m in DISGUISE.finditer(plain):
        word = m["digit"] or m["last"]
        new = "@" if m["at"] else "." if m["dot"] else "+" if m["plus"] else DIGITS[word.lower()] if word else ""
        out += plain[end : m.start()], new
        length += m.start() - end
        if new:
            words.add(len(at))
            at.append(length)
            shift.append(m.start() - length)
            length += 1
        at.append(length)
        shift.append(m.end() - length)
        end = m.end()
    return Plain("".join([*out, plain[end:]]), at, shift, words)


def find_personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, disguised)`` by kind and start."""
    text = text or ""
    found = [(*span, False) for span in detect(text)]
    if may_be_disguised(text):
        plain = undisguise(text)
        written: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
        for kind, start, end, _ in found:
            written[kind].append((start, end))
        for kind, start, end in detect(plain.text):
            start, end = plain.source(start, end)
            spans = written[kind]
            k = bisect_right(spans, (end,)) - 1
            if k >= 0 and spans[k][1] > start:  # partly found as written: add it only if it is the same word
                more = text[start : max(start, spans[k][0])] + text[spans[k][1] : end]
                if not more or re.search(r"\s", more):
                    continue
            found.append((kind, start, end, True))
        found.sort(key=lambda span: (KINDS.index(span[0]), *span[1:]))
    return found


def mark_personal_data(docs: DataFrame, text: str = "text", found: str = "personal_data") -> DataFrame:
    """``docs`` with the spans of personal data in the array column ``found``."""
    names = ("kind", "start", "end", "disguised")

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,disguised:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, span)) for span in find_personal_data(text)] for text in texts])

    return docs.withColumn(found, find(docs[text]))
