"""Personal data in texts, also where it is disguised.

Identifiers are found first in the text as it stands. Then transducers undo common
disguises (look-alike letters, digits spelled as words, "at" and "dot" for the signs)
while they keep, for every character they write, the place it came from; identifiers in
the plain text that results are mapped back to spans of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.spans import Span, beyond, digest, written

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def emails(text: str) -> Iterator[Span]:
    """Found from the at sign outwards, so a long run without one costs nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        if found := _DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield "email", start, found.end()
                free = found.end()
        at = text.find("@", max(at + 1, free))


def addresses(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.groups()]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            yield "ip", *m.span()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()


def phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()


_HAS_DIGIT = re.compile(r"[0-9]")


def identifiers(text: str) -> list[Span]:
    """Identifiers that stand in the text as such, by kind and then start."""
    found = list(emails(text))
    if _HAS_DIGIT.search(text):
        found += [*addresses(text), *cards(text), *phones(text)]
    return found


# Letters of other scripts that look like Latin ones, and the Latin ones in the same order.
LOOK_ALIKES = "аеорсухіјѕԁһԛԝАВЕКМНОРСТУХЅІЈαοινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LOOKED_LIKE = "aeopcyxijsdhqwABEKMHOPCTYXSIJaoivpABEZHIKMNOPTYX"

# Digits zero to nine as words in English, German, French and Spanish.
DIGIT_WORDS = ("zero null cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
               "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis",
               "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve")


class PlainCharacters(dict):
    """For ``str.translate``: one plain character for each look-alike, digit of another
    script, full-width or styled character, odd dash and odd space."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        if (digit := unicodedata.decimal(char, None)) is not None:
            self[code] = ord("0") + digit
        elif code > 0x24F and len(plain) == 1 and plain.isascii():
            self[code] = ord(plain)
        else:
            self[code] = ord({"Pd": "-", "Zs": " "}.get(unicodedata.category(char), char))
        return self[code]


_PLAIN = PlainCharacters(str.maketrans(LOOK_ALIKES, LOOKED_LIKE))
_UNUSUAL = re.compile("[^\x00-\x9f\xa1-\xac\xae-ɏ]")

_WRITTEN_AS = {word: str(n) for n, words in enumerate(DIGIT_WORDS) for word in words.split()}
_WRITTEN_AS |= {"dot": ".", "plus": "+"}
_NUMBER_WORD = "|".join(sorted(_WRITTEN_AS, key=len, reverse=True))
_DIGIT_WORD = "|".join(sorted(_WRITTEN_AS.keys() - {"dot", "plus"}, key=len, reverse=True))
_BRACKETED = r"\s?[\[({<]\s?(?:%s)\s?[\])}>]\s?"
_DOT = rf"{_BRACKETED % '(?:dot|[.])'}|(?<=\w) dot (?=\w)"
# Number words that end in a digit; beside digits or a plus sign, one is enough. Alone after
# digits, "one" and "un" go with the words that follow.
_NUMBER = rf"(?:(?:{_NUMBER_WORD})[ -])*(?:{_DIGIT_WORD})\b"
_ARTICLE = rf"(?:one|un)\b(?![ .-]\(?(?:[0-9]|(?:{_NUMBER_WORD})\b))"
_BESIDE_DIGITS = (rf"(?:(?<=\+)|(?<=[0-9+)][ .-])(?!{_ARTICLE})|(?<=[0-9] dot )){_NUMBER}"
                  rf"|\b{_NUMBER}(?=(?: dot |[ .-]\(?)[0-9])|\bplus (?=[0-9])")
# A host whose last label can end a domain: in one case, and not the ending of a file's name.
_HOST = (r"(?!www\.)(?:[\w-]+\.)+(?!(?:html?|php|txt|json|xml|ya?ml|js|css|csv|log|pdf|docx?|xlsx?"
         r"|jpe?g|png|gif|java|cpp|exe|dll)\b)(?-i:[a-z]{2,}|[A-Z]{2,})(?![\w/-])")
# Each group names the plain text it stands for; number words are rewritten one by one.
_DISGUISE = re.compile(
    rf"(?P<hidden>[\xad​-‍⁠﻿]+)"
    rf"|(?P<number>\b(?:{_NUMBER_WORD})(?:[ -](?:{_NUMBER_WORD})){{2,}}[ -](?:{_DIGIT_WORD})\b|{_BESIDE_DIGITS})"
    rf"|(?P<at>{_BRACKETED % '(?:at|@)'}|(?<=\w) at (?=[\w.-]+(?:{_DOT})))"
    rf"|(?P<maybe>(?<=\w) at (?={_HOST}))"
    rf"|(?P<dot>{_DOT})", re.IGNORECASE)
# "at" before an ordinary host is an address after a name that is no plain word, or after a
# word about mail; "read more at" a site is none.
_MAILBOX = re.compile(r"(?=[\w.+-]*[^\W\d_])[\w+-]+[\d._+-][\w.+-]*$|\b(?:e-?mail|mail|write|contact|reach|send"
                      r"|address|schreib|correo|courriel)\w*\b[^.!?\n]{0,30}\b[\w+-]+$", re.IGNORECASE)
_SIGN_CUE = re.compile(r"[\[({<]\s?(?:[aA][tT]|[dD][oO][tT]|[@.])\s?[\])}>]")
_AT_CUE = re.compile(r" at [\w-]+\.\w")
_NUMBER_CUE = re.compile(rf"[0-9+)][ .-]?(?:{_NUMBER_WORD})\b")
# Starts at digits, which are rare, and looks back from them for a number word.
_AFTER_WORD = re.compile(r"[0-9](?:(?<=[^\W\d_][ .-][0-9])|(?<=[^\W\d_][ .-]\([0-9]))")
_ENDS_IN_NUMBER = re.compile(rf"\b(?:{_NUMBER_WORD})[ .-]\(?$")
_WORD = re.compile(r"[^ -]+")


def may_be_disguised(text: str) -> bool:
    """A cheap test that every text with a disguise passes."""
    low = text.lower()
    if (" dot " in low or _AT_CUE.search(low) or _SIGN_CUE.search(text)
            or not text.isascii() and _UNUSUAL.search(text)):
        return True
    if _NUMBER_CUE.search(low) or any(
            _ENDS_IN_NUMBER.search(low, max(0, m.start() - 10), m.start())
            for m in _AFTER_WORD.finditer(low)):
        return True
    words = low.replace("-", " ").split(" ")
    return b"\1\1\1\1" in bytes(map(_WRITTEN_AS.__contains__, words))


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises, and its segments with the places they came from.

    A segment is ``(start, source_start, source_end, copied)``; copied ones keep their
    length, others stand for their source as a whole.
    """
    text = text.translate(_PLAIN)
    parts: list[str] = []
    segments: list[tuple[int, int, int, bool]] = []
    length = done = 0

    def write(part: str, start: int, end: int, copied: bool) -> None:
        nonlocal length
        if part:
            segments.append((length, start, end, copied))
            parts.append(part)
            length += len(part)

    for m in _DISGUISE.finditer(text):
        if m.lastgroup == "maybe" and not _MAILBOX.search(text[max(0, m.start() - 80):m.start()]):
            continue
        write(text[done:m.start()], done, m.start(), True)
        if m.lastgroup == "number":
            for word in _WORD.finditer(text, *m.span()):
                write(_WRITTEN_AS[word[0].lower()], *word.span(), False)
        elif m.lastgroup != "hidden":
            write({"at": "@", "maybe": "@", "dot": "."}[m.lastgroup], *m.span(), False)
        done = m.end()
    write(text[done:], done, len(text), True)
    return "".join(parts), segments


def disguised_identifiers(text: str) -> list[Span]:
    """Identifiers of the undisguised text, as spans of the text itself."""
    if not may_be_disguised(text):
        return []
    plain, segments = undisguised(text)
    starts = [segment[0] for segment in segments]

    def source(place: int) -> tuple[int, int]:
        begin, start, end, copied = segments[bisect_right(starts, place) - 1]
        return (start + place - begin, start + place - begin + 1) if copied else (start, end)

    return [(kind, source(start)[0], source(end - 1)[1]) for kind, start, end in identifiers(plain)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text, one row per document.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` describe the identifiers that
    stand in the text as such, ``n_disguised`` those found only without disguises, and
    ``spans`` all of them as ``kind:start:end``. Where a disguise leaves a part of an
    identifier that is one itself, both are listed. A null text counts as empty; only
    ``doc_id`` and ``text`` are read.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch["text"]:
                text = value.as_py() or ""
                base = identifiers(text)
                more = beyond(disguised_identifiers(text), base)
                every = sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))
                out.append([sum(s[0] == kind for s in base) for kind in KINDS]
                           + [len(more), digest(base), written(every)])
            columns = list(zip(*out)) if out else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:5]),
                 *(pa.array(c, pa.string()) for c in columns[5:])],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "n_disguised",
                       "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        find, f"doc_id long, {counts}, n_disguised long, base_sha256 string, spans string")
