"""Secrets in texts: known shapes, and strings that look random where secrets are kept.

Whether a string is random is measured by compression. zstandard is primed with common
identifiers and the text around the candidate; what the candidate adds to the compressed
size, against what a random string in its place adds, is its novelty. Words and code add
little, keys and tokens as much as the random string, also among others of their like.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.spans import Span, clear_of, digest, outside, written

KINDS = ("assign", "access", "hex", "novel")

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

# Words near which credentials are written, and strings long enough to be one.
SENSITIVE = re.compile(r"password|passwd|pwd|secret|token|api.?key|access.?key|private.?key"
                       r"|credential|bearer|authorization|AKIA", re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Identifiers and words that source code, configuration and logs are full of.
IDENTIFIERS = (
    "public static void private protected function return import from class self this "
    "string integer boolean object array value values index length length_of_list default "
    "config configuration settings environment variable parameter argument request response "
    "server client connection database username password passwd secret token api_key apikey "
    "access_key private_key credential credentials authorization bearer certificate "
    "example placeholder changeme your_password_here your_api_key_here xxxxxxxxxxxxxxxx "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ https://www.example.com/")


def known_shapes(text: str) -> list[Span]:
    """Assignments, access keys and hexadecimal strings, by start and then kind."""
    low = text.lower()
    found: list[Span] = []
    if any(word in low for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)


def random_like(candidate: str) -> str:
    """A fixed random string as long as the candidate, of the same classes of characters."""
    used = set(candidate)
    letters = used - set(string.digits)
    if letters <= set("abcdef") or letters <= set("ABCDEF"):
        alphabet = string.digits + ("abcdef" if letters & set("abcdef") else "ABCDEF" if letters else "")
    else:
        alphabet = "".join(c for c in _CLASSES if used & set(c)) + "".join(sorted(used & set("+/_=-")))
    return "".join(random.Random(7).choices(alphabet, k=len(candidate)))


class NoveltyMeter:
    """Compressed bytes that a string adds to its surroundings, against a random string's."""

    def __init__(self, identifiers: str):
        import zstandard

        prior = zstandard.ZstdCompressionDict(
            identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=prior)

    def novelty(self, before: str, candidate: str, after: str) -> float:
        # A secret that is repeated nearby is as much of one.
        around = f"{after}\n{before}".replace(candidate, "").encode()
        alone = len(self.compressor.compress(around))
        own, chance = (len(self.compressor.compress(around + text.encode())) - alone
                       for text in (candidate, random_like(candidate)))
        return own / max(1, min(chance, len(candidate)))


def strings_near_sensitive_words(text: str, reach: int) -> list[tuple[int, int]]:
    """Long strings of the blocks that come within ``reach`` characters of a sensitive word.

    Strings with no more than ``reach`` characters between them are one block. A string with
    a sensitive word inside is also listed from that word on, and from behind it.
    """
    words = [m.span() for m in SENSITIVE.finditer(text)]
    if not words:
        return []
    found: list[tuple[int, int]] = []
    block: list[tuple[int, int]] = []
    near, at = False, 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        if block and start - block[-1][1] > reach:
            found += block if near else []
            block, near = [], False
        block.append((start, end))
        while at < len(words) and words[at][1] + reach < start:
            at += 1
        near = near or at < len(words) and words[at][0] - reach <= end
        inside = at
        while inside < len(words) and words[inside][0] < end:
            for part in words[inside]:
                while part < end and text[part] in "=_-":
                    part += 1
                if part > start and end - part >= 16:
                    found.append((part, end))
            inside += 1
    return found + (block if near else [])


def novel_strings(text: str, meter: NoveltyMeter, taken: list[Span], least: float,
                  reach: int) -> list[Span]:
    """Incompressible strings near sensitive words, and in one block with such strings."""
    free = clear_of(strings_near_sensitive_words(text, reach), taken)
    return outside([("novel", start, end) for start, end in free
                    if meter.novelty(text[max(0, start - 500):start], text[start:end],
                                     text[end:end + 500]) >= least], [])


def find_credentials(docs: DataFrame, identifiers: str = IDENTIFIERS, least: float = 0.9,
                     reach: int = 80) -> DataFrame:
    """Secrets of every whole text, one row per document.

    ``n_assign, n_access, n_hex`` and ``base_sha256`` describe the known shapes, ``n_novel``
    the strings reported for their novelty alone (at least ``least`` of a random string's), and
    ``spans`` all of them as ``kind:start:end``. A null text counts as empty; only
    ``doc_id`` and ``text`` are read.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(identifiers)
        for batch in batches:
            out = []
            for value in batch["text"]:
                text = value.as_py() or ""
                base = known_shapes(text)
                more = novel_strings(text, meter, base, least, reach)
                every = sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))
                out.append([*(sum(s[0] == kind for s in every) for kind in KINDS),
                            digest(base), written(every)])
            columns = list(zip(*out)) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:4]),
                 *(pa.array(c, pa.string()) for c in columns[4:])],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        find, f"doc_id long, {counts}, base_sha256 string, spans string")
