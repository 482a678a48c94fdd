"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter trigram is the product of its
letters' vectors, each rotated by its place; a text is the sum of its trigrams, and a
language the sum of its labelled texts. The language whose profile has the largest cosine
with a text is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
UNKNOWN = "und"
_SLICE_CHARS = 500_000
_BOUND_AT_ONCE = 16_384


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and for each value its index among them."""
    if not len(values) or values.max() > 2**24:
        return np.unique(values, return_inverse=True)
    seen = np.flatnonzero(np.bincount(values))
    index = np.zeros(seen[-1] + 1, np.int64)
    index[seen] = np.arange(len(seen))
    return seen, index[values]


class TextEncoder:
    """Turns texts into vectors; keeps the letters' vectors it has made."""

    def __init__(self):
        self.is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        self.known: dict[int, np.ndarray] = {}

    def letter_vector(self, code: int) -> np.ndarray:
        """The fixed random vector of a code point; 0 stands for whatever is no letter."""
        if code not in self.known:
            self.known[code] = np.random.default_rng([7, code]).choice(
                np.array([-1, 1], np.int8), DIMENSIONS)
        return self.known[code]

    def vectors(self, texts: list[str]) -> np.ndarray:
        """One unit vector per text; zeros for a text without letters."""
        codes, owners = [], []
        for i, text in enumerate(texts):
            code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
            letter = self.is_letter.take(code)
            if letter.any():
                # Of several characters in a row that are no letters, one counts.
                used = np.concatenate([[True], letter[1:] | letter[:-1]])
                codes.append((code * letter)[used])
                owners.append(np.full(len(codes[-1]), i))
        if not codes:
            return np.zeros((len(texts), DIMENSIONS), np.float32)
        code, owner = np.concatenate(codes), np.concatenate(owners)
        letters, small = distinct(code)
        n = len(letters)
        grams, gram = distinct((small[:-2] * n + small[1:-1]) * n + small[2:])
        inside = owner[:-2] == owner[2:]
        owner, gram = owner[:-2][inside], gram[inside]
        own = np.stack([self.letter_vector(int(c)) for c in letters])
        sums = np.zeros((len(texts), DIMENSIONS), np.float32)
        # A script with thousands of letters has too many trigrams to bind all at once.
        for first in range(0, len(grams), _BOUND_AT_ONCE):
            some = grams[first:first + _BOUND_AT_ONCE]
            here = slice(None) if len(grams) == len(some) else (gram >= first) & (gram < first + len(some))
            counts = np.bincount(owner[here] * len(some) + gram[here] - first,
                                 minlength=len(texts) * len(some)).reshape(len(texts), -1)
            bound = (np.roll(own, 2, 1)[some // (n * n)] * np.roll(own, 1, 1)[some // n % n] * own[some % n])
            sums += counts.astype(np.float32) @ bound.astype(np.float32)
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """The batch's texts in runs of a bounded number of characters, with the first's row."""
    first, texts, chars = 0, [], 0
    for i, value in enumerate(batch["text"]):
        texts.append(value.as_py() or "")
        chars += len(texts[-1])
        if chars > _SLICE_CHARS or len(texts) == 256:
            yield first, texts
            first, texts, chars = i + 1, [], 0
    if texts:
        yield first, texts


def learn_profiles(docs: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """A unit vector per non-null ``lang`` from about ``per_language`` texts of each.

    The texts are chosen by a hash of their id. Languages without letters in any text have
    no profile.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    # One row per language, as many as there will be profiles.
    sizes = labelled.groupBy("lang").count().withColumnRenamed("count", "_n")
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) <= F.lit(float(per_language) * 2**40) / F.col("_n"))

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = TextEncoder(), {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, texts in _slices(batch):
                for lang, vector in zip(langs[first:], encoder.vectors(texts)):
                    total[lang] = total.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()),
             pa.array([v.tolist() for v in total.values()], pa.list_(pa.float32()))],
            names=["lang", "bundle"])

    profiles: dict[str, np.ndarray] = {}
    for row in chosen.select("text", "lang").mapInArrow(bundles, "lang string, bundle array<float>").collect():
        profiles[row.lang] = profiles.get(row.lang, 0) + np.array(row.bundle, np.float32)
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text: best language and its cosine.

    ``und`` with score 0 if the text is null or has no letter, or nothing was learned. A tie
    goes to the first language in alphabetical order. Only ``doc_id`` and ``text`` are read.
    """
    names = [*profiles, UNKNOWN]
    matrix = np.stack([*profiles.values(), np.zeros(DIMENSIONS, np.float32)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder()
        for batch in batches:
            best, score = [], []
            for _, texts in _slices(batch):
                vectors = encoder.vectors(texts)
                cosine = vectors @ matrix.T
                cosine[:, -1] = np.where(vectors.any(axis=1), -2, 2)
                best.append(cosine.argmax(axis=1))
                score.append(np.where(best[-1] == len(names) - 1, 0, cosine.max(axis=1)).clip(0, 1))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([names[i] for i in np.concatenate(best)]),
                     pa.array(np.concatenate(score).astype(np.float64))],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the quarter that training leaves out."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
