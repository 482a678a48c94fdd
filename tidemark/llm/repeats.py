"""Removing passages that occur earlier in the corpus.

A window is a run of words. Two copies of a window contain the same word runs, so they also
agree in the smallest hash among them, their *anchor*. A count-min sketch of the anchors
therefore never underestimates how often a window occurs:

1. every task counts the anchors it meets, and merging these partial sketches gives each
   anchor's count over the corpus;
2. only windows with a repeated anchor are grouped exactly, by a 96-bit hash, to find
   where each occurs first.

The sketch is a distributed table with a row per anchor, about an eighth as many as words,
so it grows with the input instead of filling up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, run_hashes, sliding, utf8_texts, word_hashes

ANCHOR_WORDS = 6


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and the anchor of each place that is one (with repeats)."""
    runs = run_hashes(words, min(ANCHOR_WORDS, window))
    width = window - min(ANCHOR_WORDS, window) + 1
    if len(runs) < width:
        return runs[:0], runs[:0]
    of_window = sliding(runs, width)
    # A place is an anchor if one of the windows around it has its hash as the smallest.
    edge = np.zeros(width - 1, np.uint64)
    largest = sliding(np.concatenate([edge, of_window, edge]), width, np.maximum)
    return of_window, runs[largest == runs]


def long_rows(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Equally long columns of 64-bit numbers as Arrow batches of moderate size."""
    for at in range(0, len(columns[0]), 100_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[at:at + 100_000].view(np.int64)) for c in columns], names=names)


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([*arrays, np.zeros(0, np.uint64)])


def _window_keys(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window, of 64 and 32 bits."""
    second = run_hashes(mix(words + np.uint64(1)), window)
    return run_hashes(words, window), second >> np.uint64(32)


def suspect_windows(words: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Start of every window whose anchor is among ``repeated``."""
    return np.flatnonzero(np.isin(anchors(words, window)[0], repeated))


def first_in_text(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Index of the first occurrence of each distinct pair, in ascending order."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else a == a
    return np.sort(order[new])


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word covered by a window whose words also start earlier.

    Earlier is in a document with a smaller id, or before in the same one. Windows are judged
    on the input, not on what is left. Returns ``doc_id, n_words, n_removed, kept_text``, one
    row per document; kept words are joined by single spaces. Null texts have no words. Ids
    are meant to be unique: rows that repeat one are taken for one document, and so are all
    rows without an id, which comes last. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("key"),
                       F.col("doc_id").cast("long"), "text")

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [anchors(word_hashes(t or b""), window)[1] for t in utf8_texts(batch["text"])]
            keys, counts = np.unique(_joined(places), return_counts=True)
            yield from long_rows(["anchor", "n"], keys, counts)

    def anchors_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(anchors(word_hashes(t or b""), window)[1])
                   for t in utf8_texts(batch["text"])]
            keys = np.repeat(batch["key"].to_numpy(), [len(a) for a in own])
            yield from long_rows(["anchor", "key"], _joined(own), keys)

    sketch = docs.select("text").mapInArrow(count_anchors, "anchor long, n long")
    repeated = sketch.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1").select("anchor")
    suspects = (docs.select("key", "text").mapInArrow(anchors_of_documents, "anchor long, key long")
                .join(repeated, "anchor", "left_semi")
                .groupBy("key").agg(F.collect_set("anchor").alias("anchors")))
    # Both passes below read the same shuffled texts.
    judged = docs.join(suspects.hint("shuffle_hash"), "key", "left")

    def candidates(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
        """Of each document its text, word hashes and the starts of suspect windows."""
        for text, found in zip(utf8_texts(batch["text"]), batch["anchors"]):
            words = starts = np.zeros(0, np.uint64)
            if found.is_valid:
                words = word_hashes(text)
                starts = suspect_windows(
                    words, found.values.to_numpy(zero_copy_only=False).view(np.uint64), window)
            yield text or b"", words, starts

    def first_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, (_, words, starts) in zip(batch["key"].to_numpy(), candidates(batch)):
                if len(starts):
                    a, b = (h[starts] for h in _window_keys(words, window))
                    first = first_in_text(a, b)
                    yield from long_rows(["a", "b", "key", "start"], a[first], b[first],
                                         np.full(len(first), key), starts[first])

    firsts = (judged.mapInArrow(first_windows, "a long, b long, key long, start long")
              .groupBy("a", "b").agg(F.min("key").alias("key"), F.min_by("start", "key").alias("start"))
              .groupBy("key").agg(F.collect_list("start").alias("firsts")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for (text, words, starts), firsts in zip(candidates(batch), batch["firsts"]):
                if firsts.is_valid:
                    starts = starts[~np.isin(starts, firsts.values.to_numpy(zero_copy_only=False))]
                kept = text.split()
                n = len(kept)
                if len(starts):
                    change = np.zeros(n + 1, np.int64)
                    change[starts] += 1
                    np.subtract.at(change, starts + window, 1)
                    kept = [kept[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((n, n - len(kept), b" ".join(kept)))
            columns = list(zip(*out)) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return judged.join(firsts.hint("shuffle_hash"), "key", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string")
