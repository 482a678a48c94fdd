"""Choosing documents that look like a target collection, by importance resampling.

Texts are compared as bags of word n-grams hashed to buckets. A bucket's gain is the log of
how much more common it is in the target than in the corpus, and a document's weight the mean
gain of its n-grams. Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement, in proportion to their importance.

n-grams are found by overlapped matching: with words parted by single spaces, one pattern per
length matches at every word, so each n-gram is a span of the text that goes to the checksum
as it stands.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import utf8_texts
from tidemark.session import shared_root

# A-Z become lower case; ASCII characters that are no letters or digits part words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class GramScanner:
    """Hashes the runs of 1 to ``longest`` words of a text to ``buckets`` buckets."""

    def __init__(self, longest: int, buckets: int):
        import regex

        self.spaces = regex.compile(b"  +")
        self.patterns = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % n) for n in range(longest)]
        self.buckets = buckets

    def scan(self, text: bytes) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of each n-gram."""
        plain = self.spaces.sub(b" ", text.translate(_PLAIN)).strip(b" ")
        sums = [zlib.crc32(plain[start:end]) for pattern in self.patterns for start, end in (
            found.span() for found in pattern.finditer(plain, overlapped=True))]
        words = plain.count(b" ") + 1 if plain else 0
        return words, (np.array(sums, np.uint32) % self.buckets).astype(np.int32)


def gram_buckets(texts: DataFrame, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """``doc_id, n_words, grams`` of every whole text; ``grams`` holds a 32-bit bucket per n-gram.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case. Null
    texts have none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = GramScanner(longest, buckets)
        for batch in batches:
            found = [scanner.scan(text or b"") for text in utf8_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([words for words, _ in found], pa.int64()),
                 pa.array([grams.tobytes() for _, grams in found], pa.binary())],
                names=["doc_id", "n_words", "grams"])

    return texts.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_words long, grams binary")


def bucket_counts(grams: DataFrame, buckets: int) -> list[int]:
    """How many n-grams of all rows fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch["grams"]:
                total += np.bincount(np.frombuffer(own.as_buffer(), np.int32), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = [0] * buckets
    for row in grams.select("grams").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket, 1000 times the log of its share of the target over that of the corpus.

    Every bucket counts once more than it was seen, so none is impossible. Rounded down.
    """
    all_s, all_t, n = sum(corpus), sum(target), len(corpus)
    return [math.floor(1000 * math.log((t + 1) * (all_s + n) / ((s + 1) * (all_t + n))))
            for s, t in zip(corpus, target)]


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, fixed by the id and the seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``position`` from 1 in the given order of the whole table.

    The rows are sorted in ranges; only the size of each range is gathered.
    """
    shared_root(rows.sparkSession)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).count().collect()
    before, starts = 0, []
    for number, size in sorted(map(tuple, sizes)):
        starts.append((number, before))
        before += size
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        "position", F.col("_before") + F.col("_at") - F.shiftleft("_part", 33) + 1).drop(
        "_part", "_before", "_at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, those like ``target`` first.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` of every document: its number
    of n-grams, their floored mean gain (0 without any), the weight plus noise, and its place
    among those drawn, null for the others. Equal scores go by the smaller id. Null texts have
    no words; rows that repeat an id are drawn one by one. Only ``doc_id`` and ``text`` of the
    documents and ``text`` of the target are read; an empty target favours rare n-grams.
    """
    shared_root(docs.sparkSession)
    grams = gram_buckets(docs.select(F.col("doc_id").cast("long"), "text"), longest, buckets).checkpoint()
    wanted = gram_buckets(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), longest, buckets)
    gain = np.array(gains(bucket_counts(grams, buckets), bucket_counts(wanted, buckets)), np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [gain[np.frombuffer(g.as_buffer(), np.int32)] for g in batch["grams"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array([len(g) for g in own], pa.int64()),
                 pa.array([int(g.sum()) // max(1, len(g)) for g in own], pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    scored = grams.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    able = F.col("n_words") >= least_words
    placed = numbered(scored, (~able).asc(), F.col("score").desc(), F.col("doc_id").asc())
    drawn = percent * placed.filter(able).count() // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
