"""Order-sensitive fingerprints of texts (Order MinHash), in DataFrame functions only.

A fingerprint has up to ``BUCKETS`` components. The word k-mers of a text are dealt into
buckets by hash; in each bucket the two smallest occurrence-numbered k-mers (by hash, then
by occurrence) are retained in text order and hashed as a pair. Two texts agree in a
component when they share these k-mers in the same order, so the share of components they
agree in falls with their edit distance, also when only the order of passages differs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import edges_reached

BUCKETS = 64
# A word is a run without white space; longer ones count as several, so that texts written
# without spaces have k-mers too.
_WORDS = r"[^\x20\x09-\x0D]{1,24}"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column, k: int = 3) -> Column:
    """The components as a sorted array of bigint; empty for a text without words.

    A k-mer is packed with its place as ``hash * 2**31 + place``: the six highest bits of
    the 32-bit hash are its bucket, and sorting brings a k-mer's occurrences in order.
    """
    words = F.transform(F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0)), lambda w: F.xxhash64(w))

    def kmers(w: Column) -> Column:
        return F.sort_array(F.transform(w, lambda _, i: F.shiftleft(
            F.pmod(F.xxhash64(*(F.get(w, i + j) for j in range(k))), F.lit(2**32)), 31) + i))

    def retained(s: Column) -> Column:
        return F.filter(s, lambda x, i: (i < 2) | (_bucket(x) != _bucket(F.get(s, i - 2))))

    def pairs(r: Column) -> Column:
        first = F.transform(r, lambda x, i: F.when(
            (i == 0) | (_bucket(x) != _bucket(F.get(r, i - 1))), _pair(x, F.get(r, i + 1))))
        return F.array_compact(first)

    return F.coalesce(_let(words, lambda w: _let(kmers(w), lambda s: _let(retained(s), pairs))),
                      F.array().cast("array<bigint>"))


def _bucket(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 57)


def _pair(x: Column, following: Column) -> Column:
    """A hash of a bucket's retained k-mers in text order; ``following`` may be another's."""
    def kmer(packed):
        return F.shiftrightunsigned(packed, 31)

    def place(packed):
        return packed.bitwiseAND(F.lit(2**31 - 1))

    both = F.when(place(x) < place(following), F.xxhash64(kmer(x), kmer(following))).otherwise(
        F.xxhash64(kmer(following), kmer(x), F.lit(1)))
    single = F.xxhash64(kmer(x))
    return F.when(_bucket(x) == _bucket(following), both).otherwise(single)


def likeness(a: Column, b: Column) -> Column:
    """Share of agreeing components, 0 to 1; 1 for two texts without words."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def printed(components: Column) -> Column:
    """A fingerprint as text: a digest of its components."""
    return F.sha2(F.array_join(components.cast("array<string>"), ","), 256)


# The edges between ranges are part of the plan and their first ids go to the driver. A larger
# table has longer ranges, each still sorted in one task with spilling.
MOST_BLOCKS = 2**16


def in_id_blocks(docs: DataFrame, rows_per_block: int) -> DataFrame:
    """``docs`` with ``_block``: ranges of ``id`` of about ``rows_per_block`` rows each."""
    blocks = max(1, min(MOST_BLOCKS, math.ceil(docs.count() / rows_per_block)))
    if blocks == 1:
        return docs.withColumn("_block", F.lit(0))
    cuts = docs.approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)
    edges = sorted({int(c) for c in cuts})
    return docs.withColumn("_block", edges_reached(edges, F.col("id"), F.lit(0), F.lit(len(edges))))


def compare_with_edited(docs: DataFrame, rows_per_block: int = 1024) -> DataFrame:
    """Fingerprint every whole text and an edited one, and compare them.

    The edited text ends with the beginning of the next document's, in descending order of
    id (the last one's next is the first): as many code points as a third of the text. One
    row per document: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. A null text counts as empty; documents without an id come
    last, and those that share an id follow each other in the order of their texts.

    Texts are shuffled once, by ranges of ids; each range also gets a copy of the document
    that follows its last one.
    """
    docs = in_id_blocks(docs.select(
        F.col("doc_id").cast("long"), F.coalesce("doc_id", F.lit(-2**63)).cast("long").alias("id"),
        F.coalesce("text", F.lit("")).alias("text")), rows_per_block)
    # One row per block: its first document follows the last one of the block above.
    firsts = sorted(docs.groupBy("_block").agg(F.max("id").alias("id")).collect())
    if not firsts:
        follows = docs.filter("false")
    else:
        above = firsts[1:] + firsts[:1]
        ids = docs.sparkSession.createDataFrame(
            [(own.id, up._block) for own, up in zip(firsts, above)], "id long, _above int")
        follows = docs.join(F.broadcast(ids), "id").select(
            "doc_id", "id", "text", F.col("_above").alias("_block"))
    order = Window.partitionBy("_block").orderBy("copied", F.desc("id"), "text")
    rows = docs.withColumn("copied", F.lit(0)).unionByName(follows.withColumn("copied", F.lit(1)))
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - third),
        F.substring(F.coalesce(F.lead("text").over(order), F.lit("")), F.lit(1), third))
    own, other, following = F.col("_own"), F.col("_edited"), F.col("_next")
    return (rows.withColumn("edited", edited)
            .withColumns({"_own": fingerprint(F.col("text")), "_edited": fingerprint(F.col("edited")),
                          "edited_sha256": F.sha2("edited", 256)})
            .withColumn("_next", F.lead("_own").over(order)).filter("copied = 0")
            .select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "edited_sha256",
                    printed(own).alias("fingerprint"), printed(other).alias("edited_fingerprint"),
                    likeness(own, other).alias("near_edited"),
                    likeness(own, following).alias("near_next")))
