"""Exact de-duplication of texts with a two-pass Bloom filter, in DataFrame functions only.

The first pass counts how many texts hash to each cell of a bit table and keeps
the cells hit more than once. The second pass looks every text up in that filter: a text
in a cell of its own is certainly unique and passes straight through, only the others are
grouped by their digest. A false alarm costs a row in that shuffle, never a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root

# Cells per text, and the most there are: the filter of those takes some 200 MB in a task.
_CELLS_PER_TEXT, _MOST_CELLS = 16, 2**28
# Runs of white space that are not one space already; the others need no replacement.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def repeated_cells(digests: DataFrame, cells: int) -> DataFrame:
    """The filter's 64-bit words (``word``, ``bits``): cells that two or more rows hit.

    At most ``cells / 64`` rows, whatever the input.
    """
    return (digests.groupBy("cell").count().filter("count > 1")
            .groupBy(F.expr("cell div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")))


def exact_copies(docs: DataFrame, cells: int | None = None) -> DataFrame:
    """For each document, the one that stays of all with the same text.

    Texts are equal when they are identical after :func:`single_spaced`. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row. The row with
    the smallest id stays; rows that repeat an id are one document and share its verdict. A
    row without an id stays only if no equal text has one. An empty table gives no rows;
    other columns of ``docs`` are not read. ``cells`` is the size of the broadcast filter, by
    default 16 per text up to 2**28; with more texts than cells, more rows
    are grouped by digest, with the same result.
    """
    shared_root(docs.sparkSession)
    digests = docs.select("doc_id", F.sha2(single_spaced(F.col("text")), 256).alias("text_sha256"))
    digests = digests.checkpoint()
    rows = digests.count()
    cells = cells or min(_MOST_CELLS, max(64, _CELLS_PER_TEXT * rows))
    digests = digests.withColumn("cell", F.pmod(F.xxhash64("text_sha256"), F.lit(cells)))
    repeated = repeated_cells(digests, cells).withColumnRenamed("word", "_word")
    tested = digests.join(F.broadcast(repeated), F.expr("cell div 64 = _word"), "left").select(
        "doc_id", "text_sha256",
        F.expr("coalesce(getbit(bits, cast(cell % 64 as int)) = 1, false)").alias("suspect"))
    unique = tested.filter("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    suspects = tested.filter("suspect").select("doc_id", "text_sha256")
    groups = suspects.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    # Groups with over a thousandth of all rows, so at most a thousand, are sent to every task:
    # their members need no shuffle.
    large = F.col("group_size") * 1000 > rows
    tested = suspects.join(F.broadcast(groups.filter(large)), "text_sha256", "left")
    others = tested.filter("group_size is null").select("doc_id", "text_sha256").join(
        groups.filter(~large), "text_sha256")
    grouped = tested.filter("group_size is not null").select(*unique.columns).union(others.select(*unique.columns))
    return unique.union(grouped).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
        "text_sha256")
