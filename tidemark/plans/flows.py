"""Type 2 histories from any named change feed, and from full copies where there is none."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scd2 import ChangeSpec, sequence_changes
from tidemark.operators.skew import SkewPolicy
from tidemark.sources.readers import named_table
from tidemark.sources.store import TableStore


def apply_change_flow(store: TableStore, source: str, target: str, *, keys: Sequence[str],
                      sequence: str, delete_when: str, leave_out: Sequence[str] = (),
                      skew: SkewPolicy | None = None) -> DataFrame:
    """Build the history of the catalog table or view ``source`` and publish it as ``target``.

    Every column of the feed is kept but those in ``leave_out``, so new ones appear by
    themselves. ``delete_when`` is a predicate over the feed's columns; where it is false or
    null the event is an upsert. Fails, and keeps the previous ``target``, on a null key or
    sequence and on events that share both but differ in any column.
    """
    feed = named_table(store.spark, source)
    kept = tuple(c for c in feed.columns if c not in (*keys, *leave_out))
    spec = ChangeSpec(keys=tuple(keys), sequence=sequence, delete_when=delete_when, columns=kept,
                      left_out=tuple(leave_out))
    changes = sequence_changes(feed, spec, skew)
    return store.replace(target, changes.history(), check=changes.check)


def history_from_snapshots(copies: DataFrame, numbers: Sequence[int], *, keys: Sequence[str],
                           columns: Sequence[str], snapshot: str = "snapshot",
                           start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """The history that full copies of a table, taken at ascending ``numbers``, give.

    ``copies`` has the rows of all copies, at most one per key in each, with the copy's number
    in ``snapshot``. A version is an unbroken run of copies that hold the key with equal
    ``columns``; it ends at the first copy without it and is open if the last one has it. A
    copy without any rows counts, so all numbers are stated. A key has as many rows as there
    are copies at most, which bounds the work of one task.
    """
    numbers = sorted(set(numbers))
    following = copies.sparkSession.createDataFrame(
        list(zip(numbers, [*numbers[1:], None])), f"{snapshot} bigint, _following bigint")
    placed = copies.select(*keys, *columns, F.col(snapshot).cast("bigint")).join(
        F.broadcast(following), snapshot)
    in_order = Window.partitionBy(*keys).orderBy(snapshot)
    goes_on = reduce(lambda a, b: a & b, [
        F.lag("_following").over(in_order).eqNullSafe(F.col(snapshot)),
        *(F.lag(c).over(in_order).eqNullSafe(F.col(c)) for c in columns)])
    runs = placed.withColumn("_new", (~goes_on).cast("int")).withColumn(
        "_run", F.sum("_new").over(in_order))
    last = F.max_by("_following", snapshot)
    return runs.groupBy(*keys, "_run").agg(
        *(F.min_by(c, snapshot).alias(c) for c in columns), F.min(snapshot).alias(start),
        last.alias(end)).drop("_run")
