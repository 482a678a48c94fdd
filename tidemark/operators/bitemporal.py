"""Histories along two time axes: where a version is valid, and when that was known.

A version's end is the next event of its key, and with late events that is not settled at
once: each time an event lands between the version and its end so far, the end moves closer.
So a version gives one row per stretch of landing time with the same end.

The events of a key are read from the last to the first. At each one, the later events that
were ever its next one are those which landed before everything between them and it. They
form a stack; an event takes off those that landed no earlier than itself, because for older
versions it hides them. So the work and the rows grow with the events, however late they are.

Blocks of a hot key are read by tasks of their own. Each starts from the events after it that
would be on the stack: of every later block the ones that landed before all events up to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scd2 import DELETED, ChangeSpec, SequencedChanges, sequence_changes
from tidemark.operators.skew import BLOCK, HotKeys, SkewPolicy, find_hot_keys, with_blocks


def known_ends(seq: int, landed: int, stack: list[tuple[int, int]]) -> list[tuple[int | None, int]]:
    """The ends that an event at ``seq`` had since it landed, each with the time it was known
    from. Puts the event on the stack of ``(seq, landed)``, whose top is the nearest one."""
    moved = []
    while stack and stack[-1][1] >= landed:
        moved.append(stack.pop())
    if not moved or moved[-1][1] > landed:
        moved.append((stack[-1][0] if stack else None, landed))
    stack.append((seq, landed))
    return moved[::-1]


def _carried_in(events: DataFrame, hot: HotKeys, keys: list[str], seq: str, landed: str) -> DataFrame:
    """For each block of a hot key, the events of later blocks that landed before all between."""
    mine = hot.rows_of(events)
    before = Window.partitionBy(*keys, BLOCK).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    leaders = mine.withColumn("_least", F.min(landed).over(before)).filter(
        F.col("_least").isNull() | (F.col(landed) < F.col("_least"))).select(*keys, BLOCK, seq, landed)
    firsts = hot.grid().join(mine.groupBy(*keys, BLOCK).agg(F.min(landed).alias("_first")), [*keys, BLOCK], "left")
    # One row per hot key, with as many entries as it has blocks.
    firsts = firsts.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(BLOCK, "_first"))), lambda b: b["_first"]).alias("_firsts"))
    # The nearest block before with something that landed no later hides the event from all before it.
    hidden = F.expr(f"array_max(filter(sequence(0L, {BLOCK}), "
                    f"b -> b < {BLOCK} and get(_firsts, cast(b as int)) <= {landed}))")
    return leaders.join(firsts, keys).filter(F.col(BLOCK) > 0).select(
        *keys, seq, landed, F.explode(F.sequence(F.coalesce(hidden, F.lit(0).cast("long")),
                                                 F.col(BLOCK) - 1)).alias(BLOCK))


def two_axis_history(events: DataFrame, spec: ChangeSpec, landed: str, skew: SkewPolicy | None = None,
                     known_from: str = "known_from",
                     known_until: str = "known_until") -> tuple[DataFrame, SequencedChanges]:
    """The history with the landing times between which each row was known.

    Rows with ``known_from <= t`` and ``known_until`` null or above ``t`` are the history built
    from the events landed by ``t``; those with a null ``known_until`` are the history of all.
    ``landed`` is a timestamp column; copies of an event count from the first on. The sequence
    has to be integral. Also returns the changes, whose ``check`` is valid after the rows were
    written.
    """
    skew = skew or SkewPolicy()
    keys, seq = list(spec.keys), spec.sequence
    changes = sequence_changes(events, spec, skew, earliest=landed)
    kept = [c for c in spec.columns if c != seq]
    rows = changes.frame.select(*keys, *kept, F.col(seq).cast("long"), F.unix_micros(landed).alias(landed), DELETED)
    hot = (find_hot_keys(events, keys, [seq], skew) or [None])[0]
    rows = with_blocks(rows, hot, keys, seq)
    if hot is not None:
        rows = rows.unionByName(_carried_in(rows, hot, keys, seq, landed), allowMissingColumns=True)

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[int, int]] = []
        group = None
        for batch in batches:
            taken, ends, since, until = [], [], [], []
            own = zip(*(batch[c].to_pylist() for c in [*keys, BLOCK]))
            columns = (batch[c].to_pylist() for c in (seq, landed, DELETED))
            for i, (key, at, time, deleted) in enumerate(zip(own, *columns)):
                if key != group:
                    group, stack = key, []
                if at is None:  # reported by the check
                    continue
                found = known_ends(at, time, stack)
                if deleted is False:
                    taken += [i] * len(found)
                    ends += [end for end, _ in found]
                    since += [known for _, known in found]
                    until += [known for _, known in found[1:]] + [None]
            rows = batch.take(pa.array(taken, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in [*keys, *kept, seq]), *(pa.array(c, pa.int64()) for c in (ends, since, until))],
                names=[*keys, *kept, spec.start, spec.end, known_from, known_until])

    plain = rows.select(*keys, *kept, F.col(seq).alias(spec.start), F.col(seq).alias(spec.end),
                        F.col(seq).alias(known_from), F.col(seq).alias(known_until)).schema
    ordered = rows.repartition(*keys, BLOCK).sortWithinPartitions(*keys, BLOCK, F.desc(seq))
    history = ordered.mapInArrow(read_back, plain).withColumns(
        {c: F.timestamp_micros(c) for c in (known_from, known_until)})
    return history, changes
