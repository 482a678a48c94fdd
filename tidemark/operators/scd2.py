"""Type 2 slowly changing dimensions from change events.

Each key's events are ordered by their sequence value, never by arrival. Every event
for which the delete predicate is not true opens a version valid from its own sequence
(inclusive) to the sequence of the key's next event of any kind (exclusive), or open
when none follows. A delete closes the version before it and adds none, but it is
kept in the sequenced changes, so an older event arriving later stays closed. The
result depends only on the set of events, not on their order or batching.

Input rules: a null key or sequence, or two events with the same key and sequence but
different content, make the history undefined and fail the run. Exact repeats count
once. The checks are collected in the same pass that writes the result.

Two kinds of feed need more. Where updates carry only the columns that changed, a null in
``unchanged_when_null`` takes the latest value among the key's earlier events, back to the last
delete. Where events without a key empty the whole table, ``truncate_when`` tells them; each
closes every version that is open at its sequence.

The ordering is one shuffle by key; hot keys are split into sequence blocks
(``tidemark.operators.skew``) so no single task sorts an unbounded key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, MapType

from tidemark.functions.columns import holds, next_edge
from tidemark.operators.skew import BLOCK, HotKeys, SkewPolicy, find_hot_keys, scanned_by, with_blocks

DELETED = "_deleted"
NEXT = "_next"
_NOW = "_now_"  # a column with nulls that mean "unchanged" filled in


@dataclass(frozen=True)
class ChangeSpec:
    """How a change feed maps onto a history.

    ``delete_when`` is an SQL predicate over the columns named here; an event is a delete
    only where it is true. ``columns`` are kept in the history. ``left_out`` are not, but
    events with the same key and sequence must agree in them too. Other columns of the
    feed are not read. ``start`` and ``end`` name the validity bounds. ``truncate_when`` is a
    predicate like ``delete_when``; as every truncate empties the table, they are taken to be
    few, and their sequences are gathered.
    """

    keys: tuple[str, ...]
    sequence: str
    delete_when: str
    columns: tuple[str, ...]
    left_out: tuple[str, ...] = ()
    start: str = "__START_AT"
    end: str = "__END_AT"
    unchanged_when_null: tuple[str, ...] = ()
    truncate_when: str | None = None

    def filled(self, column: str) -> str:
        """Where sequenced changes hold the value of a column that the history shows."""
        return _NOW + column if column in self.unchanged_when_null else column

    @property
    def payload(self) -> list[str]:
        """The columns read beside the keys and the sequence."""
        return [c for c in dict.fromkeys((*self.columns, *self.left_out))
                if c not in (*self.keys, self.sequence)]


class ChangeFeedError(ValueError):
    """The change events do not define a history."""


class SequencedChanges:
    """Distinct events per key in sequence order, deletes included, each with the
    sequence of the key's next event or truncate. ``frame`` has the keys, the payload columns,
    the sequence, ``_deleted`` and ``_next``, and the filled columns."""

    def __init__(self, frame: DataFrame, spec: ChangeSpec, observation: Observation):
        self.frame = frame
        self.spec = spec
        self._observation = observation

    def check(self) -> dict:
        """Raise ``ChangeFeedError`` if the input broke a rule; valid after the pass ran."""
        got = self._observation.get
        if got["null_keys"]:
            raise ChangeFeedError(
                f"{got['null_keys']} change events have a null key or sequence")
        if got["conflicts"]:
            raise ChangeFeedError(
                f"{got['conflicts']} key and sequence pairs carry different events")
        return {"events": int(got["events"])}

    def history(self) -> DataFrame:
        """One row per version: keys, tracked columns and the validity bounds."""
        s = self.spec
        return (self.frame.filter(~F.col(DELETED))
                .select(*s.keys, *(F.col(s.filled(c)).alias(c) for c in s.columns),
                        F.col(s.sequence).alias(s.start), F.col(NEXT).alias(s.end)))


def _truncates(events: DataFrame, spec: ChangeSpec) -> list[int]:
    """The ascending sequences of the events that empty the table."""
    if not isinstance(events.schema[spec.sequence].dataType, IntegralType):
        raise ValueError("truncates need an integral sequence")
    found = {row[0] for row in events.filter(holds(spec.truncate_when)).select(
        F.col(spec.sequence).cast("long")).distinct().collect()}
    if None in found:
        raise ChangeFeedError("truncate events have a null sequence")
    return sorted(found)


def _filled(linked: DataFrame, events: DataFrame, spec: ChangeSpec, hot: HotKeys | None,
            truncates: list[int]) -> DataFrame:
    """``linked`` with the filled columns: the latest value up to each event that is not null,
    unless the key was deleted or the table emptied since. ``events`` are in blocks too."""
    keys, seq = list(spec.keys), spec.sequence
    # A delete counts as the latest value, so nothing before it is found.
    marks = {spec.filled(c): F.when(
        holds(spec.delete_when), F.struct(F.lit(None).cast(events.schema[c].dataType).alias("value"),
                                          F.col(seq).alias("at"))).when(
        F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), F.col(seq).alias("at")))
        for c in spec.unchanged_when_null}
    upto = Window.partitionBy(*scanned_by(hot, keys)).orderBy(seq)
    out = linked.withColumns({name: F.last(mark, ignorenulls=True).over(upto) for name, mark in marks.items()})
    if hot is not None:
        ends = hot.rows_of(events).groupBy(*keys, BLOCK).agg(
            *(F.max_by(mark, F.when(mark.isNotNull(), F.col(seq))).alias(name) for name, mark in marks.items()))
        earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        before = hot.grid().join(ends, keys + [BLOCK], "left").select(
            *keys, BLOCK, *(F.last(name, ignorenulls=True).over(earlier).alias(f"{name}_before") for name in marks))
        out = out.join(before, keys + [BLOCK], "left").withColumns(
            {name: F.coalesce(F.col(name), F.col(f"{name}_before")) for name in marks})
    if truncates:
        out = out.withColumns({name: F.when(
            next_edge(truncates, F.col(name)["at"]).eqNullSafe(next_edge(truncates, F.col(seq))), F.col(name))
            for name in marks})
    return out.withColumns({name: F.col(name)["value"] for name in marks})


def sequence_changes(events: DataFrame, spec: ChangeSpec, skew: SkewPolicy | None = None,
                     earliest: str | None = None) -> SequencedChanges:
    """Order the events of each key by sequence and link each to the next one.

    ``earliest`` names a column to add, with its smallest value among the copies of an event.
    """
    skew = skew or SkewPolicy()
    truncates: list[int] = []
    if spec.truncate_when:
        truncates = _truncates(events, spec)
        events = events.filter(~holds(spec.truncate_when))
    keys, seq, cols = list(spec.keys), spec.sequence, spec.payload
    # Maps can't be compared; their sorted entries can.
    maps = [c for c in cols if isinstance(events.schema[c].dataType, MapType)]
    more = [earliest] if earliest else []
    ev = events.select(*keys, *cols, seq, *more).withColumns(
        {c: F.sort_array(F.map_entries(c)) for c in maps})

    hot = None
    if isinstance(events.schema[seq].dataType, IntegralType):
        hot = (find_hot_keys(events, keys, [seq], skew) or [None])[0]
    ev = with_blocks(ev, hot, keys, seq)
    by = scanned_by(hot, keys)

    # One shuffle by key, or by key and block: the de-duplication and the window below both
    # reuse that partitioning.
    content = F.struct(seq, *cols)
    grouped = (ev.repartition(*by)
               .groupBy(*by, seq)
               .agg(F.min(content).alias("_lo"), F.max(content).alias("_hi"),
                    F.count(F.lit(1)).alias("_copies"), *(F.min(c).alias(c) for c in more)))
    in_block = Window.partitionBy(*by).orderBy(seq)
    linked = grouped.select(
        *by, seq, *[(F.map_from_entries(F.col("_lo")[c]) if c in maps else F.col("_lo")[c])
                             .alias(c) for c in cols], *more, F.col("_copies"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
        F.lead(seq).over(in_block).alias(NEXT))

    if hot is not None:
        # The last event of a hot key's block links to the first event of the next
        # non-empty block of that key.
        # Aggregated map-side from the blocked events, so only one row per block of
        # a hot key is shuffled.
        firsts = (hot.rows_of(ev)
                  .groupBy(*keys, BLOCK).agg(F.min(seq).alias("_first")))
        across = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(
            1, Window.unboundedFollowing)
        following = (hot.grid().join(firsts, keys + [BLOCK], "left")
                     .select(*keys, BLOCK, F.first("_first", ignorenulls=True)
                             .over(across).alias("_next_block")))
        linked = (linked.join(following, keys + [BLOCK], "left")
                  .withColumn(NEXT, F.coalesce(F.col(NEXT), F.col("_next_block"))))

    if spec.unchanged_when_null:
        linked = _filled(linked, ev, spec, hot, truncates)
    if truncates:
        linked = linked.withColumn(NEXT, F.least(F.col(NEXT), next_edge(truncates, F.col(seq))))

    nulls = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys] + [
        F.col(seq).isNull()])
    observation = Observation(f"changes_{uuid.uuid4().hex}")
    checked = linked.observe(
        observation, F.count_if(nulls).alias("null_keys"),
        F.count_if(F.col("_conflict")).alias("conflicts"),
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("events"))
    frame = checked.select(*keys, *cols, seq, *more, holds(spec.delete_when).alias(DELETED), F.col(NEXT),
                           *map(spec.filled, spec.unchanged_when_null))
    return SequencedChanges(frame, spec, observation)


def current_versions(history: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The open version of each key; keys whose latest event is a delete are absent."""
    return history.filter(F.col(spec.end).isNull())


def versions_as_of(history: DataFrame, spec: ChangeSpec, at) -> DataFrame:
    """The version of each key valid at sequence ``at``."""
    at = F.lit(at) if not hasattr(at, "alias") else at
    return history.filter((F.col(spec.start) <= at)
                          & (F.col(spec.end).isNull() | (at < F.col(spec.end))))


def version_counts(history: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Stored versions per key and whether the key has an open version."""
    return history.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.when(F.col(spec.end).isNull(), 1).otherwise(0)).cast("int").alias("open"))


def integrity_violations(history: DataFrame, spec: ChangeSpec, check_col: str = "check",
                         skew: SkewPolicy | None = None) -> DataFrame:
    """Rows breaking the laws of a history, one row per violation and rule:

    * ``overlap``: the row's interval [start, end) meets another row of its key (a
      null end is open-ended; empty intervals are reported as ``bad_bounds``),
    * ``many_open``: an open row of a key with more than one open row,
    * ``bad_bounds``: the end is not greater than the start,
    * ``null_start``: the start is null.

    Rows sorted by start overlap another row exactly when an earlier row is open or
    ends after their start, or when the next row starts before their end. Hot keys
    are split into start blocks, with a per-block summary carried across blocks.
    """
    skew = skew or SkewPolicy()
    keys, start, end = list(spec.keys), spec.start, spec.end
    s, e = F.col(start), F.col(end)
    nonempty = history.filter(s.isNotNull() & (e.isNull() | (e > s))).select(*keys, start, end)
    hot = None
    if isinstance(history.schema[start].dataType, IntegralType):
        hot = (find_hot_keys(nonempty, keys, [start], skew) or [None])[0]
    blocked = with_blocks(nonempty, hot, keys, start)
    by_start = Window.partitionBy(*scanned_by(hot, keys)).orderBy(start, F.col(end).asc_nulls_last())
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.select(
        *keys, BLOCK, start, end,
        F.max(e.isNull()).over(before).alias("_open_before"),
        F.max(e).over(before).alias("_max_end_before"),
        F.lead(start).over(by_start).alias("_next_start"))
    if hot is not None:
        per_block = (hot.rows_of(blocked)
                     .groupBy(*keys, BLOCK)
                     .agg(F.max(e.isNull()).alias("_b_open"), F.max(e).alias("_b_end"),
                          F.min(s).alias("_b_first")))
        earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(
            Window.unboundedPreceding, -1)
        later = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(
            1, Window.unboundedFollowing)
        carry = (hot.grid().join(per_block, keys + [BLOCK], "left")
                 .select(*keys, BLOCK, F.max("_b_open").over(earlier).alias("_p_open"),
                         F.max("_b_end").over(earlier).alias("_p_end"),
                         F.first("_b_first", ignorenulls=True).over(later).alias("_p_next")))
        scanned = (scanned.join(carry, keys + [BLOCK], "left").select(
            *keys, start, end,
            (F.coalesce(F.col("_open_before"), F.lit(False))
             | F.coalesce(F.col("_p_open"), F.lit(False))).alias("_open_before"),
            F.greatest(F.col("_max_end_before"), F.col("_p_end")).alias("_max_end_before"),
            F.coalesce(F.col("_next_start"), F.col("_p_next")).alias("_next_start")))
    overlap = scanned.filter(
        F.coalesce(F.col("_open_before"), F.lit(False))
        | F.coalesce(F.col("_max_end_before") > s, F.lit(False))
        | (F.col("_next_start").isNotNull() & (e.isNull() | (F.col("_next_start") < e))))
    opened = history.filter(e.isNull())
    crowded = (opened.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_open"))
               .filter(F.col("_n_open") > 1).select(*keys))
    many_open = opened.join(crowded, keys, "left_semi")
    bad = history.filter(e.isNotNull() & s.isNotNull() & (e <= s))
    null_start = history.filter(s.isNull())

    def tag(df, name):
        return df.select(*keys, F.lit(name).alias(check_col), F.col(start))

    return (tag(overlap, "overlap").unionByName(tag(many_open, "many_open"))
            .unionByName(tag(bad, "bad_bounds")).unionByName(tag(null_start, "null_start")))
