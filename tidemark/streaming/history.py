"""Incremental type 2 history from a change feed read as a stream.

Each triggered run applies the events landed since the last completed run. The state
is a table of every distinct event, deletes included, linked to the next event of its
key (the sequenced changes of ``tidemark.operators.scd2``); the published history is
its non-delete part. So a late event lands mid-history, and a delete stays remembered for
events older than it that arrive later.

Both tables are kept in buckets by a hash of the key. A batch reads and writes only the
buckets of the keys it touches: their stored events plus the new ones are sequenced again,
and the other keys of these buckets are copied. A run with events of one customer writes one
bucket, however large the history is.

Replays are harmless: batch ``n`` reads the newest state committed before ``n`` and
writes state version ``n``, so writing it twice gives the same table. Progress is in
the stream checkpoint, so a restart after a stop resumes at the first batch not
committed. A run with no new files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scd2 import DELETED, NEXT, ChangeSpec, sequence_changes
from tidemark.operators.skew import SkewPolicy
from tidemark.sources.store import TableStore

BUCKET = "_bucket"
STATE_FLAG = "_is_delete"


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The bucket of a row, from 0, by a hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias(BUCKET)


def touched_buckets(rows: DataFrame, keys: list[str], buckets: int) -> list[int]:
    """The buckets that have keys of ``rows``: at most ``buckets`` numbers."""
    return sorted(row[0] for row in rows.select(bucket_of(keys, buckets)).distinct().collect())


def settled_buckets(store: TableStore, state: str, wanted: int) -> int:
    """The number of buckets ``state`` was first written with, else ``wanted``."""
    return (store.metrics(state) or {}).get("buckets", wanted)


class IncrementalHistory:
    """Keeps the history ``name`` in ``store`` current from the streaming ``feed``.

    ``buckets`` is set by the first batch and stays. Choose it so that a bucket of the final
    history is some hundred megabytes; a bucket with a hot key may be larger.
    """

    def __init__(self, spark: SparkSession, store: TableStore, spec: ChangeSpec,
                 name: str = "customers_history", skew: SkewPolicy | None = None, buckets: int = 32):
        if spec.truncate_when:
            raise ValueError("truncates concern every bucket; build such a history at once")
        self.spark = spark
        self.store = store
        self.spec = spec
        self.name = name
        self.state = f"{name}__changes"
        self.skew = skew or SkewPolicy()
        self.checkpoint = f"{store.root}/_streams/{name}"
        self.buckets = settled_buckets(store, self.state, buckets)

    def run(self, feed: DataFrame) -> DataFrame:
        """One triggered update: apply every available new event, then return the
        published history, which can also be read from the store by its name."""
        query = (feed.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if self.store.snapshot(self.name) is None:
            self.store.replace(self.name, self._published(self.spark.createDataFrame([], feed.schema).select(
                "*", F.col(self.spec.sequence).alias(self.spec.start), F.col(self.spec.sequence).alias(self.spec.end),
                *(F.col(c).alias(self.spec.filled(c)) for c in self.spec.unchanged_when_null))))
        return self.history()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        s = self.spec
        keys = list(s.keys)
        new = batch.select(*keys, *s.payload, s.sequence)
        numbers = touched_buckets(new, keys, self.buckets)
        if not numbers:
            return
        previous = self.store.read_buckets(self.state, numbers, before=batch_id)
        if previous is None:
            merged, untouched = new, None
        else:
            touched = new.select(*keys).distinct()
            stored = previous.select(*keys, *s.payload, F.col(s.start).alias(s.sequence))
            merged = stored.join(touched, keys, "left_semi").unionByName(new)
            untouched = previous.join(touched, keys, "left_anti")
        changes = sequence_changes(merged, s, self.skew)
        rebuilt = changes.frame.select(
            *keys, *s.payload, F.col(s.sequence).alias(s.start),
            F.col(NEXT).alias(s.end), F.col(DELETED).alias(STATE_FLAG),
            *map(s.filled, s.unchanged_when_null))
        state = rebuilt if untouched is None else untouched.unionByName(rebuilt)
        self.store.replace_buckets(
            self.state, state.select("*", bucket_of(keys, self.buckets)), BUCKET, numbers, version=batch_id,
            check=lambda: {**changes.check(), "buckets": self.buckets})
        self._publish(numbers)

    def _publish(self, numbers: list[int]) -> None:
        """Bring the published buckets up to date; all if the table was not published so before."""
        if self.store.bucket_numbers(self.name) is None:
            numbers = self.store.bucket_numbers(self.state)
        state = self.store.read_buckets(self.state, numbers).filter(~F.col(STATE_FLAG))
        self.store.replace_buckets(self.name, self._published(state, bucket_of(list(self.spec.keys), self.buckets)),
                                   BUCKET, numbers)

    def _published(self, state: DataFrame, *more: Column) -> DataFrame:
        s = self.spec
        return state.select(*s.keys, *(F.col(s.start if c == s.sequence else s.filled(c)).alias(c)
                                       for c in s.columns), s.start, s.end, *more)

    def history(self) -> DataFrame:
        """The published history: keys, tracked columns and validity bounds."""
        return self.store.read(self.name)
