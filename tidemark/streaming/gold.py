"""Gold kept current from landed orders and change events, without reading old orders again.

Both feeds are read as one stream. A batch is summed per customer: new clean orders, and the
event with the highest sequence. These rows are added to a table with one row per customer,
kept in buckets, of which only the touched ones are read and written. Gold then moves by the
difference: what the touched buckets held per tier before is taken off the totals, and what
they hold now is added. So when a customer changes tier, all their earlier orders move too.

Replays are harmless, as in ``tidemark.streaming.history``: batch ``n`` starts from the tables
below version ``n`` and writes version ``n``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_sum, holds, money
from tidemark.operators.quality import Expectation, ExpectationFailed
from tidemark.operators.scd2 import ChangeFeedError
from tidemark.plans.retail import CLEAN_COLUMNS, CUSTOMER_CHANGES, ORDERS_CLEAN_RULES, order_lines
from tidemark.session import shared_root
from tidemark.sources.store import TableStore
from tidemark.streaming.history import BUCKET, bucket_of, settled_buckets, touched_buckets

KEY = "customer_id"
SUMS = ["orders", "priced", "amount"]


def _added(sign: int = 1) -> list[Column]:
    return [(sign * F.sum(c)).cast("decimal(38,6)" if c == "amount" else "long").alias(c) for c in SUMS]


def _per_tier(customers: DataFrame, sign: int) -> DataFrame:
    """Order totals per current tier; deleted and unknown customers are in the null tier."""
    tier = F.when(~F.col("event.gone"), F.col("event.tier")).alias("tier")
    return customers.groupBy(tier).agg(*_added(sign))


class IncrementalGold:
    """Keeps ``name`` (``tier, order_count, revenue``) in ``store`` current in triggered runs.

    After every run it equals the gold table built from all rows applied so far. New orders
    that break a fail rule, and change events without a key or sequence, stop the run and
    leave gold as it was. ``buckets`` is set by the first batch and stays.
    """

    def __init__(self, spark: SparkSession, store: TableStore, name: str = "orders_curated",
                 rules: list[Expectation] | None = None, buckets: int = 32):
        self.spark = spark
        self.store = store
        self.name = name
        self.customers = f"{name}__customers"
        self.tiers = f"{name}__tiers"
        self.rules = ORDERS_CLEAN_RULES if rules is None else rules
        self.checkpoint = f"{store.root}/_streams/{name}"
        self.buckets = settled_buckets(store, self.customers, buckets)

    def run(self, orders: DataFrame, changes: DataFrame) -> DataFrame:
        """One triggered update over all new rows of both feeds; returns the gold table."""
        event = F.struct("sequence_num", holds(CUSTOMER_CHANGES.delete_when).alias("gone"), "tier")
        landed = order_lines(orders).select(*CLEAN_COLUMNS, F.lit(True).alias("is_order")).unionByName(
            changes.select(KEY, event.alias("event"), F.lit(False).alias("is_order")), allowMissingColumns=True)
        query = (landed.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if self.store.snapshot(self.name) is None:
            self.store.replace(self.name, self.spark.createDataFrame(
                [], "tier string, order_count bigint, revenue double"))
        return self.store.read(self.name)

    def _per_customer(self, batch: DataFrame) -> DataFrame:
        """The batch summed per customer, after the rules; the only time its rows are read."""
        is_order = F.col("is_order")
        fails = [rule for rule in self.rules if rule.policy == "fail"]
        kept = reduce(lambda a, b: a & b, [r.passes() for r in self.rules if r.policy == "drop"], is_order)
        unplaced = ~is_order & (F.col(KEY).isNull() | F.col("event.sequence_num").isNull())
        found = batch.groupBy(KEY).agg(
            F.count(F.when(kept, F.col("order_id"))).alias("orders"),
            F.count(F.when(kept, F.col("line_total"))).alias("priced"),
            F.coalesce(exact_sum(F.when(kept, F.col("line_total"))), F.lit(0)).cast("decimal(38,6)").alias("amount"),
            F.max("event").alias("event"), F.count_if(unplaced).alias("_unplaced"),
            *(F.count_if(is_order & ~rule.passes()).alias(f"_v{i}") for i, rule in enumerate(fails))).checkpoint()
        wrong = found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in found.columns if c.startswith("_"))).first()
        if wrong[0]:
            raise ChangeFeedError(f"{wrong[0]} change events have a null key or sequence")
        for rule, count in zip(fails, wrong[1:]):
            if count:
                raise ExpectationFailed(rule.name, count, self.name)
        return found.filter(F.col(KEY).isNotNull()).select(KEY, *SUMS, "event")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        shared_root(self.spark)
        new = self._per_customer(batch)
        numbers = touched_buckets(new, [KEY], self.buckets)
        if not numbers:
            return
        before = self.store.read_buckets(self.customers, numbers, before=batch_id)
        merged = (new if before is None else before.unionByName(new)).groupBy(KEY).agg(
            *_added(), F.max("event").alias("event"))
        self.store.replace_buckets(
            self.customers, merged.select("*", bucket_of([KEY], self.buckets)), BUCKET, numbers,
            version=batch_id, check=lambda: {"buckets": self.buckets})
        moves = _per_tier(self.store.read_buckets(self.customers, numbers), 1)
        if before is not None:
            moves = moves.unionByName(_per_tier(before, -1)).unionByName(
                self.store.read(self.tiers, before=batch_id))
        totals = self.store.replace(self.tiers, moves.groupBy("tier").agg(*_added()), version=batch_id)
        self.store.replace(self.name, totals.filter("orders > 0").select(
            "tier", F.col("orders").alias("order_count"),
            F.when(F.col("priced") > 0, money(F.col("amount"))).alias("revenue")))
