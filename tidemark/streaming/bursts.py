"""Bursts of orders kept up to date from the order feed, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.activity import DAY_OF_SEQUENCES, bursts, order_slots
from tidemark.sources.store import TableStore

SLOTS = ("customer_id string, order_id bigint, slot bigint, first_seq bigint, last_seq bigint, "
         "lines bigint, amount decimal(38,6)")


class OrderBurstsStream:
    """Appends the sums of each batch of landed orders to ``name``; bursts are read off them.

    No order is too late: one that lands between two bursts joins them. A restart goes on after
    the last committed batch, and a replayed batch is read once.
    """

    def __init__(self, spark: SparkSession, store: TableStore, name: str = "order_slots",
                 pause: int = DAY_OF_SEQUENCES):
        self.spark = spark
        self.store = store
        self.name = name
        self.pause = pause
        self.checkpoint = f"{store.root}/_streams/{name}"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.append(self.name, batch_id, order_slots(batch, self.pause))

    def run(self, orders: DataFrame) -> DataFrame:
        """One triggered update over every available new file; returns all bursts so far."""
        query = (orders.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return bursts(self.store.read_batches(self.name, SLOTS), self.pause)
