"""Clean orders as they land: the order feed read as a stream, the silver rules
applied to each batch, survivors appended to the silver table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.operators.quality import Expectation, QualityGuard
from tidemark.plans.retail import CLEAN_COLUMNS, ORDERS_CLEAN_RULES, order_lines
from tidemark.sources.store import TableStore

CLEAN_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DoubleType()),
    StructField("line_total", DoubleType()),
])


class CleanOrdersStream:
    """Appends each batch of landed orders that passes the fail rules to ``name``.

    A batch breaking a fail rule stops the stream before it is appended; batches
    appended before stay. A restart resumes after the last committed batch, and a
    replayed batch is read once, so no row is lost or appended twice. Violation
    counts per rule are kept with each appended batch.
    """

    def __init__(self, spark: SparkSession, store: TableStore, name: str = "orders_clean_stream",
                 rules: list[Expectation] | None = None):
        self.spark = spark
        self.store = store
        self.name = name
        self.rules = ORDERS_CLEAN_RULES if rules is None else rules
        self.checkpoint = f"{store.root}/_streams/{name}"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        guard = QualityGuard(self.rules, dataset=self.name)
        kept = guard.apply(order_lines(batch).select(*CLEAN_COLUMNS))
        self.store.append(self.name, batch_id, kept, check=guard.check)

    def run(self, orders: DataFrame) -> DataFrame:
        """One triggered update over every available new file; returns the table."""
        query = (orders.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.table()

    def table(self) -> DataFrame:
        return self.store.read_batches(self.name, CLEAN_SCHEMA)
