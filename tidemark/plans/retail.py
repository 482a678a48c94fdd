"""The retail stages.

    orders_source --> orders_raw ----> orders_clean -------+
                                                           +--> orders_curated
    customers_cdf --> customers_cdc --> customers_history -+

* ``orders_raw`` (bronze): the landed orders, read with the declared schema, unchanged.
* ``orders_clean`` (silver): price as a double, a line total, rows without an order or
  customer id dropped, and the run stopped if any quantity is not above 0.
* ``customers_history`` (silver): type 2 history of tier and city per customer.
* ``orders_curated`` (gold): clean order count and revenue per current customer tier.

Every stage is written to the table store and read back by the stages after it, so
each is computed once and a failed stage leaves the earlier tables as they were.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.columns import line_total
from tidemark.operators.aggregates import fanout_totals
from tidemark.operators.quality import Expectation, QualityGuard, expectations_from_rules
from tidemark.operators.scd2 import ChangeSpec, current_versions, sequence_changes
from tidemark.operators.skew import SkewPolicy
from tidemark.session import shared_root
from tidemark.sources.readers import named_table, source_table, stream_parquet
from tidemark.sources.schemas import CUSTOMERS_CDF, ORDERS_SOURCE, QUALITY_RULES
from tidemark.sources.store import TableStore

# The expectations the silver orders declare: two drop rules and one fail rule.
ORDERS_CLEAN_RULES = [
    Expectation("has_order_id", "order_id IS NOT NULL", "drop"),
    Expectation("has_customer_id", "customer_id IS NOT NULL", "drop"),
    Expectation("positive_quantity", "quantity > 0", "fail"),
]

# Customers keyed by id, ordered by sequence_num; tier and city are tracked, the
# operation, sequence and landing time are left out of the history.
CUSTOMER_CHANGES = ChangeSpec(keys=("customer_id",), sequence="sequence_num",
                              delete_when="operation = 'DELETE'", columns=("tier", "city"),
                              left_out=("operation",))

CLEAN_COLUMNS = ["order_id", "customer_id", "quantity", "unit_price", "line_total"]
LINE_COLUMNS = CLEAN_COLUMNS + ["order_seq"]


def order_lines(orders: DataFrame, *more: str | Column) -> DataFrame:
    """Typed order lines with their line totals, before any rule is applied, and ``more``
    columns of the orders."""
    return orders.select(
        "order_id", "customer_id", "quantity",
        F.col("unit_price").cast("double").alias("unit_price"),
        line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"),
        "order_seq", *more)


def publish_clean(store: TableStore, lines: DataFrame, name: str = "orders_clean",
                  columns: list[str] | None = None,
                  rules: list[Expectation] | None = None) -> DataFrame:
    """Apply the rules to order lines in one pass and publish the survivors.

    If a fail rule is violated nothing is published: ``ExpectationFailed`` is raised
    and the previous contents of ``name`` stay current. Violation counts per rule are
    kept with the published table (``store.metrics(name)``).
    """
    guard = QualityGuard(ORDERS_CLEAN_RULES if rules is None else rules, dataset=name)
    kept = guard.apply(lines.select(*(columns or CLEAN_COLUMNS)))
    return store.replace(name, kept, check=guard.check)


def publish_history(store: TableStore, events: DataFrame, name: str = "customers_history",
                    skew: SkewPolicy | None = None, spec: ChangeSpec = CUSTOMER_CHANGES) -> DataFrame:
    """Build the customer history from change events, check the input rules and publish."""
    changes = sequence_changes(events, spec, skew)
    return store.replace(name, changes.history(), check=changes.check)


class RetailTables:
    """The retail tables built from one set of sources, kept in one table store.

    The sources are ``orders_source``, ``customers_cdf`` and ``quality_rules``: Parquet files
    of these names in ``source_dir`` or, if it is None, tables of the catalog database
    ``database``. Each stage is computed once per instance.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, store: TableStore,
                 skew: SkewPolicy | None = None, database: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.database = database
        self.store = store
        self.skew = skew or SkewPolicy()
        self._done: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str | None, root: str | None = None,
             skew: SkewPolicy | None = None, database: str | None = None) -> "RetailTables":
        """Tables for these sources in ``root``, by default a new folder below the
        session's shared checkpoint folder."""
        root = root or f"{shared_root(spark)}/tidemark/{uuid.uuid4().hex}"
        return cls(spark, source_dir, TableStore(spark, root), skew, database)

    def forget(self) -> None:
        """Build every stage anew when it is next asked for."""
        self._done.clear()

    def _once(self, name, build):
        """Build a stage once; concurrent callers of the same stage wait for it."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._done:
                self._done[name] = build()
        return self._done[name]

    # -- sources ---------------------------------------------------------------

    def _source(self, name: str, schema: StructType) -> DataFrame:
        if self.source_dir is None:
            return named_table(self.spark, f"{self.database}.{name}", schema)
        return self.spark.read.schema(schema).parquet(source_table(self.source_dir, name))

    def orders_source(self) -> DataFrame:
        return self._source("orders_source", ORDERS_SOURCE)

    def change_feed(self) -> DataFrame:
        return self._source("customers_cdf", CUSTOMERS_CDF)

    def change_stream(self) -> DataFrame:
        """The change feed as a stream of newly landed files."""
        if self.source_dir is None:
            return self.spark.readStream.table(f"{self.database}.customers_cdf").select(
                *CUSTOMERS_CDF.names)
        return stream_parquet(self.spark, source_table(self.source_dir, "customers_cdf"), CUSTOMERS_CDF)

    def declared_rules(self, dataset: str = "orders_clean") -> list[Expectation]:
        return expectations_from_rules(self._source("quality_rules", QUALITY_RULES), dataset)

    def order_lines(self) -> DataFrame:
        """Typed lines with line totals over every landed order row."""
        return order_lines(self.orders_source())

    # -- stages ----------------------------------------------------------------

    def orders_raw(self) -> DataFrame:
        return self._once("orders_raw",
                          lambda: self.store.replace("orders_raw", self.orders_source()))

    def orders_clean(self) -> DataFrame:
        """The clean rows; read from ``clean_lines`` if that was published before."""
        def build():
            if "orders_clean_lines" in self._done:
                return self.clean_lines().select(*CLEAN_COLUMNS)
            return publish_clean(self.store, order_lines(self.orders_raw()))
        return self._once("orders_clean", build)

    def clean_lines(self) -> DataFrame:
        """The clean rows with their ``order_seq``, for point-in-time attribution."""
        return self._once("orders_clean_lines", lambda: publish_clean(
            self.store, order_lines(self.orders_raw()), name="orders_clean_lines",
            columns=LINE_COLUMNS))

    def customers_history(self) -> DataFrame:
        return self._once("customers_history", lambda: publish_history(
            self.store, self.change_feed(), skew=self.skew))

    def customers_current(self) -> DataFrame:
        return current_versions(self.customers_history(), CUSTOMER_CHANGES)

    def orders_curated(self) -> DataFrame:
        def build():
            run_branches(self.orders_clean, self.customers_history)
            # Summed per customer before the join, so order rows are not shuffled.
            gold = fanout_totals(self.orders_clean(), self.customers_current(),
                                 ["customer_id"], "tier", amount="line_total",
                                 count_col="order_id")
            return self.store.replace("orders_curated", gold)
        return self._once("orders_curated", build)


def run_branches(*branches):
    """Run independent stages at the same time as concurrent Spark jobs and return
    their results; if any raises, the first error is raised once all have ended."""
    with ThreadPoolExecutor(max_workers=len(branches)) as pool:
        futures = [pool.submit(b) for b in branches]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]


def utc(text: str) -> datetime:
    """A UTC timestamp from 'YYYY-MM-DD[ HH:MM:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
