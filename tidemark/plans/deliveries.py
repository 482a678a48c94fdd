"""How the order feed was delivered: repeated lines and orders that landed late."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import edges_reached, exact_sum, line_total, money
from tidemark.plans.retail import RetailTables


def identified_orders(t: RetailTables) -> DataFrame:
    """Landed order lines with an order and a customer id, those that silver keeps."""
    return t.orders_source().filter("order_id IS NOT NULL AND customer_id IS NOT NULL")


def duplicate_order_lines(t: RetailTables) -> DataFrame:
    """Order lines delivered more than once as exact copies, with their number."""
    orders = identified_orders(t)
    return orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("copies")).filter(
        F.col("copies") > 1)


def late_landed_orders(t: RetailTables, rows_per_block: int = 1_000_000) -> DataFrame:
    """Orders that landed after an order with a higher ``order_seq``, and how late.

    ``overtaken_at`` is the earliest landing of a higher sequence. To find it without sorting
    all orders in one task, sequences are cut into ranges of about ``rows_per_block`` rows:
    the minimum runs within each range, and one row per range carries it to those below.
    """
    orders = identified_orders(t)
    blocks = math.ceil(orders.count() / rows_per_block)
    cuts = orders.approxQuantile("order_seq", [i / blocks for i in range(1, blocks)],
                                 0.1 / blocks) if blocks > 1 else []
    edges = sorted({int(c) for c in cuts})
    landed = orders.groupBy("order_seq").agg(F.min("landed_at").alias("first")).withColumn(
        "block", edges_reached(edges, F.col("order_seq"), F.lit(0), F.lit(len(edges)))
        if edges else F.lit(0))
    higher = Window.partitionBy("block").orderBy(F.desc("order_seq")).rowsBetween(
        Window.unboundedPreceding, -1)
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = landed.groupBy("block").agg(F.min("first").alias("first")).select(
        "block", F.min("first").over(above).alias("_above"))
    overtaken = landed.withColumn("_within", F.min("first").over(higher)).join(ranges, "block").select(
        "order_seq", F.least("_within", "_above").alias("overtaken_at"))
    deliveries = orders.groupBy("order_id", "order_seq", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        money(exact_sum(line_total(F.col("quantity"), F.col("unit_price")))).alias("revenue"))
    return deliveries.join(overtaken, "order_seq").filter("landed_at > overtaken_at").select(
        "order_id", "order_seq", "landed_at", "overtaken_at",
        (F.unix_micros("landed_at") - F.unix_micros("overtaken_at")).alias("late_microseconds"),
        "lines", "revenue")
