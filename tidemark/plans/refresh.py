"""Triggered updates of all retail tables, in dependency order, and what they changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.retail import CUSTOMER_CHANGES, RetailTables, run_branches
from tidemark.streaming.feed import named_stream
from tidemark.streaming.history import IncrementalHistory

PUBLISHED = ("orders_raw", "orders_clean", "customers_history", "orders_curated")


def update_history(t: RetailTables) -> DataFrame:
    """Apply newly landed change events to the customer history through the
    ``customers_cdc`` streaming view, and use that history for the later stages."""
    feed = named_stream(t.change_stream())
    t._done["customers_history"] = IncrementalHistory(
        t.spark, t.store, CUSTOMER_CHANGES, skew=t.skew).run(feed)
    return t._done["customers_history"]


def retail_refresh(t: RetailTables, publish_in: str | None = None) -> DataFrame:
    """Bronze orders, silver orders, the customer history from the stream, then gold.

    The order branch and the customer branch do not depend on each other and run
    as concurrent jobs; gold runs after both. A failing stage raises, so the stages
    after it do not run, and every table written before stays as it was. Repeating it on the
    same tables picks up the rows that landed since. With ``publish_in``, a catalog database,
    the four results can then be read there by name. Returns the gold rows.
    """
    t.forget()

    def orders_branch():
        t.orders_raw()
        return t.orders_clean()

    run_branches(orders_branch, lambda: update_history(t))
    gold = t.orders_curated()
    if publish_in:
        for name in PUBLISHED:
            t.store.register(name, publish_in)
    return gold


def gold_movement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each tier's gold row before and after an update, side by side.

    A tier that one of them lacks has nulls there; the null tier is a tier of its own.
    """
    def side(gold: DataFrame, name: str) -> DataFrame:
        return gold.select("tier", F.struct("order_count", "revenue").alias(name))

    both = side(before, "b").unionByName(side(after, "a"), allowMissingColumns=True)
    rows = both.groupBy("tier").agg(F.max("b").alias("b"), F.max("a").alias("a"))
    return rows.select(
        "tier", F.col("b.order_count").alias("orders_before"), F.col("a.order_count").alias("orders_after"),
        F.col("b.revenue").alias("revenue_before"), F.col("a.revenue").alias("revenue_after"))
