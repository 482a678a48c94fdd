"""Jobs over a source folder: each takes a session and the folder holding
``orders_source.parquet``, ``customers_cdf.parquet`` and ``quality_rules.parquet``,
runs its stages over the whole tables and returns its result. Tables a job writes
go to a new folder below the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import activity, attribution, customers, deliveries, feed, refresh, restated, rules
from tidemark.plans.retail import RetailTables, utc
from tidemark.sources.readers import source_table
from tidemark.streaming.bursts import OrderBurstsStream
from tidemark.streaming.feed import drain, register_change_feed
from tidemark.streaming.gold import IncrementalGold
from tidemark.streaming.history import IncrementalHistory
from tidemark.streaming.orders import CleanOrdersStream
from tidemark.sources.readers import stream_parquet
from tidemark.sources.schemas import ORDERS_SOURCE
from tidemark.plans.retail import CUSTOMER_CHANGES

DEFAULT_AS_OF_SEQUENCE = 1_500_000_000
DEFAULT_LANDED_BY = "2026-05-01 00:00:00"
DEFAULT_CUSTOMER = "C1"


def _tables(spark: SparkSession, source_dir: str) -> RetailTables:
    return RetailTables.open(spark, source_dir)


# -- stages -------------------------------------------------------------------

def orders_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).orders_raw()


def orders_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).orders_clean()


def customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).customers_history()


def orders_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).orders_curated()


def retail_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.retail_refresh(_tables(spark, source_dir))


def gold_by_refresh_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return restated.gold_by_refresh_day(_tables(spark, source_dir))


def order_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).order_lines()


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.duplicate_order_lines(_tables(spark, source_dir))


def late_landed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.late_landed_orders(_tables(spark, source_dir))


# -- streams ------------------------------------------------------------------

def customers_cdc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change-feed view, run to the end of the landed events to show its rows."""
    t = _tables(spark, source_dir)
    view = register_change_feed(spark, source_table(source_dir, "customers_cdf"))
    return drain(view, f"{t.store.root}/customers_cdc_rows", f"{t.store.root}/_streams/cdc")


def customers_history_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """One triggered run of the incremental history over the change feed."""
    t = _tables(spark, source_dir)
    view = register_change_feed(spark, source_table(source_dir, "customers_cdf"))
    return IncrementalHistory(spark, t.store, CUSTOMER_CHANGES, skew=t.skew).run(view)


def orders_curated_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """One triggered run of the incremental gold table over both feeds."""
    t = _tables(spark, source_dir)
    orders = stream_parquet(spark, source_table(source_dir, "orders_source"), ORDERS_SOURCE)
    return IncrementalGold(spark, t.store).run(orders, t.change_stream())


def orders_clean_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    orders = stream_parquet(spark, source_table(source_dir, "orders_source"), ORDERS_SOURCE)
    return CleanOrdersStream(spark, t.store).run(orders)


def order_bursts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bursts of orders after one triggered run over the order feed."""
    t = _tables(spark, source_dir)
    orders = stream_parquet(spark, source_table(source_dir, "orders_source"), ORDERS_SOURCE)
    return OrderBurstsStream(spark, t.store).run(orders)


# -- customer dimension -------------------------------------------------------

def customers_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customers_current(_tables(spark, source_dir))


def customer_state_lookup(spark: SparkSession, source_dir: str,
                          customer_id: str = DEFAULT_CUSTOMER) -> DataFrame:
    return customers.customer_state(_tables(spark, source_dir), customer_id)


def customers_as_of(spark: SparkSession, source_dir: str,
                    sequence: int = DEFAULT_AS_OF_SEQUENCE) -> DataFrame:
    return customers.customers_as_of(_tables(spark, source_dir), sequence)


def customer_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_version_counts(_tables(spark, source_dir))


def customers_per_current_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customers_per_current_tier(_tables(spark, source_dir))


def deleted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.deleted_customers(_tables(spark, source_dir))


def tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.tier_transitions(_tables(spark, source_dir))


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.history_integrity_check(_tables(spark, source_dir))


def customers_history_as_landed(spark: SparkSession, source_dir: str,
                                landed_by: str = DEFAULT_LANDED_BY) -> DataFrame:
    return customers.customers_history_as_landed(_tables(spark, source_dir), utc(landed_by))


def customers_history_bitemporal(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customers_history_bitemporal(_tables(spark, source_dir))


# -- attribution --------------------------------------------------------------

def orders_with_current_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.orders_with_current_tier(_tables(spark, source_dir))


def orders_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.orders_all_versions(_tables(spark, source_dir))


def orders_with_tier_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.orders_with_tier_as_of(_tables(spark, source_dir))


def revenue_by_tier_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.revenue_by_tier_as_of(_tables(spark, source_dir))


def orders_curated_as_shipped(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.orders_curated_as_shipped(_tables(spark, source_dir))


def curated_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.curated_sorted(_tables(spark, source_dir))


def tier_attribution_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.tier_attribution_shift(_tables(spark, source_dir))


def unattributed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.unattributed_orders(_tables(spark, source_dir))


def reconcile_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.reconcile_attribution(_tables(spark, source_dir))


# -- activity -----------------------------------------------------------------

def order_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.order_bursts(_tables(spark, source_dir))


def orders_around_tier_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.orders_around_tier_change(_tables(spark, source_dir))


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.active_customers(_tables(spark, source_dir))


# -- rules and feed diagnostics -----------------------------------------------

def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.apply_quality_rules(_tables(spark, source_dir))


def quality_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.quality_rule_report(_tables(spark, source_dir))


def order_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.order_rule_violations(_tables(spark, source_dir))


def change_feed_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.change_feed_conflicts(_tables(spark, source_dir))


def late_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.late_change_events(_tables(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.table_row_counts(_tables(spark, source_dir))
