"""Views of the customer dimension built from the change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import is_delete
from tidemark.operators.bitemporal import two_axis_history
from tidemark.operators.scd2 import (
    current_versions,
    integrity_violations,
    version_counts,
    versions_as_of,
)
from tidemark.plans.retail import CUSTOMER_CHANGES, RetailTables, publish_history

CURRENT_COLUMNS = ["customer_id", "tier", "city", "__START_AT"]
HISTORY_COLUMNS = ["customer_id", "tier", "city", "__START_AT", "__END_AT"]


def customers_current(t: RetailTables) -> DataFrame:
    """The open version of each customer; customers whose latest event is a delete
    are absent."""
    return t.customers_current().select(*CURRENT_COLUMNS)


def customer_state(t: RetailTables, customer_id: str) -> DataFrame:
    """The current row of one customer, matched exactly; empty if it has none. Only this
    customer's events are read and sequenced."""
    events = t.change_feed().filter(F.col("customer_id") == F.lit(customer_id))
    history = publish_history(t.store, events, name="customer_state", skew=t.skew)
    return current_versions(history, CUSTOMER_CHANGES).select(*CURRENT_COLUMNS)


def customers_as_of(t: RetailTables, sequence: int) -> DataFrame:
    """For each customer, the version valid at ``sequence``."""
    return versions_as_of(t.customers_history(), CUSTOMER_CHANGES,
                          F.lit(int(sequence)).cast("long")).select(*HISTORY_COLUMNS)


def customer_version_counts(t: RetailTables) -> DataFrame:
    """Stored versions per customer and whether it has an open one."""
    return version_counts(t.customers_history(), CUSTOMER_CHANGES)


def customers_per_current_tier(t: RetailTables) -> DataFrame:
    """Customers holding each tier now; the null tier is its own group."""
    return t.customers_current().groupBy("tier").agg(F.count(F.lit(1)).alias("customers"))


def last_events(feed: DataFrame) -> DataFrame:
    """Per customer: the operation and sequence of its latest event and the number of
    distinct non-delete events (its stored versions). Copies count once. Two partial
    aggregations, so a hot customer is combined map-side."""
    distinct = feed.groupBy("customer_id", "sequence_num").agg(
        F.min("operation").alias("operation"))
    return distinct.groupBy("customer_id").agg(
        F.max_by("operation", "sequence_num").alias("last_operation"),
        F.max("sequence_num").alias("last_sequence"),
        F.count_if(~is_delete(F.col("operation"))).alias("versions"))


def deleted_customers(t: RetailTables) -> DataFrame:
    """Customers whose latest change is a delete, with its sequence and the number of
    versions they had before."""
    return (last_events(t.change_feed())
            .filter(is_delete(F.col("last_operation")))
            .select("customer_id", F.col("last_sequence").alias("deleted_at_seq"),
                    F.col("versions").alias("had_versions")))


def history_integrity_check(t: RetailTables) -> DataFrame:
    """Violations of the history laws in the stored history; empty when it is sound."""
    return integrity_violations(t.customers_history(), CUSTOMER_CHANGES, skew=t.skew)


def customers_history_as_landed(t: RetailTables, landed_by: datetime) -> DataFrame:
    """The history as known at ``landed_by``: built only from events landed by then."""
    events = t.change_feed().filter(F.col("landed_at") <= F.lit(landed_by))
    return publish_history(t.store, events, name="customers_history_as_landed",
                           skew=t.skew)


def customers_history_bitemporal(t: RetailTables) -> DataFrame:
    """The history of every landing time at once: ``known_from`` and ``known_until`` tell when a
    row was part of it, so any past state of knowledge is a filter."""
    history, changes = two_axis_history(t.change_feed(), CUSTOMER_CHANGES, "landed_at", t.skew)
    return t.store.replace("customers_history_bitemporal", history, check=changes.check)


def tier_transitions(t: RetailTables) -> DataFrame:
    """Moves between consecutive versions of a customer, per (from_tier, to_tier): the
    number of moves and of customers making them. A version's successor is the one
    starting where it ends, so a version closed by a delete has none. Found by an
    equi-join on (customer, sequence) rather than a window, so a customer with many
    versions spreads over many tasks. Null tiers are their own values; a move may keep
    the tier (city changes, or updates changing nothing)."""
    history = t.customers_history()
    before = history.select("customer_id", F.col("tier").alias("from_tier"),
                            F.col("__END_AT").alias("_at")).filter(F.col("_at").isNotNull())
    after = history.select("customer_id", F.col("tier").alias("to_tier"),
                           F.col("__START_AT").alias("_at"))
    moves = before.join(after, ["customer_id", "_at"])
    return moves.groupBy("from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers"))
