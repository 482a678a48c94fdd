"""Builders of small source folders for the tests, and the seed rows with known totals. All
other ids, cities, prices and change events in the tests are made up for them."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tidemark.plans.retail import RetailTables
from tidemark.sources.schemas import CUSTOMERS_CDF, ORDERS_SOURCE, QUALITY_RULES
from tidemark.sources.store import TableStore

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

SHIPPED_RULES = [
    ("has_order_id", "orders_clean", "order_id IS NOT NULL", "drop"),
    ("has_customer_id", "orders_clean", "customer_id IS NOT NULL", "drop"),
    ("positive_quantity", "orders_clean", "quantity > 0", "fail"),
    ("has_unit_price", "orders_clean", "unit_price IS NOT NULL", "warn"),
]


def order(order_id, customer_id, quantity, price, seq=None, landed=0):
    """One landed order line; price as text in whole cents or None."""
    return (order_id, customer_id, quantity, None if price is None else Decimal(price),
            seq if seq is not None else order_id, T0 + timedelta(hours=landed))


def change(customer_id, tier, city, operation, seq, landed=0):
    return (customer_id, tier, city, operation, seq, T0 + timedelta(hours=landed))


def write_source(spark, folder, orders=(), changes=(), rules=SHIPPED_RULES):
    spark.createDataFrame(list(orders), ORDERS_SOURCE).write.parquet(
        f"{folder}/orders_source.parquet")
    spark.createDataFrame(list(changes), CUSTOMERS_CDF).write.parquet(
        f"{folder}/customers_cdf.parquet")
    spark.createDataFrame(list(rules), QUALITY_RULES).write.parquet(
        f"{folder}/quality_rules.parquet")
    return folder


def tables(spark, folder, **kw) -> RetailTables:
    return RetailTables(spark, folder, TableStore(spark, f"{folder}/tables"), **kw)


def _order(t):
    return tuple((v is not None, v) for v in t)


class Rows(list):
    """Collected rows that compare equal to any list holding the same rows, in any order."""

    def __eq__(self, other):
        return sorted(self, key=_order) == sorted(other, key=_order)

    __hash__ = None


def rows(df, *cols):
    cols = cols or df.columns
    return Rows(sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order))


# Orders of the project's seed data (order ids 1001-1015).
SEED_ORDERS = [
    order(1001, "C1", 2, "50.00"), order(1002, "C1", 2, "25.00"),
    order(1003, "C2", 3, None), order(1004, None, 1, "10.00"),
    order(1005, "C2", 1, "19.99"), order(1006, "C3", 4, "12.50"),
    order(1007, "C3", 2, "8.00"), order(1008, "C1", 5, "3.20"),
    order(1009, "C4", 1, "249.00"), order(1010, "C4", 3, "45.00"),
    order(1011, "C2", 2, "15.00"), order(1012, "C5", 1, "99.99"),
    order(1013, "C5", 1, "60.00"), order(1014, "C3", 6, "5.00"),
    order(1015, "C1", 2, "22.75"),
]

# Change events of the seed data, in arrival order; C1's sequence 2 arrives last.
SEED_CHANGES = [
    change("C1", "Silver", "London", "INSERT", 1),
    change("C1", "Gold", "Manchester", "UPDATE", 3),
    change("C1", "Silver", "Birmingham", "UPDATE", 2),
    change("C2", "Silver", "Leeds", "INSERT", 1),
    change("C2", "Gold", "Leeds", "UPDATE", 2),
    change("C3", "Bronze", "Bristol", "INSERT", 1),
    change("C4", "Platinum", "Edinburgh", "INSERT", 1),
    change("C5", "Silver", "Cardiff", "INSERT", 1),
    change("C5", "Silver", "Cardiff", "DELETE", 2),
]
