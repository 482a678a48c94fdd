"""Bursts of orders, spending around tier changes and active customers, on small tables."""

import datetime as dt

from tests.helpers import change, order, rows, tables, write_source
from tidemark.plans import activity
from tidemark.sources.readers import stream_parquet
from tidemark.sources.schemas import ORDERS_SOURCE
from tidemark.streaming.bursts import OrderBurstsStream


def test_bursts_end_after_a_pause(spark, scratch):
    t = tables(spark, write_source(spark, scratch, [
        order(1, "C1", 1, "1.00", seq=95), order(1, "C1", 2, "1.00", seq=105), order(2, "C1", 0, "5.00", seq=115),
        order(3, "C1", 1, None, seq=126), order(4, "C2", 1, "2.00", seq=-5), order(5, "C2", 1, "2.00", seq=6),
        order(None, "C2", 1, "2.00", seq=0), order(6, None, 1, "2.00", seq=0), order(6, "c1", 1, "2.50", seq=110)]))
    assert rows(activity.order_bursts(t, pause=10)) == [
        ("C1", 95, 115, 2, 3, 3.0), ("C1", 126, 126, 1, 1, None), ("C2", -5, -5, 1, 1, 2.0),
        ("C2", 6, 6, 1, 1, 2.0), ("c1", 110, 110, 1, 1, 2.5)]


def test_a_late_order_joins_two_bursts(spark, scratch):
    t = tables(spark, scratch)

    def land(name, *landed):
        spark.createDataFrame(list(landed), ORDERS_SOURCE).write.parquet(f"{scratch}/landing/{name}")
        return OrderBurstsStream(spark, t.store, pause=10).run(
            stream_parquet(spark, f"{scratch}/landing/*/*.parquet", ORDERS_SOURCE))

    assert rows(land("a", order(1, "C1", 1, "1.00", seq=0), order(2, "C1", 1, "1.00", seq=18))) == [
        ("C1", 0, 0, 1, 1, 1.0), ("C1", 18, 18, 1, 1, 1.0)]
    assert rows(land("b", order(3, "C1", 1, "1.00", seq=9))) == [("C1", 0, 18, 3, 3, 3.0)]


def test_orders_around_tier_changes(spark, scratch):
    t = tables(spark, write_source(spark, scratch, [
        order(1, "C1", 1, "1.00", seq=10), order(2, "C1", 1, "2.00", seq=9), order(3, "C1", 1, None, seq=20),
        order(4, "C1", 1, "4.00", seq=29), order(5, "C1", 1, "8.00", seq=30), order(6, "C2", 1, "9.00", seq=20)], [
        change("C1", "Silver", "Leeds", "INSERT", 1), change("C1", "Gold", "Leeds", "UPDATE", 20),
        change("C1", "Gold", "York", "UPDATE", 25), change("C1", None, "York", "UPDATE", 28),
        change("C1", None, "York", "DELETE", 40), change("C1", "Gold", "York", "INSERT", 41),
        change("C3", "Gold", "York", "INSERT", 1), change("C3", "Silver", "York", "UPDATE", 2)]))
    assert rows(activity.orders_around_tier_change(t, span=10)) == [
        ("C1", 20, "Silver", "Gold", 1, 2, 1.0, 4.0), ("C1", 28, "Gold", None, 1, 2, None, 12.0),
        ("C3", 2, "Gold", "Silver", 0, 0, None, None)]


def test_active_customers_of_a_span(spark, scratch):
    lines = [order(1, "C1", 1, "1.00", seq=5), order(2, "C1", 0, "1.00", seq=15, landed=24),
             order(3, "C2", 1, "1.00", seq=5, landed=96), order(None, "C3", 1, "1.00", seq=5, landed=200)]
    t = tables(spark, write_source(spark, scratch, lines * 2, [
        change("C1", "Silver", "Leeds", "INSERT", 1), change("C1", "Gold", "Leeds", "UPDATE", 10)]))
    first = dt.date(2026, 3, 1)
    assert rows(activity.active_customers(t, days=2)) == [
        (first + dt.timedelta(days), tier, 1.0)
        for days, tier in ((0, "Silver"), (1, "Silver"), (1, "Gold"), (2, "Gold"), (4, None))]
    stored = t.store.read("daily_active_customers")
    assert activity.active_in_span(stored, days=5).filter("day = '2026-03-05'").count() == 3
