"""Change-feed diagnostics: late arrivals and conflicting events."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import change, order, rows, tables, write_source
from tidemark.plans import customers, deliveries, feed
from tidemark.functions.overtaking import count_overtaking
from tidemark.streaming.feed import drain, register_change_feed


def brute(seq, landed):
    return np.array([sum(1 for j in range(len(seq)) if seq[j] > seq[i] and landed[j] < landed[i])
                     for i in range(len(seq))])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 10)), min_size=1, max_size=60,
                unique_by=lambda t: t[0]))
def test_overtaking_counts_match_brute_force(events):
    seq = np.array([e[0] for e in events])
    landed = np.array([e[1] for e in events])
    assert (count_overtaking(seq, landed) == brute(seq, landed)).all()


def test_overtaking_counts_groups_apart():
    rnd = np.random.default_rng(1)
    seq, landed, group = rnd.permutation(900), rnd.integers(0, 90, 900), rnd.integers(0, 7, 900)
    got = count_overtaking(seq, landed, group)
    for g in range(7):
        own = group == g
        assert (got[own] == brute(seq[own], landed[own])).all()


def test_late_events_and_conflicts(spark, scratch):
    events = [change("K", "A", "x", "INSERT", 1, landed=5), change("K", "B", "x", "UPDATE", 2, landed=1),
              change("K", "C", "x", "UPDATE", 3, landed=2), change("K", "C", "x", "UPDATE", 3, landed=9),
              change("J", "A", "x", "INSERT", 4, landed=1), change("J", "A", "y", "INSERT", 4, landed=1),
              change("L", "A", "x", "INSERT", 1, landed=3), change("L", "A", "x", "DELETE", 2, landed=3)]
    t = tables(spark, write_source(spark, scratch, changes=events))
    late = rows(feed.late_change_events(t), "customer_id", "sequence_num", "overtaken")
    assert late == [("K", 1, 2)]
    assert rows(feed.change_feed_conflicts(t)) == [("J", 4, 2)]
    assert rows(customers.deleted_customers(tables(spark, write_source(
        spark, f"{scratch}/b", changes=[e for e in events if e[0] != "J"])))) == [("L", 2, 1)]


def test_hot_customer_split_matches_brute_force(spark, scratch):
    from tidemark.operators.skew import SkewPolicy
    rnd = np.random.default_rng(4)
    events = []
    for key, n in [("HOT", 400), ("K1", 30), ("K2", 5)]:
        seqs = rnd.choice(10_000, n, replace=False)
        hours = rnd.integers(0, 200, n)
        events += [change(key, "A", "x", "UPDATE", int(s), landed=int(h))
                   for s, h in zip(seqs, hours)]
    events.append(events[3])
    t = tables(spark, write_source(spark, scratch, changes=events))
    want = []
    for key in ["HOT", "K1", "K2"]:
        mine = sorted({(e[4], e[5]) for e in events if e[0] == key})
        seq = np.array([m[0] for m in mine])
        landed = np.array([m[1].timestamp() for m in mine])
        for s, c in zip(seq, brute(seq, landed)):
            if c:
                want.append((key, int(s), int(c)))
    for skew in [SkewPolicy(enabled=False),
                 SkewPolicy(rows_per_task=40, sample_fraction=1.0)]:
        got = rows(feed.late_change_events(t, skew), "customer_id", "sequence_num", "overtaken")
        assert got == want


def test_late_orders_and_repeated_lines(spark, scratch):
    late = order(1, "C1", 2, "1.25", seq=10, landed=9)
    t = tables(spark, write_source(spark, scratch, [
        late, late, order(2, "C2", 1, "3.00", seq=20, landed=4), order(3, "C3", 1, None, seq=30, landed=6),
        order(4, "C4", 1, "1.00", seq=15, landed=4), order(None, "C5", 1, "1.00", seq=99, landed=0)]))
    assert rows(deliveries.duplicate_order_lines(t), "order_id", "copies") == [(1, 2)]
    for block in (1_000_000, 2):  # with the smaller one, sequences are cut into ranges
        got = rows(deliveries.late_landed_orders(t, block), "order_id", "late_microseconds", "lines", "revenue")
        assert got == [(1, 5 * 3_600_000_000, 2, 5.0)]


def test_row_counts_of_every_table(spark, scratch):
    t = tables(spark, write_source(
        spark, scratch, [order(1, "C1", 1, "2.00"), order(1, "C1", 1, "2.00"), order(None, "C1", 1, "2.00")],
        [change("C1", "Gold", "Rome", "INSERT", 1), change("C1", "Gold", "Pisa", "UPDATE", 2),
         change("C2", "Gold", "Rome", "INSERT", 1), change("C2", "Gold", "Rome", "DELETE", 2)]))
    assert dict(rows(feed.table_row_counts(t))) == {
        "orders_source": 3, "customers_cdf": 4, "orders_raw": 3, "orders_clean": 2, "customers_history": 3,
        "customers_current": 1, "orders_curated": 1}


def test_change_feed_view_shows_every_event_unchanged(spark, scratch):
    landed = [change("C1", "Gold", "Leeds", "UPDATE", 2), change("C1", None, None, "DELETE", 3)]
    folder = write_source(spark, scratch, [], landed + landed[:1])
    view = register_change_feed(spark, f"{folder}/customers_cdf.parquet", name="changes_seen")
    assert view.isStreaming and spark.table("changes_seen").columns == view.columns
    drained = drain(view, f"{scratch}/rows", f"{scratch}/progress")
    assert rows(drained, "customer_id", "tier", "operation", "sequence_num") == [
        ("C1", "Gold", "UPDATE", 2), ("C1", "Gold", "UPDATE", 2), ("C1", None, "DELETE", 3)]
