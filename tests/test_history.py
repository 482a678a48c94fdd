"""Type 2 history from change events: ordering, deletes, input rules and laws."""

import random
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import SEED_CHANGES, T0, change, rows, tables, write_source
from tidemark.operators.scd2 import ChangeFeedError, integrity_violations, sequence_changes
from tidemark.operators.skew import BLOCK, SkewPolicy, find_hot_keys, with_blocks
from tidemark.plans import customers
from tidemark.plans.retail import CUSTOMER_CHANGES
from tidemark.sources.schemas import CUSTOMERS_CDF

HOT = SkewPolicy(rows_per_task=2, sample_fraction=1.0)


def history(spark, events, skew=None):
    df = spark.createDataFrame(list(events), CUSTOMERS_CDF)
    changes = sequence_changes(df, CUSTOMER_CHANGES, skew)
    out = rows(changes.history())
    changes.check()
    return out


def test_stored_history_and_reports(spark, scratch):
    t = tables(spark, write_source(spark, scratch, changes=[
        change("A7", "Gold", "Porto", "UPDATE", 8), change("A7", "Bronze", "Faro", "INSERT", 2),
        change("B2", "Gold", "Kyoto", "INSERT", 5), change("B2", None, "Osaka", "UPDATE", 6),
        change("D4", "Silver", "Lima", "INSERT", 1), change("D4", "Silver", "Lima", "DELETE", 9)]))
    assert rows(t.customers_history()) == [
        ("A7", "Bronze", "Faro", 2, 8), ("A7", "Gold", "Porto", 8, None),
        ("B2", "Gold", "Kyoto", 5, 6), ("B2", None, "Osaka", 6, None), ("D4", "Silver", "Lima", 1, 9)]
    assert rows(customers.customer_version_counts(t)) == [("A7", 2, 1), ("B2", 2, 1), ("D4", 1, 0)]
    assert rows(customers.customers_as_of(t, 6)) == [
        ("A7", "Bronze", "Faro", 2, 8), ("B2", None, "Osaka", 6, None), ("D4", "Silver", "Lima", 1, 9)]
    assert rows(customers.customers_per_current_tier(t)) == [("Gold", 1), (None, 1)]
    assert rows(customers.customer_state(t, "A7")) == [("A7", "Gold", "Porto", 8)]
    for other in ("D4", "a7", "Z"):
        assert rows(customers.customer_state(t, other)) == []


def test_history_as_landed(spark, scratch):
    t = tables(spark, write_source(spark, scratch, changes=[
        change("A7", "Gold", "Porto", "INSERT", 3, landed=1), change("A7", "Bronze", "Faro", "UPDATE", 1, landed=9)]))
    assert rows(customers.customers_history_as_landed(t, T0 + timedelta(hours=5))) == [
        ("A7", "Gold", "Porto", 3, None)]
    assert rows(customers.customers_history_as_landed(t, T0)) == []


def test_blocks_of_clustered_sequences_are_even(spark):
    events = [change("K", "A", "x", "UPDATE", i) for i in range(3000)]
    df = spark.createDataFrame([*events, change("K", "A", "x", "UPDATE", 10**9)], CUSTOMERS_CDF)
    policy = SkewPolicy(rows_per_task=300, sample_fraction=1.0)
    hot = find_hot_keys(df, ["customer_id"], ["sequence_num"], policy)[0]
    sizes = [r["count"] for r in with_blocks(df, hot, ["customer_id"], "sequence_num").groupBy(BLOCK).count().collect()]
    assert sum(sizes) == 3001 and len(sizes) >= 6 and max(sizes) < 700


def test_seed_history(spark):
    assert history(spark, SEED_CHANGES) == [
        ("C1", "Silver", "London", 1, 2), ("C1", "Silver", "Birmingham", 2, 3),
        ("C1", "Gold", "Manchester", 3, None), ("C2", "Silver", "Leeds", 1, 2),
        ("C2", "Gold", "Leeds", 2, None), ("C3", "Bronze", "Bristol", 1, None),
        ("C4", "Platinum", "Edinburgh", 1, None), ("C5", "Silver", "Cardiff", 1, 2)]


def test_late_event_lands_mid_history(spark):
    events = [change("K", "A", "x", "INSERT", 1), change("K", "C", "x", "UPDATE", 9),
              change("K", "B", "x", "UPDATE", 4)]
    assert history(spark, events) == [("K", "A", "x", 1, 4), ("K", "B", "x", 4, 9),
                                      ("K", "C", "x", 9, None)]


def test_delete_before_its_insert_arrives(spark):
    events = [change("K", "A", "x", "DELETE", 5), change("K", "A", "x", "INSERT", 1)]
    assert history(spark, events) == [("K", "A", "x", 1, 5)]


def test_gap_after_delete(spark):
    events = [change("K", "A", "x", "INSERT", 1), change("K", "A", "x", "DELETE", 2),
              change("K", "B", "x", "INSERT", 7)]
    assert history(spark, events) == [("K", "A", "x", 1, 2), ("K", "B", "x", 7, None)]


def test_exact_repeats_count_once(spark):
    e = change("K", "A", "x", "INSERT", 1)
    assert history(spark, [e, e]) == [("K", "A", "x", 1, None)]


def test_conflicting_events_raise(spark):
    with pytest.raises(ChangeFeedError):
        history(spark, [change("K", "A", "x", "INSERT", 1), change("K", "B", "x", "INSERT", 1)])


def test_update_changing_nothing_opens_a_version(spark):
    events = [change("K", "A", "x", "INSERT", 1), change("K", "A", "x", "UPDATE", 2)]
    assert history(spark, events) == [("K", "A", "x", 1, 2), ("K", "A", "x", 2, None)]


@pytest.mark.parametrize("event", [change(None, "A", "x", "INSERT", 1),
                                   change("K", "A", "x", "INSERT", None)])
def test_null_key_or_sequence_raises(spark, event):
    with pytest.raises(ChangeFeedError):
        history(spark, [event, change("K", "A", "x", "INSERT", 2)])


@pytest.mark.parametrize("operation", [None, "delete", "UPSERT"])
def test_only_exact_delete_deletes(spark, operation):
    events = [change("K", "A", "x", "INSERT", 1), change("K", "B", None, operation, 2)]
    assert history(spark, events) == [("K", "A", "x", 1, 2), ("K", "B", None, 2, None)]


def test_failed_history_publishes_nothing(spark, scratch):
    t = tables(spark, write_source(spark, scratch, changes=[
        change("K", "A", "x", "INSERT", 1), change("K", "B", "x", "INSERT", 1)]))
    with pytest.raises(ChangeFeedError):
        t.customers_history()
    assert t.store.snapshot("customers_history") is None


def random_feed(seed, keys=4, events=40):
    rnd = random.Random(seed)
    out, seqs = [], rnd.sample(range(1, 500), events)
    for i, s in enumerate(seqs):
        key = "HOT" if rnd.random() < 0.6 else f"K{rnd.randrange(keys)}"
        op = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", None])
        out.append(change(key, rnd.choice(["Gold", "Silver", None]), f"c{i % 3}", op, s, i))
    return out


def brute_history(events):
    """Reference: per key, sort distinct events and link each to the next."""
    by_key = {}
    for e in set((c[0], c[1], c[2], c[3], c[4]) for c in events):
        by_key.setdefault(e[0], []).append(e)
    out = []
    for key, evs in by_key.items():
        evs.sort(key=lambda e: e[4])
        for i, e in enumerate(evs):
            if e[3] != "DELETE":
                out.append((key, e[1], e[2], e[4], evs[i + 1][4] if i + 1 < len(evs) else None))
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(0, 10_000))
def test_any_order_gives_the_brute_force_history(spark, seed):
    events = random_feed(seed)
    shuffled = events[:]
    random.Random(seed + 1).shuffle(shuffled)
    want = brute_history(events)
    assert history(spark, shuffled) == want
    assert history(spark, events, HOT) == want


def test_hot_key_blocks_match_plain_window(spark):
    events = random_feed(3, events=200)
    assert history(spark, events, HOT) == history(spark, events, SkewPolicy(enabled=False))


def test_laws_hold_and_checker_finds_defects(spark):
    df = spark.createDataFrame(random_feed(11, events=120), CUSTOMERS_CDF)
    hist = sequence_changes(df, CUSTOMER_CHANGES).history()
    assert integrity_violations(hist, CUSTOMER_CHANGES).count() == 0
    bad = spark.createDataFrame(
        [("K", "A", "x", 1, 5), ("K", "B", "x", 3, None), ("K", "C", "x", 7, None),
         ("J", "A", "x", 4, 4), ("J", "A", "x", None, 9)],
        "customer_id string, tier string, city string, __START_AT bigint, __END_AT bigint")
    found = rows(integrity_violations(bad, CUSTOMER_CHANGES))
    assert rows(integrity_violations(bad, CUSTOMER_CHANGES, skew=HOT)) == found
    assert found == [("J", "bad_bounds", 4), ("J", "null_start", None),
                     ("K", "many_open", 3), ("K", "many_open", 7),
                     ("K", "overlap", 1), ("K", "overlap", 3), ("K", "overlap", 7)]


def test_composite_keys_and_timestamp_sequence(spark):
    from datetime import datetime, timezone

    from tidemark.operators.scd2 import ChangeSpec

    def at(day):
        return datetime(2026, 1, day, tzinfo=timezone.utc)

    spec = ChangeSpec(keys=("store", "sku"), sequence="changed_at", delete_when="op = 'D'",
                      columns=("price",), left_out=("op",), start="valid_from", end="valid_to")
    events = spark.createDataFrame(
        [("S1", "A", 10, "I", at(1), "feed-1"), ("S1", "A", 12, "U", at(5), "feed-2"),
         ("S1", "B", 7, "I", at(2), "feed-1"), ("S2", "A", 9, "I", at(3), "feed-1"),
         ("S1", "A", 12, "D", at(9), "feed-3"), ("S1", "A", 11, "U", at(3), "feed-3")],
        "store string, sku string, price int, op string, changed_at timestamp, source string")
    changes = sequence_changes(events, spec)
    got = rows(changes.history())
    changes.check()
    assert changes.history().columns == ["store", "sku", "price", "valid_from", "valid_to"]
    def read(day):
        return at(day).replace(tzinfo=None)

    assert got == [("S1", "A", 10, read(1), read(3)), ("S1", "A", 11, read(3), read(5)),
                   ("S1", "A", 12, read(5), read(9)), ("S1", "B", 7, read(2), None),
                   ("S2", "A", 9, read(3), None)]


def test_integrity_check_splits_hot_keys(spark):
    rnd = random.Random(8)
    versions = []
    for key, n in [("HOT", 60), ("K", 5)]:
        starts = sorted(rnd.sample(range(0, 2000), n))
        for i, st_ in enumerate(starts):
            end = starts[i + 1] if i + 1 < n else None
            if rnd.random() < 0.15 and end is not None:
                end += rnd.choice([30, 400])  # a defect: runs into later versions
            versions.append((key, "A", "x", st_, end))
    versions.append(("HOT", "A", "x", 5000, None))
    hist = spark.createDataFrame(
        versions, "customer_id string, tier string, city string, __START_AT bigint, "
                  "__END_AT bigint")
    plain = rows(integrity_violations(hist, CUSTOMER_CHANGES, skew=SkewPolicy(enabled=False)))
    split = rows(integrity_violations(hist, CUSTOMER_CHANGES,
                                      skew=SkewPolicy(rows_per_task=6, sample_fraction=1.0)))
    assert plain == split
    assert any(r[1] == "overlap" for r in plain) and any(r[1] == "many_open" for r in plain)


def test_rows_of_a_hot_key_are_not_gathered_to_find_their_blocks(spark, capsys):
    df = spark.range(1000).selectExpr("if(id % 50 = 0, 'C2', 'C1') as customer_id", "id as at")
    hot = find_hot_keys(df, ["customer_id"], ["at"], SkewPolicy(rows_per_task=100, sample_fraction=1.0))[0]
    with_blocks(df, hot, ["customer_id"], "at").explain()
    hot.rows_of(df).explain()
    plans = capsys.readouterr().out
    assert plans.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plans


def test_history_shuffles_events_once(spark, capsys):
    df = spark.createDataFrame(SEED_CHANGES, CUSTOMERS_CDF)
    sequence_changes(df, CUSTOMER_CHANGES).history().explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
