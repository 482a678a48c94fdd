"""Histories from partial updates and truncates, histories on two time axes, and the join to
every version, against plain versions of the same rules."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, Rows, change, rows
from tidemark.operators.bitemporal import two_axis_history
from tidemark.operators.scd2 import ChangeFeedError, sequence_changes
from tidemark.operators.skew import SkewPolicy
from tidemark.plans.retail import CUSTOMER_CHANGES
from tidemark.sources.schemas import CUSTOMERS_CDF
from tidemark.sources.store import TableStore
from tidemark.streaming.history import IncrementalHistory

HOT = SkewPolicy(rows_per_task=3, sample_fraction=1.0)
PARTIAL = replace(CUSTOMER_CHANGES, unchanged_when_null=("tier", "city"))
TRUNCATED = replace(CUSTOMER_CHANGES, truncate_when="operation = 'TRUNCATE'")


def made_up_changes(seed, n=40):
    """Distinct events of a few customers in random arrival order, some delivered twice."""
    rng = random.Random(seed)
    events = [change(rng.choice("AAAB"), rng.choice(["Gold", "Bronze", None]), rng.choice(["Oslo", None]),
                     rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), seq, landed=rng.randint(0, n // 2))
              for seq in range(n)]
    return rng.sample(events, n) + events[:3]


def plain_history(events, truncates=(), partial=False):
    """Versions as (customer, tier, city, start, end), one customer and event at a time."""
    out = []
    for customer in {e[0] for e in events}:
        mine = sorted({e[:5] for e in events if e[0] == customer}, key=lambda e: e[4])
        now = {}
        for i, (_, tier, city, operation, seq) in enumerate(mine):
            if operation == "DELETE":
                now = {}
                continue
            if any(now.get("at", seq) < cut <= seq for cut in truncates):
                now = {}
            now = {"tier": tier or now.get("tier"), "city": city or now.get("city"), "at": seq}
            ends = [e[4] for e in mine[i + 1:i + 2]] + [cut for cut in truncates if cut > seq]
            shown = (now["tier"], now["city"]) if partial else (tier, city)
            out.append((customer, *shown, seq, min(ends, default=None)))
    return out


@pytest.mark.parametrize("skew", [None, HOT])
def test_partial_updates_and_truncates(spark, skew):
    events, cuts = made_up_changes(1), [5, 17, 18, 60]
    feed = spark.createDataFrame(events, CUSTOMERS_CDF)
    both = spark.createDataFrame([*events, *(change(None, None, None, "TRUNCATE", cut) for cut in cuts)], CUSTOMERS_CDF)
    spec = replace(PARTIAL, truncate_when=TRUNCATED.truncate_when)
    assert rows(sequence_changes(feed, PARTIAL, skew).history()) == plain_history(events, partial=True)
    assert rows(sequence_changes(both, TRUNCATED, skew).history()) == plain_history(events, cuts)
    assert rows(sequence_changes(both, spec, skew).history()) == plain_history(events, cuts, partial=True)
    assert rows(sequence_changes(feed, TRUNCATED, skew).history()) == plain_history(events)


def test_only_truncates_may_lack_a_key(spark):
    feed = spark.createDataFrame([change(None, None, None, "TRUNCATE", 3), change(None, "Gold", "x", "INSERT", 4)],
                                 CUSTOMERS_CDF)
    changes = sequence_changes(feed, TRUNCATED)
    changes.history().collect()
    with pytest.raises(ChangeFeedError, match="1 change events have a null key"):
        changes.check()
    with pytest.raises(ChangeFeedError, match="null sequence"):
        sequence_changes(spark.createDataFrame([change(None, None, None, "TRUNCATE", None)], CUSTOMERS_CDF), TRUNCATED)


def test_partial_updates_that_land_late_in_a_stream(spark, scratch):
    events = made_up_changes(2, n=24)
    runner = IncrementalHistory(spark, TableStore(spark, f"{scratch}/tables"), PARTIAL, buckets=2)
    for i in range(3):
        runner.apply_batch(spark.createDataFrame(events[i * 9:i * 9 + 9], CUSTOMERS_CDF), i)
    assert rows(runner.history()) == plain_history(events, partial=True)


@pytest.mark.parametrize("skew", [None, HOT])
def test_two_axes_hold_every_state_of_knowledge(spark, skew):
    for seed in (3, 4):
        events = made_up_changes(seed)
        if seed == 4:  # arrived in reverse
            events = [change(*e[:5], landed=100 - e[4]) for e in events]
        history, changes = two_axis_history(
            spark.createDataFrame(events, CUSTOMERS_CDF), CUSTOMER_CHANGES, "landed_at", skew)
        found = [tuple(r) for r in history.withColumns({c: F.unix_micros(c) for c in (
            "known_from", "known_until")}).collect()]
        assert len(found) <= 2 * len(events)
        for hour in range(-1, 102):
            landed = [e for e in events if e[5] <= T0 + timedelta(hours=hour)]
            now = int((T0 + timedelta(hours=hour)).timestamp()) * 10**6
            assert Rows(r[:5] for r in found if r[5] <= now and (r[6] is None or now < r[6])) == plain_history(landed)
        changes.check()
