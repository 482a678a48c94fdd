"""Gold totals, attribution joins and their reconciliation."""

import random

from tests.helpers import SEED_CHANGES, SEED_ORDERS, rows, tables, write_source

F2 = SEED_CHANGES[:3]


def brute_as_of(orders, versions):
    out = []
    for o in orders:
        match = [v for v in versions if v[0] == o[1] and v[3] <= o[4]
                 and (v[4] is None or o[4] < v[4])]
        assert len(match) <= 1
        m = match[0] if match else (None, None, None, None, None)
        out.append((o[0], o[1], o[4], m[1], m[2], m[3]))
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))


def test_tier_transitions_on_seed(spark, scratch):
    from tidemark.plans.customers import tier_transitions
    t = tables(spark, write_source(spark, scratch, SEED_ORDERS, SEED_CHANGES))
    assert rows(tier_transitions(t)) == [("Silver", "Gold", 2, 2), ("Silver", "Silver", 1, 1)]
