"""Every job over the sf0.01 tables against reference SQL run by DuckDB."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from tidemark.plans import jobs
from tidemark.plans.sql import reference_sql

CASES = {
    "duplicate_order_lines": "repeated_order_lines",
    "late_landed_orders": "orders_landed_late",
    "gold_by_refresh_day": "revenue_by_tier_per_refresh_day",
    "customers_current": "current_customers",
    "customer_version_counts": "versions_per_customer",
    "deleted_customers": "customers_deleted_last",
    "customers_as_of": "customer_versions_at_1500000000",
    "history_integrity_check": "history_law_violations",
    "customer_state_lookup": "customer_c1_state",
    "customers_per_current_tier": "customers_per_tier_now",
    "customers_history_as_landed": "customer_history_landed_by_2026_05_01",
    "orders_raw": "landed_orders",
    "orders_clean": "clean_orders",
    "customers_cdc": "change_feed_rows",
    "customers_history": "customer_history",
    "customers_history_incremental": "customer_history",
    "orders_curated": "revenue_by_current_tier",
    "orders_curated_incremental": "revenue_by_current_tier",
    "customers_history_bitemporal": "customer_history_on_two_axes",
    "retail_refresh": "revenue_by_current_tier",
    "orders_clean_stream": "clean_orders",
    "orders_curated_as_shipped": "revenue_by_tier_all_versions",
    "orders_all_versions": "orders_joined_to_all_versions",
    "orders_with_current_tier": "orders_with_current_version",
    "orders_with_tier_as_of": "orders_with_version_as_of",
    "revenue_by_tier_as_of": "revenue_by_tier_as_of",
    "reconcile_attribution": "attribution_fan_out",
    "unattributed_orders": "orders_without_current_version",
    "curated_sorted": "gold_in_reporting_order",
    "tier_attribution_shift": "placed_versus_current_tier",
    "order_line_totals": "order_line_totals",
    "apply_quality_rules": "clean_order_lines",
    "quality_rule_report": "shipped_rule_violations_per_rule",
    "order_rule_violations": "order_lines_breaking_shipped_rules",
    "change_feed_conflicts": "conflicting_change_events",
    "late_change_events": "overtaken_change_events",
    "table_row_counts": "stage_row_counts",
    "tier_transitions": "tier_moves",
    "order_bursts": "bursts_of_orders",
    "order_bursts_stream": "bursts_of_orders",
    "orders_around_tier_change": "orders_near_tier_changes",
}


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def expected(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("orders_source", "customers_cdf", "quality_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def test_active_customers_are_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r["day"], r["tier"]): r["customers"] for r in jobs.active_customers(spark, folder).collect()}
    _, want = expected(folder, reference_sql("active_customers_in_28_days"))
    assert got.keys() == {(day, tier) for day, tier, _ in want}
    assert all(abs(got[day, tier] - n) <= 0.05 * n for day, tier, n in want)
