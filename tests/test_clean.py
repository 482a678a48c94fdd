"""Silver orders: casts, line totals and the drop, fail and warn rules."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import SHIPPED_RULES, order, rows, tables, write_source
from tidemark.operators.quality import Expectation, ExpectationFailed, QualityGuard
from tidemark.plans.retail import publish_clean
from tidemark.plans.rules import apply_quality_rules, order_rule_violations, quality_rule_report


LINES = [order(41, "C7", 2, "50.00"), order(43, "C8", 3, None), order(44, None, 1, "10.00")]


def clean(spark, scratch, orders):
    return tables(spark, write_source(spark, scratch, orders)).orders_clean()


def test_whole_table(spark, scratch):
    got = clean(spark, scratch, [
        order(31, "C7", 4, "2.25"), order(32, "C7", 1, None), order(33, None, 2, "3.00"),
        order(None, "C8", 2, "3.00"), order(34, "C8", 3, "0.19")])
    assert got.dtypes == [("order_id", "bigint"), ("customer_id", "string"), ("quantity", "int"),
                          ("unit_price", "double"), ("line_total", "double")]
    assert rows(got) == [(31, "C7", 4, 2.25, 9.0), (32, "C7", 1, None, None),
                         (34, "C8", 3, 0.19, pytest.approx(0.57))]


def test_drops_missing_order_id(spark, scratch):
    got = clean(spark, scratch, [order(2001, "C9", 1, "5.00"), order(None, "C9", 1, "5.00")])
    assert rows(got, "order_id") == [(2001,)]


def test_repeated_rows_stay_and_ids_are_kept_as_delivered(spark, scratch):
    dup = order(7, " C1", 1, "1.00")
    got = clean(spark, scratch, [dup, dup, order(8, "c1", 1, "2.00")])
    assert rows(got, "order_id", "customer_id") == [(7, " C1"), (7, " C1"), (8, "c1")]


@pytest.mark.parametrize("quantity", [0, -1, None])
def test_non_positive_or_null_quantity_fails_naming_the_rule(spark, scratch, quantity):
    with pytest.raises(ExpectationFailed) as failure:
        clean(spark, scratch, [order(1, "C1", quantity, "1.00"), order(2, "C1", 1, "1.00")])
    assert failure.value.rule == "positive_quantity"
    assert failure.value.violations == 1


def test_fail_rule_sees_rows_a_drop_rule_removes(spark, scratch):
    with pytest.raises(ExpectationFailed):
        clean(spark, scratch, [order(None, "C1", 0, "1.00"), order(2, "C1", 1, "1.00")])


def test_malformed_price_raises(spark, scratch):
    bad = spark.createDataFrame([(1, "C1", 1, "abc", 1)],
                                "order_id bigint, customer_id string, quantity int, "
                                "unit_price string, order_seq bigint")
    bad.write.parquet(f"{scratch}/orders_source.parquet")
    t = tables(spark, scratch)
    with pytest.raises(Exception):
        t.orders_raw().collect()
    assert t.store.snapshot("orders_raw") is None


def test_warn_rule_keeps_rows_and_counts(spark, scratch):
    lines = tables(spark, write_source(spark, scratch, LINES)).order_lines()
    guard = QualityGuard([Expectation("price_present", "unit_price IS NOT NULL", "warn")])
    kept = guard.apply(lines)
    assert kept.count() == 3
    assert guard.counts() == {"price_present": 1}


def test_failed_run_keeps_previous_output(spark, scratch):
    t = tables(spark, write_source(spark, scratch, LINES))
    first = rows(t.orders_clean())
    bad = t.order_lines().withColumn("quantity", F.lit(0))
    with pytest.raises(ExpectationFailed):
        publish_clean(t.store, bad)
    assert rows(t.store.read("orders_clean")) == first


def test_violation_counts_are_recorded(spark, scratch):
    t = tables(spark, write_source(spark, scratch, LINES))
    t.orders_clean().collect()
    assert t.store.metrics("orders_clean")["violations"] == {
        "has_order_id": 0, "has_customer_id": 1, "positive_quantity": 0}


def test_declared_rules_drive_the_result(spark, scratch):
    from tidemark.plans.rules import apply_quality_rules
    extra = SHIPPED_RULES + [("cheap", "orders_clean", "unit_price < 20", "drop")]
    t = tables(spark, write_source(spark, scratch, LINES, rules=extra))
    assert rows(apply_quality_rules(t), "order_id") == []
    t2 = tables(spark, write_source(spark, f"{scratch}/b", LINES, rules=SHIPPED_RULES[:1]))
    assert rows(apply_quality_rules(t2), "order_id") == [(41,), (43,), (44,)]


def test_rule_report_and_quarantine(spark, scratch):
    from tidemark.plans.rules import order_rule_violations, quality_rule_report
    t = tables(spark, write_source(spark, scratch, LINES + [order(None, None, 0, None)]))
    report = {r["rule_name"]: (r["violations"], r["rows"]) for r in quality_rule_report(t).collect()}
    assert report == {"has_order_id": (1, 4), "has_customer_id": (2, 4),
                      "positive_quantity": (1, 4), "has_unit_price": (2, 4)}
    quarantine = {r["order_id"]: r["broken_rules"] for r in order_rule_violations(t).collect()}
    assert quarantine == {43: ["has_unit_price"], 44: ["has_customer_id"],
                          None: ["has_customer_id", "has_order_id", "has_unit_price",
                                 "positive_quantity"]}


def test_rules_table_decides_and_reports_take_any_policy(spark, scratch):
    lines = [order(1, "C1", 0, "1.00"), order(None, "C1", 1, "1.00"), order(2, "C2", 1, "1.00")]
    none = tables(spark, write_source(spark, f"{scratch}/a", lines, rules=[]))
    assert apply_quality_rules(none).count() == 3
    odd = tables(spark, write_source(spark, f"{scratch}/b", lines, rules=[
        ("known_order", "orders_clean", "order_id IS NOT NULL", "quarantine")]))
    assert rows(quality_rule_report(odd)) == [("known_order", "quarantine", 1, 3)]
    assert rows(order_rule_violations(odd), "customer_id", "order_id") == [("C1", None)]
    with pytest.raises(ValueError, match="quarantine"):
        apply_quality_rules(odd)
