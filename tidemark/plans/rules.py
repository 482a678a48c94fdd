"""Reports and actions driven by the declared quality rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.quality import (
    ExpectationFailed,
    broken_rules,
    violation_report,
)
from tidemark.plans.retail import LINE_COLUMNS, ORDERS_CLEAN_RULES, RetailTables, publish_clean


def apply_quality_rules(t: RetailTables, dataset: str = "orders_clean") -> DataFrame:
    """Apply the rules declared for ``dataset`` to the order lines: stop on fail rules,
    drop on drop rules, count warn rules. Returns the surviving rows."""
    return publish_clean(t.store, t.order_lines(), name=f"{dataset}_declared",
                         columns=LINE_COLUMNS, rules=t.declared_rules(dataset))


def quality_rule_report(t: RetailTables, dataset: str = "orders_clean") -> DataFrame:
    """Violations of each declared rule over all order lines; nothing dropped or failed."""
    return violation_report(t.order_lines(), t.declared_rules(dataset))


def order_rule_violations(t: RetailTables, dataset: str = "orders_clean") -> DataFrame:
    """Quarantine: every order line breaking a declared rule, with the rules it breaks."""
    rows = broken_rules(t.order_lines(), t.declared_rules(dataset))
    return t.store.replace(f"{dataset}_quarantine", rows)


def fail_rule_guard(t: RetailTables, stand_in: DataFrame) -> DataFrame:
    """Show that the fail rule stops a run and publishes nothing.

    Publishes ``orders_clean`` from the real orders, then runs the same stage on the
    ``stand_in`` order lines, which must break ``positive_quantity``. The run must
    fail naming that rule and leave the published table as it was. Returns the
    violations per rule found in the stand-in, counted before any row is dropped.
    """
    before = t.orders_clean()
    kept_path = t.store.snapshot("orders_clean")
    kept_rows = before.count()
    try:
        publish_clean(t.store, stand_in)
    except ExpectationFailed as failure:
        if failure.rule != "positive_quantity":
            raise
        counts = failure.counts
    else:
        raise AssertionError("the stand-in orders passed positive_quantity")
    if t.store.snapshot("orders_clean") != kept_path:
        raise AssertionError("a failed run replaced orders_clean")
    if t.store.read("orders_clean").count() != kept_rows:
        raise AssertionError("orders_clean changed after a failed run")
    rows = [(e.name, int(counts[e.name])) for e in ORDERS_CLEAN_RULES]
    return t.spark.createDataFrame(rows, "rule_name string, violations bigint")
