"""Histories of named feeds and of full copies, and gold restated per day."""

from datetime import date

import pytest

from tests.helpers import change, order, rows, tables, write_source
from tidemark.operators.quality import ExpectationFailed
from tidemark.operators.scd2 import ChangeFeedError
from tidemark.plans.flows import apply_change_flow, history_from_snapshots
from tidemark.plans.refresh import gold_movement, retail_refresh
from tidemark.plans.restated import gold_by_refresh_day
from tidemark.plans.retail import RetailTables
from tidemark.sources.store import TableStore

FEED = "sku string, price int, tags map<string,int>, gone boolean, changed bigint"


def flow(spark, scratch, events, **options):
    spark.createDataFrame(events, FEED).createOrReplaceTempView("price_changes")
    return apply_change_flow(TableStore(spark, scratch), "price_changes", "prices", keys=["sku"],
                             sequence="changed", delete_when="gone", **options)


def test_change_flow_keeps_every_column_not_left_out(spark, scratch):
    events = [("A", 2, {"x": 1, "y": 2}, None, 5), ("A", 1, None, False, 1), ("A", 2, None, True, 9),
              ("A", 2, {"y": 2, "x": 1}, None, 5), ("B", None, {}, None, 3)]
    got = flow(spark, scratch, events, leave_out=["gone"])
    assert got.columns == ["sku", "price", "tags", "changed", "__START_AT", "__END_AT"]
    assert [tuple(r) for r in got.orderBy("sku", "changed").collect()] == [
        ("A", 1, None, 1, 1, 5), ("A", 2, {"x": 1, "y": 2}, 5, 5, 9), ("B", None, {}, 3, 3, None)]


@pytest.mark.parametrize("bad", [
    [("A", 1, None, None, 1), ("A", 1, None, False, 1)],  # differ in a column that is left out
    [(None, 1, None, None, 1)], [("A", 1, None, None, None)]])
def test_change_flow_fails_on_undefined_order_and_keeps_the_old_table(spark, scratch, bad):
    flow(spark, scratch, [("A", 1, None, None, 1)], leave_out=["gone", "changed"])
    with pytest.raises(ChangeFeedError):
        flow(spark, scratch, bad, leave_out=["gone", "changed"])
    assert rows(TableStore(spark, scratch).read("prices"), "sku", "price") == [("A", 1)]


def test_history_from_snapshots(spark):
    copies = [("A", "x", 1), ("A", "x", 2), ("A", "y", 4), ("A", "y", 5), ("A", "x", 7),
              ("B", None, 2), ("B", None, 4), (None, "z", 7)]
    df = spark.createDataFrame(copies, "id string, tier string, snapshot int")
    got = history_from_snapshots(df, [1, 2, 4, 5, 6, 7], keys=["id"], columns=["tier"])
    assert rows(got) == [("A", "x", 1, 4), ("A", "y", 4, 6), ("A", "x", 7, None), ("B", None, 2, 5),
                         (None, "z", 7, None)]
    assert rows(history_from_snapshots(df.limit(0), [1], keys=["id"], columns=["tier"])) == []


def test_gold_per_day_moves_earlier_orders(spark, scratch):
    orders = [order(1, "C1", 2, "1.50", landed=1), order(2, "C2", 1, None, landed=23),
              order(3, "C1", 1, "4.00", landed=49), order(4, None, 1, "9.00", landed=200)]
    changes = [change("C1", "Gold", "Porto", "INSERT", 5, landed=24),
               change("C1", "Silver", "Porto", "INSERT", 2, landed=50),
               change("C1", "Gold", "Porto", "DELETE", 9, landed=96)]
    t = tables(spark, write_source(spark, scratch, orders, changes))
    first, second, third, fifth, ninth = (date(2026, 3, d) for d in (1, 2, 3, 5, 9))
    assert rows(gold_by_refresh_day(t)) == [
        (first, None, 2, 3.0), (second, "Gold", 1, 3.0), (second, None, 1, None),
        (third, "Gold", 2, 7.0), (third, None, 1, None), (fifth, None, 3, 7.0), (ninth, None, 3, 7.0)]
    assert rows(t.orders_curated()) == [(None, 3, 7.0)]


def test_gold_per_day_of_nothing_and_of_bad_quantities(spark, scratch):
    assert rows(gold_by_refresh_day(tables(spark, write_source(spark, f"{scratch}/none")))) == []
    bad = write_source(spark, f"{scratch}/bad", [order(1, "C1", 0, "1.00")])
    with pytest.raises(ExpectationFailed):
        gold_by_refresh_day(tables(spark, bad))


def test_refresh_from_named_tables_shows_what_moved(spark, scratch):
    spark.sql(f"CREATE DATABASE named_retail LOCATION '{scratch}/catalog'")
    source = tables(spark, write_source(
        spark, f"{scratch}/first", [order(1, "C1", 1, "2.00"), order(2, "C2", 1, "3.00")]))
    later = tables(spark, write_source(
        spark, f"{scratch}/later", [order(3, "C1", 1, "1.00")],
        [change("C1", "Gold", "Porto", "INSERT", 1), change("C2", "Gold", "Porto", "INSERT", 1)]))
    named = RetailTables.open(spark, None, f"{scratch}/tables", database="named_retail")
    gold = []
    for t in (source, later):
        t.orders_source().write.format("parquet").mode("append").saveAsTable("named_retail.orders_source")
        t.change_feed().write.format("parquet").mode("append").saveAsTable("named_retail.customers_cdf")
        gold.append(retail_refresh(named, publish_in="named_retail"))
    assert rows(gold_movement(*gold)) == [("Gold", None, 3, None, 6.0), (None, 2, None, 5.0, None)]
    assert rows(spark.table("named_retail.orders_curated")) == [("Gold", 3, 6.0)]
    assert spark.table("named_retail.orders_clean").count() == 3
