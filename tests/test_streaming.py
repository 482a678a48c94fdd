"""Triggered streams: incremental history and clean orders as they land."""

import pytest

from tests.helpers import SEED_CHANGES, change, order, rows, tables, write_source
from tidemark.operators.scd2 import sequence_changes
from tidemark.plans.refresh import retail_refresh
from tidemark.plans.retail import CUSTOMER_CHANGES, publish_history
from tidemark.sources.schemas import CUSTOMERS_CDF, ORDERS_SOURCE
from tidemark.sources.store import TableStore
from tidemark.streaming.feed import register_change_feed
from tidemark.streaming.history import IncrementalHistory
from tidemark.streaming.orders import CleanOrdersStream
from tidemark.sources.readers import stream_parquet


def land(spark, folder, name, events, schema):
    spark.createDataFrame(list(events), schema).write.parquet(f"{folder}/{name}")


def batch_history(spark, events):
    df = spark.createDataFrame(list(events), CUSTOMERS_CDF)
    return rows(sequence_changes(df, CUSTOMER_CHANGES).history())


LATE_RUNS = [
    [change("C1", "Silver", "London", "INSERT", 1), change("C1", "Gold", "Manchester", "UPDATE", 3),
     change("C5", "Silver", "Cardiff", "DELETE", 5)],
    [change("C1", "Silver", "Birmingham", "UPDATE", 2), change("C5", "Gold", "Cardiff", "INSERT", 2),
     change("C2", "Gold", "Leeds", "UPDATE", 2)],
    [change("C1", "Silver", "London", "INSERT", 1), change("C2", "Silver", "Leeds", "INSERT", 1),
     change("C5", "Gold", "York", "UPDATE", 9)],
]


def test_runs_with_late_events_equal_batch_history(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    runner = IncrementalHistory(spark, store, CUSTOMER_CHANGES)
    for i, events in enumerate(LATE_RUNS):
        land(spark, f"{scratch}/landing", f"run-{i}", events, CUSTOMERS_CDF)
        got = runner.run(register_change_feed(spark, f"{scratch}/landing/*/*.parquet"))
        want = batch_history(spark, [e for run in LATE_RUNS[:i + 1] for e in run])
        assert rows(got) == want
    # A run with nothing new leaves the history as it was.
    again = runner.run(register_change_feed(spark, f"{scratch}/landing/*/*.parquet"))
    assert rows(again) == want


def test_replayed_batch_changes_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    runner = IncrementalHistory(spark, store, CUSTOMER_CHANGES)
    first = spark.createDataFrame(LATE_RUNS[0], CUSTOMERS_CDF)
    second = spark.createDataFrame(LATE_RUNS[1], CUSTOMERS_CDF)
    runner.apply_batch(first, 0)
    runner.apply_batch(second, 1)
    once = rows(runner.history())
    runner.apply_batch(second, 1)
    assert rows(runner.history()) == once == batch_history(spark, LATE_RUNS[0] + LATE_RUNS[1])


def test_events_of_one_customer_rewrite_one_bucket(spark, scratch):
    """The published table can be read by name after every batch, also in the catalog."""
    store = TableStore(spark, f"{scratch}/tables")
    runner = IncrementalHistory(spark, store, CUSTOMER_CHANGES, buckets=16)
    first = [change(f"C{i}", "Gold", "Leeds", "INSERT", 1) for i in range(200)]
    late = [change("C7", "Silver", "York", "UPDATE", 5)]
    runner.apply_batch(spark.createDataFrame(first, CUSTOMERS_CDF), 0)
    before = {t: set(store.read(t).inputFiles()) for t in (runner.name, runner.state)}
    assert store.bucket_numbers(runner.name) == list(range(16))
    # The first batch settled the number of buckets.
    runner = IncrementalHistory(spark, store, CUSTOMER_CHANGES, buckets=99)
    runner.apply_batch(spark.createDataFrame(late, CUSTOMERS_CDF), 1)
    for table, files in before.items():
        new = set(store.read(table).inputFiles()) - files
        assert len({path.rsplit("/", 1)[0] for path in new}) == 1
    want = batch_history(spark, first + late)
    assert rows(store.read("customers_history")) == want
    store.register("customers_history", "default")
    assert rows(spark.table("default.customers_history")) == want
    spark.sql("DROP VIEW default.customers_history")


def test_restart_resumes_after_last_committed_run(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    land(spark, f"{scratch}/landing", "run-0", LATE_RUNS[0], CUSTOMERS_CDF)
    IncrementalHistory(spark, store, CUSTOMER_CHANGES).run(
        register_change_feed(spark, f"{scratch}/landing/*/*.parquet"))
    land(spark, f"{scratch}/landing", "run-1", LATE_RUNS[1], CUSTOMERS_CDF)
    restarted = IncrementalHistory(spark, store, CUSTOMER_CHANGES)
    got = restarted.run(register_change_feed(spark, f"{scratch}/landing/*/*.parquet"))
    assert rows(got) == batch_history(spark, LATE_RUNS[0] + LATE_RUNS[1])


def test_incremental_equals_batch_on_seed(spark, scratch):
    folder = write_source(spark, scratch, changes=SEED_CHANGES)
    store = TableStore(spark, f"{scratch}/tables")
    got = IncrementalHistory(spark, store, CUSTOMER_CHANGES).run(
        register_change_feed(spark, f"{folder}/customers_cdf.parquet"))
    assert rows(got) == rows(publish_history(store, spark.read.parquet(
        f"{folder}/customers_cdf.parquet")))


def test_clean_stream_stops_before_a_failing_batch(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    good = [order(1, "C1", 1, "1.00"), order(2, None, 1, "2.00"), order(1, "C1", 1, "1.00")]
    land(spark, f"{scratch}/landing", "run-0", good, ORDERS_SOURCE)
    stream = CleanOrdersStream(spark, store)
    got = stream.run(stream_parquet(spark, f"{scratch}/landing/*/*.parquet", ORDERS_SOURCE))
    assert rows(got, "order_id", "line_total") == [(1, 1.0), (1, 1.0)]
    land(spark, f"{scratch}/landing", "run-1", [order(3, "C1", 0, "1.00")], ORDERS_SOURCE)
    with pytest.raises(Exception, match="positive_quantity"):
        CleanOrdersStream(spark, store).run(
            stream_parquet(spark, f"{scratch}/landing/*/*.parquet", ORDERS_SOURCE))
    assert rows(stream.table(), "order_id") == [(1,), (1,)]


def test_refresh_again_with_new_rows(spark, scratch):
    """An empty feed at first, then new orders and events, then nothing new."""
    t = tables(spark, write_source(spark, scratch, [order(1, "C1", 2, "1.50")]))
    assert rows(retail_refresh(t)) == [(None, 1, 3.0)]
    spark.createDataFrame([order(2, "C1", 1, "4.00")], ORDERS_SOURCE).write.mode("append").parquet(
        f"{scratch}/orders_source.parquet")
    spark.createDataFrame([change("C1", "Gold", "Porto", "INSERT", 5)], CUSTOMERS_CDF).write.mode(
        "append").parquet(f"{scratch}/customers_cdf.parquet")
    for _ in range(2):
        assert rows(retail_refresh(t)) == [("Gold", 2, 7.0)]
        assert rows(t.store.read("customers_history")) == [("C1", "Gold", "Porto", 5, None)]
