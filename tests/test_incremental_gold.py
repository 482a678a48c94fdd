"""Gold kept current from both feeds, against gold built at once from all rows."""

import random

import pytest

from tests.helpers import change, order, rows, tables, write_source
from tidemark.sources.readers import stream_parquet
from tidemark.sources.schemas import CUSTOMERS_CDF, ORDERS_SOURCE
from tidemark.sources.store import TableStore
from tidemark.streaming.gold import IncrementalGold


def land(spark, folder, run, orders=(), changes=()):
    for kind, schema, found in (("orders", ORDERS_SOURCE, orders), ("changes", CUSTOMERS_CDF, changes)):
        spark.createDataFrame(list(found), schema).coalesce(1).write.parquet(f"{folder}/{kind}/{run}")


def update(spark, folder):
    gold = IncrementalGold(spark, TableStore(spark, f"{folder}/tables"), buckets=4)
    return rows(gold.run(stream_parquet(spark, f"{folder}/orders/*/*.parquet", ORDERS_SOURCE),
                         stream_parquet(spark, f"{folder}/changes/*/*.parquet", CUSTOMERS_CDF)))


def test_every_run_equals_gold_built_at_once(spark, scratch):
    """Orders and events arrive late, repeated and shuffled; customers leave and return."""
    rng = random.Random(4)
    ids = [f"C{i}" for i in range(6)]
    orders = [order(rng.choice([None, n]), rng.choice([*ids, "C9", None]), rng.randint(1, 4),
                    rng.choice([None, "1.25", "20.00"])) for n in range(60)]
    changes = [change(rng.choice(ids), rng.choice(["Gold", "Silver", None]), "Leeds",
                      rng.choice(["INSERT", "UPDATE", "DELETE"]), n) for n in range(40)]
    rng.shuffle(changes)
    applied: tuple[list, list] = [], []
    for run in range(4):
        new = orders[run * 15:(run + 1) * 15], changes[run * 10:(run + 1) * 10] + changes[:run]
        for done, more in zip(applied, new):
            done += more
        land(spark, scratch, run, *new)
        at_once = tables(spark, write_source(spark, f"{scratch}/all-{run}", *applied)).orders_curated()
        assert update(spark, scratch) == rows(at_once)
    assert update(spark, scratch) == rows(at_once)


def test_failed_run_keeps_gold_and_replay_adds_nothing(spark, scratch):
    land(spark, scratch, 0, [order(1, "C1", 2, "1.50")], [change("C1", "Gold", "Porto", "INSERT", 5)])
    assert update(spark, scratch) == [("Gold", 1, 3.0)]
    store = TableStore(spark, f"{scratch}/tables")
    runner = IncrementalGold(spark, store)
    again = spark.createDataFrame(
        [(7, "C1", 1, 4.0, 4.0, True, None), (None, "C1", None, None, None, False, (9, True, "Gold"))],
        "order_id long, customer_id string, quantity int, unit_price double, line_total double, "
        "is_order boolean, event struct<sequence_num: long, gone: boolean, tier: string>")
    for _ in range(2):
        runner.apply_batch(again, 1)
        assert rows(store.read("orders_curated")) == [(None, 2, 7.0)]
    land(spark, scratch, 1, [order(2, None, 0, "1.00")])
    with pytest.raises(Exception, match="positive_quantity"):
        update(spark, scratch)
    assert rows(store.read("orders_curated")) == [(None, 2, 7.0)]


def test_nothing_landed_gives_an_empty_table(spark, scratch):
    land(spark, scratch, 0)
    assert update(spark, scratch) == []
