"""The committed table store."""

import pytest

from tidemark.sources.store import TableStore


def test_replace_keeps_previous_contents_when_a_check_fails(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))

    def refuse():
        raise ValueError("no")

    with pytest.raises(ValueError):
        store.replace("t", spark.range(10), check=refuse)
    assert store.read("t").count() == 3
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5


def test_replayed_batch_is_read_once(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("a", 0, spark.range(2))
    store.append("a", 1, spark.range(3))
    store.append("a", 1, spark.range(3))
    assert store.read_batches("a", spark.range(1).schema).count() == 5


def test_versions_order_snapshots(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("s", spark.range(1), version=0)
    store.replace("s", spark.range(2), version=1)
    assert store.read("s").count() == 2
    assert store.read("s", before=1).count() == 1
    assert store.read("s", before=0) is None
