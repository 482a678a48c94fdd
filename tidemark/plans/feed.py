"""Diagnostics of the customer change feed: conflicting events, late arrivals and
row counts of every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.overtaking import LATE_COLUMNS, overtaking_counter
from tidemark.operators.aggregates import named_counts
from tidemark.operators.skew import BLOCK, SkewPolicy, find_hot_keys, with_blocks
from tidemark.plans.retail import RetailTables

LATE_SCHEMA = ("customer_id string, sequence_num bigint, operation string, "
               "landed_at timestamp, overtaken bigint")


def change_feed_conflicts(t: RetailTables) -> DataFrame:
    """(customer_id, sequence_num) pairs that make the history undefined: a non-null pair
    carrying more than one distinct (tier, city, operation), with that number, or a
    pair with a null part, with its row count. Exact repeats are not conflicts."""
    feed = t.change_feed()
    grouped = feed.groupBy("customer_id", "sequence_num").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct("tier", "city", "operation")).alias("_variants"))
    partial = F.col("customer_id").isNull() | F.col("sequence_num").isNull()
    return (grouped.filter(partial | (F.col("_variants") > 1))
            .select("customer_id", "sequence_num",
                    F.when(partial, F.col("_rows")).otherwise(F.col("_variants"))
                    .alias("variants")))


def _overtaking(df: DataFrame, group_cols: list[str], seq_col: str, time_col: str,
                out_col: str) -> DataFrame:
    """``df`` plus ``out_col``: rows of the same group with a higher sequence and an
    earlier time. Groups are hash-partitioned, sorted and counted in batches."""
    schema = StructType(df.schema.fields + [StructField(out_col, LongType())])
    ordered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, time_col, seq_col)
    return ordered.mapInPandas(overtaking_counter(group_cols, seq_col, time_col, out_col),
                               schema)


def late_change_events(t: RetailTables, skew: SkewPolicy | None = None) -> DataFrame:
    """Events that landed after an event of the same customer with a higher sequence,
    with the number of such events. Copies of an event count once, at their earliest
    landing time.

    Customers are counted per partition in vectorized batches. A hot customer is cut
    into sequence blocks i and landing-time blocks j; an event in cell (i, j) is
    overtaken by events of its own landing strip j (counted within that strip), by
    events of its sequence strip i in earlier landing blocks (counted within that
    strip), and by every event of the cells with a higher i and a lower j (summed
    over a small grid). No task holds more than one strip of a hot customer.
    """
    skew = skew or t.skew
    distinct = t.change_feed().groupBy("customer_id", "sequence_num").agg(
        F.min("landed_at").alias("landed_at"),
        F.min_by("operation", "landed_at").alias("operation"))
    d = distinct.select(*LATE_COLUMNS, F.unix_micros("landed_at").alias("_l"))
    layouts = find_hot_keys(d, ["customer_id"], ["sequence_num", "_l"], skew)
    if layouts is None:
        counted = _overtaking(d, ["customer_id"], "sequence_num", "_l", "overtaken")
        return counted.filter(F.col("overtaken") > 0).select(*LATE_COLUMNS, "overtaken")

    by_seq, by_time = layouts
    blocked = (with_blocks(d, by_seq, ["customer_id"], "sequence_num")
               .withColumnRenamed(BLOCK, "_si"))
    blocked = (with_blocks(blocked, by_time, ["customer_id"], "_l")
               .withColumnRenamed(BLOCK, "_li"))
    in_time_strip = _overtaking(blocked, ["customer_id", "_li"], "sequence_num", "_l", "_a")
    hot_keys = F.broadcast(by_seq.frame.select("customer_id"))
    cold = in_time_strip.join(hot_keys, "customer_id", "left_anti").select(
        *LATE_COLUMNS, F.col("_a").alias("overtaken"))
    hot_rows = in_time_strip.join(hot_keys, "customer_id", "left_semi")

    in_seq_strip = _overtaking(blocked.join(hot_keys, "customer_id", "left_semi"),
                               ["customer_id", "_si"], "sequence_num", "_li", "_b")
    cells = (blocked.join(hot_keys, "customer_id", "left_semi")
             .groupBy("customer_id", "_si", "_li").agg(F.count(F.lit(1)).alias("_n")))
    grid = (by_seq.grid().withColumnRenamed(BLOCK, "_si")
            .join(by_time.grid().withColumnRenamed(BLOCK, "_li"), "customer_id")
            .join(cells, ["customer_id", "_si", "_li"], "left")
            .withColumn("_n", F.coalesce(F.col("_n"), F.lit(0))))
    earlier = Window.partitionBy("customer_id", "_si").orderBy("_li").rowsBetween(
        Window.unboundedPreceding, -1)
    later = Window.partitionBy("customer_id", "_li").orderBy("_si").rowsBetween(
        1, Window.unboundedFollowing)
    dominating = (grid.withColumn("_w", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                  .withColumn("_g", F.coalesce(F.sum("_w").over(later), F.lit(0)))
                  .select("customer_id", "_si", "_li", "_g"))
    hot = (hot_rows.join(in_seq_strip.select("customer_id", "sequence_num", "_b"),
                         ["customer_id", "sequence_num"])
           .join(dominating, ["customer_id", "_si", "_li"], "left")
           .select(*LATE_COLUMNS, (F.col("_a") + F.col("_b") + F.coalesce(F.col("_g"), F.lit(0)))
                   .alias("overtaken")))
    return cold.unionByName(hot).filter(F.col("overtaken") > 0)


def table_row_counts(t: RetailTables) -> DataFrame:
    """Row counts of both sources and of every table the refresh derives."""
    return named_counts([
        ("orders_source", t.orders_source()),
        ("customers_cdf", t.change_feed()),
        ("orders_raw", t.orders_raw()),
        ("orders_clean", t.orders_clean()),
        ("customers_history", t.customers_history()),
        ("customers_current", t.customers_current()),
        ("orders_curated", t.orders_curated()),
    ])
