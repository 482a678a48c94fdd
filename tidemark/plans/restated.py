"""Gold as each day's refresh would have reported it.

A customer's orders count towards the tier known at the end of the day, and move when a
newly landed event changes it. So instead of building gold once per day, every day on which
something of a customer landed takes the customer's earlier totals from the old tier and
adds the new ones to the new tier; running sums over these moves give every day's gold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_sum, holds, money
from tidemark.plans.retail import (
    CLEAN_COLUMNS,
    CUSTOMER_CHANGES,
    RetailTables,
    order_lines,
    publish_clean,
)

DAY = "refresh_day"


def landing_day(landed_at: str = "landed_at") -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / 86400).cast("int")).alias(DAY)


def orders_per_day(t: RetailTables) -> DataFrame:
    """Clean orders per customer and landing day, once the silver rules held."""
    lines = publish_clean(t.store, order_lines(t.orders_source(), landing_day()),
                          name="orders_clean_by_day", columns=[*CLEAN_COLUMNS, DAY])
    return lines.groupBy("customer_id", DAY).agg(
        F.count("order_id").alias("orders"), F.count("line_total").alias("priced"),
        exact_sum("line_total").alias("amount"))


def gold_by_refresh_day(t: RetailTables) -> DataFrame:
    """``refresh_day, tier, order_count, revenue`` for every date on which anything landed.

    A day's refresh sees the orders and change events that landed before the next midnight
    UTC. Days before the first clean order have no rows. Fails as silver does if a quantity
    is not above 0.
    """
    totals = ["orders", "priced", "amount"]
    orders = orders_per_day(t)
    feed = t.change_feed()
    event = F.struct("sequence_num", holds(CUSTOMER_CHANGES.delete_when).alias("gone"), "tier")
    events = feed.groupBy("customer_id", landing_day()).agg(F.max(event).alias("event"))
    both = orders.unionByName(events, allowMissingColumns=True).groupBy("customer_id", DAY).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals), F.max("event").alias("event"))

    # A customer has at most one row per day, so no window grows beyond the calendar.
    by_day = Window.partitionBy("customer_id").orderBy(DAY)
    known = both.select("customer_id", DAY, *(F.sum(c).over(by_day).alias(c) for c in totals),
                        F.max("event").over(by_day).alias("event")).withColumn(
        "tier", F.when(~F.col("event.gone"), F.col("event.tier")))
    now = F.struct("tier", *totals)
    before = F.lag(now).over(by_day)
    moves = known.select(DAY, now.alias("now"), before.alias("before")).select(DAY, F.explode(F.array(
        "now", F.struct(F.col("before.tier").alias("tier"),
                        *((-F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c) for c in totals)),
    )).alias("move")).select(DAY, "move.*")

    # From here on there is at most one row per tier and day.
    changes = moves.groupBy("tier", DAY).agg(*(F.sum(c).alias(c) for c in totals))
    per_tier = Window.partitionBy("tier").orderBy(DAY)
    days = t.orders_source().select(landing_day()).union(feed.select(landing_day())).distinct()
    last = days.agg(F.max(DAY)).first()[0]
    until = F.coalesce(F.date_sub(F.lead(DAY).over(per_tier), 1), F.lit(last).cast("date"))
    standing = changes.select("tier", F.sequence(F.col(DAY), until).alias("days"),
                              *(F.sum(c).over(per_tier).alias(c) for c in totals))
    return standing.filter("orders > 0").select(F.explode("days").alias(DAY), "tier", *totals).join(
        days, DAY, "left_semi").select(
        DAY, "tier", F.col("orders").alias("order_count"),
        F.when(F.col("priced") > 0, money(F.col("amount"))).alias("revenue"))
