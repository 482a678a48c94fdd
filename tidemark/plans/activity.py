"""How customers order over time: bursts of orders, spending around tier changes and active
customers per span of days.

These reports read every order line with an order and a customer id. Quantities never stop
them; a line whose quantity is not above 0 counts, but has no revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_sum, money
from tidemark.operators.joins import attach_as_of
from tidemark.plans.retail import RetailTables, order_lines

DAY_OF_SEQUENCES = 8_000_000
WEEK_OF_SEQUENCES = 60_000_000
_DAY_MICROS = 86_400_000_000


def placed_lines(orders: DataFrame, *more: str | Column) -> DataFrame:
    """Order lines with both ids."""
    return order_lines(orders, *more).filter("order_id is not null and customer_id is not null")


def _slot(at: Column, width: int) -> Column:
    """Start of the stretch of ``width`` sequence numbers that holds ``at``."""
    return at - F.pmod(at, F.lit(width))


# -- bursts -------------------------------------------------------------------

def order_slots(orders: DataFrame, pause: int = DAY_OF_SEQUENCES) -> DataFrame:
    """Orders summed per customer, order and stretch of ``pause`` sequence numbers.

    Rows within one stretch are never more than a pause apart, so they belong to one burst.
    Sums of several parts of the orders can be put together and summed again.
    """
    return placed_lines(orders).groupBy(
        "customer_id", "order_id", _slot(F.col("order_seq"), pause).alias("slot")).agg(
        F.min("order_seq").alias("first_seq"), F.max("order_seq").alias("last_seq"),
        F.count(F.lit(1)).alias("lines"), exact_sum("line_total").alias("amount"))


def bursts(slots: DataFrame, pause: int = DAY_OF_SEQUENCES) -> DataFrame:
    """Bursts of orders per customer, from the rows of ``order_slots``.

    An order more than ``pause`` sequence numbers after the one before it starts a new burst.
    Only one row per customer and stretch is put in order, however many orders it holds.
    """
    key = ["customer_id", "slot"]
    spans = slots.groupBy(*key).agg(F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    starts = F.when(F.col("first_seq") - F.col("before") <= pause, None).otherwise(F.col("first_seq"))
    placed = spans.withColumn("before", F.lag("last_seq").over(in_order)).withColumn("start", starts).select(
        *key, F.last("start", ignorenulls=True).over(in_order).alias("burst_start"))
    # An order may have lines in several stretches of a burst, and counts once.
    per_order = slots.join(placed, key).groupBy("customer_id", "burst_start", "order_id").agg(
        F.max("last_seq").alias("last_seq"), F.sum("lines").alias("lines"), exact_sum("amount").alias("amount"))
    return per_order.groupBy("customer_id", "burst_start").agg(
        F.max("last_seq").alias("burst_end"), F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"), money(exact_sum("amount")).alias("revenue"))


def order_bursts(t: RetailTables, pause: int = DAY_OF_SEQUENCES) -> DataFrame:
    """Each customer's orders in bursts separated by pauses."""
    return bursts(order_slots(t.orders_source(), pause), pause)


# -- tier changes -------------------------------------------------------------

def tier_changes(history: DataFrame) -> DataFrame:
    """Versions that directly follow one with another tier; a return after a delete is none."""
    before = history.filter("__END_AT is not null").select(
        "customer_id", F.col("__END_AT").alias("changed_at"), F.col("tier").alias("from_tier"))
    after = history.select("customer_id", F.col("__START_AT").alias("changed_at"), F.col("tier").alias("to_tier"))
    return before.join(after, ["customer_id", "changed_at"]).filter("not (from_tier <=> to_tier)")


def orders_around_tier_change(t: RetailTables, span: int = WEEK_OF_SEQUENCES) -> DataFrame:
    """Order lines and revenue in the ``span`` sequence numbers before and after each tier change.

    Orders are not joined to changes. Each change asks for the customer's running totals at
    three places, and the differences are its counts. Running totals are built per stretch of
    sequence numbers, so a customer with very many orders is spread over many tasks.
    """
    changes = tier_changes(t.customers_history())
    places = [F.struct(F.lit(name).alias("place"), (F.col("changed_at") + shift).alias("at"))
              for name, shift in (("from", -span), ("change", 0), ("to", span))]
    asked = changes.select("*", F.inline(F.array(*places)))
    sums = {"lines": "bigint", "priced": "bigint", "amount": "decimal(38,6)"}
    lines = placed_lines(t.orders_source()).select(
        "customer_id", F.col("order_seq").alias("at"), F.lit(1).alias("lines"),
        F.col("line_total").isNotNull().cast("int").alias("priced"),
        F.col("line_total").cast("decimal(38,6)").alias("amount"))
    both = asked.unionByName(lines, allowMissingColumns=True).withColumn("slot", _slot(F.col("at"), span))

    def total(column: str, window=None) -> Column:
        added = F.sum(column) if window is None else F.sum(column).over(window)
        return F.coalesce(added, F.lit(0)).cast(sums[column])

    # A place comes before the orders at its own sequence number.
    within = Window.partitionBy("customer_id", "slot").orderBy("at", F.col("place").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("customer_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = both.groupBy("customer_id", "slot").agg(*(total(c).alias(c) for c in sums)).select(
        "customer_id", "slot", *(total(c, earlier).alias(f"{c}_earlier") for c in sums))
    reached = both.select(*changes.columns, "slot", "place", *(total(c, within).alias(c) for c in sums)).filter(
        "place is not null").join(slots, ["customer_id", "slot"]).groupBy(*changes.columns).agg(
        *(F.max(F.when(F.col("place") == place, F.col(c) + F.col(f"{c}_earlier"))).alias(f"{c}_{place}")
          for c in sums for place in ("from", "change", "to")))

    def between(column: str, low: str, high: str) -> Column:
        return F.col(f"{column}_{high}") - F.col(f"{column}_{low}")

    halves = {"before": ("from", "change"), "after": ("change", "to")}
    return reached.select(
        "customer_id", "changed_at", "from_tier", "to_tier",
        *(between("lines", *half).alias(f"lines_{name}") for name, half in halves.items()),
        *(F.when(between("priced", *half) > 0, money(between("amount", *half))).alias(f"revenue_{name}")
          for name, half in halves.items()))


# -- active customers ---------------------------------------------------------

def daily_active_customers(t: RetailTables, log2_registers: int = 14) -> DataFrame:
    """Stored summaries ``day, tier, customers``: a distinct-count sketch of the customers
    with orders that landed on the day, per tier valid when the order was placed.

    With 2**14 registers, counts have a standard error of 0.8 percent.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / _DAY_MICROS).cast("int"))
    lines = placed_lines(t.orders_source(), day.alias("day")).select("customer_id", "order_seq", "day")
    placed = attach_as_of(lines, t.customers_history(), keys=["customer_id"], at="order_seq",
                          columns=["tier"], skew=t.skew)
    return t.store.replace("daily_active_customers", placed.groupBy("day", "tier").agg(
        F.hll_sketch_agg("customer_id", log2_registers).alias("customers")))


def active_in_span(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Customers per tier active in the ``days`` days up to each day, from daily summaries."""
    last = F.lit(summaries.agg(F.max("day")).first()[0]).cast("date")
    counted = F.explode(F.sequence("day", F.least(last, F.date_add("day", days - 1))))
    return summaries.select(counted.alias("day"), "tier", "customers").groupBy(
        "day", "tier").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"))


def active_customers(t: RetailTables, days: int = 28) -> DataFrame:
    """Active customers per tier over a sliding span of days."""
    return active_in_span(daily_active_customers(t), days)
