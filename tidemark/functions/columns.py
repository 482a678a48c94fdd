"""Column expressions: line totals, money, rule predicates, delete flags and ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times price as a double when the price is present and the quantity is
    above 0; otherwise null, never 0."""
    return F.when(quantity > 0, quantity * unit_price.cast("double"))


def exact_sum(amount: Column | str) -> Column:
    """A sum of doubles that does not depend on the order of the rows: they are added as
    decimals with six places."""
    return F.sum((F.col(amount) if isinstance(amount, str) else amount).cast("decimal(38,6)"))


def money(total: Column) -> Column:
    """Round a summed amount to cents, half up, once after summing."""
    return F.round(total, 2).cast("double")


def edges_reached(edges: list[int], value: Column, first: Column, count: Column) -> Column:
    """How many of the ascending ``edges[first:first + count]`` are not above ``value``.

    A binary search within one expression. A null value reaches none.
    """
    table = F.split(F.lit(",".join(map(str, edges))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(2**i) for i in reversed(range(len(edges).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= count) & (F.get(table, (first + at + step - 1).cast("int")) <= value),
        at + step).otherwise(at))


def next_edge(edges: list[int], value: Column) -> Column:
    """The smallest of the ascending ``edges`` above ``value``, null if there is none."""
    return F.when(value.isNotNull(), F.get(
        F.split(F.lit(",".join(map(str, edges))), ",").cast("array<bigint>"),
        edges_reached(edges, value, F.lit(0), F.lit(len(edges))).cast("int")))


def holds(predicate: str | Column) -> Column:
    """True where a rule predicate is true; false where it is false or null."""
    expr = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(expr, F.lit(False))


def is_delete(operation: Column, delete_value: str = "DELETE") -> Column:
    """True only for the exact delete spelling; null or any other text is an upsert."""
    return F.coalesce(operation == F.lit(delete_value), F.lit(False))
