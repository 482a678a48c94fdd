"""Rollups of attributed facts: counts, summed amounts rounded once, fan-out totals
and reconciliation of counts between stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_sum, money


def group_totals(rows: DataFrame, by: list[str], *, amount: str, count_col: str | None = None,
                 count_as: str = "order_count", amount_as: str = "revenue") -> DataFrame:
    """Rows (or non-null ``count_col`` values) and the rounded sum of ``amount`` per
    group. Null group values form their own group; an all-null sum stays null."""
    counted = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    return rows.groupBy(*by).agg(counted.alias(count_as),
                                 money(exact_sum(amount)).alias(amount_as))


def fanout_totals(facts: DataFrame, versions: DataFrame, keys: list[str], by: str, *,
                  amount: str, count_col: str, count_as: str = "order_count",
                  amount_as: str = "revenue") -> DataFrame:
    """Per-``by`` totals as if every fact were joined to every version of its key.

    Equal to grouping the fan-out join, without building it: facts are summed per key
    first, versions are counted per key and group value, and each key's sums are
    weighted by its version counts. A key without versions counts once, in the null
    group.
    """
    per_key = facts.groupBy(*keys).agg(F.count(F.col(count_col)).alias("_n"),
                                       exact_sum(amount).alias("_amount"))
    copies = versions.groupBy(*keys, by).agg(F.count(F.lit(1)).alias("_copies"))
    weighted = (per_key.join(copies, keys, "left")
                .withColumn("_copies", F.coalesce(F.col("_copies"), F.lit(1))))
    return weighted.groupBy(by).agg(
        F.sum(F.col("_n") * F.col("_copies")).cast("long").alias(count_as),
        money(exact_sum(F.col("_amount") * F.col("_copies"))).alias(amount_as))


def ranked(rows: DataFrame, order_col: str, position: str = "position") -> DataFrame:
    """Add a 1-based position in ascending order of ``order_col``, nulls first, text in
    binary order. Meant for small report tables such as one row per tier."""
    w = Window.orderBy(F.col(order_col).asc_nulls_first())
    return rows.withColumn(position, F.row_number().over(w).cast("int"))


def named_counts(parts: list[tuple[str, DataFrame]], name_col: str = "table_name",
                 count_col: str = "rows") -> DataFrame:
    """Row counts of several tables as (name, rows), computed as one union."""
    frames = [df.agg(F.count(F.lit(1)).alias(count_col))
              .select(F.lit(name).alias(name_col), count_col) for name, df in parts]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
