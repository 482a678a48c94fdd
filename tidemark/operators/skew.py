"""Splitting hot keys for per-key ordered scans.

A window partitioned by key sorts all rows of a key in one task. When one key holds a
large share of all rows (a wholesale customer owning a tenth of all order lines, say)
that task dominates the stage. For such keys the ordered scan is split into blocks:
contiguous ranges of the ordering value with about equally many rows, each small enough
for one task. The scan runs per (key, block), and a small table with one row per block
of a hot key carries values across block boundaries. Ordinary keys keep block 0, so they
need no fix-up.

Hot keys and the edges of their blocks are found from a sample. The sample only steers
the work split: results are exact whatever it finds. There is one edge per
``rows_per_task`` rows of hot keys, so the layout stays small beside the data. It is
broadcast: a join that shuffled by key would put all rows of a hot key in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.columns import edges_reached

BLOCK = "_blk"
_SAMPLED_PER_BLOCK = 32


@dataclass(frozen=True)
class SkewPolicy:
    rows_per_task: int = 2_000_000   # rows of one key an ordered scan may sort in one task
    sample_fraction: float = 0.01    # share of rows sampled to find hot keys
    seed: int = 7
    enabled: bool = True


@dataclass
class HotKeys:
    """Hot keys with their blocks: the edges of all keys in one list, and per key where
    its own begin and how many they are."""

    frame: DataFrame   # key columns, _from, _edges
    keys: list[str]
    edges: list[int]

    def grid(self) -> DataFrame:
        """One row per (hot key, block)."""
        return self.frame.select(*self.keys, F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("_edges"))).alias(BLOCK))

    def rows_of(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` that belong to hot keys."""
        return df.join(F.broadcast(self.frame.select(*self.keys)), self.keys, "left_semi")


def find_hot_keys(df: DataFrame, keys: list[str], order_cols: list[str],
                  policy: SkewPolicy) -> list[HotKeys] | None:
    """Keys whose estimated row count exceeds ``policy.rows_per_task``, with their blocks
    along each of ``order_cols``, which must be integral. None when there are none."""
    if not policy.enabled:
        return None
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, *order_cols]])
    placed = df.select(*keys, *[F.col(c).cast("long") for c in order_cols]).filter(present)
    fraction = min(1.0, max(policy.sample_fraction, 0.0))
    sample = placed.sample(fraction=fraction, seed=policy.seed) if fraction < 1.0 else placed
    hot = [tuple(r)[:-1] for r in sample.groupBy(*keys).count().filter(
        F.col("count") > policy.rows_per_task * fraction).collect()]
    if not hot:
        return None
    fields = [df.schema[k] for k in keys]
    numbered = df.sparkSession.createDataFrame(
        [(*key, i) for i, key in enumerate(hot)], StructType([*fields, StructField("_key", LongType())]))
    thin = placed.join(F.broadcast(numbered), keys).sample(
        fraction=min(1.0, _SAMPLED_PER_BLOCK / policy.rows_per_task), seed=policy.seed)
    every = min(_SAMPLED_PER_BLOCK, policy.rows_per_task)
    layouts = []
    for column in order_cols:
        rank = F.row_number().over(Window.partitionBy("_key").orderBy(column))
        found = (thin.select("_key", column, rank.alias("_rank")).filter(F.col("_rank") % every == 0)
                 .select("_key", column).distinct().collect())
        own: list[list[int]] = [[] for _ in hot]
        for key, edge in sorted(found):
            own[key].append(edge)
        edges, rows = [], []
        for key, mine in zip(hot, own):
            rows.append((*key, len(edges), len(mine)))
            edges += mine
        layouts.append(HotKeys(df.sparkSession.createDataFrame(rows, StructType(
            [*fields, StructField("_from", LongType()), StructField("_edges", LongType())])),
            list(keys), edges))
    return layouts


def scanned_by(hot: HotKeys | None, keys: list[str]) -> list[str]:
    """The columns whose rows are scanned together: the keys, and the block if keys are split.

    Without hot keys the block is the same everywhere. Spark then drops it from groupings and
    windows but not from a shuffle, which they could no longer reuse.
    """
    return list(keys) if hot is None else [*keys, BLOCK]


def with_blocks(df: DataFrame, hot: HotKeys | None, keys: list[str],
                order_col: str) -> DataFrame:
    """Add the block column: 0 for ordinary keys, a range block for hot keys. Blocks
    grow with the ordering value, so ordering within a key is kept across blocks."""
    if hot is None:
        return df.withColumn(BLOCK, F.lit(0).cast("long"))
    block = edges_reached(hot.edges, F.col(order_col).cast("long"), F.col("_from"), F.col("_edges"))
    return (df.join(F.broadcast(hot.frame), keys, "left")
            .withColumn(BLOCK, F.when(F.col("_edges") > 0, block).otherwise(0).cast("long"))
            .drop("_from", "_edges"))
