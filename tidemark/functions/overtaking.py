"""Counting, per change event, the events of the same key that overtook it: a higher
sequence that landed strictly earlier. Runs inside Spark tasks on pandas batches.

The module is shipped to the executors by value, so tasks need nothing installed
beyond numpy and pandas.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

LATE_COLUMNS = ["customer_id", "sequence_num", "operation", "landed_at"]


def count_overtaking(seq: np.ndarray, landed: np.ndarray,
                     group: np.ndarray | None = None) -> np.ndarray:
    """For each event: how many of its group have a higher sequence and landed strictly earlier.

    Events are put in order of landing, and equal landing times in order of sequence, so each
    is overtaken by the larger sequences before it. These are counted while runs of doubling
    length are merged, all runs of a length at once.
    """
    n = len(seq)
    group = np.zeros(n, np.int64) if group is None else group
    order = np.lexsort((seq, landed, group))
    # Ranks grow from group to group, so that no event counts in a later group.
    by_value = np.lexsort((seq, group))
    new = np.concatenate([[0], (np.diff(seq[by_value]) != 0) | (np.diff(group[by_value]) != 0)])
    rank = np.empty(n, np.int64)
    rank[by_value] = np.cumsum(new[:n])
    rank, place = rank[order], np.arange(n)
    above = np.zeros(n, np.int64)
    width = 1
    while width < n:
        pair, right = place // (2 * width), place // width % 2 == 1
        key = pair * (n + 1) + rank
        left = np.sort(key[~right])
        ends = np.searchsorted(left, (pair[right] + 1) * (n + 1))
        above[right] += ends - np.searchsorted(left, key[right], side="right")
        width *= 2
    counts = np.empty(n, np.int64)
    counts[order] = above
    return counts


def _group_starts(pdf: pd.DataFrame, group_cols: list[str]) -> np.ndarray:
    change = np.zeros(len(pdf), dtype=bool)
    change[:1] = True
    for c in group_cols:
        v = pdf[c].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def _counts_per_group(pdf: pd.DataFrame, group_cols, seq_col, time_col, out_col):
    seq = pdf[seq_col].to_numpy(np.int64)
    times = pdf[time_col].to_numpy(np.int64)
    group = np.zeros(len(pdf), np.int64)
    group[_group_starts(pdf, group_cols)] = 1
    counts = count_overtaking(seq, times, np.cumsum(group))
    out = pdf.copy()
    out[out_col] = counts
    return out


def overtaking_counter(group_cols: list[str], seq_col: str, time_col: str, out_col: str):
    """A ``mapInPandas`` function over partitions sorted by ``group_cols``: adds
    ``out_col``, the number of rows of the same group with a higher ``seq_col`` and a
    strictly lower integral ``time_col``. A group's rows may span batches; the last
    group of each batch is held back until it is complete."""

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            tail = int(_group_starts(pdf, group_cols)[-1])
            carry = pdf.iloc[tail:].reset_index(drop=True)
            if tail:
                yield _counts_per_group(pdf.iloc[:tail].reset_index(drop=True),
                                        group_cols, seq_col, time_col, out_col)
        if carry is not None and len(carry):
            yield _counts_per_group(carry, group_cols, seq_col, time_col, out_col)

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
