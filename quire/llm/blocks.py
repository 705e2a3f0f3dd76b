"""Groups of rows compared in blocks, so that no task has to hold a whole group.

A group of any size is dealt to blocks of bounded size, and every pair of blocks becomes one
task-sized unit of work in which all rows can be compared. Each pair of rows meets exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quire.functions.shipping import ship_by_value

ship_by_value(__name__)


def block_pairs(rows: DataFrame, group: str, key: Column, size: str, block_rows: int) -> DataFrame:
    """Deal each group's rows to blocks and repeat a row for each pair of blocks it belongs to.

    Adds ``block`` (the row's own), ``low`` and ``high`` (the pair's blocks). ``size`` names the
    column with the number of rows in the group.
    """
    blocks = F.ceil(F.col(size) / block_rows).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (rows.withColumn("_blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
            .select("*", other.alias("_other"))
            .withColumn("low", F.least("block", "_other"))
            .withColumn("high", F.greatest("block", "_other"))
            .drop("_other", "_blocks"))


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal keys, from a partition that is sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            changed[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            key = tuple(c[first] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def spanning_labels(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it is connected with by the given pairs."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if (label == before).all():
            break
    while (label[label] != label).any():
        label = label[label]
    return label
