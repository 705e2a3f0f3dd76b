"""Keyed aggregates, arg-max, top-k per group and global positions.

All of them keep the work distributed: aggregates combine partially before their shuffle, top-k
lets Spark limit each group on the map side, and global positions avoid a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize


def _cols(cols) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def sum_by_key(df: DataFrame, key, value: str | None = None, out: str = "count") -> DataFrame:
    """Grouped sum (or row count when ``value`` is None), as a bigint."""
    agg = F.count(F.lit(1)) if value is None else F.sum(F.col(value).cast("bigint"))
    return df.groupBy(*_cols(key)).agg(agg.alias(out))


def max_by_key(df: DataFrame, key, value: str, out: str | None = None) -> DataFrame:
    """Grouped maximum. Keys whose rows were all filtered out produce no row."""
    return df.groupBy(*_cols(key)).agg(F.max(value).alias(out or value))


def top_record_by_key(df: DataFrame, key, order: str, tie_breaks: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Per key, the one record with the greatest ``order``; ties go to the smallest ``tie_breaks``.

    Implemented as ``min(struct(-order, tie_breaks..., carry...))``: a plain aggregate, so it
    combines partially per task and stays deterministic whatever the shuffle order.
    """
    neg = (-F.col(order).cast("bigint")).alias("_neg")
    packed = F.struct(neg, *[F.col(c) for c in tie_breaks], *[F.col(c) for c in carry])
    best = df.groupBy(*_cols(key)).agg(F.min(packed).alias("_best"))
    out = [F.col(k) for k in _cols(key)]
    out.append((-F.col("_best._neg")).cast(df.schema[order].dataType).alias(order))
    out += [F.col(f"_best.{c}").alias(c) for c in list(tie_breaks) + list(carry)]
    return best.select(*out)


def sort_by_key(df: DataFrame, key) -> DataFrame:
    """Total order by key for output: a range exchange, then a sort inside each task.

    Written out, the part files in name order hold the rows in key order; strings compare by
    UTF-8 bytes and numbers numerically.
    """
    return df.orderBy(*_cols(key))


def top_k_per_group(df: DataFrame, group, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank``.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the shuffle, so a hot
    group sends at most k rows from each task rather than all of its rows.
    """
    window = Window.partitionBy(*_cols(group)).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(window))
            .where(F.col(rank) <= k)
            .withColumn(rank, F.col(rank).cast("int")))


def global_positions(df: DataFrame, order: Sequence[Column], pos: str = "pos",
                     partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Number every row 1..n in a total order without moving all rows into one task.

    Rows are range-partitioned and sorted within partitions; ``monotonically_increasing_id``
    then packs each row's (partition, index) and the rows are written once to the checkpoint
    folder, so every later read sees the same numbering. A row's position is the number of rows
    in earlier partitions plus its index in its own; the per-partition sizes form a table of one
    row per partition, small enough to broadcast whatever the data size. Rows equal under
    ``order`` get consecutive positions. With ``weight`` a row stands for as many rows as that
    column says, and its position is that of the first of them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_id", F.monotonically_increasing_id())
    ids = materialize(ranged, "positions")
    ids = ids.withColumn("_part", F.shiftright(F.col("_id"), 33)) \
             .withColumn("_idx", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    if weight:
        before = F.sum(weight).over(Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1))
        ids = ids.withColumn("_idx", F.coalesce(before, F.lit(0)))
    sizes = ids.groupBy("_part").agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    joined = ids.join(F.broadcast(offsets), "_part")
    return joined.withColumn(pos, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx") + 1) \
                 .drop("_id", "_part", "_idx", "_offset")
